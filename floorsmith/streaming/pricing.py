"""Streaming jobs that price incoming requests and join them with their feedback."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorsmith.functions.calendar import hour_start, period_start
from floorsmith.functions.rewards import reward
from floorsmith.operators.cleaning import parse_valid_rows
from floorsmith.operators.features import with_holiday_flag
from floorsmith.operators.preparation import aggregate_requests_by_slot
from floorsmith.operators.pricing import price_slots
from floorsmith.plans.joins import join_lookup
from floorsmith.plans.materialize import checkpoint
from floorsmith.policy import Policy
from floorsmith.schema import (
    FEEDBACK_SCHEMA,
    FEEDBACK_COLUMNS,
    REQUEST_COLUMNS,
    REQUESTS_SCHEMA,
    SLOT_KEY,
)
from floorsmith.sources.stored_table import StoredTable
from floorsmith.streaming.runner import start_foreach_batch


class SlotPricer:
    """Maintains one current floor per requested slot.

    Non-holiday floors take precedence over holiday floors, regardless of arrival order. Each
    batch appends its own priced slots, and the effective floor is resolved on read.
    """

    SCHEMA = (
        "adunit string, day int, hour int, is_holiday int, upr double, "
        "first_date date, last_date date, batch_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = StoredTable(
            spark, f"{folder}/slots", self.SCHEMA, fold=self._in_force
        )

    def start(
        self, requests_df: DataFrame, policy: Policy, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query or resume it from its checkpoint."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            slots_df = price_slots(
                aggregate_requests_by_slot(batch_df, policy.rules), policy
            )
            self._table.append(
                slots_df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
            )

        return start_foreach_batch(requests_df, append_batch, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the priced slots as of the last completed batch."""
        return self._table.read().drop("batch_id")

    @staticmethod
    def _in_force(slots_df: DataFrame) -> DataFrame:
        """Select each slot's floor: non-holiday first, then latest in case the policy changed."""
        effective_floor = F.max(F.struct(-F.col("is_holiday"), "batch_id", "upr"))
        return slots_df.groupBy(*SLOT_KEY).agg(
            F.min("is_holiday").alias("is_holiday"),
            effective_floor["upr"].alias("upr"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            effective_floor["batch_id"].alias("batch_id"),
        )


class OutcomeTracker:
    """Joins priced requests with feedback delivered within ``window`` of the start of their hour.

    Either side may arrive first, with unbounded delay, so a watermark cannot bound the state of a
    stream-stream join. Instead, each side is stored in a table partitioned by ``period``, and a
    batch's new rows are joined with the matching partitions of the other side.
    """

    SCHEMA = (
        f"{FEEDBACK_SCHEMA}, recommended_upr double, followed boolean, reward double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: timedelta = timedelta(hours=72),
        period: str = "day",
    ):
        partition_expr = period_start(F.col("date"), period)
        priced_schema = f"{REQUESTS_SCHEMA}, recommended_upr double"
        self._folder = folder
        self._window = window
        self._requests = StoredTable(
            spark, f"{folder}/requests", priced_schema, partition_expr
        )
        self._feedback = StoredTable(
            spark, f"{folder}/feedback", FEEDBACK_SCHEMA, partition_expr
        )
        self._outcomes = StoredTable(
            spark, f"{folder}/outcomes", self.SCHEMA, partition_expr
        )

    def start(
        self,
        requests_df: DataFrame,
        feedback_df: DataFrame,
        policy: Policy,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query or resume it from its checkpoint."""
        window_start = hour_start(F.col("date"), F.col("hour"))
        on_time_df = (
            parse_valid_rows(feedback_df, FEEDBACK_COLUMNS, keep=["delivered_at"])
            .filter(
                F.col("delivered_at").between(
                    window_start, window_start + F.lit(self._window)
                )
            )
            .drop("delivered_at")
        )
        # Union the streams so they share one query and checkpoint. Request rows have a null floor.
        combined_df = on_time_df.unionByName(
            parse_valid_rows(requests_df, REQUEST_COLUMNS), allowMissingColumns=True
        )
        return start_foreach_batch(
            combined_df,
            lambda batch_df, batch_id: self._pair(batch_df, batch_id, policy),
            self._folder,
            interval,
        )

    def _pair(self, batch_df: DataFrame, batch_id: int, policy: Policy) -> None:
        batch_df = checkpoint(batch_df.distinct())
        requests_df = batch_df.filter(F.isnull("upr")).select(*REQUEST_COLUMNS)
        priced_df = price_slots(
            with_holiday_flag(requests_df, policy.rules), policy, "recommended_upr"
        )
        new_requests_df = self._requests.append_unseen(
            priced_df.select(*REQUEST_COLUMNS, "recommended_upr"),
            REQUEST_COLUMNS,
            batch_id,
        )
        new_feedback_df = self._feedback.append_unseen(
            batch_df.filter(F.isnotnull("upr")), FEEDBACK_COLUMNS, batch_id
        )
        feedback_df = self._feedback.read_near(
            new_requests_df, REQUEST_COLUMNS
        ).unionByName(new_feedback_df)
        stored_requests_df = self._requests.read_near(
            batch_df, REQUEST_COLUMNS
        ).withColumn("asked", F.lit(True))
        matched_df = join_lookup(
            feedback_df, stored_requests_df, REQUEST_COLUMNS, row_bytes=1024
        ).filter("asked")
        outcomes_df = matched_df.withColumns(
            {"followed": F.col("upr") == F.col("recommended_upr"), "reward": reward()}
        )
        self._outcomes.append_unseen(outcomes_df, FEEDBACK_COLUMNS, batch_id)

    def read(self) -> DataFrame:
        """Return the matched feedback rows with their recommended floors."""
        return self._outcomes.read()
