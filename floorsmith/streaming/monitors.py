"""Running metrics over streaming feedback.

Late rows must be counted, so a watermark cannot bound the state store. Instead, each batch appends
partial aggregates to a stored table, which are merged on read. A batch never reads earlier output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorsmith.functions.aggregates import summed
from floorsmith.functions.calendar import flag, hour_start
from floorsmith.functions.rewards import reward
from floorsmith.operators.cleaning import initial_training_rows, parse_valid_rows
from floorsmith.operators.features import with_holiday_flag
from floorsmith.operators.propensity import with_action_probability
from floorsmith.plans.concurrency import run_concurrently
from floorsmith.plans.materialize import checkpoint
from floorsmith.schema import (
    CONTEXT_KEY,
    FEEDBACK_SCHEMA,
    FEEDBACK_COLUMNS,
    HOURS_PER_DAY,
)
from floorsmith.settings import DEFAULT_RULES, FeatureRules
from floorsmith.sources.stored_table import StoredTable
from floorsmith.streaming.runner import start_foreach_batch


class PropensityMonitor:
    """Tracks logging probability and mean reward per context and floor, without deduplicating."""

    SUMS = (
        "adunit string, day int, hour int, is_holiday int, upr double, action_rows bigint, "
        "reward_sum double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: FeatureRules = DEFAULT_RULES
    ):
        self._folder = folder
        self._rules = rules
        self._table = StoredTable(
            spark, f"{folder}/cell-sums", self.SUMS, fold=self._add_up
        )

    def start(
        self, feedback_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query or resume it from its checkpoint."""
        metrics_df = with_holiday_flag(
            initial_training_rows(feedback_df), self._rules
        ).withColumns({"action_rows": F.lit(1), "reward_sum": reward()})

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.append(self._add_up(batch_df), batch_id)

        return start_foreach_batch(metrics_df, append_batch, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the metrics as of the last completed batch."""
        mean_reward = F.col("reward_sum") / F.col("action_rows")
        cells_df = with_action_probability(self._table.read())
        return cells_df.withColumn("mean_reward", mean_reward).drop("reward_sum")

    @staticmethod
    def _add_up(partial_sums_df: DataFrame) -> DataFrame:
        return partial_sums_df.groupBy(*CONTEXT_KEY, "upr").agg(
            *summed("action_rows", "reward_sum")
        )


class DailyRewardMonitor:
    """Tracks daily reward and fill rate per ad unit, routing late rows to a separate table.

    A row is late if it was delivered more than ``grace_period`` after the end of its date. Lateness
    depends only on the row itself, so it is unaffected by replayed or out-of-order deliveries.
    """

    SUMS = (
        "adunit string, date date, on_time_rows bigint, late_rows bigint, "
        "reward_sum double, fill_rate_sum double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_period: timedelta = timedelta(hours=48),
    ):
        self._folder = folder
        self._grace = grace_period
        self._days = StoredTable(
            spark, f"{folder}/day-sums", self.SUMS, fold=self._add_up
        )
        self._late = StoredTable(
            spark,
            f"{folder}/late-rows",
            f"{FEEDBACK_SCHEMA}, delivered_at timestamp_ntz",
        )

    def start(
        self, feedback_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query or resume it from its checkpoint."""
        valid_df = parse_valid_rows(
            feedback_df, FEEDBACK_COLUMNS, keep=["delivered_at"]
        )
        return start_foreach_batch(valid_df, self._append, self._folder, interval)

    def read(self) -> DataFrame:
        """Return the daily metrics as of the last completed batch."""
        return self._days.read().select(
            "adunit",
            "date",
            "on_time_rows",
            "late_rows",
            F.try_divide("reward_sum", "on_time_rows").alias("mean_reward"),
            F.try_divide("fill_rate_sum", "on_time_rows").alias("mean_fill_rate"),
        )

    def late_rows(self) -> DataFrame:
        """Return the rows delivered after the grace period."""
        return self._late.read()

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        day_end = hour_start(F.col("date"), F.lit(HOURS_PER_DAY))
        is_late = F.col("delivered_at") > day_end + F.lit(self._grace)
        feedback_df = checkpoint(batch_df)
        metric_cols = {
            "on_time_rows": flag(~is_late),
            "late_rows": flag(is_late),
            "reward_sum": F.when(~is_late, reward()),
            "fill_rate_sum": F.when(~is_late, F.col("fill_rate")),
        }
        run_concurrently(
            feedback_df.sparkSession,
            lambda: self._days.append(
                self._add_up(feedback_df.withColumns(metric_cols)), batch_id
            ),
            lambda: self._late.append(feedback_df.filter(is_late), batch_id),
        )

    @staticmethod
    def _add_up(partial_sums_df: DataFrame) -> DataFrame:
        agg_exprs = summed("on_time_rows", "late_rows", "reward_sum", "fill_rate_sum")
        return partial_sums_df.groupBy("adunit", "date").agg(*agg_exprs)
