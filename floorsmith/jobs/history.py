"""Persistent feedback tables, updated incrementally by merging new deliveries.

Both are partitioned by ``period`` (``day``, ``week`` or ``month``), and a merge rewrites only the
affected partitions. Merges are idempotent, and deliveries can be split or applied in any order.
:func:`floorsmith.sources.stored_table.find_expired_folders` lists the superseded folders.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorsmith.functions.calendar import period_start
from floorsmith.operators.cleaning import all_not_null, parse_valid_rows
from floorsmith.operators.hot_keys import (
    select_hot_keys,
    estimate_key_sizes,
    split_by_hot_keys,
)
from floorsmith.plans.joins import broadcast_if_small, salted_join
from floorsmith.plans.keys import hash_prefixed_keys
from floorsmith.plans.materialize import pin
from floorsmith.schema import FEEDBACK_SCHEMA, FEEDBACK_COLUMNS
from floorsmith.sources.stored_table import StoredTable

RESTATEMENT_KEY = ["date", "adunit", "hour", "upr"]
ROWS_PER_FILE = 250_000
_FILE_KEY = ["_period", "_file"]


class TrainingHistory:
    """Deduplicated history of valid feedback, with ``origin`` ``earlier``, ``new`` or ``both``."""

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        schema = f"{FEEDBACK_SCHEMA}, origin string"
        self._period = period_start(F.col("date"), period)
        self._table = StoredTable(spark, path, schema, self._period, is_gathered=True)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._table.read()

    def merge(self, feedback: DataFrame, origin: str = "new") -> None:
        """Parse raw feedback and merge its valid rows into the history without duplicates."""
        if origin not in ("earlier", "new"):
            raise ValueError(f"origin must be earlier or new, not {origin!r}")
        rows = parse_valid_rows(feedback, FEEDBACK_COLUMNS).withColumn(
            "origin", F.lit(origin)
        )
        merge_fn = _make_file_merger(
            feedback, self._period, _combine_origins, _combine_origins
        )
        self._table.merge(rows, merge_fn)


def _combine_origins(rows: DataFrame) -> DataFrame:
    origin = (
        F.when(F.bool_and(F.col("origin") == "earlier"), "earlier")
        .when(F.bool_and(F.col("origin") == "new"), "new")
        .otherwise("both")
    )
    return rows.groupBy(*rows.drop("origin").columns).agg(origin.alias("origin"))


class RestatedFeedback:
    """Feedback table that keeps the latest delivery's rows per date, ad unit, hour and floor."""

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        schema = f"{FEEDBACK_SCHEMA}, delivered_at timestamp_ntz"
        self._period = period_start(F.col("date"), period)
        self._table = StoredTable(spark, path, schema, self._period, is_gathered=True)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._table.read()

    def upsert(self, feedback: DataFrame) -> None:
        """Upsert raw feedback, treating rows without ``delivered_at`` as the oldest."""
        has_delivered_at = "delivered_at" in feedback.columns
        delivered_at = F.col("delivered_at") if has_delivered_at else F.lit(None)
        timestamped_df = feedback.withColumn(
            "delivered_at", delivered_at.cast("timestamp_ntz")
        )
        rows = parse_valid_rows(timestamped_df, FEEDBACK_COLUMNS, keep=["delivered_at"])
        if has_delivered_at or self._table.exists():
            dedupe_fns = _keep_latest_per_file, _keep_latest_deliveries
        else:
            dedupe_fns = _deduplicate, _deduplicate
        self._table.merge(rows, _make_file_merger(feedback, self._period, *dedupe_fns))


def _make_file_merger(
    feedback: DataFrame,
    period: Column,
    dedupe_per_file: Callable[[DataFrame], DataFrame],
    dedupe_hot_keys: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a merge function that deduplicates rows and assigns them to files in one shuffle.

    Each period gets one file per :data:`ROWS_PER_FILE` rows, and rows with the same key hash to
    the same file. Hot keys would cause task skew, so they are deduplicated separately and written
    to their own files.
    """

    def merge_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        key_sizes = pin(estimate_key_sizes([existing_df, feedback], RESTATEMENT_KEY))
        num_files = F.ceil(F.sum("size") / ROWS_PER_FILE).alias("_files")
        file_counts = key_sizes.groupBy(period.alias("_period")).agg(num_files)
        file_index = F.pmod(
            F.xxhash64(*RESTATEMENT_KEY), F.coalesce("_files", F.lit(1))
        )
        regular_df, hot_df = split_by_hot_keys(
            existing_df.unionByName(incoming_df), select_hot_keys(key_sizes)
        )
        deduped_df = dedupe_per_file(
            regular_df.withColumn("_period", period)
            .join(broadcast_if_small(file_counts), "_period", "left")
            .select(*existing_df.columns, "_period", file_index.alias("_file"))
            .repartition(*_FILE_KEY)
        ).select(*existing_df.columns)
        if hot_df is None:
            return deduped_df
        deduped_hot_df = dedupe_hot_keys(hot_df).select(*existing_df.columns)
        return deduped_df.unionByName(deduped_hot_df.hint("rebalance", "date"))

    return merge_rows


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _keep_latest_per_file(rows: DataFrame) -> DataFrame:
    latest = F.max("delivered_at").over(
        Window.partitionBy(*hash_prefixed_keys(*_FILE_KEY, *RESTATEMENT_KEY))
    )
    return (
        rows.withColumn("latest", latest).filter("delivered_at <=> latest").distinct()
    )


def _keep_latest_deliveries(rows: DataFrame) -> DataFrame:
    # Spark infers this filter for only one side of the join; apply it to both to reuse the shuffle.
    rows = rows.filter(all_not_null(RESTATEMENT_KEY)).distinct()
    duplicate_keys = (
        rows.groupBy(*RESTATEMENT_KEY)
        .agg(F.max("delivered_at").alias("latest"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return salted_join(rows, duplicate_keys, RESTATEMENT_KEY, size="size").filter(
        F.isnull("latest") | (F.col("delivered_at") == F.col("latest"))
    )
