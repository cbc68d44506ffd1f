"""Join strategies for large lookup tables and skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.plans.keys import hash_prefixed_keys
from floorsmith.plans.materialize import checkpoint, fetch_if_small, pin

ROWS_PER_SALT = 10_000
MAX_SALTS = 100_000
MAX_SALTED_KEYS = 250_000


def broadcast_if_small(lookup: DataFrame, row_bytes: int = 1) -> DataFrame:
    """Materialise the lookup table and add a broadcast hint if it is within the size limits.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    pinned_df = pin(lookup, row_bytes)
    return F.broadcast(pinned_df) if pinned_df.isLocal() else pinned_df


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a summary with one row per key, salting hot keys to reduce skew.

    ``size`` names the summary column holding each key's row count. The :data:`MAX_SALTED_KEYS`
    hottest keys get one salt per :data:`ROWS_PER_SALT` rows. They are broadcast as hashes, which
    take a few megabytes regardless of key length. Keys beyond that limit are joined unsalted, as
    each holds at most ``1 / MAX_SALTED_KEYS`` of the rows.

    Each row's salt is a hash of the ``salt_by`` columns (all columns by default). These must be
    deterministic across task retries, which sums of doubles are not. Rows with a null in the join
    key never match and are distributed across all tasks.
    """
    required_salts = F.least(F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = F.broadcast(
        summary.filter(F.col(size) > ROWS_PER_SALT)
        .select(F.xxhash64(*keys).alias("_key"), required_salts.alias("_salts"))
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_SALTED_KEYS)
        .groupBy("_key")
        .agg(F.max("_salts").alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    key_hash, *salted_keys = hash_prefixed_keys(*keys, "_salt")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", F.xxhash64(*keys)).join(
            hot_keys, "_key", "left"
        )
        return (
            joined_df.withColumn("_salt", salt)
            .withColumn("_hash", key_hash)
            .drop("_key", "_salts")
        )

    row_hash = F.xxhash64(*(salt_by or rows.columns))
    has_null_key = reduce(or_, map(F.isnull, keys))
    salted_df = add_salt(
        rows, F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
    )
    replicated_summary = add_salt(
        summary, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_summary, ["_hash", *salted_keys], "left").drop(
        "_hash", "_salt"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_bytes: int = 1,
    is_small: bool = False,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join a lookup table with unique keys, broadcasting if small and salting otherwise.

    Set ``is_small`` if the lookup comes from a table that has already passed the size check.
    ``salt_by`` lists columns that distinguish the rows. If it is omitted, the rows are assigned
    IDs and checkpointed before salting.
    """
    lookup = lookup if is_small else pin(lookup, row_bytes)
    if is_small or lookup.isLocal():
        return rows.join(F.broadcast(lookup), list(keys), "left")
    if salt_by is None:
        rows = checkpoint(rows.withColumn("_row", F.monotonically_increasing_id()))
    summary = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .join(lookup, list(keys), "left")
    )
    return salted_join(rows, summary, keys, "_size", salt_by or ["_row"]).drop(
        "_size", "_row"
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` with a broadcast semi join on the key hashes of ``keys_df``.

    This avoids shuffling a whole large table to compare it with a small batch. Matching rows are
    always kept, but hash collisions can add false positives, and ``rows`` is returned unfiltered
    if ``keys_df`` is too large to broadcast.
    """
    key_hash = F.xxhash64(*keys).alias("_hash")
    hashes = fetch_if_small(keys_df.select(key_hash))
    if hashes is None:
        return rows
    lookup = F.broadcast(rows.sparkSession.createDataFrame(hashes))
    return rows.select("*", key_hash).join(lookup, "_hash", "left_semi").drop("_hash")


def distinct_anti_join(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that is in ``incoming_df`` but not in ``existing_df``.

    Non-key columns take their minimum value. A single aggregation replaces a distinct and an
    anti join, and deduplicates both sides map-side before the shuffle.
    """
    value_columns = [name for name in incoming_df.columns if name not in keys]
    return (
        incoming_df.withColumn("_seen", F.lit(False))
        .unionByName(
            existing_df.select(*keys, F.lit(True).alias("_seen")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.max("_seen").alias("_seen"),
            *[F.min(name).alias(name) for name in value_columns],
        )
        .filter(~F.col("_seen"))
        .select(*incoming_df.columns)
    )
