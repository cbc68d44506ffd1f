"""Rank and lag operations for groups of any size.

A window processes an entire group in one task. To avoid this, large tables are first
range-partitioned into consecutive blocks. Windows then run within each block, and one summary row
per group and block carries state across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.plans.materialize import checkpoint, pin


def with_rank(
    df: DataFrame, order_by: Sequence[str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based rank in its group as ``name``. Keys must be unique and non-null."""
    df = pin(df)
    rank = (
        F.row_number()
        .over(Window.partitionBy(*by, "_block").orderBy(*order_by))
        .cast("bigint")
        - 1
    )
    if df.isLocal():
        partitioned_df = df.coalesce(1).withColumn("_block", F.spark_partition_id())
        return partitioned_df.select(*df.columns, rank.alias(name))
    partitioned_df = _with_range_block(df, [*by, *order_by])
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_block"))
    offsets = (
        partitioned_df.groupBy(*by, "_block")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_offset", cumulative_count - F.col("_rows"))
    )
    return partitioned_df.join(offsets, [*by, "_block"]).select(
        *df.columns, (rank + F.col("_offset")).alias(name)
    )


def with_previous(
    df: DataFrame, order_by: Sequence[str], name: str, by: Sequence[str]
) -> DataFrame:
    """Add the previous row's ``order_by`` values as struct ``name``, null on a group's first row."""
    partitioned_df = _with_range_block(df, [*by, *order_by])
    block_boundaries = (
        partitioned_df.groupBy(*by, "_block")
        .agg(F.max(F.struct(*order_by)).alias("_last"))
        .withColumn(
            "_before", F.lag("_last").over(Window.partitionBy(*by).orderBy("_block"))
        )
    )
    previous_in_block = F.lag(F.struct(*order_by)).over(
        Window.partitionBy(*by, "_block").orderBy(*order_by)
    )
    return partitioned_df.join(block_boundaries, [*by, "_block"]).select(
        *df.columns, F.coalesce(previous_in_block, "_before").alias(name)
    )


def _with_range_block(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add ``_block``, a partition ID non-decreasing in sort order."""
    # Range bounds are resampled on every evaluation, so checkpoint to keep block IDs stable.
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
