"""Compute exact medians for groups too large for a single task.

Spark's ``median`` holds every distinct value of a group in memory. Clamping values to an interval
that contains the middle values preserves the median and collapses everything outside it to the two
bounds. Each large group's interval is therefore narrowed with histograms, which support partial
aggregation, until few rows remain inside it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.plans.joins import broadcast_if_small
from floorsmith.plans.materialize import checkpoint, pin

MAX_VALUES_PER_GROUP = 100_000
_BINS = 1024

# Clamp values to this magnitude when binning to avoid infinities and overflow on subtraction.
_MAX_BINNABLE_VALUE = 1e300


def aggregate_with_median(
    rows: DataFrame, keys: Sequence[str], value: str, name: str, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` and the exact median of ``value``, aliased as ``name``, per group.

    Groups with null keys are included.
    """
    rows = checkpoint(rows).withColumn("_group", F.struct(*keys))
    intervals = pin(
        rows.groupBy(*keys)
        .agg(
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
            F.count(value).alias("_open"),
        )
        .filter(F.col("_open") > MAX_VALUES_PER_GROUP)
        .select(F.struct(*keys).alias("_group"), "_low", "_high", "_open")
    )
    is_too_wide = (F.col("_open") > MAX_VALUES_PER_GROUP) & (
        _clamp_to_binnable_range("_low") < _clamp_to_binnable_range("_high")
    )
    while not intervals.filter(is_too_wide).isEmpty():
        pending_df = rows.join(
            broadcast_if_small(intervals).filter(is_too_wide), "_group"
        )
        intervals = pin(
            intervals.filter(~is_too_wide).unionByName(
                _narrow_intervals(pending_df, value)
            )
        )
    return (
        rows.join(broadcast_if_small(intervals), "_group", "left")
        .groupBy(*keys)
        .agg(*aggregates, F.median(_clamp_to_interval(value)).alias(name))
    )


def _clamp_to_interval(value: str) -> Column:
    return F.when(F.col(value).isNotNull(), F.least(F.greatest(value, "_low"), "_high"))


def _clamp_to_binnable_range(value: str) -> Column:
    return F.least(
        F.greatest(value, F.lit(-_MAX_BINNABLE_VALUE)), F.lit(_MAX_BINNABLE_VALUE)
    )


def _narrow_intervals(rows: DataFrame, value: str) -> DataFrame:
    """Narrow each interval to the histogram bin containing the group's middle values."""
    low = _clamp_to_binnable_range("_low")
    high = _clamp_to_binnable_range("_high")
    in_open_interval = (F.col("_value") > F.col("_low")) & (
        F.col("_value") < F.col("_high")
    )
    histogram = (
        rows.withColumn("_value", _clamp_to_interval(value))
        .filter(F.col(value).isNotNull())
        .groupBy(
            "_group",
            F.floor(
                (_clamp_to_binnable_range("_value") - low) / (high - low) * _BINS
            ).alias("bin"),
        )
        .agg(
            F.count("*").alias("size"),
            F.count_if(in_open_interval).alias("open"),
            F.min("_value").alias("least"),
            F.max("_value").alias("greatest"),
        )
    )
    window = Window.partitionBy("_group")
    cumulative_count = F.sum("size").over(window.orderBy("bin"))
    half_count = F.sum("size").over(window) / 2
    middle_bins = histogram.withColumn(
        "is_middle",
        (cumulative_count >= half_count)
        & (cumulative_count - F.col("size") <= half_count),
    ).filter("is_middle")
    # If the middle values span two bins, they are the lower bin's max and the upper bin's min.
    is_single_bin = F.count("*") == 1
    return middle_bins.groupBy("_group").agg(
        F.when(is_single_bin, F.min("least"))
        .otherwise(F.min("greatest"))
        .alias("_low"),
        F.when(is_single_bin, F.max("greatest"))
        .otherwise(F.max("least"))
        .alias("_high"),
        F.when(is_single_bin, F.max("open")).otherwise(0).alias("_open"),
    )
