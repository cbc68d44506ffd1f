"""Handle data skew by isolating hot keys, so the remaining rows need only one shuffle.

Rows partitioned by key need no further shuffle for deduplication or for per-key counts and
windows. Sampling affects only the execution plan, never the result.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.operators.cleaning import parse_valid_rows
from floorsmith.plans.joins import broadcast_if_small
from floorsmith.plans.materialize import pin

# A key with about this many rows or more is never sent to a single task.
HOT_KEY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 50


class HotKeySplit(NamedTuple):
    """Rows with non-hot keys (``ordinary``) and hot keys (``crowded``, None if no key is hot)."""

    ordinary: DataFrame
    crowded: DataFrame | None


def estimate_key_sizes(
    logs: Sequence[DataFrame], keys: Sequence[str], hot_threshold: int | None = None
) -> DataFrame:
    """Sample raw or typed logs and return each sampled key's estimated ``size`` and ``is_hot``."""
    hot_threshold = hot_threshold or HOT_KEY_ROWS
    fraction = min(_SAMPLES_PER_HOT_KEY / hot_threshold, 1.0)
    samples = [
        parse_valid_rows(log.select(*keys).sample(fraction, seed=0), keys)
        for log in logs
    ]
    estimated_size = F.count("*") / fraction
    return (
        reduce(DataFrame.unionByName, samples)
        .groupBy(*keys)
        .agg(
            estimated_size.alias("size"),
            (estimated_size >= hot_threshold).alias("is_hot"),
        )
    )


def select_hot_keys(key_sizes: DataFrame) -> DataFrame:
    """Materialize the hot keys from :func:`estimate_key_sizes` so every use sees the same set."""
    return pin(key_sizes.filter("is_hot").drop("size", "is_hot"))


def split_by_hot_keys(rows: DataFrame, hot: DataFrame) -> HotKeySplit:
    """Split rows by whether their key appears in ``hot``."""
    if hot.isEmpty():
        return HotKeySplit(rows, None)
    lookup_df = broadcast_if_small(hot)
    split_dfs = (rows.join(lookup_df, hot.columns, how) for how in ("anti", "semi"))
    return HotKeySplit(*[df.select(*rows.columns) for df in split_dfs])


def distinct_by_key(rows: DataFrame, hot: DataFrame) -> list[DataFrame]:
    """Return deduplicated rows for non-hot keys (partitioned by key), then for any hot keys."""
    non_hot_df, hot_df = split_by_hot_keys(rows, hot)
    split_dfs = [non_hot_df.repartition(*hot.columns), hot_df]
    return [df.distinct() for df in split_dfs if df is not None]
