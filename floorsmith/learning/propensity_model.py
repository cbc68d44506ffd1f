"""Estimate logging propensities with hierarchical smoothing.

Empirical frequencies give a context seen once probability 1 for its only floor. To avoid this, each
level of a hierarchy (global, ad unit, ad unit and hour, full context) is shrunk towards the next
coarser one, as under a Dirichlet prior. A level without rows falls back to the coarser estimate.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.operators.cleaning import rows_after
from floorsmith.operators.propensity import distinct_cell_totals, find_hot_slots
from floorsmith.plans.joins import join_lookup
from floorsmith.plans.keys import hash_prefixed_keys
from floorsmith.plans.materialize import checkpoint, pin
from floorsmith.plans.ordering import with_rank
from floorsmith.schema import CONTEXT_KEY
from floorsmith.settings import DEFAULT_RULES, FeatureRules


class SmoothingLevel(NamedTuple):
    """A level's grouping keys and the pseudo-count given to the coarser level's estimate."""

    keys: list[str]
    prior_rows: float


SMOOTHING_LEVELS = (
    SmoothingLevel(["adunit"], 100.0),
    SmoothingLevel(["adunit", "hour"], 100.0),
    SmoothingLevel(CONTEXT_KEY, 300.0),
)

# Floors are processed in blocks so that estimation scales to any number of floors.
FLOORS_PER_BLOCK = 512


def smoothed_probabilities(
    cells_df: DataFrame,
    contexts: DataFrame,
    levels: Sequence[SmoothingLevel] = SMOOTHING_LEVELS,
) -> DataFrame:
    """Add ``probabilities`` to distinct contexts: one per floor in ``cells_df``, lowest floor first.

    The probabilities are positive and sum to 1. Returns no rows if ``cells_df`` is empty.
    """
    totals_df = cells_df.groupBy("upr").agg(F.sum("examples").alias("floor_rows"))
    floors_df = pin(
        with_rank(totals_df, ["upr"], "rank").selectExpr(
            "upr",
            "floor_rows",
            f"rank div {FLOORS_PER_BLOCK} AS block",
            f"rank % {FLOORS_PER_BLOCK} AS place",
        )
    )
    total_rows, last_block = floors_df.agg(
        F.sum("floor_rows"), F.zeroifnull(F.max("block"))
    ).first()
    share = F.struct("place", (F.col("floor_rows") / total_rows).alias("share"))
    blocks_df = floors_df.groupBy("block").agg(
        F.sort_array(F.collect_list(share)).share.alias("shares")
    )
    pseudo_counts = [level.prior_rows for level in levels]

    @F.arrow_udf("array<double>")
    def smooth_shares(shares: pa.Array, *level_stats: pa.Array) -> pa.Array:
        probs = shares.flatten().to_numpy().copy()
        lengths = shares.value_lengths().to_numpy()
        offsets = shares.offsets.to_numpy() - shares.offsets[0].as_py()
        for stats, pseudo_count in zip(level_stats, pseudo_counts):
            row_counts, floor_counts = stats.flatten()
            positions, examples = (
                field.to_numpy() for field in floor_counts.flatten().flatten()
            )
            probs *= pseudo_count
            probs[
                offsets[floor_counts.value_parent_indices().to_numpy()] + positions
            ] += examples
            probs /= (row_counts.fill_null(0).to_numpy() + pseudo_count).repeat(lengths)
        return pa.ListArray.from_arrays(offsets, probs)

    indexed_df = join_lookup(cells_df, floors_df, ["upr"])
    joined_df = contexts if total_rows else contexts.limit(0)
    level_exprs = {}
    # Coarse levels have the largest arrays. Join them last to avoid shuffling those with each context.
    for index, level in reversed(list(enumerate(levels))):
        rows_col = f"_rows{index}"
        counts_col = f"_counts{index}"
        counts_df = _floor_counts(indexed_df, level.keys).toDF(
            *level.keys, rows_col, counts_col
        )
        joined_df = joined_df.join(counts_df, level.keys, "left")
        level_exprs[f"_level{index}"] = F.struct(
            rows_col, F.try_element_at(counts_col, F.col("block"))
        )
    exploded_df = joined_df.withColumn(
        "block", F.explode(F.expr(f"sequence(0L, {last_block}L)"))
    )
    # Keep only each block's own counts before rows are buffered for the Python UDF.
    exploded_df = exploded_df.withColumns(level_exprs).select(
        *contexts.columns, "block", *level_exprs
    )
    smoothed_df = join_lookup(
        exploded_df, blocks_df, ["block"], 8 * FLOORS_PER_BLOCK
    ).select(
        *contexts.columns,
        "block",
        smooth_shares("shares", *reversed(level_exprs)).alias("probabilities"),
    )
    if last_block == 0:
        return smoothed_df.drop("block")
    sorted_blocks = F.sort_array(
        F.collect_list(F.struct("block", "probabilities"))
    ).probabilities
    return smoothed_df.groupBy(*contexts.columns).agg(
        F.flatten(sorted_blocks).alias("probabilities")
    )


def _floor_counts(indexed_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's total row count and a map from block to floor positions and row counts."""
    if keys != CONTEXT_KEY:
        indexed_df = indexed_df.groupBy(*keys, "block", "place").agg(
            F.sum("examples").alias("examples")
        )
    logged_counts = F.collect_list(F.struct("place", "examples"))
    return (
        indexed_df.repartition(*keys)
        .groupBy(*keys, "block")
        .agg(F.sum("examples").alias("rows"), logged_counts.alias("logged"))
        .groupBy(*keys)
        .agg(
            F.sum("rows"),
            F.map_from_entries(F.collect_list(F.struct("block", "logged"))),
        )
    )


def predict_later_contexts(
    earlier: DataFrame,
    later: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Train on the earlier typed rows and predict propensities for the contexts dated after them.

    Duplicate rows are counted once. Pass precomputed hot slots as ``hot`` to save a scan of the logs.
    """
    hot = find_hot_slots(earlier, later) if hot is None else hot
    totals_df = distinct_cell_totals(earlier, hot, rules)
    # An ad unit has at most one cell per context and floor, regardless of its row count. Co-locating
    # its cells lets the coarser levels be partially aggregated before their shuffles.
    cells_df = checkpoint(
        totals_df.select(*CONTEXT_KEY, "upr", "examples", "last_date")
        .repartition("adunit")
        .sortWithinPartitions(*hash_prefixed_keys("adunit"), "hour", "day")
    )
    grouped_contexts = distinct_cell_totals(
        rows_after(later, cells_df), hot, rules
    ).groupBy(*CONTEXT_KEY)
    return smoothed_probabilities(
        cells_df, grouped_contexts.agg(F.sum("examples").alias("test_rows"))
    )
