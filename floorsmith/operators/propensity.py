"""Estimate logging probabilities (propensities) from each floor's frequency in its context.

The log is first aggregated into *cells*, one per context and floor. Each window partition then
holds one row per floor, regardless of how many rows the context has.

The main jobs also detect hot slots from a sample. Rows of all other slots are shuffled once, by
slot, and that partitioning is reused for deduplication, counting and the window.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.functions.aggregates import summed
from floorsmith.functions.rewards import cost_units, reward_totals
from floorsmith.operators.cleaning import typed_feedback
from floorsmith.operators.exploration import (
    RECORDED_PROBABILITY_COLUMN,
    distinct_with_recorded_probability,
)
from floorsmith.operators.features import with_holiday_flag
from floorsmith.operators.hot_keys import (
    HOT_KEY_ROWS,
    distinct_by_key,
    select_hot_keys,
    estimate_key_sizes,
)
from floorsmith.plans.joins import salted_join
from floorsmith.plans.keys import hash_prefixed_keys
from floorsmith.schema import CONTEXT_KEY, SLOT_KEY
from floorsmith.settings import DEFAULT_RULES, FeatureRules

# Slots with roughly this many rows or more are always split across multiple tasks.
HOT_SLOT_ROWS = HOT_KEY_ROWS

CELL_TOTALS_SCHEMA = (
    "adunit string, day int, hour int, is_holiday int, upr double, examples bigint, "
    "reward_sum double, cost_units double, cost_squares double, last_date date"
)


def floor_cells(
    rows: DataFrame, rules: FeatureRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate typed feedback into weighted totals per ``by`` group, context and floor.

    Spark prunes any output columns that the caller does not use.
    """
    split_columns = [
        name
        for name in (*rules.extra_features, RECORDED_PROBABILITY_COLUMN)
        if name in rows.columns
    ]
    return with_cell_weights(
        cell_totals(rows, rules, [*by, *split_columns]),
        by,
        is_split=bool(split_columns),
    )


def distinct_floor_cells(
    rows: DataFrame, hot: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate typed rows and compute their :func:`floor_cells`.

    ``hot`` is the result of :func:`find_hot_slots` for these rows.
    """
    cell_dfs = [
        floor_cells(subset_df, rules) for subset_df in distinct_by_key(rows, hot)
    ]
    return reduce(DataFrame.unionByName, cell_dfs)


def logged_floor_cells(
    *logs: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    record: DataFrame | None = None
) -> DataFrame:
    """Clean raw feedback logs and compute their :func:`floor_cells`.

    Rows are weighted using the probability in the exploration ``record``, where available.
    """
    typed_df = typed_feedback(*logs, rules=rules)
    if record is None:
        return distinct_floor_cells(typed_df, find_hot_slots(*logs), rules)
    subsets = distinct_with_recorded_probability(
        typed_df, record, find_hot_slots(*logs, record)
    )
    return reduce(
        DataFrame.unionByName, [floor_cells(subset_df, rules) for subset_df in subsets]
    )


def find_hot_slots(*logs: DataFrame) -> DataFrame:
    """Detect hot slots from a sample. For raw logs, only the sampled rows need to be parsed."""
    return select_hot_keys(estimate_key_sizes(logs, SLOT_KEY, HOT_SLOT_ROWS))


def cell_totals(
    rows: DataFrame, rules: FeatureRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``examples``, ``reward_sum``, ``last_date`` and cost totals for each cell.

    ``cost_units`` sums the costs in ten-thousandths, and ``cost_squares`` sums their squares.
    """
    scaled_cost = cost_units()
    return (
        with_holiday_flag(rows, rules)
        .groupBy(*by, *CONTEXT_KEY, "upr")
        .agg(
            *reward_totals(),
            F.sum(scaled_cost).alias("cost_units"),
            F.sum(scaled_cost * scaled_cost).alias("cost_squares"),
            F.max("date").alias("last_date"),
        )
    )


def distinct_cell_totals(
    rows: DataFrame, hot: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate typed rows and compute their :func:`cell_totals`.

    ``hot`` is the result of :func:`find_hot_slots` for these rows.
    """
    subset_totals = [
        cell_totals(subset_df, rules) for subset_df in distinct_by_key(rows, hot)
    ]
    return reduce(DataFrame.unionByName, subset_totals)


def add_cell_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per cell."""
    sum_exprs = summed("examples", "reward_sum", "cost_units", "cost_squares")
    return totals.groupBy(*CONTEXT_KEY, "upr").agg(
        *sum_exprs, F.max("last_date").alias("last_date")
    )


def with_cell_weights(
    totals: DataFrame, by: Sequence[str] = (), is_split: bool = False
) -> DataFrame:
    """Add propensities and inverse propensity weights to cell totals.

    - ``context_examples``: the row count of the whole context
    - ``action_probability``: the recorded probability, or else the floor's share of those rows
    - ``importance``: the inverse of that probability, summed over the cell's rows
    - ``weighted_reward``: the importance-weighted sum of rewards

    Set ``is_split`` when additional columns split a context and floor into multiple cells.
    """
    context_keys = hash_prefixed_keys(*by, *CONTEXT_KEY)
    examples = floor_examples = F.col("examples")
    if is_split:
        floor_examples = F.sum(examples).over(Window.partitionBy(*context_keys, "upr"))
    probability = floor_examples / F.col("context_examples")
    importance = examples / floor_examples * F.col("context_examples")
    if RECORDED_PROBABILITY_COLUMN in totals.columns:
        probability = F.coalesce(RECORDED_PROBABILITY_COLUMN, probability)
        importance = F.coalesce(
            examples / F.col(RECORDED_PROBABILITY_COLUMN), importance
        )
    return totals.withColumn(
        "context_examples", F.sum(examples).over(Window.partitionBy(*context_keys))
    ).withColumns(
        {
            "action_probability": probability,
            "importance": importance,
            "weighted_reward": F.col("reward_sum") / examples * importance,
        }
    )


def with_propensity(rows: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_holiday``, ``action_rows``, ``context_rows`` and ``action_probability`` to rows."""
    flagged_df = with_holiday_flag(rows, rules)
    cell_keys = [*CONTEXT_KEY, "upr"]
    counts = with_action_probability(
        flagged_df.groupBy(*cell_keys).agg(F.count("*").alias("action_rows"))
    )
    return salted_join(flagged_df, counts, cell_keys, size="action_rows").select(
        *flagged_df.columns, "action_rows", "context_rows", "action_probability"
    )


def distinct_with_propensity(
    rows: DataFrame, rules: FeatureRules = DEFAULT_RULES, hot: DataFrame | None = None
) -> DataFrame:
    """Deduplicate typed rows and add the same columns as :func:`with_propensity`.

    Pass a precomputed :func:`find_hot_slots` result as ``hot`` to avoid an extra scan.
    """
    regular_df, *hot_dfs = distinct_by_key(
        rows, find_hot_slots(rows) if hot is None else hot
    )
    context_window = Window.partitionBy(*hash_prefixed_keys(*CONTEXT_KEY)).orderBy(
        "upr"
    )
    count_windows = {
        "action_rows": context_window.rangeBetween(
            Window.currentRow, Window.currentRow
        ),
        "context_rows": context_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    counted_df = (
        with_holiday_flag(regular_df, rules)
        .withColumns(
            {name: F.count("*").over(window) for name, window in count_windows.items()}
        )
        .withColumn("action_probability", F.col("action_rows") / F.col("context_rows"))
    )
    counted_hot_dfs = [with_propensity(hot_df, rules) for hot_df in hot_dfs]
    return reduce(DataFrame.unionByName, counted_hot_dfs, counted_df)


def with_action_probability(counts: DataFrame) -> DataFrame:
    """Add ``context_rows`` and ``action_probability``, derived from each cell's ``action_rows``."""
    return counts.withColumn(
        "context_rows",
        F.sum("action_rows").over(
            Window.partitionBy(*hash_prefixed_keys(*CONTEXT_KEY))
        ),
    ).withColumn("action_probability", F.col("action_rows") / F.col("context_rows"))
