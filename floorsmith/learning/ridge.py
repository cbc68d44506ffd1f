"""Importance-weighted ridge regression of cost on one-hot features, one model per floor.

Weighting each row by one over its logging probability makes every floor's model answer for all
contexts, not only those where the floor was tried most (Bietti, Agarwal and Langford, "A
Contextual Bandit Bake-off", JMLR 2021).

Native aggregates reduce the log to each floor's normal equations, whose size depends on the
vocabulary but not on the number of rows. Only those reach Python, one floor per call.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.aggregates import summed
from floorsmith.functions.rewards import COST_SCALE
from floorsmith.functions.terms import (
    INTERCEPT_TERM,
    decode_term,
    row_terms,
    term_range,
)
from floorsmith.numerics import NormalEquations
from floorsmith.operators.encoding import (
    encode_actions,
    encode_slot_features,
    fit_action_vocab,
)
from floorsmith.operators.propensity import floor_cells
from floorsmith.plans.materialize import checkpoint, pin, repartition_across_cores
from floorsmith.policy import Policy
from floorsmith.settings import (
    DEFAULT_RIDGE,
    DEFAULT_RULES,
    FeatureRules,
    RidgeSettings,
)

_FRACTION_SCALE = 1 << 20

# The columns of a pool that add up.
POOL_SUM_TYPES = {
    "examples": "bigint",
    "importance": "double",
    "cost_units": "double",
    "cost_squares": "double",
    "weighted_whole": "double",
    "weighted_fraction": "double",
    "weighted_squares": "double",
}


class Variant(NamedTuple):
    """One of several fits that share their normal equations."""

    penalty: float
    dropped_feature: str | None = None


def pool_cells(
    cells: DataFrame,
    features: Sequence[str],
    max_importance: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add up the cells that the model cannot tell apart: those with equal floor and features.

    Weighted costs are summed as a whole and a fractional part. Both sums are exact up to tens of
    billions of rows per floor, so the fit is the same to the last bit for any row order and any
    number of executors.
    """
    if max_importance is not None:
        capped = F.least("importance", F.col("examples") * float(max_importance))
        cells = cells.withColumn("importance", capped)
    weighted = "cost_units * (importance / examples)"
    return cells.groupBy(*by, "upr", *features).agg(
        *summed("examples", "importance", "cost_units", "cost_squares"),
        F.expr(f"sum(rint({weighted})) AS weighted_whole"),
        F.expr(
            f"sum(rint(({weighted} - rint({weighted})) * {_FRACTION_SCALE})) AS weighted_fraction"
        ),
        F.expr("sum(cost_squares * (importance / examples)) AS weighted_squares"),
        F.expr("max(last_date) AS last_date"),
    )


def pool_schema(features: Sequence[str]) -> str:
    """The columns of :func:`pool_cells` for encoded features."""
    types = {
        "upr": "double",
        **dict.fromkeys(features, "int"),
        **POOL_SUM_TYPES,
        "last_date": "date",
    }
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def add_pools(pools: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add up the pools that have the same floor and features."""
    last_date = F.max("last_date").alias("last_date")
    return pools.groupBy("upr", *features).agg(*summed(*POOL_SUM_TYPES), last_date)


def training_pools(
    rows: DataFrame,
    vocab: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    max_importance: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Reduce typed feedback to one pool per floor and combination of feature codes."""
    cells = encode_slot_features(floor_cells(rows, rules, by), vocab, rules)
    return pool_cells(cells, rules.features, max_importance, by)


def with_weighted_cost(sums: DataFrame) -> DataFrame:
    """Add ``weighted_cost``: the sum of cost times importance, from its two exact parts."""
    units = F.expr(f"weighted_whole + weighted_fraction / {_FRACTION_SCALE}")
    return sums.withColumn("weighted_cost", units / COST_SCALE)


def normal_equations(
    pools: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Each floor's normal equations, as sums for every two terms that occur in a row together."""
    terms = row_terms(features)
    intercept = next(iter(terms))
    pairs = [(intercept, intercept), *combinations(terms, 2)]
    entries = ", ".join(f"struct({row} AS row, {col} AS col)" for row, col in pairs)
    totals = [
        "examples",
        "importance",
        "weighted_whole",
        "weighted_fraction",
        "weighted_squares",
    ]
    return with_weighted_cost(
        pools.withColumns(terms)
        .select(*by, "upr", *totals, F.expr(f"inline(array({entries}))"))
        .where(F.isnotnull("row") & F.isnotnull("col"))
        .groupBy(*by, "upr", "row", "col")
        .agg(*summed(*totals))
    ).drop("weighted_whole", "weighted_fraction")


def fit_variants(
    pools: DataFrame,
    features: Sequence[str],
    variants: Mapping[str, Variant],
    min_examples: int = 1,
) -> DataFrame:
    """``(upr, term, examples)`` and one column of weights per named variant."""
    plans = {
        name: (penalty, term_range(features, dropped) if dropped else range(0))
        for name, (penalty, dropped) in variants.items()
    }

    def solve(entries: pd.DataFrame) -> pd.DataFrame:
        equations = NormalEquations(entries)
        terms = equations.terms
        fitted = {
            "upr": entries["upr"].iat[0],
            "term": terms,
            "examples": equations.examples,
        }
        for name, (penalty, dropped) in plans.items():
            used = (terms < dropped.start) | (terms >= dropped.stop)
            penalties = penalty * (terms != INTERCEPT_TERM)
            fitted[name] = equations.solve(equations.target, penalties, used)
        is_eligible = equations.examples.max() >= min_examples
        return pd.DataFrame(fitted).head(len(terms) if is_eligible else 0)

    columns = ", ".join(f"{name} double" for name in variants)
    entries = normal_equations(pools, features).drop("weighted_squares")
    weights = (
        repartition_across_cores(entries, "upr")
        .groupBy("upr")
        .applyInPandas(solve, f"upr double, term bigint, examples bigint, {columns}")
    )
    # Checkpointed first, so that weights which prove too many to pin are not fitted twice.
    return pin(checkpoint(weights))


def fit_weights(
    pools: DataFrame, features: Sequence[str], settings: RidgeSettings = DEFAULT_RIDGE
) -> DataFrame:
    """``(upr, term, examples, weight)`` for every term that occurs with an eligible floor."""
    variants = {"weight": Variant(settings.penalty)}
    return fit_variants(pools, features, variants, settings.min_examples)


def build_policy(
    weights: DataFrame,
    vocab: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    action_vocab: DataFrame | None = None,
) -> Policy:
    """Turn weights by floor and term into a policy; by default its floors are numbered afresh."""
    action_vocab = fit_action_vocab(weights) if action_vocab is None else action_vocab
    named = encode_actions(weights, action_vocab).select(
        "action", *decode_term(rules.features), "weight", "examples"
    )
    return Policy(named, vocab, action_vocab, rules)


def fit_policy(
    rows: DataFrame,
    vocab: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    settings: RidgeSettings = DEFAULT_RIDGE,
) -> Policy:
    """Fit a policy to typed feedback in one pass, with a given feature vocabulary."""
    return fit_cells(floor_cells(rows, rules), vocab, rules, settings)


def fit_cells(
    cells: DataFrame, vocab: DataFrame, rules: FeatureRules, settings: RidgeSettings
) -> Policy:
    """Fit a policy to the weighed cells of feedback."""
    pools = pool_cells(
        encode_slot_features(cells, vocab, rules),
        rules.features,
        settings.max_importance,
    )
    return build_policy(fit_weights(pools, rules.features, settings), vocab, rules)
