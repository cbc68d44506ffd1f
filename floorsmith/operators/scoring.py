"""Compute action scores.

An action's score is the sum of its weights for the intercept and a row's feature codes, rounded to
nine decimals. Missing weights, non-finite weights and unknown codes contribute zero. Scores are
stored as whole multiples of ``1 / SCORE_SCALE`` so that floating-point error never breaks a tie.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.terms import INTERCEPT_TERM, row_terms, term_range
from floorsmith.numerics import SCORE_SCALE, WeightMatrices, as_list_array
from floorsmith.plans.concurrency import run_concurrently
from floorsmith.plans.joins import broadcast_if_small, join_lookup
from floorsmith.plans.materialize import fetch_if_small, pin, repartition_across_cores
from floorsmith.policy import Policy
from floorsmith.schema import (
    CALENDAR_FEATURES,
    FIXED_CARDINALITIES,
    INTERCEPT,
    UNKNOWN_CODE,
)

# Policies within both limits are sent to tasks as dense matrices; larger ones are scored by join.
MAX_DENSE_ACTIONS = 1000
MAX_DENSE_WEIGHTS = 2_000_000

# Action IDs in a block are unique and differ only in the low 8 bits, so there are at most 256.
_BLOCK_BITS = 8
_BLOCK_BYTES = 3 * 8 << _BLOCK_BITS


def to_weight_matrices(policy: Policy) -> WeightMatrices | None:
    """Return the policy as dense matrices, or None if it is too large or has no actions."""
    policy_dfs = (policy.weights, policy.feature_vocab, policy.action_vocab)
    arrow_tables = run_concurrently(
        policy_dfs[0].sparkSession, *[partial(fetch_if_small, df) for df in policy_dfs]
    )
    if any(table is None for table in arrow_tables):
        return None
    weights, vocab, actions = (table.to_pandas() for table in arrow_tables)
    codes = {
        name: np.arange(FIXED_CARDINALITIES[name])
        for name in [INTERCEPT, *CALENDAR_FEATURES]
    }
    for feature in policy.rules.text_features:
        codes[feature] = np.union1d(
            vocab["code"][vocab["feature"] == feature], [UNKNOWN_CODE]
        )
    num_dense_weights = len(actions) * sum(map(len, codes.values()))
    if (
        not 0 < len(actions) <= MAX_DENSE_ACTIONS
        or num_dense_weights > MAX_DENSE_WEIGHTS
    ):
        return None
    valid_weights = weights[
        np.isfinite(weights["weight"]) & (weights["code"] != UNKNOWN_CODE)
    ]
    return WeightMatrices(valid_weights, actions, codes)


def with_scores(combinations: DataFrame, policy: Policy) -> DataFrame:
    """Add a ``scores`` array, ordered by action ID, to distinct combinations of feature codes.

    Returns no rows if the policy has no actions.
    """
    features = policy.rules.features
    matrices = to_weight_matrices(policy)
    if matrices is None:
        sorted_scores = F.sort_array(F.collect_list(F.struct("action", "score")))
        grouped_scores = score_by_join(combinations, policy).groupBy(
            *combinations.columns
        )
        return grouped_scores.agg(sorted_scores["score"].alias("scores"))

    # Spark has no vector addition, and its array lambdas are interpreted element by element.
    @F.arrow_udf("array<double>")
    def compute_scores(*codes: pa.Array) -> pa.Array:
        return as_list_array(matrices.scores([column.to_numpy() for column in codes]))

    return repartition_across_cores(combinations, F.xxhash64(*features)).withColumn(
        "scores", compute_scores(*features)
    )


def score_by_join(combinations: DataFrame, policy: Policy) -> DataFrame:
    """Expand distinct code combinations to one row per ``action``, with ``upr`` and ``score``.

    Supports policies of any size. Each term's weights are joined as one array per block of
    actions, so a combination needs only a few lookups even when there are many actions.
    """
    features = policy.rules.features
    terms = row_terms(features)
    intercept, *feature_terms = terms
    vectors = pin(_weight_vectors(policy), _BLOCK_BYTES)
    is_text = F.col("term") >= term_range(features, policy.rules.text_features[0]).start
    calendar_weights = broadcast_if_small(vectors.where(~is_text), _BLOCK_BYTES)
    text_weights = broadcast_if_small(vectors.where(is_text), _BLOCK_BYTES)
    joined_df = (
        repartition_across_cores(combinations, *features)
        .withColumn("blocks", calendar_weights.agg(F.collect_set("block")).scalar())
        .withColumn("block", F.explode("blocks"))
        .withColumns(terms)
        .join(
            calendar_weights.withColumnRenamed("term", intercept), ["block", intercept]
        )
    )
    for feature, term in zip(features, feature_terms):
        lookup = calendar_weights if feature in FIXED_CARDINALITIES else text_weights
        term_weights = lookup.selectExpr(
            "block", f"term AS {term}", f"weights AS {term}_weights"
        )
        joined_df = joined_df.join(term_weights, ["block", term], "left")
    sum_expr = " + ".join(
        [
            "first_weight",
            *[f"coalesce({term}_weights[index], 0D)" for term in feature_terms],
        ]
    )
    return joined_df.selectExpr(
        "*", "posexplode(weights) AS (index, first_weight)"
    ).selectExpr(
        *combinations.columns,
        "actions[index] AS action",
        "floors[index] AS upr",
        f"rint(({sum_expr}) * {SCORE_SCALE}D) + 0D AS score",
    )


def _weight_vectors(policy: Policy) -> DataFrame:
    """Build a ``weights`` array per block and term, in action order, with 0 for missing weights.

    Every block has an intercept row, which also lists the block's ``actions`` and ``floors``.
    """
    block = F.shiftright("action", _BLOCK_BITS).alias("block")
    block_actions = policy.action_vocab.groupBy(block).agg(
        F.sort_array(F.collect_list(F.struct("action", "upr"))).alias("members")
    )
    zero_intercepts = policy.action_vocab.select(
        "action", F.lit(INTERCEPT_TERM).alias("term"), F.lit(0.0).alias("weight")
    )
    return (
        policy.term_weights()
        .unionByName(zero_intercepts)
        .groupBy(block, "term", "action")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("block", "term")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("action", "weight"))).alias(
                "by_action"
            )
        )
        .join(block_actions, "block")
        .selectExpr(
            "block",
            "term",
            "transform(members.action, a -> coalesce(try_element_at(by_action, a), 0D)) AS weights",
            f"CASE WHEN term = {INTERCEPT_TERM} THEN members.action END AS actions",
            f"CASE WHEN term = {INTERCEPT_TERM} THEN members.upr END AS floors",
        )
    )


def sum_weights(
    df: DataFrame,
    weights: DataFrame,
    features: Sequence[str],
    weight_columns: Sequence[str],
    key: str = "upr",
) -> DataFrame:
    """Sum the weights that apply to each encoded row's floor or action.

    Args:
        df: Rows containing the join key and the feature codes.
        weights: One row per key and ``term``, with one weight column per model.
        features: The features used to assign term IDs.
        weight_columns: The columns to sum. Each sum is added to ``df`` under the same name.
        key: The join key, either ``upr`` or ``action``.
    """
    terms = row_terms(features)
    lookup = pin(weights.select(key, "term", *weight_columns))
    joined_df = df.withColumns(terms)
    for feature_index, term in enumerate(terms):
        # A small table is broadcast once for all features; a large one is size-checked per feature.
        feature_lookup = (
            lookup
            if lookup.isLocal()
            else lookup.where(F.shiftright("term", 32) == feature_index)
        )
        term_weights = feature_lookup.toDF(
            key, term, *[f"{term}_{name}" for name in weight_columns]
        )
        joined_df = join_lookup(
            joined_df, term_weights, [key, term], is_small=lookup.isLocal()
        )
    sum_exprs = [
        " + ".join(f"coalesce({term}_{name}, 0D)" for term in terms)
        for name in weight_columns
    ]
    return joined_df.selectExpr(*df.columns, *sum_exprs).toDF(
        *df.columns, *weight_columns
    )


def predict_logged_floor_cost(df: DataFrame, **policies: Policy) -> DataFrame:
    """Add each named policy's predicted cost for the logged ``upr`` of every encoded row.

    The logged floor need not be the one the policy would select. All policies must have the same
    features. A floor without weights has a predicted cost of 0.
    """
    weights = reduce(
        lambda left, right: left.join(right, ["upr", "term"], "full"),
        [
            policy.floor_weights().withColumnRenamed("weight", name)
            for name, policy in policies.items()
        ],
    )
    features = next(iter(policies.values())).rules.features
    return sum_weights(df, weights, features, list(policies)).withColumns(
        {name: F.rint(F.col(name) * SCORE_SCALE) / SCORE_SCALE for name in policies}
    )
