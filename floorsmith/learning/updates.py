"""Incremental policy updates from new feedback, without a full refit.

An update minimises the importance-weighted squared error on the new rows plus a proximal penalty:
``stiffness`` times the squared change in each weight. Applied batch by batch, this is online
learning with implicit updates: it cannot overshoot and is independent of row order within a batch.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.aggregates import summed
from floorsmith.functions.rewards import COST_SCALE
from floorsmith.learning.ridge import build_policy, normal_equations
from floorsmith.numerics import NormalEquations
from floorsmith.operators.encoding import extend_action_vocab
from floorsmith.plans.joins import broadcast_if_small
from floorsmith.plans.materialize import checkpoint, pin, repartition_across_cores
from floorsmith.policy import Policy

WARM_START_STIFFNESS = 10.0
ONLINE_STIFFNESS = 50.0


@dataclass(frozen=True)
class OnlinePass:
    """Result of :func:`learn_online`.

    Attributes:
        policy: The policy after the last step.
        losses: One row per ``step`` with its ``examples`` count, total ``importance``, and weighted
            squared error using the weights before that step (``error``) and the initial weights
            (``initial_error``).
    """

    policy: Policy
    losses: DataFrame


def warm_start(
    pools: DataFrame, policy: Policy, stiffness: float = WARM_START_STIFFNESS
) -> Policy:
    """Apply one update from training pools. Weights for new floors and codes are initialised to 0."""

    def update_floor(entries: pd.DataFrame) -> pd.DataFrame:
        equations = NormalEquations(entries)
        initial_weights = entries.groupby("col")["start"].first().to_numpy()
        return pd.DataFrame(
            {
                "upr": entries["upr"].iat[0],
                "term": equations.terms,
                "examples": equations.examples,
                "weight": equations.solve_near(initial_weights, stiffness),
            }
        )

    entries = normal_equations(pools, policy.rules.features).drop("weighted_squares")
    updates = (
        _with_initial_weights(entries, policy)
        .groupBy("upr")
        .applyInPandas(
            update_floor, "upr double, term bigint, examples bigint, weight double"
        )
    )
    return _upsert_weights(policy, updates)


def learn_online(
    pools: DataFrame, policy: Policy, stiffness: float = ONLINE_STIFFNESS
) -> OnlinePass:
    """Train on pools in ``step`` order with progressive validation: evaluate, then update.

    Each floor has its own weights, so floors are trained independently.
    """

    def run_steps(entries: pd.DataFrame) -> pd.DataFrame:
        initial_by_term = entries.groupby("col")["start"].first()
        terms = initial_by_term.index.to_numpy()
        initial_weights = initial_by_term.to_numpy()
        weights = initial_weights.copy()
        examples = np.zeros(len(terms), np.int64)
        losses = []
        for step, step_entries in entries.groupby("step"):
            equations = NormalEquations(step_entries)
            term_idx = np.searchsorted(terms, equations.terms)
            # The intercept entry covers every row, so the maximum gives y'Wy. The squared error
            # for weights w is then y'Wy - 2 w'X'Wy + w'X'WXw.
            sum_squares = step_entries["weighted_squares"].max() / COST_SCALE**2
            errors = [
                sum_squares + w @ (equations.times(w) - 2 * equations.target)
                for w in (weights[term_idx], initial_weights[term_idx])
            ]
            losses.append((step, equations.examples[0], equations.diagonal[0], *errors))
            weights[term_idx] = equations.solve_near(weights[term_idx], stiffness)
            examples[term_idx] += equations.examples
        weight_rows = list(zip(terms, examples, weights))
        return pd.DataFrame(
            {"upr": entries["upr"].iat[0], "weights": [weight_rows], "losses": [losses]}
        )

    loss_schema = (
        "examples bigint, importance double, error double, initial_error double"
    )
    entries = normal_equations(
        repartition_across_cores(pools, "step", "upr"),
        policy.rules.features,
        by=["step"],
    )
    floor_results = checkpoint(
        _with_initial_weights(entries, policy)
        .groupBy("upr")
        .applyInPandas(
            run_steps,
            "upr double, weights array<struct<term bigint, examples bigint, weight double>>, "
            f"losses array<struct<step {dict(pools.dtypes)['step']}, {loss_schema}>>",
        )
    )
    losses = floor_results.select(F.inline("losses"))
    return OnlinePass(
        _upsert_weights(policy, floor_results.select("upr", F.inline("weights"))),
        losses.groupBy("step").agg(*summed(*losses.columns[1:])),
    )


def _with_initial_weights(entries: DataFrame, policy: Policy) -> DataFrame:
    """Add ``start``, the current weight of each entry's ``col`` term, and repartition by floor."""
    current_weights = broadcast_if_small(policy.floor_weights()).withColumnRenamed(
        "term", "col"
    )
    joined_df = entries.join(current_weights, ["upr", "col"], "left")
    return repartition_across_cores(
        joined_df.withColumn("start", F.zeroifnull("weight")).drop("weight"), "upr"
    )


def _upsert_weights(policy: Policy, updates: DataFrame) -> Policy:
    """Upsert weights by floor and term, preserving the policy's other weights and actions."""
    updates = pin(updates)
    extended_policy = replace(
        policy, action_vocab=extend_action_vocab(policy.action_vocab, updates)
    )
    updated_weights = build_policy(
        updates, policy.feature_vocab, policy.rules, extended_policy.floors()
    ).weights
    # Drop weights for unknown actions, otherwise a new floor given the same id could inherit them.
    unchanged_weights = policy.weights.join(
        policy.action_vocab, "action", "left_semi"
    ).join(updated_weights, ["action", "feature", "code"], "left_anti")
    return replace(
        extended_policy,
        weights=updated_weights.unionByName(
            unchanged_weights, allowMissingColumns=True
        ),
    )
