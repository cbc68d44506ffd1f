"""Model selection: compare policy variants by their error on out-of-time feedback.

All variants are fitted from one set of normal equations and evaluated in a single pass, so adding
variants does not rescan the log.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.rewards import COST_SCALE
from floorsmith.learning.ridge import (
    Variant,
    build_policy,
    fit_variants,
    training_pools,
)
from floorsmith.operators.cleaning import rows_after
from floorsmith.operators.scoring import sum_weights
from floorsmith.plans.concurrency import run_concurrently
from floorsmith.plans.materialize import checkpoint, pin
from floorsmith.policy import Policy
from floorsmith.settings import DEFAULT_RIDGE, DEFAULT_RULES, FeatureRules

PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0)


@dataclass(frozen=True)
class PenaltySearch:
    """Result of :func:`search_penalty`. The ``best_*`` fields are None if the test set is empty.

    Attributes:
        errors: ``test_rows``, ``train_rmse``, ``test_rmse`` and ``is_best`` for each ``penalty``.
        best_penalty: The penalty with the lowest test RMSE; ties go to the larger penalty.
        best_policy: The policy fitted with ``best_penalty``.
    """

    errors: DataFrame
    best_penalty: float | None
    best_policy: Policy | None


def search_penalty(
    train_df: DataFrame,
    test_df: DataFrame,
    vocab: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    penalties: Sequence[float] = PENALTIES,
) -> PenaltySearch:
    """Grid search the ridge penalty on cleaned rows, testing on those after the training period."""
    penalties = sorted(set(map(float, penalties)))
    weights, metrics = _evaluate_variants(
        train_df, test_df, vocab, rules, list(map(Variant, penalties))
    )
    metrics = pin(metrics)
    candidates = [row for row in metrics.collect() if row.test_rows]
    best = min(
        candidates,
        key=lambda row: (round(row.test_rmse, 6), -row.variant),
        default=None,
    )
    metrics = metrics.select(
        F.get(F.lit(penalties), "variant").alias("penalty"),
        *metrics.columns[1:],
        (F.col("variant") == best.variant if best else F.lit(False)).alias("is_best"),
    )
    if best is None:
        return PenaltySearch(metrics, None, None)
    best_weights = weights.withColumnRenamed(f"weight_{best.variant}", "weight")
    return PenaltySearch(
        metrics, penalties[best.variant], build_policy(best_weights, vocab, rules)
    )


def ablate_features(
    train_df: DataFrame,
    test_df: DataFrame,
    vocab: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    penalty: float = DEFAULT_RIDGE.penalty,
) -> DataFrame:
    """Return train and test RMSE for each ``dropped`` feature, with "none" for the full model."""
    variants = [Variant(penalty, feature) for feature in (None, *rules.features)]
    _, metrics = _evaluate_variants(train_df, test_df, vocab, rules, variants)
    dropped_feature = F.get(F.lit(["none", *rules.features]), "variant")
    return metrics.select(dropped_feature.alias("dropped"), *metrics.columns[1:])


def _evaluate_variants(
    train_df: DataFrame,
    test_df: DataFrame,
    vocab: DataFrame,
    rules: FeatureRules,
    variants: Sequence[Variant],
) -> tuple[DataFrame, DataFrame]:
    """Return the fitted weights (``weight_0``, ...) and one row of error metrics per variant."""
    weight_columns = [f"weight_{index}" for index in range(len(variants))]
    train_pools = checkpoint(training_pools(train_df, vocab, rules))
    weights, test_pools = run_concurrently(
        train_df.sparkSession,
        lambda: fit_variants(
            train_pools, rules.features, dict(zip(weight_columns, variants))
        ),
        lambda: checkpoint(
            training_pools(rows_after(test_df, train_pools), vocab, rules)
        ),
    )
    test_pools = test_pools.join(weights.select("upr").distinct(), "upr", "left_semi")
    pools = train_pools.withColumn("is_test", F.lit(False)).unionByName(
        test_pools.withColumn("is_test", F.lit(True))
    )

    # All rows in a pool share a prediction, so squared error can be computed from its aggregates.
    is_test = F.col("is_test")
    examples = F.col("examples")
    mean_cost = F.col("cost_units") / COST_SCALE / examples
    within_pool_sse = (
        F.col("cost_squares") / COST_SCALE**2 - examples * mean_cost * mean_cost
    )
    row_counts = [F.sum(F.when(in_split, examples)) for in_split in (~is_test, is_test)]
    metric_structs = []
    for index, column in enumerate(weight_columns):
        sse = (
            F.greatest(within_pool_sse, F.lit(0.0))
            + examples * (mean_cost - F.col(column)) ** 2
        )
        metric_structs.append(
            F.struct(
                F.lit(index).alias("variant"),
                F.coalesce(row_counts[1], F.lit(0)).alias("test_rows"),
                F.sqrt(F.sum(F.when(~is_test, sse)) / row_counts[0]).alias(
                    "train_rmse"
                ),
                F.sqrt(F.sum(F.when(is_test, sse)) / row_counts[1]).alias("test_rmse"),
            )
        )
    predictions = sum_weights(pools, weights, rules.features, weight_columns)
    return weights, predictions.agg(F.array(*metric_structs).alias("errors")).select(
        F.inline("errors")
    )
