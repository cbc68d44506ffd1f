"""Off-policy evaluation: estimate a policy's expected reward from clean logged feedback.

A row *matches* if its logged floor equals the floor selected by the policy. Matching rows are
weighted by their inverse propensity to represent their context. Estimates are computed on floor
cells (aggregates per context and floor), so the row-level log is never joined.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.aggregates import sum_where
from floorsmith.functions.draws import uniform, unit_poisson
from floorsmith.functions.rewards import cost
from floorsmith.learning.lookup import best_floors
from floorsmith.learning.ridge import build_policy, fit_weights, pool_cells
from floorsmith.operators.cleaning import rows_after
from floorsmith.operators.encoding import encode_slot_features
from floorsmith.operators.exploration import EXPLORATION_RATE
from floorsmith.operators.features import with_holiday_flag, with_placement
from floorsmith.operators.pricing import price_slots
from floorsmith.operators.propensity import (
    distinct_floor_cells,
    floor_cells,
    find_hot_slots,
)
from floorsmith.operators.scoring import predict_logged_floor_cost
from floorsmith.plans.concurrency import run_concurrently
from floorsmith.plans.joins import broadcast_if_small
from floorsmith.plans.materialize import checkpoint, repartition_across_cores
from floorsmith.policy import Policy
from floorsmith.schema import SLOT_KEY


def _cells_with_policy_floor(df: DataFrame, policy: Policy) -> DataFrame:
    return price_slots(floor_cells(df, policy.rules), policy, floor="pick")


def _sum_matched(col_name: str) -> Column:
    return sum_where(F.expr("upr = pick"), col_name)


def _totals() -> list[Column]:
    return [
        F.coalesce(F.sum("examples"), F.lit(0)).alias("examples"),
        _sum_matched("examples").alias("matches"),
        F.sum("reward_sum").alias("reward_sum"),
        _sum_matched("importance").alias("matched_importance"),
        _sum_matched("weighted_reward").alias("matched_reward"),
    ]


def _logged_reward() -> Column:
    return F.try_divide("reward_sum", "examples")


def _snips_estimate() -> Column:
    return F.try_divide("matched_reward", "matched_importance")


def inverse_propensity_value(
    df: DataFrame, policy: Policy, exploration_rate: float = EXPLORATION_RATE
) -> DataFrame:
    """Estimate greedy and epsilon-greedy policy value per page type by inverse propensity scoring.

    ``snips`` is the self-normalised estimate. ``support`` is the fraction of rows whose context
    logged the selected floor at least once. When support is low, ``ips`` underestimates the value.
    """
    floors = broadcast_if_small(policy.floors()).select(
        "upr", F.lit(True).alias("is_offered")
    )
    floor_count = policy.action_vocab.agg(F.count("*")).scalar()
    examples = F.col("examples")
    greedy_ips = F.col("matched_reward") / examples
    uniform_ips = F.try_divide(F.col("offered_reward") / examples, floor_count)
    offered_reward = sum_where(F.col("is_offered"), "weighted_reward")
    return (
        with_placement(_cells_with_policy_floor(df, policy), policy.rules)
        .join(floors, "upr", "left")
        .groupBy("page_type")
        .agg(*_totals(), offered_reward.alias("offered_reward"))
        .select(
            "page_type",
            "examples",
            "matches",
            _logged_reward().alias("logged_reward"),
            greedy_ips.alias("ips"),
            _snips_estimate().alias("snips"),
            (F.col("matched_importance") / examples).alias("support"),
            (greedy_ips + exploration_rate * (uniform_ips - greedy_ips)).alias(
                "exploring_ips"
            ),
        )
    )


def doubly_robust_value(df: DataFrame, policy: Policy) -> DataFrame:
    """Compute direct-method and doubly robust estimates of policy value per ad unit.

    See Dudik, Langford and Li, "Doubly Robust Policy Evaluation and Learning", ICML 2011.
    """
    predicted_reward = -F.col("predicted_cost")
    examples = F.col("examples")
    weighted_residual = (
        F.col("weighted_reward") - F.col("importance") * predicted_reward
    )
    return (
        _cells_with_policy_floor(df, policy)
        .withColumn("surprise", weighted_residual)
        .groupBy("adunit")
        .agg(
            *_totals(),
            F.sum(examples * predicted_reward).alias("predicted"),
            _sum_matched("surprise").alias("correction"),
        )
        .select(
            "adunit",
            "examples",
            "matches",
            _logged_reward().alias("logged_reward"),
            (F.col("predicted") / examples).alias("direct"),
            ((F.col("predicted") + F.col("correction")) / examples).alias(
                "doubly_robust"
            ),
        )
    )


def bootstrap_gain_interval(
    df: DataFrame,
    policy: Policy,
    confidence: float = 0.95,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the policy's gain over logged floors per weekday, with a confidence interval.

    Rows within an ad unit are not independent, so this uses a Poisson bootstrap clustered by
    ad unit. It requires only per-ad-unit totals and no coordination between tasks.
    """
    resample = F.col("resample")
    is_original = resample == 0
    sum_cols = [
        "examples",
        "matches",
        "reward_sum",
        "matched_importance",
        "matched_reward",
    ]
    gains = (
        repartition_across_cores(
            _cells_with_policy_floor(df, policy)
            .groupBy("adunit", "day")
            .agg(*_totals()),
            "adunit",
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .withColumn("draw", uniform(seed, "adunit", resample))
        .withColumn(
            "copies", F.when(is_original, 1).otherwise(unit_poisson(F.col("draw")))
        )
        .groupBy("day", "resample")
        .agg(*[F.sum(F.col("copies") * F.col(name)).alias(name) for name in sum_cols])
        .withColumn("gain", _snips_estimate() - _logged_reward())
    )
    resampled_gain = F.when(~is_original, F.col("gain"))
    return gains.groupBy("day").agg(
        *[
            F.max(F.when(is_original, F.col(name))).alias(name)
            for name in (*sum_cols[:2], "gain")
        ],
        F.percentile(resampled_gain, (1 - confidence) / 2).alias("lower_bound"),
        F.percentile(resampled_gain, (1 + confidence) / 2).alias("upper_bound"),
    )


def prediction_errors(df: DataFrame, policy: Policy) -> DataFrame:
    """Compute error metrics for the policy's cost predictions per logged floor.

    Prediction metrics are null for floors outside the policy's action vocabulary.
    """
    encoded_df = encode_slot_features(
        with_holiday_flag(df, policy.rules), policy.feature_vocab, policy.rules
    )
    error = F.col("predicted") - cost()
    metrics = {
        "mean_predicted": F.avg("predicted"),
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(F.avg(error * error)),
    }
    return (
        predict_logged_floor_cost(encoded_df, predicted=policy)
        .groupBy("upr")
        .agg(
            F.count("*").alias("examples"),
            F.avg(cost()).alias("mean_cost"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .join(policy.floors(), "upr", "left")
        .withColumns(
            {name: F.when(F.isnotnull("action"), F.col(name)) for name in metrics}
        )
        .drop("action")
    )


def compare_challengers(
    earlier_df: DataFrame,
    later_df: DataFrame,
    stored_policy: Policy,
    hot_slots: DataFrame | None = None,
) -> DataFrame:
    """Evaluate three policies on the typed rows of ``later_df`` dated after all of ``earlier_df``.

    Compares the ``stored`` policy, a policy ``refitted`` on ``earlier_df``, and a best-floor
    ``lookup`` built from ``earlier_df``, which covers only the slots present in that data.

    Input rows are deduplicated. Pass precomputed ``hot_slots`` to avoid an extra scan of the logs.
    """
    vocab = stored_policy.feature_vocab
    rules = stored_policy.rules
    hot_slots = find_hot_slots(earlier_df, later_df) if hot_slots is None else hot_slots
    unused_cols = [
        "reward_sum",
        "weighted_reward",
        "context_examples",
        "action_probability",
    ]
    train_df = checkpoint(
        distinct_floor_cells(earlier_df, hot_slots, rules).drop(*unused_cols)
    )
    pooled_df = pool_cells(encode_slot_features(train_df, vocab, rules), rules.features)
    refitted_policy, test_df = run_concurrently(
        earlier_df.sparkSession,
        lambda: build_policy(fit_weights(pooled_df, rules.features), vocab, rules),
        lambda: checkpoint(
            distinct_floor_cells(rows_after(later_df, train_df), hot_slots, rules)
        ),
    )
    lookup_df = best_floors(train_df).select(*SLOT_KEY, F.col("upr").alias("pick"))
    predictions = {
        "stored": price_slots(test_df, stored_policy, floor="pick"),
        "refitted": price_slots(test_df, refitted_policy, floor="pick"),
        "lookup": test_df.join(lookup_df, SLOT_KEY, "left"),
    }
    covered_count = sum_where(F.isnotnull("pick"), "examples")
    policy_metrics = [
        cells.agg(*_totals(), covered_count.alias("covered")).select(
            F.lit(name).alias("policy"),
            F.col("examples").alias("test_rows"),
            "covered",
            "matches",
            F.try_divide("matched_reward", "covered").alias("ips"),
            _snips_estimate().alias("snips"),
        )
        for name, cells in predictions.items()
    ]
    return reduce(DataFrame.unionByName, policy_metrics)
