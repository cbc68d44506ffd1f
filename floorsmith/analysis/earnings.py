"""Earnings reports for logged floors. Inputs are clean feedback unless otherwise noted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.functions.adunits import ancestors
from floorsmith.functions.rewards import ratio_to_positive, reward, reward_totals
from floorsmith.operators.cleaning import parse_valid_rows
from floorsmith.operators.features import with_holiday_flag, with_placement
from floorsmith.operators.propensity import cell_totals
from floorsmith.plans.keys import hash_prefixed_keys
from floorsmith.plans.median import aggregate_with_median
from floorsmith.schema import CONTEXT_KEY, PLACEMENT_FEATURES, SLOT_KEY
from floorsmith.settings import DEFAULT_RULES, FeatureRules


def adunit_regret(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Compare each ad unit's actual reward (``earned``) with its best reward in ``hindsight``.

    The hindsight reward assumes the best logged floor was always used in each context.
    """
    earned = F.sum("earned")
    hindsight = F.sum(F.col("examples") * F.col("best_mean"))
    return (
        cell_totals(df, rules)
        .groupBy(*CONTEXT_KEY)
        .agg(
            F.sum("examples").alias("examples"),
            F.sum("reward_sum").alias("earned"),
            F.max(F.col("reward_sum") / F.col("examples")).alias("best_mean"),
        )
        .groupBy("adunit")
        .agg(
            F.sum("examples").alias("examples"),
            earned.alias("earned"),
            hindsight.alias("hindsight"),
            ratio_to_positive(earned, hindsight).alias("captured_share"),
        )
    )


def floor_response_curve(
    df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute mean yield, fill rate and reward, and exact median reward per placement and floor."""
    group_cols = [*PLACEMENT_FEATURES, "upr"]
    metric_cols = ["yield", "fill_rate", "reward"]
    return aggregate_with_median(
        with_placement(df, rules)
        .withColumn("reward", reward())
        .select(*group_cols, *metric_cols),
        group_cols,
        "reward",
        "median_reward",
        F.count("*").alias("examples"),
        *[F.avg(name).alias(f"mean_{name}") for name in metric_cols],
    )


def reward_quantiles(
    feedback: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate reward quantiles per placement in raw feedback, including duplicates."""
    valid_df = parse_valid_rows(feedback, ["adunit", "yield", "fill_rate"])
    probabilities = [pct / 100 for pct in percentiles]
    return (
        with_placement(valid_df, rules)
        .groupBy(*PLACEMENT_FEATURES)
        .agg(
            F.count("*").alias("examples"),
            F.percentile_approx(reward(), probabilities, round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {f"p{pct}": F.get("quantiles", i) for i, pct in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def adunit_tree_rollup(df: DataFrame) -> DataFrame:
    """Roll up monthly totals to each ``node`` of the ad unit hierarchy; depth 0 covers all rows.

    Rows are pre-aggregated by ad unit before being exploded to their ancestors.
    """
    return (
        df.groupBy("adunit", F.trunc("date", "month").alias("month_start"))
        .agg(*reward_totals(), F.sum("upr").alias("upr_sum"))
        .select("*", F.posexplode(ancestors(F.col("adunit"))).alias("depth", "node"))
        .groupBy("node", "month_start", "depth")
        .agg(
            F.sum("examples").alias("examples"),
            F.count("*").alias("adunits"),
            F.sum("reward_sum").alias("total_reward"),
            (F.sum("upr_sum") / F.sum("examples")).alias("mean_upr"),
        )
    )


def holiday_uplift(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Compare mean reward per holiday and page type with the same slots' non-holiday baseline.

    Holiday rows are excluded if their slot has no non-holiday data.
    """
    slot_window = Window.partitionBy(*hash_prefixed_keys(*SLOT_KEY))
    examples = F.sum("examples")
    non_holiday_mean = F.when(F.isnull("date"), F.col("reward_sum") / F.col("examples"))
    holiday_totals = (
        with_holiday_flag(df, rules)
        .groupBy(
            *SLOT_KEY, F.when(F.col("is_holiday") == 1, F.col("date")).alias("date")
        )
        .agg(*reward_totals())
        .withColumn("baseline", F.max(non_holiday_mean).over(slot_window))
        .filter(F.isnotnull("date") & F.isnotnull("baseline"))
    )
    return (
        with_placement(holiday_totals, rules)
        .groupBy("date", "page_type")
        .agg(
            examples.alias("examples"),
            (F.sum("reward_sum") / examples).alias("holiday_reward"),
            (F.sum(F.col("baseline") * F.col("examples")) / examples).alias(
                "baseline_reward"
            ),
        )
        .withColumn(
            "ratio",
            ratio_to_positive(F.col("holiday_reward"), F.col("baseline_reward")),
        )
    )


def daily_reward_trend(df: DataFrame, days: int = 7) -> DataFrame:
    """Compare each ad unit's daily mean reward with its mean over the prior ``days`` calendar days."""
    window = (
        Window.partitionBy("adunit")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days, -1)
    )
    prior_examples = F.sum("examples").over(window)
    return (
        df.groupBy("adunit", "date")
        .agg(*reward_totals(), F.avg("upr").alias("mean_upr"))
        .withColumns(
            {
                "mean_reward": F.col("reward_sum") / F.col("examples"),
                "prior_examples": F.coalesce(prior_examples, F.lit(0)),
                "prior_reward": F.sum("reward_sum").over(window) / prior_examples,
            }
        )
        .withColumn(
            "ratio", ratio_to_positive(F.col("mean_reward"), F.col("prior_reward"))
        )
        .drop("reward_sum")
    )
