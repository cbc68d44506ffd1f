"""Training data diagnostics for the feedback log: volume, exploration coverage and drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.functions.calendar import flag
from floorsmith.functions.rewards import reward
from floorsmith.operators.cleaning import all_not_null, parse_report, parse_valid_rows
from floorsmith.operators.features import with_holiday_flag
from floorsmith.operators.propensity import floor_cells
from floorsmith.plans.keys import hash_prefixed_keys
from floorsmith.schema import CONTEXT_KEY, FEEDBACK_COLUMNS
from floorsmith.settings import DEFAULT_RULES, FeatureRules

# 2**14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def compare_propensity_rules(
    feedback: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each floor's logging probability under the initial training and retraining rules.

    Initial training includes duplicates and derives the weekday from the date. Retraining uses
    clean rows and the logged weekday. Both are computed in one pass over raw feedback.
    """
    valid_df = parse_report(feedback, FEEDBACK_COLUMNS).filter(
        all_not_null([name for name in FEEDBACK_COLUMNS if name != "day"])
    )
    # Emit each distinct row once per rule, as (day, initial training count, retraining count).
    rule_counts = F.stack(
        F.lit(2),
        *(F.weekday("date"), F.col("count"), F.lit(0)),
        *(F.col("day"), F.lit(0).cast("bigint"), F.lit(1)),
    )
    cells = (
        with_holiday_flag(valid_df.groupBy(*FEEDBACK_COLUMNS).count(), rules)
        .select(
            "adunit",
            "hour",
            "is_holiday",
            "upr",
            rule_counts.alias("day", "first", "retrain"),
        )
        .filter(F.isnotnull("day"))
        .groupBy(*CONTEXT_KEY, "upr")
        .agg(F.sum("first").alias("first_rows"), F.sum("retrain").alias("retrain_rows"))
    )
    window = Window.partitionBy(*hash_prefixed_keys(*CONTEXT_KEY))
    propensities = {}
    for rule in ("first", "retrain"):
        count = F.col(f"{rule}_rows")
        propensities[f"{rule}_probability"] = F.when(
            count > 0, count / F.sum(count).over(window)
        )
    return cells.withColumns(propensities)


def exploration_coverage(
    df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute floor coverage and the importance-weighted effective sample size per ad unit."""
    examples = F.col("examples")
    importance = F.col("importance")
    # Floor probabilities sum to 1 within each context, so their total is the context count.
    context_count = F.rint(F.sum("action_probability")).cast("bigint")
    effective_sample_size = F.sum(importance) ** 2 / F.sum(importance**2 / examples)
    return (
        floor_cells(df, rules)
        .groupBy("adunit")
        .agg(
            F.sum(examples).alias("examples"),
            context_count.alias("contexts"),
            F.count_if(examples == F.col("context_examples")).alias(
                "single_floor_contexts"
            ),
            F.count_distinct("upr").alias("floors"),
            F.min("action_probability").alias("min_probability"),
            F.least(effective_sample_size, F.sum(examples)).alias("effective_examples"),
        )
    )


def floor_mix_drift(earlier_feedback: DataFrame, new_feedback: DataFrame) -> DataFrame:
    """Measure floor and reward drift per ad unit between earlier and new raw feedback.

    Rows present in both inputs count as earlier. ``floor_distance`` is the total variation
    distance between the two floor distributions: 0 if identical, 1 if disjoint.
    """
    earlier_df, new_df = (
        parse_valid_rows(df, FEEDBACK_COLUMNS).withColumn("is_new", F.lit(is_new))
        for df, is_new in ((earlier_feedback, False), (new_feedback, True))
    )
    periods = {"earlier": ~F.col("is_new"), "new": F.col("is_new")}
    floor_totals = (
        earlier_df.unionByName(new_df)
        .groupBy(*FEEDBACK_COLUMNS)
        .agg(F.bool_and("is_new").alias("is_new"))
        .groupBy("adunit", "upr")
        .agg(
            *[
                F.sum(flag(cond)).alias(f"{name}_rows")
                for name, cond in periods.items()
            ],
            *[
                F.sum(F.when(cond, reward())).alias(f"{name}_sum")
                for name, cond in periods.items()
            ],
        )
    )
    window = Window.partitionBy("adunit")
    shares = [
        F.try_divide(f"{name}_rows", F.sum(f"{name}_rows").over(window))
        for name in periods
    ]
    distance = F.sum("gap") / 2
    return (
        floor_totals.withColumn("gap", F.abs(shares[0] - shares[1]))
        .groupBy("adunit")
        .agg(
            *[F.sum(f"{name}_rows").alias(f"{name}_rows") for name in periods],
            *[
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_rows")).alias(
                    f"{name}_reward"
                )
                for name in periods
            ],
            F.when(distance > 1, 1.0).otherwise(distance).alias("floor_distance"),
        )
    )


def approximate_sizes(
    feedback: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct ad units, contexts and context-floor pairs per month and overall.

    Only HyperLogLog sketches are shuffled. The ``all`` row merges the monthly sketches.
    """
    sketch_keys = {
        "adunits": ["adunit"],
        "contexts": CONTEXT_KEY,
        "context_floors": [*CONTEXT_KEY, "upr"],
    }
    sketches = (
        with_holiday_flag(parse_valid_rows(feedback, FEEDBACK_COLUMNS), rules)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            *[
                F.hll_sketch_agg(F.xxhash64(*key), _HLL_LG_CONFIG_K).alias(name)
                for name, key in sketch_keys.items()
            ],
        )
    )
    estimates = [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("feedback_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_keys
        ],
    ]
    monthly = sketches.groupBy(F.date_format("month", "yyyy-MM").alias("period")).agg(
        *estimates
    )
    return monthly.unionByName(
        sketches.agg(*estimates).withColumn("period", F.lit("all"))
    )


def frequent_adunit_floors(feedback: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the (ad unit, floor) pairs that account for at least ``min_share`` of the raw rows.

    Counts are exact because partial aggregation makes them as cheap as a sketch here.
    """
    pair_counts = (
        parse_valid_rows(feedback, ["adunit", "upr"]).groupBy("adunit", "upr").count()
    )
    return pair_counts.select(
        "adunit",
        "upr",
        F.col("count").alias("estimated_rows"),
        pair_counts.agg(F.sum("count")).scalar().alias("total_rows"),
    ).filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)
