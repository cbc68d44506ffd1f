"""Model-free lookup policy that selects the floor with the highest mean reward in each slot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.functions.aggregates import sum_where
from floorsmith.functions.calendar import period_start
from floorsmith.functions.rewards import COST_SCALE, mean_sort_key
from floorsmith.operators.propensity import cell_totals
from floorsmith.plans.keys import hash_prefixed_keys
from floorsmith.schema import SLOT_KEY
from floorsmith.settings import DEFAULT_RULES, FeatureRules


def _floor_sort_key(cost_units: Column, examples: Column) -> Column:
    """Build the sort key for a slot's floors: non-holidays first, then mean cost, then lowest floor."""
    return F.struct(
        "is_holiday", mean_sort_key(cost_units, examples).alias("mean"), "upr"
    )


def best_floors(cells_df: DataFrame) -> DataFrame:
    """Return the floor with the lowest mean cost for each slot in the floor cells.

    Holiday data is used only as a fallback for slots with no non-holiday data.
    """
    sort_key = _floor_sort_key(F.col("cost_units"), F.col("examples")).alias(
        "preference"
    )
    is_holiday = F.col("best.preference.is_holiday")
    return (
        cells_df.groupBy(*hash_prefixed_keys(*SLOT_KEY))
        .agg(
            F.min(F.struct(sort_key, "cost_units", "examples")).alias("best"),
            F.count_if(F.col("is_holiday") == 0).alias("ordinary_floors"),
            F.count("*").alias("all_floors"),
        )
        .select(
            *SLOT_KEY,
            is_holiday,
            "best.preference.upr",
            (F.col("best.cost_units") / F.col("best.examples") / COST_SCALE).alias(
                "mean_cost"
            ),
            "best.examples",
            F.when(is_holiday == 0, F.col("ordinary_floors"))
            .otherwise(F.col("all_floors"))
            .alias("floors_tried"),
        )
    )


def weekly_backtest(
    feedback_df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Backtest the lookup policy on each week of clean feedback, training on all earlier weeks.

    A row is ``covered`` if the lookup contains its slot, and counts towards ``matches`` if its
    logged floor also equals the lookup's. Cumulative sums yield every week's lookup in one pass.
    A slot's window partition has one row per week and floor, regardless of its log row count.
    """
    week = F.col("week_start")
    examples = F.col("examples")
    weekly_df = feedback_df.withColumn(
        "week_start", period_start(F.col("date"), "week")
    )
    # All windows share one shuffle by slot. The slot hash is the first key to speed up sorting.
    slot_keys = ["slot_hash", *SLOT_KEY]
    running_window = Window.partitionBy(*slot_keys, "is_holiday", "upr").orderBy(week)
    sort_key = _floor_sort_key(
        F.sum("cost_units").over(running_window), F.sum(examples).over(running_window)
    )
    cumulative_df = (
        cell_totals(weekly_df, rules, by=["week_start"])
        .withColumn("slot_hash", F.hash(*SLOT_KEY))
        .repartition(*slot_keys)
        .withColumns(
            {
                "standing": sort_key,
                "stands_until": F.lead(week).over(running_window),
                "slot_weeks": F.collect_set(week).over(Window.partitionBy(*slot_keys)),
            }
        )
    )
    # A cell is evaluated in its own week and is a candidate in the slot's later weeks until its
    # floor is logged again, after which the newer cell supersedes it with updated cumulative sums.
    active_weeks = F.filter(
        "slot_weeks",
        lambda slot_week: slot_week.between(
            week, F.coalesce("stands_until", slot_week)
        ),
    )
    best_candidate = F.min(F.when(F.col("judged_week") > week, F.col("standing")))
    evaluated_df = (
        cumulative_df.withColumn("judged_week", F.explode(active_weeks))
        .withColumn(
            "pick",
            best_candidate.over(Window.partitionBy(*slot_keys, "judged_week"))["upr"],
        )
        .filter(F.col("judged_week") == week)
    )
    is_covered = F.isnotnull("pick")
    is_match = F.col("pick") == F.col("upr")
    covered_count = sum_where(is_covered, "examples")
    match_count = sum_where(is_match, "examples")
    return evaluated_df.groupBy("week_start").agg(
        F.sum(examples).alias("examples"),
        covered_count.alias("covered"),
        match_count.alias("matches"),
        F.try_divide(sum_where(is_covered, "reward_sum"), covered_count).alias(
            "covered_reward"
        ),
        F.try_divide(sum_where(is_match, "reward_sum"), match_count).alias(
            "matched_reward"
        ),
    )
