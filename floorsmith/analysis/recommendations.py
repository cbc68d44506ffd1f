"""Reports on a policy's floor recommendations for raw requests and the data supporting them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.numerics import SCORE_SCALE
from floorsmith.operators.cleaning import parse_valid_rows
from floorsmith.operators.encoding import encode_slot_features
from floorsmith.operators.features import with_holiday_flag
from floorsmith.operators.preparation import count_requests_by_features
from floorsmith.operators.pricing import price_requests, price_slots
from floorsmith.operators.propensity import cell_totals
from floorsmith.operators.scoring import sum_weights, with_scores
from floorsmith.plans.joins import broadcast_if_small
from floorsmith.plans.materialize import (
    checkpoint,
    repartition_across_cores,
    with_column_computed_once,
)
from floorsmith.plans.ordering import with_rank
from floorsmith.policy import Policy
from floorsmith.schema import (
    CONTEXT_KEY,
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    REQUEST_COLUMNS,
    SLOT_KEY,
)


def floor_counts(requests: DataFrame, policy: Policy) -> DataFrame:
    """Compute request count, ad unit count and request share per action, including unused ones."""
    action_counts = (
        price_requests(requests, policy)
        .groupBy("action")
        .agg(
            F.count("*").alias("requests"), F.count_distinct("adunit").alias("adunits")
        )
    )
    counts = checkpoint(policy.action_vocab.join(action_counts, "action", "left"))
    total = counts.agg(F.sum("requests")).scalar()
    return counts.fillna(0, ["requests", "adunits"]).withColumn(
        "share", F.col("requests") / total
    )


def top_floors(requests: DataFrame, policy: Policy, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` floors for each requested feature combination.

    ``margin`` is the difference in predicted cost from the top-ranked floor.
    """
    features = policy.rules.features
    scored_df = with_scores(
        count_requests_by_features(requests, policy.feature_vocab, policy.rules), policy
    )
    floors = broadcast_if_small(with_rank(policy.action_vocab, ["action"], "position"))
    window = Window.partitionBy(*features).orderBy("score", "position")
    # Filter out scores worse than the k-th best, since they do not need to be ranked.
    score_cutoff = F.array_max(F.slice(F.sort_array("scores"), 1, top_k))
    return (
        with_column_computed_once(scored_df, "last_place", score_cutoff)
        .select("*", F.posexplode_outer("scores").alias("position", "score"))
        .filter(F.col("score") <= F.col("last_place"))
        .join(floors, "position")
        .select(
            *features,
            F.row_number().over(window).alias("place"),
            "upr",
            (F.col("score") / SCORE_SCALE).alias("predicted_cost"),
            ((F.col("score") - F.first("score").over(window)) / SCORE_SCALE).alias(
                "margin"
            ),
            "requests",
        )
        .filter(F.col("place") <= top_k)
    )


def history_coverage(
    requests: DataFrame, history: DataFrame, policy: Policy
) -> DataFrame:
    """Count the clean history rows for each priced request's ad unit, context and selected floor.

    ``evidence`` is the most specific level with matching rows, or ``none`` if there are none.
    """
    counts_by_floor = F.map_from_entries(F.collect_list(F.struct("upr", "examples")))
    context_counts = (
        cell_totals(history, policy.rules)
        .groupBy(*CONTEXT_KEY)
        .agg(F.sum("examples").alias("context_rows"), counts_by_floor.alias("by_floor"))
    )
    adunit_counts = history.groupBy("adunit").agg(F.count("*").alias("adunit_rows"))
    level_counts = {
        "adunit": F.col("adunit_rows"),
        "context": F.col("context_rows"),
        "floor": F.try_element_at("by_floor", F.col("upr")),
    }
    evidence_exprs = [
        F.when(count > 0, level) for level, count in reversed(level_counts.items())
    ]
    return (
        price_requests(requests, policy)
        .join(adunit_counts, "adunit", "left")
        .join(context_counts, CONTEXT_KEY, "left")
        .select(
            *REQUEST_COLUMNS,
            "upr",
            *[
                F.zeroifnull(count).alias(f"{level}_rows")
                for level, count in level_counts.items()
            ],
            F.coalesce(*evidence_exprs, F.lit("none")).alias("evidence"),
        )
    )


def holiday_conflicts(requests: DataFrame, policy: Policy) -> DataFrame:
    """Find holiday requests whose slot is scheduled with a different, non-holiday floor.

    ``predicted_loss`` is the expected extra cost of using the scheduled floor on the holiday.
    """
    is_holiday = F.col("is_holiday") == 1
    shared_slots = (
        with_holiday_flag(parse_valid_rows(requests, REQUEST_COLUMNS), policy.rules)
        .select(*SLOT_KEY, F.when(is_holiday, F.col("date")).alias("holiday"))
        .distinct()
        .groupBy(*SLOT_KEY)
        .agg(F.collect_list("holiday").alias("holidays"), F.count("*").alias("kinds"))
        .filter((F.size("holidays") > 0) & (F.size("holidays") < F.col("kinds")))
    )
    scenarios = shared_slots.select(
        *SLOT_KEY, F.explode("holidays").alias("date")
    ).withColumn("is_holiday", F.explode(F.lit([0, 1])))
    conflicts = (
        price_slots(scenarios, policy)
        .groupBy(*REQUEST_COLUMNS)
        .agg(
            F.max(F.when(is_holiday, F.col("upr"))).alias("holiday_upr"),
            F.max(F.when(is_holiday, F.col("predicted_cost"))).alias("holiday_cost"),
            F.max(F.when(~is_holiday, F.col("upr"))).alias("upr"),
            F.max(F.when(~is_holiday, F.col("action"))).alias("action"),
            F.max("is_holiday").alias("is_holiday"),
        )
        .filter(F.col("upr") != F.col("holiday_upr"))
    )
    encoded_df = encode_slot_features(conflicts, policy.feature_vocab, policy.rules)
    scored_df = sum_weights(
        encoded_df,
        policy.term_weights(),
        policy.rules.features,
        ["weight"],
        key="action",
    )
    scheduled_score, holiday_score = (
        F.rint(F.col(name) * SCORE_SCALE) for name in ("weight", "holiday_cost")
    )
    return scored_df.select(
        *REQUEST_COLUMNS,
        "holiday_upr",
        F.col("upr").alias("scheduled_upr"),
        ((scheduled_score - holiday_score) / SCORE_SCALE).alias("predicted_loss"),
    )


def price_next_week(requests: DataFrame, policy: Policy) -> DataFrame:
    """Compute hourly floors for each ad unit for the seven days after the latest request date."""
    adunits = checkpoint(
        parse_valid_rows(requests, REQUEST_COLUMNS)
        .groupBy("adunit")
        .agg(F.max("date").alias("last_date"))
    )
    last_date = adunits.agg(F.max("last_date")).scalar()
    daily_grid = (
        repartition_across_cores(adunits.select("adunit"), F.xxhash64("adunit"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(DAYS_PER_WEEK))))
        .withColumn("date", F.date_add(last_date, "ahead"))
        .withColumn("day", F.weekday("date"))
    )
    hourly_grid = with_holiday_flag(daily_grid, policy.rules).withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
    )
    return price_slots(hourly_grid, policy).select(
        *REQUEST_COLUMNS, "is_holiday", "upr", "predicted_cost"
    )
