"""Change and compliance reports for the archive of published schedules."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.aggregates import summed
from floorsmith.functions.calendar import flag, hour_start
from floorsmith.functions.parsing import finite_or_null
from floorsmith.functions.rewards import reward_totals
from floorsmith.operators.cleaning import report_dates, typed_feedback
from floorsmith.operators.hot_keys import (
    distinct_by_key,
    select_hot_keys,
    estimate_key_sizes,
    split_by_hot_keys,
)
from floorsmith.plans.joins import join_lookup
from floorsmith.plans.ordering import with_previous

_PUBLICATION = ["published_at", "schedule_id"]
_OFFER_JOIN_KEY = ["adunit", "date"]
_LONG_RANGE_DAYS = 31


def schedule_changes(archive: DataFrame) -> DataFrame:
    """Compare each schedule element-wise with the previous schedule for the same ad unit.

    Null and non-finite entries are treated as missing.
    """
    publications = archive.select("adunit", *_PUBLICATION)
    id_pairs = with_previous(
        publications, _PUBLICATION, "previous", by=["adunit"]
    ).selectExpr("schedule_id", "adunit", "previous.schedule_id AS previous_id")
    floors = _disable_broadcast(archive).select("schedule_id", "floors")
    # Join each ad unit's first schedule to itself to avoid skew from null join keys.
    schedule_pairs = (
        id_pairs.withColumn("compared_id", F.coalesce("previous_id", "schedule_id"))
        .join(floors.toDF("compared_id", "old"), "compared_id")
        .join(floors.toDF("schedule_id", "new"), "schedule_id")
        .withColumn("old", F.when(F.isnotnull("previous_id"), F.col("old")))
    )
    # Zip and explode both schedules, first into days and then into hours.
    unnest = (
        "inline_outer(arrays_zip(nvl(new, array()), nvl(old, array()))) AS (new, old)"
    )
    floor_pairs = schedule_pairs.selectExpr("schedule_id", unnest).selectExpr(
        "schedule_id", unnest
    )
    new_floor = finite_or_null(F.col("new"))
    old_floor = finite_or_null(F.col("old"))
    conditions = {
        "raised": new_floor > old_floor,
        "lowered": new_floor < old_floor,
        "unchanged": new_floor == old_floor,
        "added": new_floor.isNotNull() & old_floor.isNull(),
        "removed": new_floor.isNull() & old_floor.isNotNull(),
    }
    change_counts = floor_pairs.groupBy("schedule_id").agg(
        *[
            F.count_if(cond).cast("int").alias(name)
            for name, cond in conditions.items()
        ],
        F.max(F.abs(new_floor - old_floor)).alias("max_change"),
    )
    return id_pairs.join(change_counts, "schedule_id")


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent an automatic broadcast.

    Schedules compress very well, so Spark can severely underestimate their in-memory size.
    """
    return df.hint("merge")


def schedule_compliance(archive: DataFrame, *feedback: DataFrame) -> DataFrame:
    """Clean raw feedback and aggregate it by ad unit and compliance with the active schedule.

    The ``status`` is ``no_schedule``, ``no_slot``, ``followed`` or ``deviated``.
    """
    logged_cols = ["day", "hour", "upr"]
    active_offer = F.array_max(
        F.filter("offers", lambda x: x["first_hour"] <= F.col("hour"))
    )
    has_schedule = F.isnotnull("schedule_id")
    # Rows without a schedule need no comparison, so null these columns to group them by ad unit.
    comparison_cols = [
        F.when(has_schedule, F.col(name)).alias(name) for name in logged_cols
    ]
    schedule_totals = (
        _join_clean_rows_to_offers(archive, *feedback)
        .withColumn("schedule_id", active_offer["schedule_id"])
        .groupBy("adunit", "schedule_id", *comparison_cols)
        .agg(*reward_totals())
    )
    scheduled_floor = finite_or_null(F.get(F.get("floors", "day"), "hour"))
    status = (
        F.when(~has_schedule, "no_schedule")
        .when(scheduled_floor.isNull(), "no_slot")
        .when(scheduled_floor == F.col("upr"), "followed")
        .otherwise("deviated")
    )
    return (
        schedule_totals.join(
            _disable_broadcast(archive), ["adunit", "schedule_id"], "left"
        )
        .groupBy("adunit", status.alias("status"))
        .agg(*summed("examples", "reward_sum"))
        .withColumn("mean_reward", F.col("reward_sum") / F.col("examples"))
        .drop("reward_sum")
    )


def _join_clean_rows_to_offers(archive: DataFrame, *feedback: DataFrame) -> DataFrame:
    """Deduplicate feedback and join it to the candidate schedules for each ad unit and date.

    Deduplication and the join share one shuffle. Only hot keys are salted.
    """
    typed_df = typed_feedback(*feedback)
    hot_keys = select_hot_keys(estimate_key_sizes(feedback, _OFFER_JOIN_KEY))
    offers = split_by_hot_keys(
        _daily_offers(archive, report_dates(*feedback)), hot_keys
    )
    regular_df, *skewed_dfs = distinct_by_key(typed_df, hot_keys)
    joined_df = regular_df.join(
        _disable_broadcast(offers.ordinary), _OFFER_JOIN_KEY, "left"
    )
    salted_joins = [
        join_lookup(
            df, offers.crowded, _OFFER_JOIN_KEY, row_bytes=256, salt_by=df.columns
        )
        for df in skewed_dfs
    ]
    return reduce(DataFrame.unionByName, salted_joins, joined_df)


def _daily_offers(archive: DataFrame, dates: DataFrame) -> DataFrame:
    """Collect the latest publication per effective hour for each ad unit and date (at most 24).

    This turns an as-of range join into an equi-join whose match count does not grow with the
    archive. Long ranges are expanded only to ``dates``, so open-ended ranges add no extra cost.
    ``dates`` is read only if a long range exists.
    """
    date = F.col("date")
    published_at = F.col("published_at")
    published_date = published_at.cast("date")
    published_hour = F.hour(published_at)
    first_date = F.col("first_date")
    end_date = F.col("end_date")
    range_days = F.datediff(end_date, first_date)
    schedules = archive.withColumn(
        "first_date", F.greatest("start_date", published_date)
    )
    schedules = schedules.filter(first_date <= end_date)
    active_dates = F.transform(
        F.sequence(F.lit(0), range_days), lambda i: F.date_add(first_date, i)
    )
    if not schedules.filter(range_days >= _LONG_RANGE_DAYS).isEmpty():
        schedules = schedules.withColumn(
            "dates", dates.agg(F.collect_list("date")).scalar()
        )
        logged_dates = F.filter("dates", lambda day: day.between(first_date, end_date))
        active_dates = F.when(range_days < _LONG_RANGE_DAYS, active_dates).otherwise(
            logged_dates
        )
    next_hour = published_hour + flag(published_at > hour_start(date, published_hour))
    first_hour = F.when(date > published_date, 0).otherwise(next_hour)
    return (
        schedules.select("adunit", *_PUBLICATION, F.explode(active_dates).alias("date"))
        .groupBy("adunit", "date", first_hour.alias("first_hour"))
        .agg(F.max(F.struct(*_PUBLICATION)).alias("latest"))
        .groupBy("adunit", "date")
        .agg(F.collect_list(F.struct("latest.*", "first_hour")).alias("offers"))
    )
