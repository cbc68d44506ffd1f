"""Context features, shared by training and scoring to prevent training-serving skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.functions import adunits
from floorsmith.functions.calendar import (
    flag,
    holiday_flag,
    public_holidays,
    weekend_flag,
)
from floorsmith.operators.cleaning import parse_valid_rows
from floorsmith.plans.joins import broadcast_if_small
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.settings import DEFAULT_RULES, FeatureRules


def with_holiday_flag(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_holiday``, the only feature that depends on ``date``."""
    return df.withColumn("is_holiday", holiday_flag("date", rules.holidays))


def with_weekend_flag(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_weekend`` based on the logged ``day`` column."""
    return df.withColumn("is_weekend", weekend_flag(F.col("day"), rules.weekend_days))


def with_placement(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add the string columns ``page_type`` and ``ad_position``, parsed from ``adunit``."""
    adunit = F.col("adunit")
    num_segments = F.col("_segments")
    segment_exprs = {
        "_segments": adunits.segment_count(adunit),
        "page_type": adunits.segment_from_end(adunit, 2),
        "ad_position": adunits.segment_from_end(adunit, 1),
    }
    validated_exprs = {
        "page_type": adunits.page_type(
            F.col("page_type"), num_segments, rules.page_prefixes
        ),
        "ad_position": adunits.ad_position(
            F.col("ad_position"), num_segments, rules.ad_positions
        ),
    }
    return df.withColumns(segment_exprs).withColumns(validated_exprs).drop("_segments")


def with_slot_features(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add features that depend only on the slot and so can be computed after aggregation."""
    return with_placement(with_weekend_flag(df, rules), rules)


def public_holiday_calendar(
    spark: SparkSession, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return a ``(date, holiday)`` row for each Dutch public holiday."""
    return create_local_dataframe(
        spark, public_holidays(rules.holiday_years), "date date, holiday string"
    )


def union_holiday_calendars(
    custom_holidays: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Union public holidays with a publisher's custom holidays, dropping invalid dates."""
    valid_df = parse_valid_rows(custom_holidays, ["date"], keep=["holiday"])
    return public_holiday_calendar(custom_holidays.sparkSession, rules).unionByName(
        valid_df
    )


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_holiday`` and a sorted ``holidays`` array from a ``(date, holiday)`` table.

    Duplicate dates in the calendar do not cause join fan-out.
    """
    holidays_df = calendar.groupBy("date").agg(
        F.sort_array(F.collect_set("holiday")).alias("holidays")
    )
    return df.join(broadcast_if_small(holidays_df), "date", "left").withColumns(
        {
            "is_holiday": flag(F.col("holidays").isNotNull()),
            "holidays": F.coalesce("holidays", F.array().cast("array<string>")),
        }
    )
