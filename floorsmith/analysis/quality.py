"""Data quality checks on raw reports, for review before a training or scoring run."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.functions.adunits import segment_count
from floorsmith.functions.aggregates import sum_where
from floorsmith.functions.calendar import weekend_flag
from floorsmith.functions.parsing import is_missing
from floorsmith.operators.cleaning import all_not_null, parse_report, parse_valid_rows
from floorsmith.operators.features import with_placement
from floorsmith.schema import (
    FEEDBACK_COLUMNS,
    PLACEMENT_FEATURES,
    REQUEST_COLUMNS,
    SLOT_KEY,
)
from floorsmith.settings import DEFAULT_RULES, FeatureRules


def invalid_count_exprs() -> list[Column]:
    """Build a null count for each parsed feedback column, over rows with a yield and fill rate."""
    has_metrics = all_not_null(["yield", "fill_rate"])
    return [
        F.count_if(F.isnull(name) & has_metrics).alias(name)
        for name in FEEDBACK_COLUMNS
    ]


def null_counts(feedback: DataFrame) -> DataFrame:
    """Count the ``missing`` and ``malformed`` values in each feedback column.

    ``bad_after_filter`` counts both kinds among the rows that have a yield and a fill rate.
    """
    missing = F.struct(*[is_missing(name).alias(name) for name in FEEDBACK_COLUMNS])
    parsed = parse_report(
        feedback.withColumn("blank", missing), FEEDBACK_COLUMNS, keep=["blank"]
    )
    count_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(f"blank.{name}").alias("missing"),
            F.count_if(F.isnull(name) & ~F.col(f"blank.{name}")).alias("malformed"),
            invalid_count.alias("bad_after_filter"),
        )
        for name, invalid_count in zip(FEEDBACK_COLUMNS, invalid_count_exprs())
    ]
    return parsed.agg(F.array(*count_exprs).alias("counts")).select(F.inline("counts"))


def _report_columns(report: DataFrame) -> list[str]:
    return FEEDBACK_COLUMNS if "upr" in report.columns else REQUEST_COLUMNS


def register_views(reports: Mapping[str, DataFrame]) -> None:
    """Register each report as temp view ``<name>``, and its clean rows as ``clean_<name>``."""
    for name, report in reports.items():
        report.createOrReplaceTempView(name)
        clean_df = parse_valid_rows(report, _report_columns(report)).distinct()
        clean_df.createOrReplaceTempView(f"clean_{name}")


def summarise_views(spark: SparkSession, view_names: Sequence[str]) -> DataFrame:
    """Union the :func:`summarise_report` results for each view, with its name as ``source``."""
    summaries = [
        summarise_report(spark.table(name)).select(F.lit(name).alias("source"), "*")
        for name in view_names
    ]
    return reduce(DataFrame.unionByName, summaries)


def summarise_report(report: DataFrame) -> DataFrame:
    """Return a single-row data quality summary of a report.

    Includes raw, incomplete, duplicate and clean row counts, the date range, and the number of
    distinct ad units and floors after cleaning.
    """
    columns = _report_columns(report)
    floor = F.col("upr") if "upr" in columns else F.lit(None).cast("double")
    is_valid = all_not_null(columns)
    group_stats = (
        parse_report(report, columns)
        .groupBy(*columns)
        .count()
        .groupBy(
            F.when(is_valid, F.col("adunit")).alias("unit"),
            F.when(is_valid, floor).alias("floor"),
        )
        .agg(
            F.sum("count").alias("raw"),
            F.sum(F.when(~is_valid, F.col("count"))).alias("incomplete"),
            F.count_if(is_valid).alias("clean"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
        )
    )
    raw_count, incomplete_count, clean_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("raw", "incomplete", "clean")
    )
    return group_stats.agg(
        raw_count.alias("raw_rows"),
        incomplete_count.alias("incomplete_rows"),
        (raw_count - incomplete_count - clean_count).alias("repeated_rows"),
        clean_count.alias("clean_rows"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.count_distinct("unit").alias("adunits"),
        F.when(F.lit("upr" in columns), F.count_distinct("floor")).alias("floors"),
    )


def preview(df: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the first clean feedback rows in deterministic slot order, numbered from 1."""
    sort_cols = [
        *SLOT_KEY,
        *[name for name in FEEDBACK_COLUMNS if name not in SLOT_KEY],
    ]
    return (
        df.orderBy(*sort_cols)
        .limit(n_rows)
        .agg(F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("rows"))
        .select(F.posexplode("rows").alias("index", "row"))
        .select(
            (F.col("index") + 1).alias("position"),
            *[f"row.{n}" for n in FEEDBACK_COLUMNS],
        )
    )


def weekday_audit(
    feedback: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Count rows per date whose logged weekday is invalid, wrong, or gives the wrong weekend flag.

    Initial training recomputes the weekday, whereas retraining and scoring use the logged value.
    """
    counts = parse_report(
        feedback.groupBy("date", "day").count(), ["date", "day"], keep=["count"]
    )
    logged_day = F.col("day")
    true_day = F.weekday("date")
    weekend_flags = [
        weekend_flag(day, rules.weekend_days) for day in (logged_day, true_day)
    ]
    conditions = {
        "feedback_rows": F.lit(True),
        "unusable_day": logged_day.isNull(),
        "wrong_day": logged_day != true_day,
        "wrong_weekend": logged_day.isNotNull()
        & (weekend_flags[0] != weekend_flags[1]),
    }
    return (
        counts.filter(F.isnotnull("date"))
        .groupBy("date", true_day.alias("true_day"))
        .agg(
            *[sum_where(cond, "count").alias(name) for name, cond in conditions.items()]
        )
    )


def holiday_feedback(feedback: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the raw feedback rows for each ``(date, holiday)`` in the calendar."""
    parsed_counts = parse_valid_rows(
        feedback.groupBy("date").count(), ["date"], keep=["count"]
    )
    daily_counts = parsed_counts.groupBy("date").agg(F.sum("count").alias("rows"))
    return calendar.join(daily_counts, "date", "left").select(
        "date", "holiday", F.zeroifnull("rows").alias("feedback_rows")
    )


def adunit_inventory(
    feedback: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """List each ad unit in raw feedback with its row count and features parsed from its path."""
    adunit_counts = feedback.filter(F.col("adunit") != "").groupBy("adunit").count()
    return with_placement(adunit_counts, rules).select(
        "adunit",
        segment_count(F.col("adunit")).alias("segments"),
        *PLACEMENT_FEATURES,
        F.col("count").alias("feedback_rows"),
    )
