"""Line-level validation of CSV exports.

These operators take the lines DataFrame produced by :mod:`floorsmith.sources.exports`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.csv_lines import split_fields, type_inference_checks
from floorsmith.operators.cleaning import all_not_null, parse_report
from floorsmith.plans.materialize import with_column_computed_once
from floorsmith.schema import FEEDBACK_COLUMNS


def with_csv_fields(lines: DataFrame) -> DataFrame:
    """Add parsed ``fields`` and a ``fits`` flag for valid quoting and the header's field count."""
    fields_df = with_column_computed_once(lines, "fields", split_fields(F.col("text")))
    return fields_df.withColumn("fits", _matches_header_width())


def get_field_by_name(name: str) -> Column:
    """Return the field for the first exact header match of ``name``; null if empty or missing."""
    position = F.array_position("names", name).cast("int") - 1
    return F.nullif(F.get("fields", position), F.lit(""))


def with_feedback_columns(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields`` and extract the feedback columns as strings by header name.

    The feedback columns are null unless the header is valid and ``fits`` is true.
    """
    return with_csv_fields(lines).withColumns(
        {
            name: F.expr(f"CASE WHEN fits THEN fields[positions[{index}]] END")
            for index, name in enumerate(FEEDBACK_COLUMNS)
        }
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the feedback columns and assign a validation ``status``.

    The first matching status is used: ``bad_header`` (invalid quoting, or a missing or duplicate
    column), ``bad_line`` (invalid quoting, or a field count that differs from the header),
    ``bad_value`` (a missing or malformed value) or ``ok``. Unparseable values are null.
    """
    status = (
        F.when(F.isnull("positions"), "bad_header")
        .when(~F.col("fits"), "bad_line")
        .when(all_not_null(FEEDBACK_COLUMNS), "ok")
        .otherwise("bad_value")
    )
    parsed_df = parse_report(
        with_feedback_columns(lines), FEEDBACK_COLUMNS, keep=[*lines.columns, "fits"]
    )
    return parsed_df.select(
        "file_name", "line_no", status.alias("status"), *FEEDBACK_COLUMNS, "text"
    )


def _matches_header_width() -> Column:
    return F.coalesce(F.array_size("fields") == F.array_size("names"), F.lit(False))


def load_record(classified_lines: DataFrame) -> DataFrame:
    """Summarize each file: header validity, line counts and the date range of valid lines."""
    is_data = F.col("line_no") > 1
    is_ok = is_data & (F.col("status") == "ok")
    return classified_lines.groupBy("file_name").agg(
        F.bool_and(F.col("status") != "bad_header").alias("header_ok"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_ok).alias("ok_lines"),
        F.count_if(is_data & ~is_ok).alias("rejected_lines"),
        F.min(F.when(is_ok, F.col("date"))).alias("start_date"),
        F.max(F.when(is_ok, F.col("date"))).alias("end_date"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, to detect schema drift.

    Lines with invalid quoting or a field count that differs from the header are skipped.
    """
    is_data = F.col("line_no") > 1
    is_empty = F.col("field") == ""
    candidate_types = [
        F.when(F.bool_and(~is_data | is_empty | matches_type), type_name)
        for type_name, matches_type in type_inference_checks("field").items()
    ]
    return (
        lines.withColumn("fields", split_fields(F.col("text")))
        .select(
            "file_name",
            "line_no",
            "names",
            F.posexplode(F.when(_matches_header_width(), F.col("fields"))).alias(
                "index", "field"
            ),
        )
        .groupBy(
            "file_name",
            (F.col("index") + 1).alias("position"),
            F.get("names", "index").alias("column_name"),
        )
        .agg(
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            F.count_if(is_data & ~is_empty).alias("present"),
            F.count_if(is_data & is_empty).alias("missing"),
        )
    )
