"""Parse, validate and deduplicate raw reports.

A value is *missing* if it is null or empty, and *malformed* if it is otherwise invalid for its
column. *Clean* rows contain no missing or malformed values and are deduplicated.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.parsing import (
    finite_or_null,
    parse_date,
    parse_number,
    parse_small_number,
    to_bounded_int,
)
from floorsmith.operators.extras import available_extra_features, with_extra_features
from floorsmith.schema import (
    DAYS_PER_WEEK,
    FEEDBACK_COLUMNS,
    HOURS_PER_DAY,
    REQUEST_COLUMNS,
)
from floorsmith.settings import DEFAULT_RULES, FeatureRules

_UPPER_BOUNDS = {"day": DAYS_PER_WEEK, "hour": HOURS_PER_DAY}


class DateRange(NamedTuple):
    """The first and last date of a report; both are None if it has no valid date."""

    start_date: date | None
    end_date: date | None

    def as_text(self) -> dict[str, str | None]:
        """Return both dates formatted as ``yyyy-MM-dd``."""
        return {name: day and day.isoformat() for name, day in self._asdict().items()}


def require_columns(report: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from the report."""
    missing = [name for name in columns if name not in report.columns]
    if missing:
        raise ValueError(
            f"required columns {missing} are absent; found {report.columns}"
        )


def parse_report(
    report: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``columns`` into typed values, replacing missing or malformed values with null.

    Columns may be strings or already typed; both get the same range checks. Columns in ``keep``
    are passed through unchanged.
    """
    require_columns(report, [*columns, *keep])
    dtypes = dict(report.dtypes)
    # Spark prunes generator inputs by position, and gets the positions wrong if one is constant.
    # Select the passthrough columns first so that they cannot be pruned by mistake.
    typed_df = report.select(*keep, *columns).withColumns(
        {name: _parse_column(name, dtypes[name]) for name in columns}
    )
    if any(dtypes[name] == "string" for name in columns if name != "adunit"):
        # Use a generator to block predicate pushdown. Filters pushed through a plain projection
        # would parse every string again.
        typed_df = typed_df.selectExpr(
            f"inline(array(struct({', '.join(columns)})))", *keep
        )
    return typed_df.withColumns(
        {name: _validate_column(name) for name in columns}
    ).select(*columns, *keep)


def _parse_column(name: str, data_type: str) -> Column:
    if name == "adunit":
        return F.expr("string(adunit)")
    if data_type != "string":
        return F.col(name).cast("date" if name == "date" else "double")
    if name == "date":
        return parse_date(name)
    return (
        parse_small_number(name, _UPPER_BOUNDS[name])
        if name in _UPPER_BOUNDS
        else parse_number(name)
    )


def _validate_column(name: str) -> Column:
    if name == "adunit":
        return F.expr("CASE WHEN adunit != '' THEN adunit END")
    if name == "date":
        return F.col(name)
    return (
        to_bounded_int(name, _UPPER_BOUNDS[name])
        if name in _UPPER_BOUNDS
        else finite_or_null(F.col(name))
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def parse_valid_rows(
    report: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the report and keep rows where all ``columns`` are valid, without deduplicating."""
    return parse_report(report, columns, keep).filter(all_not_null(columns))


def typed_feedback(*logs: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Union the valid feedback rows, with the configured extra features, without deduplicating."""
    parsed_dfs = [
        parse_valid_rows(
            with_extra_features(log, rules), FEEDBACK_COLUMNS, rules.extra_features
        )
        for log in logs
    ]
    return reduce(DataFrame.unionByName, parsed_dfs)


def clean_feedback(*logs: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid rows of one or more feedback logs, deduplicated across all logs.

    Extra features are part of the deduplication key; other additional columns are ignored.
    """
    return typed_feedback(*logs, rules=rules).distinct()


def clean_requests(
    requests: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid, deduplicated requests with the extra features available in the report."""
    extras = available_extra_features(requests, rules)
    return parse_valid_rows(
        with_extra_features(requests, rules), REQUEST_COLUMNS, extras
    ).distinct()


def initial_training_rows(feedback: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the initial training set, keeping duplicates and deriving ``day`` from ``date``."""
    columns = [name for name in FEEDBACK_COLUMNS if name != "day"]
    valid_df = parse_valid_rows(feedback, columns, keep)
    return valid_df.withColumn("day", F.weekday("date")).select(
        *FEEDBACK_COLUMNS, *keep
    )


def rows_after(
    df: DataFrame, history_df: DataFrame, date_col: str = "last_date"
) -> DataFrame:
    """Return rows after the latest date in ``history_df``, for use as an out-of-time test set."""
    cutoff = history_df.agg(F.max(date_col).cast("string")).first()[0]
    return (
        df if cutoff is None else df.filter(F.col("date") > F.lit(cutoff).cast("date"))
    )


def report_dates(*reports: DataFrame) -> DataFrame:
    """Return the distinct valid dates in the reports, ignoring all other columns."""
    for report in reports:
        require_columns(report, ["date"])
    date_dfs = [
        parse_valid_rows(report.select("date").distinct(), ["date"])
        for report in reports
    ]
    return reduce(DataFrame.unionByName, date_dfs).distinct()


def date_bounds(*reports: DataFrame) -> DataFrame:
    """Return one row with the ``start_date`` and ``end_date`` of the unfiltered reports."""
    return report_dates(*reports).agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date")
    )


def date_range(*reports: DataFrame) -> DateRange:
    """Collect :func:`date_bounds` as Python dates."""
    return DateRange(*date_bounds(*reports).first())
