"""Tests for parsing and cleaning report values. All malformed values are synthetic."""

import math
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floorsmith.operators.cleaning import (
    clean_feedback,
    clean_requests,
    date_range,
    initial_training_rows,
    parse_report,
)
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.schema import FEEDBACK_SCHEMA, RAW_FEEDBACK_SCHEMA, RAW_REQUESTS_SCHEMA
from tests.support import to_sorted_rows


def parse_column_values(spark, column, texts):
    report_df = create_local_dataframe(
        spark, [(text, text) for text in texts], f"{column} string, text string"
    )
    return {
        text: value
        for value, text in parse_report(report_df, [column], keep=["text"]).collect()
    }


def test_parses_numbers(spark):
    valid = {
        "7": 7,
        "07": 7,
        "7.": 7,
        ".5": 0.5,
        " +0.50 ": 0.5,
        "-1.5e-05": -1.5e-05,
        "2E3": 2000,
    }
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1,25",
        "87%",
        "1d",
        "0x1p3",
        "1e999",
        "\t1",
        "1\n",
        "٣",
    ]
    assert parse_column_values(spark, "upr", [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parses_hours_as_integers_from_0_to_23(spark):
    valid = {"0": 0, "-0": 0, "07": 7, "7.0": 7, " 23 ": 23, "1e1": 10}
    invalid = ["24", "-1", "7.5", "9am", "99999999999999", "1e999"]
    assert parse_column_values(spark, "hour", [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parses_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), " 2023-04-01 ": date(2023, 4, 1)}
    invalid = [
        "2023-02-29",
        "2023-4-1",
        "2023-04",
        "27/02/2023",
        "2023-04-01 00:00",
        "0000-01-01",
    ]
    assert parse_column_values(spark, "date", [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("0123456789" + ".eE+- \tdfxN,", max_size=5), min_size=100, max_size=150
    )
)
def test_number_parsing_matches_decimal_grammar(spark, texts):
    def reference_parse(text):
        is_decimal = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    assert parse_column_values(spark, "yield", texts) == {
        text: reference_parse(text) for text in texts
    }


def test_deduplicates_rows_after_parsing(spark):
    equivalent_rows = [
        ("2023-04-03", "/a/b", "0", "7", "0", "2", "1"),
        (" 2023-04-03", "/a/b", "0.0", "07", "-0.0", "2.00", "1."),
    ]
    cleaned_df = clean_feedback(
        create_local_dataframe(spark, equivalent_rows, RAW_FEEDBACK_SCHEMA)
    )
    assert to_sorted_rows(cleaned_df) == [
        (date(2023, 4, 3), "/a/b", 0, 7, 0.0, 2.0, 1.0)
    ]


def test_validates_typed_input(spark):
    valid = (date(2023, 4, 3), "/a/b", 0, 7, 0.5, 2.0, 1.0)
    invalid = [
        (*valid[:3], 24, *valid[4:]),
        (*valid[:5], math.nan, 1.0),
        (valid[0], "", *valid[2:]),
    ]
    assert to_sorted_rows(
        clean_feedback(
            create_local_dataframe(spark, [valid, *invalid], FEEDBACK_SCHEMA)
        )
    ) == [valid]


def test_initial_training_keeps_duplicates_and_derives_weekday_from_date(spark):
    sunday_row = ("2023-04-16", "/a/b", "Sun", "2", "1", "1", "1")
    training_df = initial_training_rows(
        create_local_dataframe(spark, [sunday_row, sunday_row], RAW_FEEDBACK_SCHEMA)
    )
    assert [row.day for row in training_df.collect()] == [6, 6]


def test_date_range_includes_rows_dropped_by_cleaning(spark):
    rows = [
        ("2023-04-01", None, "5", "0"),
        ("2023-04-09", "/a", "6", "0"),
        ("x", "/a", "6", "0"),
    ]
    requests_df = create_local_dataframe(spark, rows, RAW_REQUESTS_SCHEMA)
    assert date_range(requests_df) == (date(2023, 4, 1), date(2023, 4, 9))
    assert date_range(requests_df.limit(0)) == (None, None)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match=r"\['hour'\] are absent"):
        clean_requests(
            create_local_dataframe(spark, [], RAW_REQUESTS_SCHEMA).drop("hour")
        )
