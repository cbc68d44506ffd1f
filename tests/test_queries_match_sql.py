"""Test that each query with a reference SQL statement matches its columns, types and rows."""

import pytest

from floorsmith.cli import discover_queries
from floorsmith.queries import sql
from tests.support import assert_matches_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", sql.list_statement_names())
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, sql.load_statement(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "best_floor_per_slot",
        "ingest_feedback_files",
        "policy_value_ips",
        "prepare_training",
        "schedule_compliance",
        "weekly_schedule",
    ],
)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, sql.load_statement(name)
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "custom_holiday_flags",
        "extend_feature_vocab",
        "floor_response_curve",
        "prediction_error_by_floor",
        "prepare_training",
        "schedule_changes",
        "schedule_compliance",
        "score_requests",
        "stream_request_outcomes",
        "top_floors_per_context",
        "upsert_restated_feedback",
    ],
)
def test_matches_sql_without_broadcast(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, sql.load_statement(name)
    )


@pytest.mark.parametrize(
    "name, key_columns", [("dedupe_slots", 3), ("collect_hourly", 2)]
)
def test_sorted_queries_return_rows_in_key_order(spark, awkward_dir, name, key_columns):
    keys = [row[:key_columns] for row in QUERIES[name](spark, awkward_dir).collect()]
    assert len(keys) > 100 and keys == sorted(keys)
