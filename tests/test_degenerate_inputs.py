"""Tests for empty input tables and for empty or ambiguous policies."""

import pytest

from floorsmith.cli import discover_queries
from floorsmith.queries import sql
from tests.awkward_tables import HOT_UNIT, generate_edge_case_rows, write_tables
from tests.support import assert_matches_sql, to_sorted_rows

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "name",
    [
        "adunit_floor_effects",
        "adunit_hour_clusters",
        "adunit_reward_model",
        "device_schedules",
        "explore_and_publish",
        "floor_shortlist",
        "initial_training",
        "merge_feedback",
        "propensity_model",
        "publish_outside_predictions",
        "retrain_and_publish",
        "schedule_json_export",
        "stream_online_policy",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert to_sorted_rows(QUERIES[name](spark, empty_dir)) == []


def test_summary_queries_return_rows_for_empty_input(spark, empty_dir):
    assert to_sorted_rows(QUERIES["approx_context_counts"](spark, empty_dir)) == [
        ("all", 0, 0, 0, 0)
    ]
    penalty_rows = to_sorted_rows(QUERIES["ridge_penalty_search"](spark, empty_dir))
    assert [row[1:] for row in penalty_rows] == [(0, None, None, False)] * 5
    for name in ("input_summary", "null_counts"):
        assert_matches_sql(
            QUERIES[name](spark, empty_dir), empty_dir, sql.load_statement(name)
        )


def test_requests_stay_unpriced_if_no_floor_is_eligible(spark, tmp_path):
    request = ("2023-03-06", HOT_UNIT, "0", "9")
    tables = {
        "floor_requests": [request],
        "floor_feedback": [(*request, "1", "1", "1")],
    }
    choices_df = QUERIES["guarded_floor_choices"](spark, write_tables(tmp_path, tables))
    assert to_sorted_rows(choices_df) == [(0, 9, 0, 0, -1, -1, 1, None, None)]


@pytest.mark.parametrize(
    "name", ["action_vocab_changes", "encode_actions", "prediction_error_by_floor"]
)
def test_duplicate_floor_resolves_to_lowest_action(spark, awkward_dir, tmp_path, name):
    tables = generate_edge_case_rows()
    tables["action_vocab"] = [*tables["action_vocab"], (5, 2.0)]
    result_df = QUERIES[name](spark, write_tables(tmp_path, tables))
    assert_matches_sql(result_df, awkward_dir, sql.load_statement(name))
