"""Test report queries on small tables against hand-calculated results."""

import math
from datetime import date, datetime

import pytest

from floorsmith.queries import evaluation, scheduling
from tests.awkward_tables import HOT_UNIT, write_tables
from tests.support import assert_same_rows

WEEK = date(2023, 3, 6), date(2023, 3, 12)


def make_feedback_row(upr, reward, week_start="2023-03-06", hour=9):
    return week_start, HOT_UNIT, "0", str(hour), str(upr), str(reward), "1"


@pytest.fixture
def two_contexts(tmp_path):
    """Policy picks floor 2 with predicted reward 5. Propensity is 1/4 at hour 9, 0 at hour 10."""
    feedback = [
        make_feedback_row(1, 1),
        make_feedback_row(1, 2),
        make_feedback_row(1, 3),
        make_feedback_row(2, 6),
        make_feedback_row(2, 6),
    ]
    feedback += [make_feedback_row(7, 8, hour=10)]
    tables = {
        "floor_feedback": feedback,
        "action_vocab": [(0, 1.0), (1, 2.0)],
        "policy_weights": [(1, "intercept", 0, -5.0)],
    }
    return write_tables(tmp_path, tables)


def test_inverse_propensity_value(spark, two_contexts):
    ips = 6 * 4 / 5
    in_vocab_weighted_reward = (1 + 2 + 3) * 4 / 3 + 6 * 4
    epsilon_greedy_value = 0.4 * ips + 0.6 * in_vocab_weighted_reward / (2 * 5)
    expected = [("AT_cars", 5, 1, 20 / 5, ips, 6.0, 4 / 5, epsilon_greedy_value)]
    assert_same_rows(evaluation.policy_value_ips(spark, two_contexts), expected)


def test_doubly_robust_value(spark, two_contexts):
    expected = [(HOT_UNIT, 5, 1, 20 / 5, 5.0, 5 + (6 - 5) * 4 / 5)]
    assert_same_rows(
        evaluation.policy_value_doubly_robust(spark, two_contexts), expected
    )


def test_backtest_uses_only_prior_weeks(spark, tmp_path):
    # Floor 2 has the best mean reward after week 1 (4 vs 3), and floor 1 after week 2 (5 vs 3).
    feedback = [make_feedback_row(1, 3), make_feedback_row(2, 4)]
    feedback += [
        make_feedback_row(1, 7, "2023-03-13"),
        make_feedback_row(2, 2, "2023-03-13"),
        make_feedback_row(1, 9, "2023-03-13", 10),
    ]
    feedback += [make_feedback_row(2, 8, "2023-03-20")]
    expected = [
        (date(2023, 3, 6), 2, 0, 0, None, None),
        (date(2023, 3, 13), 3, 2, 1, 4.5, 2.0),
        (date(2023, 3, 20), 1, 1, 0, 8.0, None),
    ]
    data_dir = write_tables(tmp_path, {"floor_feedback": feedback})
    assert_same_rows(evaluation.weekly_backtest(spark, data_dir), expected)


def test_schedule_changes_compares_slots_by_position(spark, tmp_path):
    schedules = [
        (9, HOT_UNIT, *WEEK, datetime(2023, 3, 1), [[1.0, 2.0, 3.0, 4.0], [None]]),
        (
            2,
            HOT_UNIT,
            *WEEK,
            datetime(2023, 3, 2),
            [[1.5, 0.5, 3.0, math.nan], [7.0, 8.0]],
        ),
    ]
    expected = [
        (9, HOT_UNIT, None, 0, 0, 0, 4, 0, None),
        (2, HOT_UNIT, 9, 1, 1, 1, 2, 1, 1.5),
    ]
    data_dir = write_tables(tmp_path, {"published_schedules": schedules})
    assert_same_rows(scheduling.schedule_changes(spark, data_dir), expected)


def test_compliance_uses_schedule_effective_at_feedback_hour(spark, tmp_path):
    schedules = [
        (1, HOT_UNIT, *WEEK, datetime(2023, 3, 5), [[1.0] * 24]),
        (2, HOT_UNIT, *WEEK, datetime(2023, 3, 6, 1, 30), [[2.0, 2.0, 2.0]]),
    ]
    feedback = [
        make_feedback_row(1, 1, hour=1),
        make_feedback_row(2, 3, hour=2),
        make_feedback_row(1, 5, hour=2),
        make_feedback_row(1, 7, hour=3),
    ]
    feedback += [make_feedback_row(1, 9, "2023-03-13")]
    tables = {
        "published_schedules": schedules,
        "floor_feedback": feedback,
        "new_feedback": feedback[:1],
    }
    expected = [("followed", 2, 2.0), ("deviated", 1, 5.0)]
    expected += [("no_slot", 1, 7.0), ("no_schedule", 1, 9.0)]
    result_df = scheduling.schedule_compliance(spark, write_tables(tmp_path, tables))
    assert_same_rows(result_df.drop("adunit"), expected)


def test_holiday_conflict_cost_uses_selected_action(spark, tmp_path):
    # Floor 1 maps to two actions. The second is selected on non-holidays and costs -3 on holidays.
    weights = [
        (0, "intercept", 0, -1.0),
        (2, "intercept", 0, -4.0),
        (2, "is_holiday", 1, 1.0),
    ]
    tables = {
        "floor_requests": [
            (day, HOT_UNIT, "0", "9") for day in ("2023-05-22", "2023-05-29")
        ],
        "action_vocab": [(0, 1.0), (1, 2.0), (2, 1.0)],
        "policy_weights": [*weights, (1, "is_holiday", 1, -5.0)],
    }
    result_df = scheduling.holiday_slot_conflicts(spark, write_tables(tmp_path, tables))
    assert_same_rows(result_df, [(date(2023, 5, 29), HOT_UNIT, 0, 9, 2.0, 1.0, 2.0)])
