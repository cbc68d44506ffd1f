"""Test floors chosen by exploration or an external model rather than the greedy policy."""

import json
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from floorsmith.jobs import cycle
from floorsmith.jobs.examples import attach_predictions, publish_predictions
from floorsmith.jobs.publishing import PublishedProbabilities
from floorsmith.operators import propensity
from floorsmith.operators.cleaning import clean_requests
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.queries import inputs, scheduling
from floorsmith.schema import RAW_FEEDBACK_SCHEMA, RAW_REQUESTS_SCHEMA
from floorsmith.sources.tables import read_table, table_path
from floorsmith.sources.versions import VersionStore
from tests.awkward_tables import HOT_UNIT, write_table, write_tables
from tests.support import Stopped, assert_same_rows, to_sorted_rows, stopping_at


def request(hour, day="2023-05-22"):
    return day, HOT_UNIT, "0", str(hour)


def test_attach_predictions_returns_one_row_per_request(spark, sample_dir):
    examples_df = scheduling.scoring_examples(spark, sample_dir)
    assert examples_df.select("example").distinct().count() < examples_df.count()
    predictions_df = examples_df.selectExpr("*", "hour AS action")
    joined_df = attach_predictions(
        examples_df, predictions_df, inputs.action_vocab(spark, sample_dir)
    )
    assert to_sorted_rows(joined_df.drop("upr", "problem")) == to_sorted_rows(
        predictions_df
    )


def test_invalid_predictions_fall_back_to_stored_policy(spark, tmp_path):
    holiday_request = request(2, "2023-05-29")
    actions = {0: [1, 1, None], 1: [1, 2], 2: [None], 3: [99], 9: [2]}
    predictions = [
        (*request(f"0{hour}"), action, 1.0)
        for hour in actions
        for action in actions[hour]
    ]
    tables = {
        "floor_requests": [*map(request, range(5)), request(0), holiday_request],
        "outside_predictions": [*predictions, (*holiday_request, 2, 1.0)],
        "action_vocab": [(0, 0.5), (1, 3.0), (2, 4.0)],
    }
    data_dir = write_tables(tmp_path, tables)
    paths = [
        table_path(data_dir, name) for name in ("floor_requests", "outside_predictions")
    ]
    published = publish_predictions(
        spark, *paths, data_dir, f"{data_dir}/out", "theirs"
    )
    assert (
        published.publication.path
        == f"{data_dir}/out/theirs_2023-05-22_2023-05-29.json"
    )
    schedule = json.loads(Path(published.publication.path).read_text())
    assert schedule == {HOT_UNIT: [[3.0, 0.5, 0.5, 0.5, 0.5]]}
    expected_reasons = [
        (1, "conflicting"),
        (2, "missing"),
        (3, "unknown"),
        (4, "missing"),
    ]
    assert (
        to_sorted_rows(published.fallbacks.select("hour", "problem"))
        == expected_reasons
    )

    requests_df, *other_dfs = (read_table(spark, data_dir, name) for name in tables)
    with pytest.raises((Py4JJavaError, PySparkException), match="conflicting actions"):
        attach_predictions(
            clean_requests(requests_df), *other_dfs, strict=True
        ).collect()


@pytest.mark.parametrize("hot_slot_rows", [propensity.HOT_SLOT_ROWS, 1])
def test_recorded_probabilities_override_empirical_propensities(
    spark, monkeypatch, hot_slot_rows
):
    monkeypatch.setattr(propensity, "HOT_SLOT_ROWS", hot_slot_rows)
    earlier_request = request(9, "2023-05-15")
    feedback_rows = [(*request(9), "1", "1", "1")] * 2 + [
        (*earlier_request, "1", "1", "1")
    ]
    feedback_rows += [(*request(9), "2", value, "1") for value in ("1", "2")]
    floor_probabilities = [
        ("1.0", 0.05),
        ("1", 0.1),
        ("1", 1.5),
        ("2", 0.0),
        ("3", 0.2),
    ]
    probability_rows = [(*request("09"), *entry) for entry in floor_probabilities]
    cells = propensity.logged_floor_cells(
        create_local_dataframe(spark, feedback_rows, RAW_FEEDBACK_SCHEMA),
        record=create_local_dataframe(
            spark,
            probability_rows,
            f"{RAW_REQUESTS_SCHEMA}, upr string, probability double",
        ),
    )
    expected = [(1.0, 1, 0.1, 10.0), (1.0, 1, 0.5, 2.0), (2.0, 2, 0.5, 4.0)]
    assert_same_rows(
        cells.select("upr", "examples", "action_probability", "importance"), expected
    )


def test_exploration_cycle_resumes_and_next_cycle_uses_recorded_probabilities(
    spark, tmp_path
):
    feedback_rows = [(*request(0, "2023-05-15"), upr, upr, "1") for upr in "123"]
    requests = [request(hour) for hour in range(24)]
    data_dir = write_tables(
        tmp_path, {"floor_feedback": feedback_rows, "floor_requests": requests}
    )
    paths = (
        *inputs.log_paths(data_dir),
        table_path(data_dir, "floor_requests"),
        f"{data_dir}/bundles",
    )

    def run_cycle(run_id, output="out"):
        options = {"base_path": data_dir, "exploration_rate": 0.6, "prefix": "trial"}
        return cycle.run_weekly_cycle(
            spark, run_id, *paths, f"{data_dir}/{output}", **options
        )

    for stage in ("/slots/", "/probabilities/"):
        with stopping_at(stage, after=True), pytest.raises(Stopped):
            run_cycle("w1")
    first_run = run_cycle("w1")
    slots = sorted(first_run.slots.collect())
    assert first_run.schedule_path == f"{data_dir}/out/trial_2023-05-22_2023-05-22.json"
    schedule = json.loads(Path(first_run.schedule_path).read_text())
    assert schedule == {HOT_UNIT: [[slot.upr for slot in slots]]}
    assert {(s.upr, round(s.probability, 9)) for s in slots} == {
        (1, 0.2),
        (2, 0.2),
        (3, 0.6),
    }
    expected = [
        (date(2023, 5, 22), *slot[:3], slot.upr, slot.probability) for slot in slots
    ]
    assert (
        to_sorted_rows(PublishedProbabilities(spark, f"{data_dir}/out").read())
        == expected
    )
    for name in ("bundles", "out/probabilities"):
        assert len(list(VersionStore(spark, f"{data_dir}/{name}"))) == 1

    outcomes = [
        (*request(slot.hour), str(slot.upr), str(slot.hour), "1") for slot in slots
    ]
    write_table(tmp_path / "new_feedback.parquet", "new_feedback", outcomes)
    recorded_bundle = run_cycle("w2").bundle
    empirical_bundle = run_cycle("w3", output="elsewhere").bundle
    assert to_sorted_rows(recorded_bundle.trained_weights()) != to_sorted_rows(
        empirical_bundle.trained_weights()
    )
