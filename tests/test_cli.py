"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from floorsmith.cli import main, discover_queries
from floorsmith.sources.bundles import open_bundle
from floorsmith.streaming.ingestion import ExportLoader
from floorsmith.streaming.launch import STREAMING_JOBS
from tests.awkward_tables import VALID_LINE, HEADER, HOT_UNIT


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to a temp directory with a synthetic CSV export."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in/log.csv").write_text(
        f"{HEADER},device\n{VALID_LINE},phone\nbroken\n"
    )

    def run_command(command, status=0):
        capsys.readouterr()
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_train_then_cycle_publishes_schedule(run, tmp_path):
    trained = run("train --feedback @in --bundles @bundles --penalty 5")
    assert trained["settings"]["penalty"] == 5
    summary = run(
        "cycle --run-id w1 --earlier @in --new @in --requests @in --bundles @bundles --output @out"
    )
    assert summary["bundle"] == f"{tmp_path}/bundles/v00000002"
    with open(summary["schedule"], encoding="utf-8") as file:
        assert json.load(file) == {HOT_UNIT: [[0.5]]}


def test_publish_and_validate_policy_with_extra_features(run):
    run("train-on-exports --exports @in --bundles @bundles")
    assert (
        run("publish --requests @in --bundles @bundles --output @out")["end_date"]
        == "2023-05-29"
    )
    assert run("validate --bundles @bundles", status=1) == {
        "problems": {"unweighted_code": 31}
    }


def test_external_learner_round_trip(run, sample_dir, tmp_path):
    bundle_args = f"--bundles {sample_dir}"
    assert (
        run(f"export-training --feedback @in {bundle_args} --output @labelled")[
            "examples"
        ]
        == 1
    )
    assert run(f"export-requests --requests @in {bundle_args} --output @keyed") == {
        "examples": 1
    }
    (tmp_path / "picks.csv").write_text(f"action,{HEADER}\n3,{VALID_LINE}\n")
    input_args = f"--requests @in --predictions @picks.csv {bundle_args}"
    summary = run(f"publish-predictions {input_args} --output @out --prefix theirs")
    assert summary["schedule"] == f"{tmp_path}/out/theirs_2023-05-29_2023-05-29.json"
    assert summary["fallbacks"] == {}


def test_retrain_uses_extended_vocabulary(run, spark, sample_dir):
    log_args = "--earlier @in --new @in"
    assert run(f"extend-vocabulary {log_args} --base {sample_dir} --output @vocab") == {
        "added": 1
    }
    retrained = run(f"retrain {log_args} --base @vocab --bundles @bundles")
    weights_df = open_bundle(spark, retrained["bundle"]).described_weights()
    assert weights_df.filter("feature = 'page_type'").first().value == "AT_cars"


def test_ingest_merge_train_pipeline(run):
    for _ in range(2):
        assert run("ingest --exports @in --output @store") == {
            "files": 1,
            "ok_lines": 1,
            "rejected_lines": 1,
        }
        assert run("merge --feedback @store --output @history") == {"rows": 1}
    assert not any(
        run("train --feedback @history --bundles @bundles")["nulls"].values()
    )


def test_stream_ingests_exports_from_directory(run, spark, tmp_path):
    run("stream ingest --exports @in --output @job")
    (tmp_path / "in/next.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
    run("stream ingest --exports @in --output @job")
    store = ExportLoader(spark, f"{tmp_path}/job").store
    assert (store.feedback().count(), store.quarantine().count()) == (2, 1)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_starts_from_paths_and_reports_missing_path(
    run, sample_dir, tmp_path, job
):
    (tmp_path / "idle").mkdir()
    source_args = "--exports @idle --feedback @idle --requests @idle"
    run(
        f"stream {job} {source_args} --earlier @in --bundles {sample_dir} --output @job"
    )
    assert (tmp_path / "job/checkpoint").is_dir()
    with pytest.raises(ValueError, match="needs the path"):
        run(f"stream {job} --output @job")


def test_query_writes_parquet_result(run, spark, sample_dir):
    summary = run(f"query holiday_calendar --data {sample_dir} --output @result")
    assert spark.read.parquet(summary["result"]).count() == 22


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(
        discover_queries()
    )
