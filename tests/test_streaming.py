"""Test that streaming jobs match batch results for any arrival order, including after a crash."""

import random
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from floorsmith import schema
from floorsmith.learning.ridge import fit_policy
from floorsmith.queries import inputs, sql, streams
from floorsmith.sources import stored_table
from floorsmith.sources.bundles import load_policy
from floorsmith.sources.tables import read_stream
from floorsmith.sources.versions import VersionStore
from floorsmith.streaming.ingestion import ExportLoader, FeedbackDeduplicator
from floorsmith.streaming.launch import STREAMING_JOBS, Launch
from floorsmith.streaming.learning import OnlineLearner, PolicyRefresher
from floorsmith.streaming.monitors import DailyRewardMonitor, PropensityMonitor
from floorsmith.streaming.pricing import OutcomeTracker, SlotPricer
from floorsmith.streaming.runner import await_all
from tests.awkward_tables import VALID_LINE, generate_edge_case_rows, write_table
from tests.support import assert_matches_sql, assert_same_rows, stopping_at

SCHEMAS = {
    "new_feedback": schema.RAW_DELIVERIES_SCHEMA,
    "floor_requests": schema.RAW_REQUESTS_SCHEMA,
    "feedback_files": schema.EXPORT_FILES_SCHEMA,
}


class StreamingFileSource:
    """A file source that delivers an edge-case table in two batches, split randomly by default."""

    def __init__(self, spark, tmp_path, name, comes_first=None):
        rng = random.Random(5)
        self._name = name
        self._folder = tmp_path / name
        self._pieces = [[], []]
        for row in generate_edge_case_rows()[name]:
            self._pieces[
                comes_first(row) if comes_first else rng.random() < 0.5
            ].append(row)
        self._folder.mkdir()
        self.stream = read_stream(
            spark, str(self._folder), SCHEMAS[name], files_per_batch=1
        )

    def deliver(self):
        write_table(
            self._folder / f"{len(self._pieces)}.parquet",
            self._name,
            self._pieces.pop(),
        )


def run_with_crash_and_restart(run_job, *sources, crash_at="manifest.json"):
    """Process one micro-batch, crash just after the second is written to a table, then restart."""
    for source in sources:
        source.deliver()
    run_job()
    for source in sources:
        source.deliver()
    with stopping_at(crash_at, after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job()
    run_job()


def test_export_loader(spark, awkward_dir, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "feedback_files")
    job = ExportLoader(spark, f"{tmp_path}/job")
    run_with_crash_and_restart(lambda: await_all(job.start(source.stream)), source)
    assert_matches_sql(
        job.store.load_record(), awkward_dir, sql.load_statement("stream_ingest_files")
    )
    assert_matches_sql(
        job.store.lines(), awkward_dir, sql.load_statement("ingest_feedback_files")
    )


def test_deduplicator(spark, awkward_dir, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "new_feedback")
    history_df = inputs.read_earlier_feedback(spark, awkward_dir)
    job = FeedbackDeduplicator(spark, f"{tmp_path}/job")
    run_with_crash_and_restart(
        lambda: await_all(job.start(source.stream, history_df)), source
    )
    assert_matches_sql(
        job.read(), awkward_dir, sql.load_statement("stream_dedupe_feedback")
    )


def test_propensity_monitor(spark, awkward_dir, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "new_feedback")
    job = PropensityMonitor(spark, f"{tmp_path}/job")
    run_with_crash_and_restart(lambda: await_all(job.start(source.stream)), source)
    assert_matches_sql(
        job.read(), awkward_dir, sql.load_statement("stream_action_propensity")
    )


def test_daily_reward_monitor(spark, awkward_dir, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "new_feedback")
    job = DailyRewardMonitor(spark, f"{tmp_path}/job")
    run_with_crash_and_restart(lambda: await_all(job.start(source.stream)), source)
    assert_matches_sql(
        job.read(), awkward_dir, sql.load_statement("stream_daily_reward")
    )
    late_counts_df = (
        job.read().filter("late_rows > 0").select("adunit", "date", "late_rows")
    )
    assert_same_rows(job.late_rows().groupBy("adunit", "date").count(), late_counts_df)


def test_slot_pricer(spark, awkward_dir, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "floor_requests")
    job = SlotPricer(spark, f"{tmp_path}/job")
    policy = load_policy(spark, awkward_dir)
    run_with_crash_and_restart(
        lambda: await_all(job.start(source.stream, policy)), source
    )
    assert_matches_sql(
        job.read(), awkward_dir, sql.load_statement("stream_weekly_schedule")
    )


def test_outcome_tracker(spark, awkward_dir, tmp_path):
    request_source, feedback_source = (
        StreamingFileSource(spark, tmp_path, name)
        for name in ("floor_requests", "new_feedback")
    )
    job = OutcomeTracker(spark, f"{tmp_path}/job")
    policy = load_policy(spark, awkward_dir)
    run_with_crash_and_restart(
        lambda: await_all(
            job.start(request_source.stream, feedback_source.stream, policy)
        ),
        request_source,
        feedback_source,
        crash_at="/job/feedback/",
    )
    assert not job.read().isEmpty()
    assert_matches_sql(
        job.read(), awkward_dir, sql.load_statement("stream_request_outcomes")
    )


@pytest.mark.parametrize("crash_at", ["/pools/", "/totals/"])
def test_policy_refresher(spark, awkward_dir, tmp_path, crash_at):
    source = StreamingFileSource(spark, tmp_path, "new_feedback")
    vocab = inputs.feature_vocab(spark, awkward_dir)
    job = PolicyRefresher(vocab, f"{tmp_path}/job")
    run_with_crash_and_restart(
        lambda: await_all(job.start(source.stream)), source, crash_at=crash_at
    )
    batch_policy = fit_policy(inputs.read_clean_new_feedback(spark, awkward_dir), vocab)
    assert_same_rows(
        load_policy(spark, job.bundle_path).weights,
        batch_policy.weights.drop("examples"),
    )
    assert [
        version.manifest["batch_id"] for version in VersionStore(spark, job.bundle_path)
    ] == [1, 0]


def test_online_learner(spark, awkward_dir, tmp_path):
    source = StreamingFileSource(
        spark, tmp_path, "new_feedback", comes_first=lambda row: row[-1].month < 5
    )
    job = OnlineLearner(spark, f"{tmp_path}/job")
    policy = load_policy(spark, awkward_dir)
    run_with_crash_and_restart(
        lambda: await_all(job.start(source.stream, policy)),
        source,
        crash_at="/progress/",
    )
    columns = ["delivered_on", "examples", "loss", "progressive_loss"]
    single_batch_df = streams.stream_online_policy(spark, awkward_dir)
    assert_same_rows(job.progress().select(*columns), single_batch_df.select(*columns))


def test_online_learning_outperforms_stored_weights(spark, larger_dir):
    progress_df = streams.stream_online_policy(spark, larger_dir)
    loss_sums = [
        F.sum(F.col("examples") * F.col(name)) for name in ("loss", "stale_loss")
    ]
    online_loss, stale_loss = progress_df.agg(*loss_sums).first()
    assert online_loss < stale_loss


@pytest.mark.parametrize("job", sorted(STREAMING_JOBS.keys() - {"ingest"}))
def test_small_batch_reads_and_writes_few_stored_rows(
    spark, awkward_dir, tmp_path, job
):
    source_tables = {"feedback": "new_feedback", "requests": "floor_requests"}
    paths = {name: f"{tmp_path}/{name}" for name in source_tables}
    paths |= {"earlier": inputs.log_paths(awkward_dir)[0], "bundles": awkward_dir}

    def run_batch(batch, rows_by_table):
        for name, table in source_tables.items():
            write_table(
                tmp_path / name / f"{batch}.parquet", table, rows_by_table[table]
            )
        await_all(STREAMING_JOBS[job](Launch(spark, f"{tmp_path}/job", paths)))
        return set(tmp_path.glob("job/*/v*/rows/part=*"))

    def count_rows(partitions):
        # Exclude pools: they are bounded by vocabulary size, not history, and every refit reads them all.
        files = [
            file
            for partition in partitions
            for file in Path(partition).glob("*.parquet")
        ]
        return sum(
            pq.read_metadata(file).num_rows
            for file in files
            if "pools" not in file.parts
        )

    existing_partitions = run_batch("first", generate_edge_case_rows())
    row = (*VALID_LINE.split(","), datetime(2023, 5, 30))
    with mock.patch.object(
        stored_table, "read_parquet", wraps=stored_table.read_parquet
    ) as read_spy:
        written_partitions = (
            run_batch("second", dict.fromkeys(source_tables.values(), [row]))
            - existing_partitions
        )
    scanned_partitions = {
        partition for call in read_spy.call_args_list for partition in call.args[1]
    }
    assert 0 < count_rows(written_partitions) < 10
    assert count_rows(scanned_partitions) < count_rows(existing_partitions) / 10
    assert not list(tmp_path.glob("job/checkpoint/state"))
