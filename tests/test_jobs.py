"""Tests for batch jobs: file I/O, idempotent reruns and failure recovery."""

import gzip
import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from floorsmith import FeatureRules
from floorsmith.analysis.policy_checks import find_policy_mismatches
from floorsmith.jobs import cycle, training
from floorsmith.jobs.history import RestatedFeedback, TrainingHistory
from floorsmith.jobs.ingestion import ExportStore
from floorsmith.jobs.publishing import (
    LiveFloors,
    exploration_record,
    publish_schedule,
    publish_slots,
)
from floorsmith.operators.cleaning import DateRange, clean_feedback
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.queries import inputs, sql
from floorsmith.schema import RAW_FEEDBACK_SCHEMA
from floorsmith.sources import stored_table
from floorsmith.sources.bundles import load_policy, open_bundle, save_bundle
from floorsmith.sources.exports import explode_file_lines, read_folder_lines
from floorsmith.sources.reports import read_csv, read_report
from floorsmith.sources.schedule_files import read_schedule_files
from floorsmith.sources.tables import table_path
from floorsmith.sources.versions import VersionStore
from tests.awkward_tables import EXPORTS, VALID_LINE, HEADER
from tests.support import Stopped, assert_matches_sql, to_sorted_rows, stopping_at

WEEK = DateRange(date(2023, 5, 22), date(2023, 5, 28))
SLOTS_SCHEMA = "adunit string, day int, hour int, upr double"

# Synthetic export with a byte order mark, reordered and extra columns, and a quoted field.
SMALL_CSV = (
    "\ufeffhour,note,upr,yield,fill_rate,date,adunit,day\n"
    '9,a,0.5,1,1,2023-05-27,"/1/AT_28"" a, b\\/top",5\n'
    '9,b,2,3,1,2023-05-27,"/1/AT_28"" a, b\\/top",5\n'
    "9,c,,3,1,2023-05-28,,6\n"
)


def test_csv_to_schedule_pipeline_uses_stored_rules(spark, tmp_path):
    report_path = tmp_path / "report.txt"
    bundles_dir = f"{tmp_path}/bundles"
    report_path.write_text(SMALL_CSV, encoding="utf-8")
    rules = FeatureRules(weekend_days=(5, 6), own_holidays=("2023-05-27",))
    initial = training.train_first_policy(spark, str(report_path), bundles_dir, rules)
    assert {name for name, count in initial.manifest["nulls"].items() if count} == {
        "adunit",
        "upr",
    }

    retrained = training.retrain(spark, str(report_path), str(report_path), bundles_dir)
    assert (retrained.version, open_bundle(spark, bundles_dir).rules) == (2, rules)
    assert to_sorted_rows(retrained.feature_vocab()) == to_sorted_rows(
        initial.feature_vocab()
    )

    published = publish_schedule(
        spark, str(report_path), bundles_dir, f"{tmp_path}/out"
    )
    assert published.path == f"{tmp_path}/out/floors_2023-05-27_2023-05-28.json"
    assert json.loads(Path(published.path).read_text()) == {
        '/1/AT_28" a, b\\/top': [[2.0]]
    }


def test_retrain_can_override_holiday_years(spark, sample_dir, tmp_path, caplog):
    report_path = str(tmp_path / "report.csv")
    bundles_dir = f"{tmp_path}/bundles"
    Path(report_path).write_text(
        f"{HEADER}\n{VALID_LINE.replace('2023-05-29', '2024-01-01')}\n"
    )
    publish_schedule(spark, report_path, sample_dir, f"{tmp_path}/out")
    assert "no public holidays in 2024" in caplog.text

    bundle = training.retrain(
        spark, report_path, report_path, bundles_dir, sample_dir, holiday_years=[2024]
    )
    assert bundle.rules.holiday_years == (2024,)
    assert bundle.trained_weights().filter("feature = 'is_holiday'").first().code == 1


def test_csv_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
    inferred_df, raw_df = (
        read_csv(spark, str(tmp_path), infer).rows for infer in (True, False)
    )
    assert dict(inferred_df.dtypes)["hour"] == "int"
    assert to_sorted_rows(clean_feedback(inferred_df)) == to_sorted_rows(
        clean_feedback(raw_df)
    )


def test_csv_files_with_different_headers_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("day,hour\n1,2\n")
    (tmp_path / "b.csv").write_text("hour,day\n2,1\n")
    (tmp_path / "c.csv").write_text("a.b,hour\nx,2\n")
    report_df = read_report(spark, str(tmp_path)).select("day", "hour", "`a.b`")
    assert to_sorted_rows(report_df) == [
        (None, "2", "x"),
        ("1", "2", None),
        ("1", "2", None),
    ]


def test_training_rejects_and_counts_malformed_lines(spark, tmp_path):
    # Synthetic malformed lines: a decimal comma, a truncated line and an unclosed quote.
    malformed_lines = [
        VALID_LINE.replace("0.5", "1,25"),
        VALID_LINE[:-4],
        f'"{VALID_LINE}',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\n".join([HEADER, VALID_LINE, *malformed_lines])
    )
    (tmp_path / "in/b.csv.gz").write_bytes(
        gzip.compress(EXPORTS["nested/reordered.csv"].encode())
    )
    (tmp_path / "in/c.csv").touch()
    bundle = training.train_first_policy(spark, f"{tmp_path}/in", f"{tmp_path}/bundles")
    assert bundle.manifest["rejected_lines"] == 3
    assert to_sorted_rows(bundle.action_vocab()) == [(0, 0.5), (1, 2.0)]


def test_load_record_includes_compressed_and_empty_exports(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a [1].CSV.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINE}".encode())
    )
    (tmp_path / "in/b é.csv").touch()
    store = ExportStore(spark, f"{tmp_path}/store")
    for _ in range(2):
        store.load_folder(f"{tmp_path}/in")
        assert [row[1:4] for row in to_sorted_rows(store.load_record())] == [
            (True, 1, 1),
            (False, 0, 0),
        ]


def test_uncommitted_bundle_is_never_loaded(spark, sample_dir, tmp_path):
    policy = load_policy(spark, sample_dir)
    bundles_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        open_bundle(spark, bundles_dir)
    first_bundle = save_bundle(policy, bundles_dir, note="first")
    with stopping_at("manifest.json"), pytest.raises(Stopped):
        save_bundle(policy, bundles_dir)

    assert open_bundle(spark, bundles_dir).manifest["note"] == "first"
    with pytest.raises(FileNotFoundError):
        open_bundle(spark, f"{bundles_dir}/v00000002")
    assert save_bundle(policy, bundles_dir).path == open_bundle(spark, bundles_dir).path
    reloaded = load_policy(spark, first_bundle.path)
    for table in ("weights", "feature_vocab", "action_vocab"):
        assert to_sorted_rows(getattr(reloaded, table)) == to_sorted_rows(
            getattr(policy, table)
        )


def test_policy_update_preserves_unaffected_weights(spark, awkward_dir, tmp_path):
    (tmp_path / "new.csv").write_text(
        f"{HEADER}\n{VALID_LINE}\n{VALID_LINE.replace('0.5', '0.6')}\n"
    )
    updated = training.update_policy(
        spark, f"{tmp_path}/new.csv", f"{tmp_path}/b", awkward_dir
    )
    before, after = (
        {
            row[:3]: str(row[3])
            for row in to_sorted_rows(policy.weights.filter("action != 5"))
        }
        for policy in (load_policy(spark, awkward_dir), updated.policy())
    )
    changed_keys = {key for key in after if after[key] != before.get(key)}
    assert before.keys() <= after.keys()
    assert len(changed_keys) == 14
    floor_by_action = dict(to_sorted_rows(updated.action_vocab()))
    assert {floor_by_action[action] for action, _, _ in changed_keys} == {0.5, 0.6}
    assert (
        find_policy_mismatches(updated.policy())
        .filter("problem = 'unknown_action'")
        .isEmpty()
    )


def test_best_penalty_is_saved_in_bundle_manifest(spark, awkward_dir, tmp_path):
    errors_df = training.tune_penalty(
        spark, *inputs.log_paths(awkward_dir), str(tmp_path), awkward_dir
    )
    (best_row,) = errors_df.filter("is_best").collect()
    assert (
        open_bundle(spark, str(tmp_path)).manifest["settings"]["penalty"]
        == best_row.penalty
    )


def test_extend_vocabulary_is_idempotent(spark, awkward_dir, tmp_path):
    log_paths = inputs.log_paths(awkward_dir)
    first_df = training.extend_vocabulary(
        spark, log_paths, str(tmp_path), base_path=awkward_dir
    )
    second_df = training.extend_vocabulary(spark, log_paths, str(tmp_path))
    assert not first_df.filter("is_new").isEmpty()
    assert to_sorted_rows(second_df) == to_sorted_rows(
        first_df.withColumn("is_new", F.lit(False))
    )


def test_schedule_is_replaced_atomically(spark, tmp_path):
    rows = [
        ("/a/b", 0, 10, 2.0),
        ("/a/b", 2, 0, 10.0),
        ("/a/b", 0, 2, 0.5),
        ("/c/d", 6, 23, 1.0),
    ]
    slots_df = create_local_dataframe(spark, rows, SLOTS_SCHEMA)
    schedule_path = Path(publish_slots(slots_df, WEEK, str(tmp_path)).path)
    expected = {"/a/b": [[0.5, 2.0], [10.0]], "/c/d": [[1.0]]}
    assert json.loads(schedule_path.read_text()) == expected

    failing_df = slots_df.repartition(2).filter(
        F.assert_true(F.col("day") + F.rand() < 6).isNull()
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        publish_slots(failing_df, WEEK, str(tmp_path))
    assert json.loads(schedule_path.read_text()) == expected

    publish_slots(slots_df.limit(0), WEEK, str(tmp_path))
    assert json.loads(schedule_path.read_text()) == {}
    assert [path for path in tmp_path.iterdir() if path.suffix != ".crc"] == [
        schedule_path
    ]


def test_exploration_record_matches_published_schedule(spark, awkward_dir, tmp_path):
    paths = table_path(awkward_dir, "floor_requests"), awkward_dir, str(tmp_path)
    published = publish_schedule(spark, *paths, dense=True, exploration_rate=0.5)
    schedule = json.loads(Path(published.path).read_text(encoding="utf-8"))
    recorded_rows = (
        exploration_record(spark, str(tmp_path), published.dates).read().collect()
    )
    assert all(
        schedule[row.adunit][row.day][row.hour] == row.upr for row in recorded_rows
    )
    assert any(row.upr != row.greedy_upr for row in recorded_rows)

    publish_schedule(spark, *paths, dense=True, exploration_rate=0.5)
    assert json.loads(Path(published.path).read_text(encoding="utf-8")) == schedule


@pytest.mark.parametrize("indent", [None, 2])
def test_reads_externally_written_schedules(spark, tmp_path, indent):
    schedule = {'{a",': [[1.0, None], []], "b": []}
    schedule_path = tmp_path / "other_2023-05-22_2023-05-28.json"
    schedule_path.write_text(json.dumps(schedule, indent=indent))
    schedule_df = read_schedule_files(
        spark, [str(schedule_path)], whole_files=bool(indent)
    )
    assert to_sorted_rows(schedule_df) == sorted(
        (*WEEK, *entry) for entry in schedule.items()
    )


def test_interrupted_cycle_resumes_without_repeating_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    bundles_dir = f"{tmp_path}/bundles"
    output_dir = tmp_path / "out"
    requests_path = table_path(awkward_dir, "floor_requests")

    def run_cycle():
        paths = (
            *inputs.log_paths(awkward_dir),
            requests_path,
            bundles_dir,
            str(output_dir),
            awkward_dir,
        )
        return cycle.run_weekly_cycle(spark, "w22", *paths)

    with stopping_at("/slots/"), pytest.raises(Stopped):
        run_cycle()
    monkeypatch.delattr(cycle, "retrain")
    with stopping_at("receipt.json"), pytest.raises(Stopped):
        run_cycle()
    monkeypatch.delattr(cycle, "scheduled_slots")
    result = run_cycle()
    monkeypatch.delattr(cycle, "publish_slots")

    assert to_sorted_rows(run_cycle().slots) == to_sorted_rows(result.slots)
    assert [version.path for version in VersionStore(spark, bundles_dir)] == [
        result.bundle.path
    ]
    (schedule_path,) = output_dir.glob("*.json")
    receipt = json.loads((output_dir / "runs/w22/receipt.json").read_text())
    assert (receipt["schedule_path"], receipt["bundle_version"]) == (
        str(schedule_path),
        1,
    )
    schedule = json.loads(schedule_path.read_text(encoding="utf-8"))
    published_floors = [
        upr for adunit in sorted(schedule) for day in schedule[adunit] for upr in day
    ]
    assert published_floors == [row[4] for row in to_sorted_rows(result.slots)]


def test_interrupted_upsert_leaves_live_floors_readable(spark, tmp_path):
    live_floors = LiveFloors(spark, str(tmp_path))
    live_floors.upsert(
        create_local_dataframe(
            spark, [("/a", 0, 0, 1.0), ("/a", 0, 1, 1.0)], SLOTS_SCHEMA
        )
    )
    before = to_sorted_rows(live_floors.read())
    updates_df = create_local_dataframe(
        spark, [("/a", 0, 1, 2.0), ("/b", 0, 0, 3.0)], SLOTS_SCHEMA
    )
    with stopping_at("manifest.json"), pytest.raises(Stopped):
        live_floors.upsert(updates_df)
    assert to_sorted_rows(live_floors.read()) == before

    live_floors.upsert(updates_df)
    assert [row[3::2] for row in to_sorted_rows(live_floors.read())] == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]
    live_floors.upsert(updates_df)
    assert [row[3] for row in to_sorted_rows(live_floors.read())] == [1, 2, 3]


def test_incremental_history_merge_rewrites_only_affected_partitions(
    spark, awkward_dir, tmp_path
):
    history = TrainingHistory(spark, str(tmp_path))
    new_df = inputs.new_feedback(spark, awkward_dir)
    history.merge(inputs.read_earlier_feedback(spark, awkward_dir), origin="earlier")
    with stopping_at("manifest.json"), pytest.raises(Stopped):
        history.merge(new_df)
    history.merge(new_df)
    history.merge(new_df.filter("date LIKE '2023-05%'"))
    assert_matches_sql(
        history.read(), awkward_dir, sql.load_statement("merge_feedback")
    )
    assert all(
        "=2023-05" in path.name for path in tmp_path.glob("v00000004/rows/part=*")
    )

    row = VALID_LINE.replace("2023-05-29", "2023-04-03").split(",")
    history.merge(create_local_dataframe(spark, [row], RAW_FEEDBACK_SCHEMA))
    rewritten = [
        path.parent.name for path in tmp_path.glob("v00000005/rows/*/*.parquet")
    ]
    assert rewritten == ["part=2023-04-03"]

    all_dirs = {str(path) for path in tmp_path.glob("v*/rows/part=*")}
    active_dirs = {
        str(Path(urlparse(uri).path).parent) for uri in history.read().inputFiles()
    }
    assert (
        set(stored_table.find_expired_folders(spark, str(tmp_path), 1))
        == all_dirs - active_dirs
    )
    retained_dirs = {f"{tmp_path}/v00000003/rows/part=2023-04-03"}
    assert (
        set(stored_table.find_expired_folders(spark, str(tmp_path), 2))
        == all_dirs - active_dirs - retained_dirs
    )


def test_upsert_handles_duplicate_and_out_of_order_restatements(
    spark, awkward_dir, tmp_path
):
    table = RestatedFeedback(spark, str(tmp_path), period="week")
    new_df = inputs.new_feedback(spark, awkward_dir)
    is_late = F.col("delivered_at") > F.lit("2023-05-10").cast("timestamp_ntz")
    earlier_df = inputs.read_earlier_feedback(spark, awkward_dir)
    for batch_df in (
        new_df.filter(is_late),
        earlier_df,
        new_df.filter(~is_late),
        new_df.filter(is_late),
    ):
        table.upsert(batch_df)
    assert_matches_sql(
        table.read(), awkward_dir, sql.load_statement("upsert_restated_feedback")
    )


def test_appends_are_compacted_and_can_be_replayed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 1)
    table = stored_table.StoredTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        appended_df = table.append_unseen(spark.range(batch_id + 1), ["id"], batch_id)
        assert to_sorted_rows(appended_df) == [(batch_id,)]
    assert to_sorted_rows(table.read()) == to_sorted_rows(spark.range(5))
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) == 2


def test_compaction_aggregates_earlier_batches_into_one_directory(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    schema = "id bigint, n bigint"
    table = stored_table.StoredTable(spark, str(tmp_path), schema, fold=sum_by_id)
    for batch_id in range(18):
        table.append(create_local_dataframe(spark, [(0, 1)], schema), batch_id)
    assert to_sorted_rows(table.read()) == [(0, 18)]
    assert to_sorted_rows(
        spark.read.parquet(*table.read().inputFiles())
    ) == to_sorted_rows([(0, 1), (0, 17)])


def test_exports_are_loaded_exactly_once(spark, awkward_dir, tmp_path):
    store = ExportStore(spark, str(tmp_path))
    files_df = inputs.read_export_files(spark, awkward_dir)
    store.load_contents(files_df.filter("file_name < 'n'"))
    with stopping_at("manifest.json"), pytest.raises(Stopped):
        store.load_contents(files_df)
    store.load_contents(files_df)
    store.load_contents(files_df)

    assert_matches_sql(
        store.lines(), awkward_dir, sql.load_statement("ingest_feedback_files")
    )
    assert_matches_sql(
        store.load_record(), awkward_dir, sql.load_statement("stream_ingest_files")
    )
    assert store.feedback().count() == store.lines().filter("status = 'ok'").count()
    rejected_row = (
        store.quarantine().filter("file_name = 'plain.csv' AND line_no = 8").first()
    )
    assert (rejected_row.status, rejected_row.text) == (
        "bad_line",
        f"{VALID_LINE},extra",
    )


def test_lines_are_numbered_across_splits_and_chunks(spark, tmp_path):
    long_csv = "\r\n".join(
        [HEADER, *[f"{VALID_LINE}{n}" if n % 7 else "" for n in range(2500)]]
    )
    files = {name: text for name, text in EXPORTS.items() if text.strip("\ufeff")}
    files["long.csv"] = long_csv
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    relative_name = F.substring_index("file_name", f"{tmp_path.name}/", -1)
    scanned_df = read_folder_lines(session, str(tmp_path)).withColumn(
        "file_name", relative_name
    )
    exploded_df = explode_file_lines(
        create_local_dataframe(spark, files.items(), "file_name string, content string")
    )
    assert to_sorted_rows(scanned_df) == to_sorted_rows(exploded_df)
    numbered_df = exploded_df.filter("file_name = 'long.csv'").select("line_no", "text")
    assert to_sorted_rows(numbered_df) == [
        pair for pair in enumerate(long_csv.splitlines(), 1) if pair[1]
    ]
