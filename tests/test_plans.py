"""Test the utilities for large and skewed data, and the physical plans of the main queries."""

import math
import random
import statistics
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from floorsmith import numerics
from floorsmith.functions.rewards import mean_sort_key
from floorsmith.operators.propensity import logged_floor_cells
from floorsmith.plans import joins, materialize
from floorsmith.plans.concurrency import run_concurrently
from floorsmith.plans.joins import broadcast_if_small, salted_join, distinct_anti_join
from floorsmith.plans.materialize import create_local_dataframe, pin, get_shared_folder
from floorsmith.plans.median import aggregate_with_median
from floorsmith.plans.ordering import with_previous, with_rank
from floorsmith.queries import evaluation, feedback, inputs, scheduling, training
from tests.support import assert_same_rows, to_sorted_rows


@pytest.fixture
def wide_spark(spark):
    """Return a session with partition coalescing and auto-broadcast disabled to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def final_plan(capsys):
    def explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]

    return explain


def test_only_small_tables_are_broadcast(wide_spark, final_plan):
    df = wide_spark.range(10)
    small_df, large_df = (
        broadcast_if_small(wide_spark.range(size)) for size in (100, 100_001)
    )
    assert "BroadcastHashJoin" in final_plan(df.join(small_df, "id"))
    assert "Broadcast" not in final_plan(df.join(large_df, "id"))
    assert large_df.count() == 100_001


def test_pin_does_not_collect_table_above_byte_limit(spark):
    assert not pin(
        spark.range(40).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    ).isLocal()


@pytest.mark.parametrize(
    "holder", ["text", "array(text)", "map(id, named_struct('text', text))"]
)
def test_wide_rows_are_size_checked_before_collection(spark, monkeypatch, holder):
    wide_df = (
        spark.range(40)
        .selectExpr("id", "repeat('x', 1000 + id) AS text")
        .selectExpr(holder)
    )
    fetched_tables = []
    to_arrow = type(wide_df).toArrow

    def spy_to_arrow(df):
        fetched_tables.append(to_arrow(df))
        return fetched_tables[-1]

    monkeypatch.setattr(type(wide_df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(materialize, "SMALL_TABLE_BYTES", 10_000)
    assert materialize.fetch_if_small(wide_df) is None
    assert sum(table.nbytes for table in fetched_tables) < 1000


def test_pin_fully_collects_small_table_with_one_wide_row(spark):
    source_df = spark.range(4).selectExpr(
        "id AS `a.b`", "if(id > 0, repeat('x', 1 << 4 * id), null) x"
    )
    for df in (source_df, source_df.limit(2), source_df.filter("false")):
        pinned_df = pin(df)
        assert pinned_df.isLocal() and pinned_df.schema == df.schema
        assert sorted(pinned_df.collect()) == sorted(df.collect())


def test_hot_key_hash_collision_does_not_drop_or_duplicate_rows(
    wide_spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    # Hashing skips nulls, so (1, null) and (null, 1) have the same hash.
    key_exprs = "if(id % 3 = 0, null, 1) AS a", "if(id % 3 = 1, null, 1) AS b"
    df = wide_spark.range(90).selectExpr(*key_exprs, "id")
    counts_df = df.groupBy("a", "b").count()
    joined_df = salted_join(df, counts_df, ["a", "b"], "count")
    assert_same_rows(joined_df, df.join(counts_df, ["a", "b"], "left"))


def test_salted_join_reduces_skew_and_preserves_rows(wide_spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    df = wide_spark.range(8000).withColumn("key", F.expr("if(id < 7000, -1, id % 10)"))
    counts_df = df.groupBy("key").count()
    joined_df = salted_join(df, counts_df, ["key"], "count")
    assert_same_rows(joined_df, df.join(counts_df, "key"))
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("*")).collect()
    )
    assert max(size for _, size in partition_sizes) < 2000


def test_distinct_anti_join_keeps_minimum_of_non_key_columns(spark):
    incoming_df = create_local_dataframe(
        spark, [(1, 5), (2, 7), (2, 6), (3, None)], "key int, arrival int"
    )
    existing_df = create_local_dataframe(spark, [(1,), (1,), (4,)], "key int")
    assert to_sorted_rows(distinct_anti_join(incoming_df, existing_df, ["key"])) == [
        (2, 6),
        (3, None),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_rank_and_lag_are_correct_across_block_boundaries(wide_spark):
    df = wide_spark.range(500).withColumn("group", F.expr("if(id % 50 = 0, id % 3, 1)"))
    ids_by_group = {}
    for row_id, group in to_sorted_rows(df):
        ids_by_group.setdefault(group, []).append(row_id)
    expected_ranks = [
        (row_id, rank)
        for group in ids_by_group.values()
        for rank, row_id in enumerate(group)
    ]
    expected_lags = [
        pair for group in ids_by_group.values() for pair in zip(group, [None, *group])
    ]

    assert_same_rows(
        with_rank(df, ["id"], "rank", by=["group"]).drop("group"), expected_ranks
    )
    assert with_rank(df, ["id"], "rank").filter("rank != id").isEmpty()
    lagged_df = with_previous(df, ["id"], "previous", by=["group"])
    assert_same_rows(
        lagged_df.selectExpr("id", "previous.id AS previous"), expected_lags
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_median_is_exact_for_any_distribution(spark):
    rng = random.Random(1)
    groups = {
        "even": [rng.gauss(0, 1) for _ in range(400)],
        "outlier": [1 + rng.random() * 1e-7 for _ in range(300)] + [1e12],
        "two humps": [rng.random() + 1e6 * (n % 2) for n in range(200)],
        "mostly zero": [0.0] * 300 + [rng.gauss(0, 1) for _ in range(100)],
        "constant": [2.5] * 50,
        "infinite": [-math.inf, math.inf, math.inf] + [rng.random() for _ in range(20)],
        None: [1.0, 2.0, 4.0, 8.0, 16.0, 32.0],
        "tiny": [3.0, 4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_local_dataframe(spark, rows, "name string, value double")
    expected = [(name, statistics.median(values)) for name, values in groups.items()]
    assert_same_rows(
        aggregate_with_median(df, ["name"], "value", "median"), expected, 1e-15
    )


def test_mean_sort_key_orders_means_beyond_double_precision(spark):
    rows = [(50_000.0 * count + 1, count) for count in (10_000_000, 10_000_001)]
    assert len({total / count for total, count in rows}) == 1
    df = create_local_dataframe(spark, rows, "total double, size bigint")
    assert (
        df.orderBy(mean_sort_key(df.total, df.size), "size").first().size == 10_000_001
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_executor_code_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['floorsmith'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps([numerics.WeightMatrices, numerics.NormalEquations])
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_pricing_requests_adds_no_extra_shuffle(wide_spark, sample_dir, final_plan):
    plan = final_plan(scheduling.score_requests(wide_spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan


@pytest.mark.parametrize(
    "query",
    [
        evaluation.best_floor_per_slot,
        evaluation.policy_value_doubly_robust,
        evaluation.weekly_backtest,
        feedback.approx_context_counts,
        feedback.propensity_rule_comparison,
    ],
)
def test_plan_scans_log_once_without_cross_joins_or_python_udfs(
    wide_spark, sample_dir, final_plan, query
):
    plan = final_plan(query(wide_spark, sample_dir))
    assert plan.count("FileScan parquet [date") == 1
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.mark.parametrize(
    "query", [training.prepare_training, training.initial_training]
)
def test_query_reads_log_once_across_all_jobs(spark, sample_dir, monkeypatch, query):
    log_row_count = inputs.read_earlier_feedback(spark, sample_dir).count()
    rows_read = spark.sparkContext.accumulator(0)
    read_parquet = DataFrameReader.parquet

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count(reader, *paths):
        df = read_parquet(reader, *paths)
        return (
            df.mapInArrow(count_rows, df.schema) if "floor_feedback" in paths[0] else df
        )

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count)
    query(spark, sample_dir).toArrow()
    assert rows_read.value == log_row_count


def test_non_skewed_slots_are_shuffled_once(wide_spark, sample_dir, final_plan):
    cells = logged_floor_cells(inputs.read_earlier_feedback(wide_spark, sample_dir))
    assert final_plan(cells).count("Exchange hashpartitioning") == 1
    examples = training.prepare_training(wide_spark, sample_dir)
    assert final_plan(examples).count("Exchange hashpartitioning") == 1


def test_scan_prunes_unused_columns(spark, sample_dir, final_plan):
    plan = final_plan(feedback.weekday_audit(spark, sample_dir))
    assert "ReadSchema: struct<date:string,day:string>" in plan
