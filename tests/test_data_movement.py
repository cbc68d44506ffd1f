"""Tests for shuffle counts in job plans and for consistent results with hot keys."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from floorsmith.jobs import history
from floorsmith.operators import hot_keys, propensity
from floorsmith.plans import materialize
from floorsmith.queries import (
    evaluation,
    feedback,
    inputs,
    models,
    scheduling,
    sql,
    stages,
)
from tests.support import assert_matches_sql, assert_same_rows, to_sorted_rows


@pytest.fixture
def session(spark):
    """Return a session with AQE and auto-broadcast joins disabled, so plans show every shuffle."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the input column names of each shuffle in a DataFrame's plan."""

    def get_shuffle_columns(df):
        capsys.readouterr()
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


@pytest.fixture
def checkpointed(session, monkeypatch):
    """Capture the DataFrames checkpointed during a test."""
    dfs, df_class = [], type(session.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or checkpoint(df)
    )
    return dfs


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written during a test."""
    dfs, original_init = [], DataFrameWriter.__init__

    def capture_and_init(writer, df):
        dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_and_init)
    return dfs


def test_large_exploration_record_shares_log_shuffle(
    session, awkward_dir, shuffles, monkeypatch
):
    monkeypatch.setattr(materialize, "SMALL_TABLE_ROWS", 1)
    log_df = inputs.read_earlier_feedback(session, awkward_dir)
    exploration_df = log_df.selectExpr("*", "pmod(hash(yield), 4) / 2 AS probability")
    cells_df = propensity.logged_floor_cells(log_df, record=exploration_df)
    assert len(shuffles(cells_df)) == 1

    expected = to_sorted_rows(cells_df)
    monkeypatch.setattr(propensity, "HOT_SLOT_ROWS", 5)
    assert_same_rows(
        propensity.logged_floor_cells(log_df, record=exploration_df), expected
    )


def test_adunit_counts_are_not_shuffled_per_context(session, awkward_dir, shuffles):
    shuffle_columns = shuffles(models.propensity_model(session, awkward_dir))
    context_shuffles = [
        columns for columns in shuffle_columns if "test_rows" in columns
    ]
    assert any("_counts2" in columns for columns in context_shuffles)
    assert not any("_counts0" in columns for columns in context_shuffles)


def test_propensity_shuffles_once_unless_skewed(
    session, awkward_dir, shuffles, monkeypatch
):
    assert len(shuffles(stages.action_propensity(session, awkward_dir))) == 1

    monkeypatch.setattr(propensity, "HOT_SLOT_ROWS", 5)
    skewed_df = stages.action_propensity(session, awkward_dir)
    assert len(shuffles(skewed_df)) > 1
    assert_matches_sql(skewed_df, awkward_dir, sql.load_statement("action_propensity"))


def test_upsert_shuffles_once(session, awkward_dir, shuffles, written):
    feedback.upsert_restated_feedback(session, awkward_dir)
    assert [len(shuffles(df)) for df in written] == [1, 1]


def test_upsert_splits_large_partitions_and_hot_keys(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(history, "ROWS_PER_FILE", 20)
    table = history.RestatedFeedback(spark, str(tmp_path), period="month")
    table.upsert(inputs.read_earlier_feedback(spark, awkward_dir))
    table.upsert(inputs.new_feedback(spark, awkward_dir))
    assert_matches_sql(
        table.read(), awkward_dir, sql.load_statement("upsert_restated_feedback")
    )


def test_compliance_shuffles_log_once_for_large_archive(
    session, awkward_dir, shuffles, monkeypatch
):
    monkeypatch.setattr(materialize, "SMALL_TABLE_ROWS", 1)
    shuffle_columns = shuffles(scheduling.schedule_compliance(session, awkward_dir))
    assert sum("fill_rate" in columns for columns in shuffle_columns) == 1


def test_merge_shuffles_once(session, awkward_dir, shuffles, written):
    feedback.merge_feedback(session, awkward_dir)
    assert [len(shuffles(df)) for df in written] == [1, 1]


def test_merge_splits_large_partitions_and_hot_keys(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(history, "ROWS_PER_FILE", 20)
    table = history.TrainingHistory(spark, str(tmp_path), period="month")
    table.merge(inputs.read_earlier_feedback(spark, awkward_dir), origin="earlier")
    table.merge(inputs.new_feedback(spark, awkward_dir))
    assert_matches_sql(table.read(), awkward_dir, sql.load_statement("merge_feedback"))


def test_challenger_evaluation_shuffles_each_log_once(
    session, awkward_dir, shuffles, checkpointed
):
    evaluation.challenger_evaluation(session, awkward_dir)
    cell_dfs = [df for df in checkpointed if "adunit" in df.columns]
    assert [len(shuffles(df)) for df in cell_dfs] == [1, 1]
