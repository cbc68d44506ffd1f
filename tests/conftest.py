"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from floorsmith.operators import hot_keys, propensity
from floorsmith.plans import joins, materialize, median
from floorsmith.session import create_session
from tests.awkward_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.artifact.isolation.enabled": "false",
        # Use an unusual time zone to check that results do not depend on it.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return create_session("floorsmith tests", spark_conf)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a sample dataset with enough new feedback to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small tables with nulls, duplicates, malformed text, ties and ad unit skew."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(materialize, "SMALL_TABLE_ROWS", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 5)
    monkeypatch.setattr(propensity, "HOT_SLOT_ROWS", 10)
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(median, "MAX_VALUES_PER_GROUP", 3)
