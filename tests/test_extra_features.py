"""Tests for using extra columns as features in training, retraining and publishing."""

import json
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from floorsmith import FeatureRules
from floorsmith.jobs import training
from floorsmith.jobs.segments import publish_segment_schedules
from floorsmith.operators.extras import source_column_name, feature_name
from floorsmith.operators.pricing import price_requests
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.schema import RAW_REQUESTS_SCHEMA
from floorsmith.sources.bundles import open_bundle
from floorsmith.sources.reports import read_exports
from tests.awkward_tables import VALID_LINE, HEADER, HOT_UNIT
from tests.support import to_sorted_rows

BEST_FLOOR_BY_DEVICE = {"phone": 1, "tablet": 2, "../Phone": 2}


@pytest.fixture
def exports(tmp_path):
    """Return a directory with a synthetic export in which the best floor depends on the device."""
    lines = [
        f"{device},2023-03-06,{HOT_UNIT},0,{hour},{upr},{3 if upr == best_floor else 1},1,{hour * 50}"
        for device, best_floor in BEST_FLOOR_BY_DEVICE.items()
        for upr in (1, 2)
        for hour in range(9)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\n".join([f"device,{HEADER},ad requests", *lines])
    )
    return tmp_path / "in"


def get_values_by_column(bundle):
    values = {}
    for feature, value, _ in to_sorted_rows(
        bundle.feature_vocab().filter("feature LIKE 'extra%'")
    ):
        values.setdefault(source_column_name(feature), []).append(value)
    return values


@given(st.text("aA_ 1.设`", min_size=1) | st.text(min_size=1))
def test_feature_name_is_valid_identifier_and_round_trips(column):
    feature = feature_name(column)
    assert feature.isascii() and feature.isidentifier() and feature == feature.lower()
    assert source_column_name(feature) == column


def test_extra_columns_and_values_do_not_collide(spark, tmp_path):
    columns = [
        "设备",
        "地区",
        "Code",
        "code",
        "a b",
        "a_b",
        *[f"c{i}" for i in range(54)],
    ]
    lines = [
        ",".join([VALID_LINE, *[value] * len(columns)]) for value in ("31", "32", "")
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join([HEADER, *columns]), *lines]), "utf-8"
    )
    (tmp_path / "broken.csv").write_text("date,colour\n2023-03-07,red")
    bundle = training.train_on_exports(
        read_exports(spark, str(tmp_path)), f"{tmp_path}/bundles"
    )
    assert get_values_by_column(bundle) == dict.fromkeys(columns, ["31", "32"])


def test_retrain_preserves_per_device_floors(spark, exports, tmp_path):
    bundles_dir = f"{tmp_path}/bundles"
    bins = ((feature_name("ad requests"), (100.0, 300.0)),)
    lines_df = read_exports(spark, str(exports))
    training.train_on_exports(lines_df, bundles_dir, FeatureRules(extra_bins=bins))
    initial = open_bundle(spark, bundles_dir)
    assert initial.rules.extra_bins == bins
    assert get_values_by_column(initial)["ad requests"] == [
        "from 100.0",
        "from 300.0",
        "lowest",
    ]

    retrained = training.retrain(spark, str(exports), str(exports), bundles_dir)
    assert to_sorted_rows(retrained.described_weights()) == to_sorted_rows(
        initial.described_weights()
    )
    rows = [
        ("2023-03-13", HOT_UNIT, "0", "3", device) for device in ("phone", "tablet")
    ]
    requests_df = create_local_dataframe(
        spark, rows, f"{RAW_REQUESTS_SCHEMA}, device string"
    )
    priced_df = price_requests(requests_df, retrained.policy())
    assert to_sorted_rows(priced_df.select("extra_device", "upr")) == [
        (1, 1.0),
        (2, 2.0),
    ]


def test_publishes_one_schedule_per_device(spark, exports, tmp_path):
    paths = str(exports), str(exports), f"{tmp_path}/bundles", f"{tmp_path}/out"
    published = publish_segment_schedules(spark, *paths, "device", prefix="by_device")
    expected = {**BEST_FLOOR_BY_DEVICE, None: 2}
    schedules = {
        device: json.loads(Path(path).read_text())
        for device, path in published.paths.items()
    }
    assert schedules == {
        device: {HOT_UNIT: [[upr] * 9]} for device, upr in expected.items()
    }
    assert (
        published.paths[None]
        == f"{tmp_path}/out/by_device_unknown_2023-03-06_2023-03-06.json"
    )
    assert to_sorted_rows(published.slots.select("segment", "upr")) == to_sorted_rows(
        [*expected.items()] * 9
    )
