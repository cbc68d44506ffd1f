"""Test holidays, ad unit parsing and the encoded training table against hand-computed values."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from floorsmith.functions.calendar import public_holidays
from floorsmith.functions.example_lines import format_label
from floorsmith.jobs.examples import attach_predictions, export_training_examples
from floorsmith.operators.encoding import decode_actions, encode_actions
from floorsmith.operators.features import (
    public_holiday_calendar,
    with_calendar,
    with_holiday_flag,
    with_placement,
)
from floorsmith.operators.preparation import prepare_requests, prepare_training
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.schema import (
    ACTION_VOCAB_SCHEMA,
    FEATURE_VOCAB_SCHEMA,
    RAW_FEEDBACK_SCHEMA,
    REQUESTS_SCHEMA,
)
from floorsmith.settings import FeatureRules
from floorsmith.sources.tables import read_table
from tests.support import assert_same_rows, to_sorted_rows

FEEDBACK_CSV = """\
2023-04-03,/1/site/AT_cars/left,0,9,0.5,2.0,0.9
2023-04-03,/1/site/AT_cars/left,0,9,0.5,2.0,0.9
2023-04-17,/1/site/AT_cars/left,0,9,0.5,1.0,0.8
2023-04-24,/1/site/AT_cars/left,0,9,2.0,4.0,0.5
2023-04-10,/1/site/AT_cars/left,0,9,10.0,12.0,0.25
2023-04-15,/1/site/web/home/top,5,10,2.0,3.0,0.5
2023-04-16,/1/site/web/home/top,6,2,0.5,0.00015,1.0
2023-04-18,/1/other,1,0,10.0,5.0,0.0
2023-04-01,/1/other,5,0,0.5,,0.5
2023-04-19,/1/other,,0,0.5,1.0,0.5
"""


@pytest.fixture
def log(spark):
    return create_local_dataframe(
        spark,
        [line.split(",") for line in FEEDBACK_CSV.splitlines()],
        RAW_FEEDBACK_SCHEMA,
    )


@pytest.fixture
def vocab(spark):
    values = {
        "page_type": ["AT_cars", "home", "not_available"],
        "ad_position": ["left", "not_available", "top"],
    }
    rows = [
        (feature, value, code)
        for feature in values
        for code, value in enumerate(values[feature])
    ]
    return create_local_dataframe(spark, rows, FEATURE_VOCAB_SCHEMA)


def test_kings_day_on_sunday_moves_to_saturday():
    assert (date(2025, 4, 26), "King's Day") in public_holidays([2025])
    assert (date(2024, 4, 27), "King's Day") in public_holidays([2024])


def test_holidays_on_same_date_do_not_duplicate_rows(spark):
    dates_df = create_local_dataframe(
        spark, [(date(2016, 5, 5),), (date(2016, 5, 6),)], "date date"
    )
    flagged_df = with_calendar(
        dates_df, public_holiday_calendar(spark, FeatureRules(holiday_years=(2016,)))
    )
    assert to_sorted_rows(flagged_df.select("is_holiday", "holidays")) == [
        (0, []),
        (1, ["Ascension Day", "Liberation Day"]),
    ]


@pytest.mark.parametrize(("years", "expected"), [((2024,), 1), ((2023,), 0), ((), 0)])
def test_flags_holidays_only_in_configured_years(spark, years, expected):
    christmas_df = create_local_dataframe(spark, [(date(2024, 12, 25),)], "date date")
    assert (
        with_holiday_flag(christmas_df, FeatureRules(years)).first().is_holiday
        == expected
    )


def test_flags_custom_and_public_holidays(spark):
    dates_df = create_local_dataframe(
        spark, [(date(2023, 5, day),) for day in (5, 6, 7)], "date date"
    )
    flagged_df = with_holiday_flag(dates_df, FeatureRules(own_holidays=("2023-05-06",)))
    assert [is_holiday for _, is_holiday in to_sorted_rows(flagged_df)] == [1, 1, 0]


def test_parses_placement_from_adunit_path(spark):
    expected = [
        ("/1/site/app/search/banner", "search", "banner"),
        ("/1/site/BT_jobs/Feed", "BT_jobs", "Feed"),
        ("/1/AA_pets/popup", "AA_pets", "not_available"),
        ("/1/other", "not_available", "not_available"),
        ("/1/site/at_cars/TOP", "not_available", "TOP"),
        ("/1/site/AT_cars/mİd", "AT_cars", "not_available"),
        ("1/site/web/home/top", "not_available", "top"),
        ("/1/site/AT_cars/left/", "left", ""),
        ("/1/a/b/c/d/top", None, None),
        ("/1", None, None),
        ("plain", None, None),
        (None, None, None),
    ]
    adunits_df = create_local_dataframe(
        spark, [row[:1] for row in expected], "adunit string"
    )
    assert_same_rows(with_placement(adunits_df), expected)


def test_page_prefixes_and_ad_positions_are_configurable(spark):
    adunits_df = create_local_dataframe(
        spark, [("/1/X.news/Sky",), ("/1/Xynews/top",)], "adunit string"
    )
    rules = FeatureRules(page_prefixes=("X.",), ad_positions=("sky",))
    assert to_sorted_rows(with_placement(adunits_df, rules).drop("adunit")) == [
        ("X.news", "Sky"),
        ("not_available", "not_available"),
    ]


def test_prepares_training_table(log, vocab):
    table = prepare_training(log, vocab, strict=True)
    assert table.action_count == 3
    assert to_sorted_rows(table.action_vocab) == [(0, 0.5), (1, 2.0), (2, 10.0)]
    assert_same_rows(
        table.rows.select(
            "date", "is_holiday", "is_weekend", "cost", "action_probability"
        ),
        [
            (date(2023, 4, 3), 0, 0, -1.8, 2 / 3),
            (date(2023, 4, 10), 1, 0, -3.0, 1.0),
            (date(2023, 4, 15), 0, 0, -1.5, 1.0),
            (date(2023, 4, 16), 0, 1, -0.0001, 1.0),
            (date(2023, 4, 17), 0, 0, -0.8, 2 / 3),
            (date(2023, 4, 18), 0, 0, 0.0, 1.0),
            (date(2023, 4, 24), 0, 0, -2.0, 1 / 3),
        ],
    )


def test_unseen_values_encode_as_minus_one_or_raise_in_strict_mode(log, vocab):
    partial_vocab_df = vocab.filter("value != 'home'")
    assert prepare_requests(log, partial_vocab_df).filter("page_type = -1").count() == 2
    with pytest.raises(
        PySparkException, match="page_type 'home' is not in the feature vocabulary"
    ):
        prepare_requests(log, partial_vocab_df, strict=True).count()
    with pytest.raises(PySparkException, match="page_type 'home'"):
        prepare_training(log, partial_vocab_df, strict=True).rows.count()


def test_exports_training_examples(spark, log, vocab, tmp_path):
    table = prepare_training(log, vocab)
    unnamed_rows = to_sorted_rows(export_training_examples(table, f"{tmp_path}/plain"))
    assert ("1:-2.0000:0.333333333333 | 0 9 0 0 0 0",) in unnamed_rows
    assert ("2:0.0000:1.000000000000 | 1 0 0 0 2 1",) in unnamed_rows

    named_df = export_training_examples(
        table, f"{tmp_path}/named", first_action=1, named=True
    )
    assert to_sorted_rows(named_df)[0][0].startswith(
        "1:-0.0001:1.000000000000 | day=6 hour=2 is_holiday=0 "
    )
    assert to_sorted_rows(read_table(spark, f"{tmp_path}/named", "action_vocab"))[
        0
    ] == (1, 0.5)


def test_label_probabilities_use_exact_counts(spark):
    rows = [(0, 0.0, 1, 8192), (0, 0.0, 10**11, 3 * 10**11)]
    df = create_local_dataframe(
        spark, rows, "action bigint, cost double, part bigint, whole bigint"
    )
    labels_df = df.select(format_label(df.action, df.cost, df.part, df.whole))
    assert to_sorted_rows(labels_df) == [
        ("0:0.0000:0.000122070313",),
        ("0:0.0000:0.333333333333",),
    ]


def test_decoding_inverts_encoding(spark):
    actions_df = create_local_dataframe(
        spark, [(0, 0.5), (1, 2.0)], ACTION_VOCAB_SCHEMA
    )
    encoded_df = encode_actions(
        create_local_dataframe(spark, [(2.0,), (0.5,), (9.0,)], "upr double"),
        actions_df,
    )
    assert to_sorted_rows(
        decode_actions(encoded_df.toDF("logged", "action"), actions_df)
    ) == [
        (0.5, 0, 0.5),
        (2.0, 1, 2.0),
        (9.0, None, None),
    ]


def test_external_predictions_are_joined_by_key(spark):
    keys = [(date(2023, 5, 22), "/1/AT_cars/top", 0, hour) for hour in range(3)]
    examples_df = create_local_dataframe(
        spark, [(*key, "| 1") for key in keys], f"{REQUESTS_SCHEMA}, example string"
    )
    predictions_df = create_local_dataframe(
        spark, [(*keys[1], 0), (*keys[0], 1)], f"{REQUESTS_SCHEMA}, action bigint"
    )
    actions_df = create_local_dataframe(
        spark, [(0, 0.5), (1, 2.0)], ACTION_VOCAB_SCHEMA
    )
    joined_df = attach_predictions(examples_df, predictions_df, actions_df).select(
        "hour", "action", "upr"
    )
    assert to_sorted_rows(joined_df) == [(0, 1, 2.0), (1, 0, 0.5), (2, None, None)]
