"""Test the ad unit and propensity models against brute-force results and held-out feedback."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floorsmith.learning import clusters, effects, propensity_model
from floorsmith.learning.clusters import cluster_profiles
from floorsmith.learning.propensity_model import SMOOTHING_LEVELS
from floorsmith.learning.reward_model import fit_reward_model
from floorsmith.numerics import fit_isotonic_decreasing
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.queries import inputs, models
from floorsmith.schema import CONTEXT_KEY, FEEDBACK_COLUMNS
from tests.support import to_pandas, assert_same_rows, to_sorted_rows, select

POST_TRAINING_ROWS_SQL = "SELECT * FROM encoded WHERE kind = 'new' AND date > (SELECT max(date) FROM training)"


@pytest.fixture(scope="module")
def earlier(awkward_dir):
    return select(awkward_dir, "SELECT * FROM training")


def brute_force_isotonic_fit(values, weights):
    """Compute a non-increasing least-squares fit using the closed-form min-max formula."""
    size = len(values)
    return [
        min(
            max(
                np.average(values[a:b], weights=weights[a:b])
                for b in range(i + 1, size + 1)
            )
            for a in range(i + 1)
        )
        for i in range(size)
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.floats(0, 2), st.integers(1, 50)), min_size=1, max_size=8))
def test_isotonic_fit_matches_closed_form(points):
    values, weights = map(np.array, zip(*points))
    assert fit_isotonic_decreasing(values, weights) == pytest.approx(
        brute_force_isotonic_fit(values, weights)
    )


def test_fill_curves_match_brute_force(spark, awkward_dir, earlier):
    points = (
        earlier.groupby(["adunit", "upr"])["fill_rate"]
        .agg(["size", "mean"])
        .reset_index()
    )
    curves = [
        curve.assign(
            fitted=brute_force_isotonic_fit(
                curve["mean"].to_numpy(), curve["size"].to_numpy()
            )
        )
        for _, curve in points.groupby("adunit")
    ]
    assert_same_rows(models.monotone_fill_curve(spark, awkward_dir), pd.concat(curves))


@pytest.mark.parametrize("max_direct_floors", [effects.MAX_DIRECT_FLOORS, 0])
def test_effects_match_row_level_ridge_solution(
    spark, awkward_dir, earlier, monkeypatch, max_direct_floors
):
    monkeypatch.setattr(effects, "MAX_DIRECT_FLOORS", max_direct_floors)
    design = np.column_stack(
        [
            np.ones(len(earlier)),
            pd.get_dummies(earlier["adunit"]),
            pd.get_dummies(earlier["upr"]),
        ]
    )
    penalty = np.diag(np.arange(design.shape[1]) > 0)
    intercept, *coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ earlier["reward"]
    )
    adunit_stats, floor_stats = (
        earlier.groupby(key)["reward"].agg(["size", "mean"])
        for key in ("adunit", "upr")
    )
    groups = [
        ("adunit", adunit, None, *stats) for adunit, *stats in adunit_stats.itertuples()
    ]
    groups += [("floor", None, *row) for row in floor_stats.itertuples()]
    expected = [
        (*group, intercept + effect) for group, effect in zip(groups, coefficients)
    ]
    assert_same_rows(models.adunit_floor_effects(spark, awkward_dir), expected, 1e-8)


def test_adunit_hour_clusters_converge(spark, awkward_dir, earlier):
    result = models.adunit_hour_clusters(spark, awkward_dir)
    expected = [
        (
            adunit,
            len(rows),
            [
                *(rows.groupby("hour")["reward"].mean() / mean)
                .reindex(range(24))
                .fillna(1)
            ],
        )
        for adunit, rows in earlier.groupby("adunit")
        if (mean := rows["reward"].mean()) > 0
    ]
    assert_same_rows(result.select("adunit", "examples", "profile"), expected)

    result_pdf = to_pandas(result)
    profiles = np.stack(result_pdf["profile"])
    centroids = np.array(
        [
            profiles[result_pdf["cluster"] == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result_pdf["cluster"]).all()
    assert result_pdf["distance"].to_numpy() == pytest.approx(distances.min(axis=1))
    repartitioned_df = result.select("adunit", "examples", "profile").repartition(5)
    assert_same_rows(cluster_profiles(repartitioned_df), result)


@pytest.mark.parametrize("levels", [[1.0], [1.0, 2.0], [1.0, 1.001, 1.002, 900.0]])
def test_few_distinct_profiles_get_separate_clusters(spark, levels):
    rows = [(f"/{level}/{i}", [level] * 24) for level in levels for i in range(9)]
    result = to_pandas(
        cluster_profiles(
            create_local_dataframe(spark, rows, "adunit string, profile array<double>")
        )
    )
    assert result["cluster"].nunique() == len(levels)
    assert result["distance"].max() == pytest.approx(0)


def test_reward_model_outperforms_floor_mean_baseline_on_holdout(spark, larger_dir):
    result = to_pandas(models.adunit_reward_model(spark, larger_dir))
    assert len(result) > 5000
    model_mae, baseline_mae = (
        (result[name] - result["reward"]).abs().mean()
        for name in ("predicted_reward", "baseline")
    )
    assert model_mae < 0.75 * baseline_mae


@pytest.mark.usefixtures("nothing_is_small")
def test_reward_model_predicts_every_holdout_row(spark, awkward_dir, earlier):
    expected = select(awkward_dir, POST_TRAINING_ROWS_SQL)[
        [*FEEDBACK_COLUMNS, "reward"]
    ]
    floor_means = expected["upr"].map(earlier.groupby("upr")["reward"].mean())
    expected["baseline"] = floor_means.fillna(earlier["reward"].mean())
    result = to_pandas(models.adunit_reward_model(spark, awkward_dir))
    assert np.isfinite(result.pop("predicted_reward")).all()
    assert_same_rows(result, expected)


def test_reward_model_ignores_outcomes_and_handles_unseen_floors(spark, awkward_dir):
    model = fit_reward_model(inputs.read_clean_earlier_feedback(spark, awkward_dir))
    features_df = inputs.read_clean_new_feedback(spark, awkward_dir).drop(
        "yield", "fill_rate"
    )
    unseen_floors_df = features_df.withColumn(
        "upr", F.explode(F.lit([-3.0, 0.0, 0.51, 1e308]))
    )
    assert np.isfinite(
        to_pandas(model.predict(unseen_floors_df))["predicted_reward"]
    ).all()


def test_reward_model_predicts_zero_when_all_fill_rates_are_zero(spark, awkward_dir):
    zero_fill_df = inputs.read_clean_new_feedback(spark, awkward_dir).withColumn(
        "fill_rate", F.lit(0.0)
    )
    predictions = (
        fit_reward_model(zero_fill_df)
        .predict(zero_fill_df)
        .select("predicted_reward")
        .distinct()
    )
    assert to_sorted_rows(predictions) == [(0.0,)]


@pytest.mark.parametrize("floors_per_block", [propensity_model.FLOORS_PER_BLOCK, 3])
def test_propensities_match_hierarchical_smoothing(
    spark, awkward_dir, earlier, monkeypatch, floors_per_block
):
    monkeypatch.setattr(propensity_model, "FLOORS_PER_BLOCK", floors_per_block)
    floors = sorted(earlier["upr"].unique())
    expected = []
    for key, rows in select(awkward_dir, POST_TRAINING_ROWS_SQL).groupby(CONTEXT_KEY):
        estimate = earlier["upr"].value_counts(normalize=True)[floors]
        for keys, prior_weight in SMOOTHING_LEVELS:
            logged_floors = earlier["upr"][
                (earlier[keys] == rows[keys].iloc[0]).all(axis=1)
            ]
            counts = logged_floors.value_counts().reindex(floors, fill_value=0)
            estimate = (counts + prior_weight * estimate) / (
                len(logged_floors) + prior_weight
            )
        expected.append((*key, len(rows), [*estimate]))
    assert_same_rows(models.propensity_model(spark, awkward_dir), expected)


def test_smoothed_propensities_outperform_marginal_frequencies_on_holdout(
    spark, larger_dir
):
    frequencies = select(larger_dir, "SELECT upr FROM earlier_rows")[
        "upr"
    ].value_counts(normalize=True)
    floor_index = {upr: index for index, upr in enumerate(sorted(frequencies.index))}
    predictions = to_pandas(models.propensity_model(spark, larger_dir))
    probabilities = np.stack(predictions["probabilities"])
    assert probabilities.min() > 0
    assert probabilities.sum(axis=1) == pytest.approx(1)

    holdout = select(larger_dir, POST_TRAINING_ROWS_SQL).merge(
        predictions, on=CONTEXT_KEY
    )
    holdout = holdout[holdout["upr"].isin(floor_index)]
    log_loss = -np.mean(
        [
            np.log(row.probabilities[floor_index[row.upr]])
            for row in holdout.itertuples()
        ]
    )
    assert log_loss < 0.92 * -np.log(holdout["upr"].map(frequencies)).mean()


def test_effects_and_propensity_models_handle_floor_count_above_broadcast_limit(spark):
    num_floors = 100_002
    train_df = spark.range(num_floors).selectExpr(
        "date'2023-03-06' AS date",
        "string(id % 2) AS adunit",
        "0 AS day",
        "9 AS hour",
        "double(id) AS upr",
        "double(id % 2 * 2 + 1) AS yield",
        "1D AS fill_rate",
    )
    # Rewards differ from the intercept by 1. With n floors per ad unit, its effect size is n / (n + 2).
    effects_df = effects.adunit_floor_effects(train_df)
    effect_size = F.expr("abs(adjusted_reward - 2)")
    effect_stats_df = effects_df.groupBy("kind").agg(
        F.count("*"), F.min(effect_size), F.max(effect_size)
    )
    adunit_effect = 50_001 / 50_003
    floor_effect = 1 / 50_003
    assert_same_rows(
        effect_stats_df,
        [
            ("adunit", 2, adunit_effect, adunit_effect),
            ("floor", num_floors, floor_effect, floor_effect),
        ],
        1e-6,
    )

    holdout_df = train_df.where("upr = 0").withColumn("date", F.date_add("date", 7))
    (prediction,) = propensity_model.predict_later_contexts(
        train_df, holdout_df
    ).collect()
    probabilities = np.array(prediction.probabilities)
    assert len(probabilities) == num_floors and probabilities.sum() == pytest.approx(1)
    assert (probabilities[::2] > probabilities[1::2]).all() and probabilities.min() > 0


def test_clustering_continues_until_convergence(spark, monkeypatch):
    monkeypatch.setattr(clusters, "FIRST_ITERATIONS", 2)
    profiles = np.random.default_rng(0).random((300, 24))
    rows = [(str(index), profile) for index, profile in enumerate(profiles.tolist())]
    profiles_df = create_local_dataframe(
        spark, rows, "adunit string, profile array<double>"
    )
    result_pdf = to_pandas(cluster_profiles(profiles_df))
    profiles = np.stack(result_pdf["profile"])
    centroids = np.array(
        [
            profiles[result_pdf["cluster"] == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    nearest_cluster = ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == result_pdf["cluster"]).mean() >= 0.99
