"""Test the policy learners against row-level NumPy solutions and a known optimal policy."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from floorsmith import RidgeSettings, numerics
from floorsmith.learning.first_policy import fit_first_policy
from floorsmith.learning.ridge import fit_policy, normal_equations, training_pools
from floorsmith.operators.pricing import price_requests
from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.queries import evaluation, inputs, scheduling, stages, streams, training
from floorsmith.schema import (
    FEATURES,
    FEEDBACK_COLUMNS,
    PLACEMENT_FEATURES,
    RAW_FEEDBACK_SCHEMA,
    SLOT_KEY,
)
from tests import brute_force
from tests.awkward_tables import HOT_UNIT, write_tables
from tests.support import to_pandas, assert_same_rows, to_sorted_rows, select

TOLERANCE = 1e-7
ENCODED_ROWS_SQL_TEMPLATE = (
    "SELECT DISTINCT * EXCLUDE (kind, codes) FROM encoded WHERE kind IN ({})"
)


@pytest.fixture(scope="module")
def earlier(awkward_dir):
    return brute_force.with_probability(
        select(awkward_dir, ENCODED_ROWS_SQL_TEMPLATE.format("'earlier'"))
    )


@pytest.fixture(scope="module")
def new(awkward_dir):
    return brute_force.with_probability(
        select(awkward_dir, ENCODED_ROWS_SQL_TEMPLATE.format("'new'"))
    )


@pytest.fixture(scope="module")
def both(awkward_dir):
    return brute_force.with_probability(
        select(awkward_dir, ENCODED_ROWS_SQL_TEMPLATE.format("'earlier', 'new'"))
    )


@pytest.fixture(scope="module")
def later(earlier, new):
    return brute_force.with_probability(new[new["date"] > earlier["date"].max()])


@pytest.fixture(scope="module")
def requests(awkward_dir):
    return select(awkward_dir, ENCODED_ROWS_SQL_TEMPLATE.format("'request'"))


@pytest.fixture(scope="module")
def stored(awkward_dir):
    query = "SELECT * FROM policy_weights JOIN action_vocab USING (action)"
    return brute_force.weights_to_dict(select(awkward_dir, query))


def assert_same_weights(weights_df, expected):
    assert brute_force.weights_to_dict(to_pandas(weights_df)) == pytest.approx(
        expected, abs=TOLERANCE
    )


def errors(train, test, **options):
    weights = brute_force.fit(train, **options)
    test = test[test["upr"].isin(train["upr"])]
    residuals = [
        rows["cost"] - brute_force.predict(rows, weights) for rows in (train, test)
    ]
    return len(test), *[float(np.sqrt((residual**2).mean())) for residual in residuals]


def test_fitted_weights(spark, awkward_dir, earlier):
    assert_same_weights(stages.fit_policy(spark, awkward_dir), brute_force.fit(earlier))


def test_ridge_predictions(spark, awkward_dir, earlier):
    expected = brute_force.aggregate_pools(earlier)
    importance = 1 / earlier["action_probability"]
    weighted = earlier.assign(importance=importance, total=importance * earlier["cost"])
    sums = weighted.groupby(["upr", *FEATURES])[["total", "importance"]].sum()
    expected["mean_cost"] = (sums["total"] / sums["importance"]).to_numpy()
    expected["predicted_cost"] = brute_force.predict(expected, brute_force.fit(earlier))
    assert_same_rows(training.ridge_policy(spark, awkward_dir), expected, TOLERANCE)


def test_weights_are_independent_of_partitioning(spark, awkward_dir):
    feedback_df = inputs.read_clean_earlier_feedback(spark, awkward_dir)
    vocab = inputs.feature_vocab(spark, awkward_dir)
    coalesced_df = feedback_df.coalesce(1)
    repartitioned_df = feedback_df.repartition(7).sortWithinPartitions(F.rand(1))
    assert to_sorted_rows(fit_policy(coalesced_df, vocab).weights) == to_sorted_rows(
        fit_policy(repartitioned_df, vocab).weights
    )


def test_iterative_solver_matches_direct_solver(spark, awkward_dir, monkeypatch):
    feedback_df = inputs.read_clean_earlier_feedback(spark, awkward_dir)
    vocab = inputs.feature_vocab(spark, awkward_dir)
    entries = to_pandas(
        normal_equations(training_pools(feedback_df, vocab), FEATURES).where(
            "upr = 0.5"
        )
    )
    equations = numerics.NormalEquations(entries)
    solver_args = (
        equations.target,
        0.1 * (equations.terms > 0),
        np.arange(len(equations.terms)) != 3,
    )
    direct_solution = equations.solve(*solver_args)
    monkeypatch.setattr(numerics, "MAX_DENSE_TERMS", 0)
    assert equations.solve(*solver_args) == pytest.approx(
        direct_solution, abs=TOLERANCE
    )


def test_initial_training(spark, awkward_dir):
    rows = select(
        awkward_dir,
        """
        SELECT *, (holiday IS NOT NULL)::INT AS is_holiday, (day = 6)::INT AS is_weekend,
            page_text AS page_type, position_text AS ad_position,
            -round_even(yield * fill_rate * 10000, 0) / 10000 AS cost
        FROM first_training_rows JOIN placements USING (adunit) LEFT JOIN calendar USING (date)
        """,
    )
    categories = {
        name: sorted(rows[name].dropna().unique()) for name in PLACEMENT_FEATURES
    }
    rows = rows.assign(
        **{
            name: pd.Categorical(rows[name], categories[name]).codes
            for name in categories
        }
    )

    weights = training.initial_training(spark, awkward_dir)
    assert_same_weights(weights, brute_force.fit(brute_force.with_probability(rows)))
    for row in weights.collect():
        floor_rows = rows[rows["upr"] == row.upr].assign(intercept=0)
        assert row.action == sorted(rows["upr"].unique()).index(row.upr)
        assert row.examples == (floor_rows[row.feature] == row.code).sum()
        assert row.value == (
            categories[row.feature][row.code] if row.feature in categories else None
        )


def test_retraining_deduplicates_rows_across_logs(spark, awkward_dir, both):
    weights = training.retrain_policy(spark, awkward_dir)
    assert_same_weights(weights, brute_force.fit(both))
    dates = weights.select("start_date", "end_date").distinct()
    assert to_sorted_rows(dates) == to_sorted_rows(
        stages.date_bounds(spark, awkward_dir)
    )


def test_cycle_prices_with_retrained_policy(spark, awkward_dir, both, requests):
    slots = requests.sort_values("is_holiday").drop_duplicates(SLOT_KEY)
    floors, costs = brute_force.select_best_floors(slots, brute_force.fit(both))
    expected = slots[[*SLOT_KEY, "is_holiday"]].assign(upr=floors, predicted_cost=costs)
    assert_same_rows(
        scheduling.retrain_and_publish(spark, awkward_dir), expected, TOLERANCE
    )


def test_exploration_cycle_trains_on_recorded_probabilities(
    spark, awkward_dir, both, requests
):
    probabilities_sql = """
        SELECT date, adunit, day, hour, upr, max(probability) AS recorded
        FROM replies JOIN action_vocab USING (action)
        WHERE probability > 0 AND probability <= 1 AND day IN range(7) AND hour IN range(24)
        GROUP BY ALL
    """
    rows = both.merge(select(awkward_dir, probabilities_sql), how="left")
    assert 100 < rows["recorded"].count() < len(rows)
    rows["action_probability"] = rows["recorded"].fillna(rows["action_probability"])
    slots = requests.sort_values("is_holiday").drop_duplicates(SLOT_KEY)
    floors, costs = brute_force.select_best_floors(slots, brute_force.fit(rows))
    expected = slots[[*SLOT_KEY, "is_holiday"]].assign(
        greedy_upr=floors, predicted_cost=costs
    )
    result = scheduling.explore_and_publish(spark, awkward_dir)
    assert_same_rows(result.select(*expected.columns), expected, TOLERANCE)


def test_guards_clip_importance_weights_and_drop_rare_floors(
    spark, awkward_dir, earlier, requests
):
    eligible = earlier.groupby("upr").filter(lambda group: len(group) >= 30)
    assert eligible["upr"].nunique() < earlier["upr"].nunique()
    expected = requests.groupby(FEATURES).size().rename("requests").reset_index()
    floors, costs = brute_force.select_best_floors(
        expected, brute_force.fit(eligible, max_importance=10)
    )
    expected = expected.assign(upr=floors, predicted_cost=costs)
    assert_same_rows(
        training.guarded_floor_choices(spark, awkward_dir), expected, TOLERANCE
    )


def test_warm_start(spark, awkward_dir, new, stored):
    expected = brute_force.aggregate_pools(new)
    expected["stored_cost"] = brute_force.predict(expected, stored)
    expected["predicted_cost"] = brute_force.predict(
        expected, brute_force.fit(new, 10, start=stored)
    )
    assert_same_rows(
        training.warm_start_policy(spark, awkward_dir), expected, TOLERANCE
    )


def test_penalty_search(spark, awkward_dir, earlier, later):
    rows = [
        (p, *errors(earlier, later, penalty=p)) for p in (0.1, 1.0, 10.0, 100.0, 1000.0)
    ]
    best = min(rows, key=lambda row: row[-1])
    expected = [(*row, row is best) for row in rows]
    assert_same_rows(
        training.ridge_penalty_search(spark, awkward_dir), expected, TOLERANCE
    )


def test_feature_ablation(spark, awkward_dir, earlier, later):
    expected = [
        (
            dropped,
            *errors(
                earlier, later, features=[name for name in FEATURES if name != dropped]
            ),
        )
        for dropped in ["none", *FEATURES]
    ]
    assert_same_rows(training.feature_ablation(spark, awkward_dir), expected, TOLERANCE)


def test_challenger_evaluation(spark, awkward_dir, earlier, later):
    stored_floors = select(
        awkward_dir,
        "SELECT DISTINCT * EXCLUDE (codes) FROM encoded JOIN picks USING (codes)",
    )
    stored_floors = stored_floors[[*FEATURES, "pick"]].drop_duplicates()
    lookup = to_pandas(evaluation.best_floor_per_slot(spark, awkward_dir))
    floors_by_policy = {
        "stored": later.merge(stored_floors, "left", FEATURES)["pick"].to_numpy(),
        "refitted": brute_force.select_best_floors(later, brute_force.fit(earlier))[0],
        "lookup": later[SLOT_KEY].merge(lookup, "left", SLOT_KEY)["upr"].to_numpy(),
    }
    expected = []
    for name, floors in floors_by_policy.items():
        matches = later[later["upr"] == floors]
        covered_count = int(np.isfinite(floors).sum())
        weighted_reward = (matches["reward"] / matches["action_probability"]).sum()
        snips = weighted_reward / (1 / matches["action_probability"]).sum()
        expected.append(
            (
                name,
                len(later),
                covered_count,
                len(matches),
                weighted_reward / covered_count,
                snips,
            )
        )
    assert_same_rows(evaluation.challenger_evaluation(spark, awkward_dir), expected)


def test_streaming_refresh_matches_batch_fit(spark, awkward_dir, new):
    expected = brute_force.aggregate_pools(new)
    expected["predicted_cost"] = brute_force.predict(expected, brute_force.fit(new))
    assert_same_rows(
        streams.stream_policy_refresh(spark, awkward_dir), expected, TOLERANCE
    )


def test_online_losses_are_computed_before_weight_update(
    spark, awkward_dir, new, stored
):
    first_deliveries = select(
        awkward_dir,
        "SELECT * EXCLUDE (source, delivered_at), min(delivered_at)::DATE AS step "
        "FROM well_formed WHERE source = 'new_feedback' GROUP BY ALL",
    )
    weights, expected, cumulative_error, cumulative_importance = stored, [], 0, 0
    for step, rows in new.merge(first_deliveries).groupby("step"):
        rows = brute_force.with_probability(rows)
        importance = 1 / rows["action_probability"]
        error, stale_error = (
            (
                importance
                * (rows["cost"] - brute_force.predict(rows, model_weights)) ** 2
            ).sum()
            for model_weights in (weights, stored)
        )
        cumulative_error = cumulative_error + error
        cumulative_importance = cumulative_importance + importance.sum()
        losses = error / importance.sum(), cumulative_error / cumulative_importance
        expected.append((0, step, len(rows), *losses, stale_error / importance.sum()))
        weights = brute_force.fit(rows, 50, start=weights)
    assert_same_rows(
        streams.stream_online_policy(spark, awkward_dir), expected, TOLERANCE
    )


def test_recovers_optimal_policy_despite_logging_bias(spark):
    counts_by_floor = {0.5: 8, 2.0: 2, 10.0: 1}
    optimal_floors = [*counts_by_floor]
    rows = [
        (
            f"2023-03-{6 + day:02}",
            HOT_UNIT,
            day,
            hour,
            upr,
            1 + (upr == optimal_floors[hour // 8]) + n / 99,
            1,
        )
        for day in range(7)
        for hour in range(24)
        for upr, count in counts_by_floor.items()
        for n in range(count)
    ]
    feedback_df = create_local_dataframe(
        spark, [map(str, row) for row in rows], RAW_FEEDBACK_SCHEMA
    )
    priced_rows = price_requests(feedback_df, fit_first_policy(feedback_df)).collect()
    assert len(priced_rows) == 168
    assert all(row.upr == optimal_floors[row.hour // 8] for row in priced_rows)


def test_training_on_exports_uses_every_valid_line(spark, awkward_dir):
    weights = to_pandas(training.train_with_extra_columns(spark, awkward_dir))
    valid_lines = select(
        awkward_dir, "FROM export_lines WHERE COLUMNS(* EXCLUDE (day)) IS NOT NULL"
    )
    assert valid_lines["day"].isna().any()
    assert weights[weights["feature"] == "intercept"]["examples"].sum() == len(
        valid_lines
    )
    assert weights[weights["feature"] == "extra_device"]["value"].tolist() == ["phone"]


def test_weights_with_extra_column(spark, tmp_path, earlier):
    rows = earlier[earlier["adunit"] == HOT_UNIT]
    rows = rows[rows["day"] == rows["date"].map(date.weekday)]
    codes = np.random.default_rng(2).integers(-1, 2, len(rows))
    export = rows[FEEDBACK_COLUMNS].assign(
        device=np.array(["phone", "tablet", ""])[codes]
    )
    files = [("log.csv", datetime(2023, 6, 5), export.to_csv(index=False))]
    data_dir = write_tables(tmp_path, {"feedback_files": files})

    encoded = rows.assign(page_type=0, ad_position=0, extra_device=codes)
    features = [*FEATURES, "extra_device"]
    expected = brute_force.fit(brute_force.with_probability(encoded), features=features)
    assert_same_weights(training.train_with_extra_columns(spark, data_dir), expected)


def test_penalty_must_be_positive():
    with pytest.raises(ValueError, match="penalty"):
        RidgeSettings(penalty=0)
