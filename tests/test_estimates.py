"""Test sketches, resampling, exploration and the shortlist against exact or brute-force results."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorsmith.functions.draws import uniform, unit_poisson
from floorsmith.operators.exploration import explore
from floorsmith.queries import evaluation, feedback, inputs, scheduling, stages
from floorsmith.schema import SLOT_KEY
from tests.support import to_pandas, assert_same_rows, to_sorted_rows, select

parametrize_data_dirs = pytest.mark.parametrize("folder", ["awkward_dir", "larger_dir"])


@parametrize_data_dirs
def test_approx_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rewards_pdf = select(
        data_dir,
        "SELECT page_text, position_text, list(yield * fill_rate) FROM parsed "
        "JOIN placements USING (adunit) "
        "WHERE source = 'floor_feedback' AND yield * fill_rate IS NOT NULL GROUP BY ALL",
    )
    rewards_by_placement = {
        (page, position): np.array(rewards)
        for page, position, rewards in to_sorted_rows(rewards_pdf)
    }
    approx_rows = to_sorted_rows(evaluation.approx_reward_quantiles(spark, data_dir))
    assert len(approx_rows) == len(rewards_by_placement)
    for page, position, example_count, *estimates in approx_rows:
        rewards = rewards_by_placement[page, position]
        assert example_count == len(rewards)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert (rewards < estimate).sum() <= (quantile + 0.002) * example_count + 1
            assert (rewards <= estimate).sum() >= (quantile - 0.002) * example_count - 1


@parametrize_data_dirs
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    context_sql = ", ".join([*SLOT_KEY, "holiday IS NULL"])
    exact_pdf = select(
        data_dir,
        f"""
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT adunit),
            count(DISTINCT ({context_sql})), count(DISTINCT ({context_sql}, upr))
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM well_formed)
        LEFT JOIN calendar USING (date)
        WHERE source = 'floor_feedback' GROUP BY ROLLUP (month)
        """,
    )
    approx_rows = to_sorted_rows(feedback.approx_context_counts(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows, to_sorted_rows(exact_pdf), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_poisson_samples_match_expected_frequencies(spark):
    samples_df = spark.range(200_000).select(
        unit_poisson(uniform(3, "id")).alias("count")
    )
    frequencies = to_pandas(samples_df)["count"].value_counts(normalize=True)
    assert [*frequencies[[0, 1, 2, 3]]] == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.004
    )


def test_bootstrap_interval(spark, awkward_dir):
    totals_pdf = select(
        awkward_dir,
        """
        SELECT day, count(*) AS examples, count(*) FILTER (upr = pick) AS matches, sum(reward),
            sum((upr = pick)::INT / action_probability),
            sum((upr = pick)::INT * reward / action_probability)
        FROM training JOIN picks USING (codes) GROUP BY day, adunit ORDER BY day, adunit
        """,
    )

    def compute_gain(sums):
        example_count, _, reward_sum, weight_sum, weighted_reward_sum = sums[
            sums[:, 1] > 0
        ].T
        return weighted_reward_sum / weight_sum - reward_sum / example_count

    intervals = evaluation.policy_value_interval(spark, awkward_dir).collect()
    assert len(intervals) == 7
    for row in intervals:
        adunit_totals = (
            totals_pdf[totals_pdf["day"] == row.day].drop(columns="day").to_numpy(float)
        )
        assert [row.examples, row.matches] == [*adunit_totals.sum(axis=0)[:2]]
        assert row.gain == pytest.approx(
            compute_gain(adunit_totals.sum(axis=0, keepdims=True))[0]
        )
        resampled = compute_gain(
            np.random.default_rng(0).poisson(1, (50_000, len(adunit_totals)))
            @ adunit_totals
        )
        assert (
            np.quantile(resampled, 0.005)
            <= row.lower_bound
            <= np.quantile(resampled, 0.055)
        )
        assert (
            np.quantile(resampled, 0.945)
            <= row.upper_bound
            <= np.quantile(resampled, 0.995)
        )


@parametrize_data_dirs
def test_exploration_rate_and_probabilities(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    slots_pdf = to_pandas(scheduling.epsilon_greedy_schedule(spark, data_dir))
    assert_same_rows(
        slots_pdf[[*SLOT_KEY, "greedy_upr"]], stages.dedupe_slots(spark, data_dir)
    )

    floors = to_pandas(inputs.action_vocab(spark, data_dir))["upr"]
    is_greedy = slots_pdf["upr"] == slots_pdf["greedy_upr"]
    assert is_greedy[~slots_pdf["explored"]].all()
    assert [*slots_pdf["probability"]] == pytest.approx(
        [*(0.4 * is_greedy + 0.6 / len(floors))]
    )

    explored_floors = slots_pdf["upr"][slots_pdf["explored"]]
    assert abs(len(explored_floors) - 0.6 * len(slots_pdf)) <= 2 * np.sqrt(
        len(slots_pdf)
    )
    counts = explored_floors.value_counts().reindex(floors, fill_value=0)
    mean = len(explored_floors) / len(floors)
    assert counts.sum() == len(explored_floors)
    assert (counts - mean).abs().max() <= 5 * np.sqrt(mean)


def test_exploration_depends_only_on_slot_and_seed(spark, awkward_dir):
    slots_df = (
        inputs.read_clean_new_feedback(spark, awkward_dir)
        .groupBy(*SLOT_KEY)
        .agg(F.min("upr").alias("upr"))
    )
    actions_df = inputs.action_vocab(spark, awkward_dir)
    baseline = set(to_sorted_rows(explore(slots_df, actions_df)))
    assert (
        set(
            to_sorted_rows(
                explore(slots_df.where("day = 2").repartition(5), actions_df)
            )
        )
        < baseline
    )
    assert set(to_sorted_rows(explore(slots_df, actions_df, seed=1))) != baseline


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_shortlist_matches_greedy_search_over_requests(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    request_scores_pdf = select(
        data_dir,
        "SELECT list(round(score * 1e9)::BIGINT ORDER BY scores.action) AS scores "
        "FROM priced JOIN scores USING (codes) GROUP BY date, adunit, day, hour",
    )
    scores = np.stack(request_scores_pdf["scores"])
    actions = to_sorted_rows(inputs.action_vocab(spark, data_dir))
    selected, mean_scores = [], []
    for _ in range(min(10, len(actions))):
        candidates = [index for index in range(len(actions)) if index not in selected]
        selected.append(
            min(
                candidates,
                key=lambda index: scores[:, [*selected, index]].min(axis=1).sum(),
            )
        )
        mean_scores.append(scores[:, selected].min(axis=1).mean() / 1e9)
    best_indices = np.sort(selected)[scores[:, sorted(selected)].argmin(axis=1)]
    expected = [
        (rank, *actions[index], mean_score, (best_indices == index).sum())
        for rank, (index, mean_score) in enumerate(zip(selected, mean_scores), start=1)
    ]
    assert_same_rows(scheduling.floor_shortlist(spark, data_dir), expected)


def test_json_entries_match_weekly_schedules(spark, awkward_dir):
    entries = [
        entry for _, entry in to_sorted_rows(stages.schedule_json(spark, awkward_dir))
    ]
    weekly_schedules = dict(to_sorted_rows(stages.collect_weekly(spark, awkward_dir)))
    assert json.loads("{" + ",".join(entries) + "}") == weekly_schedules
