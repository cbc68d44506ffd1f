"""Tests for the quality classifier on held-out texts and against the closed-form ridge solution."""

import numpy as np
import pyarrow as pa
import pytest

from floorsmith.llm.quality import (
    FourierMap,
    QualitySettings,
    drop_low_quality,
    fit_quality_model,
    isotonic_curve,
)
from floorsmith.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, table
from tests.support import to_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    # Synthetic text, deliberately corrupted for the test.
    words = generate_text(seed, 40 + seed % 200).split()
    corrupted_variants = [
        [word.upper() + "!!" for word in words],
        [word for word in words[:5] for _ in range(30)],
        [word + " |" for word in words],
        words[:8] * 20,
    ]
    return " ".join(corrupted_variants[seed // 3 % 4])


TEXTS = [
    (
        generate_text(seed, 40 + seed % 200)
        if seed % 3
        else generate_low_quality_text(seed)
    )
    for seed in range(600)
]
KNOWN_LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    ignored_labels = [(None, 0), (450, None), (9999, 0), KNOWN_LABELS[0]]
    labels_df = table(spark, KNOWN_LABELS + ignored_labels, LABELS_SCHEMA)
    return fit_quality_model(
        create_documents_df(spark, [*enumerate(TEXTS), (None, "x")]), labels_df
    )


def test_drops_only_low_quality_held_out_documents(spark, model):
    docs_df = create_documents_df(spark, list(enumerate(TEXTS))[400:])
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_rows(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(400, 600) if doc_id % 3
    ]


def test_aggregated_normal_equations_match_closed_form_ridge_solution(model):
    features = model.features(text_statistics(pa.array(TEXTS[:400])))
    labels = np.array([label for _, label in KNOWN_LABELS])
    gram = features.T @ features + QualitySettings().penalty * np.eye(features.shape[1])
    expected_weights = np.linalg.solve(gram, (labels - labels.mean()) @ features)
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)


def test_model_is_unchanged_when_labels_exceed_broadcast_threshold(
    spark, model, everything_is_large
):
    refitted_model = fit_quality_model(
        create_documents_df(spark, enumerate(TEXTS)),
        table(spark, KNOWN_LABELS, LABELS_SCHEMA),
    )
    assert refitted_model.weights == pytest.approx(model.weights, abs=1e-8)


def test_edge_case_scores_are_probabilities_and_null_scores_as_empty(spark, model):
    docs_df = create_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)])
    )
    scores = [
        score for _, score in to_sorted_rows(docs_df.select("doc_id", model.score()))
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] > 0.5


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = create_documents_df(spark, enumerate(TEXTS[:4]))
    model = fit_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert to_sorted_rows(docs_df.select(model.score())) == [(score,)] * 4


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(STATISTICS, text_statistics(pa.array(["buy", "Buy buy buy buy\nNOW!"]))[1])
    )
    assert stats["upper_case"] == pytest.approx(4 / 20)
    assert stats["symbols"] == stats["line_breaks"] == 1 / 20
    assert stats["distinct_words"] == 2 / 5
    assert stats["doubled_words"] == stats["commonest_word"] == 3 / 5
    assert stats["repeated_trigrams"] == stats["words_ending_in_symbol"] == 1 / 5


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 5))
    features = FourierMap.draw(np.zeros(5), np.ones(5), QualitySettings(20_000, 2.0))(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators():
    knots, probabilities = isotonic_curve(
        np.arange(4.0), np.array([2, 1, 3, 2]), np.array([0, 1, 1, 2])
    )
    assert knots.tolist() == [0, 1.75, 3] and probabilities.tolist() == [0, 0.5, 1]
