"""Tests for language model token counts, normalization and improvement on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from floorsmith.llm import maxent
from floorsmith.llm.arrays import aligned_copy
from floorsmith.llm.language_model import (
    LanguageModelSettings,
    score_documents,
    train_language_model,
)
from floorsmith.llm.maxent import (
    BRANCHES,
    FEATURES,
    PRIOR_EVIDENCE,
    ClassTree,
    update_weights,
    log_probabilities,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    tokenize_words,
)
from tests.support import assert_same_rows, to_sorted_rows


def generate_markov_text(seed, num_words=300):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, states = random.Random(seed), [seed % 50]
    for _ in range(num_words):
        states.append((states[-1] * 7 + rng.randrange(3)) % 50)
    return " ".join(f"w{state}" for state in states)


def test_counts_are_exact_for_frequent_and_rare_tokens(spark, everything_is_large):
    train_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        generate_text(1, 50),
        generate_text(1, 50),
    ]
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    settings = LanguageModelSettings(frequent_tokens=100, hash_bits=12, steps=1)
    model = train_language_model(
        create_documents_df(spark, enumerate(train_texts)), settings
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert 0 < len(counts) - model.rare_counts.count() <= 100

    def compute_expected_stats(text):
        frequencies = [counts[token] for token in [*tokenize_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        return len(frequencies), sum(count > 0 for count in frequencies), base_score

    rows = [
        *enumerate([*train_texts, "never seen KA"]),
        (None, generate_text(2, 40)),
        (1, ""),
        (1, "ka"),
    ]
    scored_df = score_documents(create_documents_df(spark, rows), model)
    assert_same_rows(
        scored_df.drop("score"),
        [(doc_id, *compute_expected_stats(text)) for doc_id, text in rows],
    )
    assert all(
        -math.inf < score < 0 for (score,) in to_sorted_rows(scored_df.select("score"))
    )


def test_word_order_improves_held_out_score(spark):
    settings = LanguageModelSettings(hash_bits=14, steps=2, tokens_per_task=20_000)
    model = train_language_model(
        create_documents_df(spark, [(n, generate_markov_text(n)) for n in range(400)]),
        settings,
    )
    text = generate_markov_text(1000)
    shuffled = " ".join(random.Random(0).sample(text.split(), 301))
    scored_df = score_documents(
        create_documents_df(spark, [(1, text), (2, shuffled)]), model
    )
    in_order, out_of_order = sorted(scored_df.collect())
    assert in_order.base_score == pytest.approx(out_of_order.base_score)
    assert out_of_order.score < in_order.base_score < 2 * in_order.score


@pytest.mark.parametrize("telling", range(len(FEATURES)))
def test_single_informative_feature_distinguishes_sibling_tokens(telling):
    tree = ClassTree.by_frequency(np.ones(BRANCHES**4))
    siblings = np.flatnonzero(tree.token_seats // BRANCHES == 0)
    rng = np.random.default_rng(0)
    tokens = np.resize(siblings, 64)
    features = np.repeat(
        rng.integers(0, 2**32, (len(FEATURES), 1), np.uint32), 64, axis=1
    )
    features[telling] = rng.integers(0, 2**32, BRANCHES**4, np.uint32)[tokens]
    weights = np.zeros((1 << 16, BRANCHES), np.float32)
    evidence = np.full(1 << 16, PRIOR_EVIDENCE)
    for _ in range(200):
        update_weights(tree, weights, evidence, features, tokens)
    assert np.exp(log_probabilities(tree, weights, features, tokens)).min() > 0.5


@pytest.mark.parametrize("choices", [1, 256, 1000])
def test_batched_gradient_updates_exactly_match_per_row_updates(choices):
    rng = np.random.default_rng(choices)
    expected, gradient = (
        rng.standard_normal((n, BRANCHES), np.float32) for n in (64, choices)
    )
    rows = rng.integers(0, 64, (len(FEATURES), choices))
    weights = aligned_copy(expected, np.float32)
    evidence = np.full(64, PRIOR_EVIDENCE)
    assert weights.ctypes.data % 64 == 0
    maxent._apply_gradient(weights, evidence, rows, gradient)

    expected_evidence = np.full(64, PRIOR_EVIDENCE, np.float32)
    for feature_rows in rows:
        expected_evidence += np.bincount(feature_rows, minlength=64)
        for row, values in zip(feature_rows, gradient):
            expected[row] += values * np.reciprocal(expected_evidence[row])
    assert (weights == expected).all() and (evidence == expected_evidence).all()


def test_weight_table_grows_with_corpus_size(spark):
    def count_weight_rows(num_words):
        docs_df = create_documents_df(spark, [(0, generate_markov_text(0, num_words))])
        return len(
            train_language_model(docs_df, LanguageModelSettings(steps=1)).weights.value
        )

    assert (
        count_weight_rows(100) < len(FEATURES) * 100_000 <= count_weight_rows(100_000)
    )


def test_model_matches_unigram_baseline_without_gradient_steps(spark):
    docs_df = create_documents_df(
        spark, enumerate([generate_text(0, 2000), "unseen words"])
    )
    model = train_language_model(
        docs_df.filter("doc_id = 0"), LanguageModelSettings(50, 10, steps=0)
    )
    for row in score_documents(docs_df, model).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


@pytest.mark.parametrize("size", [1, 2, 8, 9, 15, 3000])
def test_probabilities_sum_to_one_in_any_context(size):
    rng = np.random.default_rng(size)
    tree = ClassTree.by_frequency(rng.zipf(1.5, size).astype(float))
    weights = rng.standard_normal((64, BRANCHES)).astype(np.float32)
    context = np.repeat(
        rng.integers(0, 2**32, (len(FEATURES), 1), np.uint32), size, axis=1
    )
    total = np.exp(log_probabilities(tree, weights, context, np.arange(size))).sum()
    assert total == pytest.approx(1, abs=1e-5)


def test_handles_empty_tables(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert score_documents(create_documents_df(spark, []), model).count() == 0
    assert_same_rows(
        score_documents(create_documents_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )
