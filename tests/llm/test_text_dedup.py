"""Tests for near-duplicate detection against a brute-force pairwise comparison in Python."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from floorsmith.llm.arrays import mix64
from floorsmith.llm.darts import dart_signatures
from floorsmith.llm.text_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    find_connected_components,
    tokenize_words,
)
from tests.support import to_sorted_rows


def brute_force_duplicate_clusters(texts):
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    shingle_counts = [count_shingles(tokenize_words(text)) for text in texts]
    sizes = [counts.total() for counts in shingle_counts]

    def is_near_duplicate(a, b):
        if min(sizes[a], sizes[b]) < 0.7 * max(sizes[a], sizes[b]):
            return False
        intersection_size = (shingle_counts[a] & shingle_counts[b]).total()
        return 5 * intersection_size >= 4 * (sizes[a] + sizes[b] - intersection_size)

    pairs = [
        pair for pair in combinations(range(len(texts)), 2) if is_near_duplicate(*pair)
    ]
    return find_connected_components(range(len(texts)), pairs)


def generate_texts_with_duplicates():
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        generate_text(0, 30_000),
        replace_random_words(generate_text(0, 30_000), 1, 200),
    ]
    texts.append(generate_text(0, 15_000) + " " + generate_text(1, 15_000))
    for seed in range(10, 30):
        texts += [
            generate_text(seed, 200),
            replace_random_words(generate_text(seed, 200), seed, seed % 8),
        ]
    texts += [
        replace_random_words(generate_text(40, 150), seed, seed % 6)
        for seed in range(60)
    ]
    texts += [
        generate_text(41, 60) + " " + generate_text(seed, 15)
        for seed in range(100, 130)
    ]
    mutated_text = generate_text(42, 200)
    for seed in range(25):
        texts.append(mutated_text := replace_random_words(mutated_text, seed, 3))
    return texts


@pytest.mark.parametrize("large", [False, True])
def test_duplicate_clusters_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("everything_is_large")
    texts = generate_texts_with_duplicates()
    expected = brute_force_duplicate_clusters(texts)
    clusters_df = near_duplicate_classes(
        create_documents_df(spark, enumerate(texts))
    ).drop("row_hash")
    assert to_sorted_rows(clusters_df) == [
        (doc_id, root, doc_id == root) for doc_id, root in expected.items()
    ]


@pytest.mark.parametrize("size, scale", [(1, 1.0), (30, 0.01), (30, 7.5), (5000, 1.0)])
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    weights = scale * np.random.default_rng(size).uniform(0.2, 1.5, (2, size))
    elements = np.tile(mix64(np.arange(1, size + 1, dtype=np.uint64)), 2)
    signature_a, signature_b = dart_signatures(
        np.repeat([0, 1], size), elements, weights.ravel(), 4096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.03)
    single_doc_signatures = dart_signatures(
        np.zeros(size, int), elements[:size], weights[0], 4096
    )
    assert np.array_equal(single_doc_signatures[0], signature_a)


def test_repeated_shingles_are_counted_unless_disabled(spark):
    docs_df = create_documents_df(
        spark,
        [(1, f"{generate_text(1, 30)} " * 2), (2, f"{generate_text(1, 30)} " * 9)],
    )
    assert near_duplicate_classes(docs_df).filter("kept").count() == 2
    unweighted_df = near_duplicate_classes(
        docs_df, MinHashSettings(count_repeats=False)
    )
    assert unweighted_df.filter("kept").count() == 1


def test_removes_duplicates_and_keeps_rows_with_null_id(spark):
    a, b = generate_text(1, 50), generate_text(2, 50)
    docs_df = create_documents_df(
        spark, [(3, a), (3, a), (4, a), (4, a), (None, a), (5, b), (6, None), (7, "")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, a),
        (3, a),
        (5, b),
        (6, None),
    ]
