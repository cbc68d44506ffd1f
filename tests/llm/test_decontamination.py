"""Tests for benchmark overlap detection, verified against a brute-force n-gram search."""

import random

import pyarrow as pa
import pytest

from floorsmith.llm.decontamination import (
    OverlapSettings,
    benchmark_overlap,
    drop_contaminated,
    winnow,
)
from floorsmith.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    tokenize_words,
)
from tests.support import to_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, window_words):
    words = tokenize_words(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item, WORD_PATTERN)
        size = min(window_words, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(item_ids - {None}),
        is_contaminated,
    )


@pytest.mark.parametrize(
    "settings, large", [(OverlapSettings(), False), (OverlapSettings(9, 3), True)]
)
def test_overlap_matches_brute_force_search(spark, request, settings, large):
    if large:
        request.getfixturevalue("everything_is_large")
    rng = random.Random(0)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["yes", "no"], [4, 1], k=num_words))

    items = [(item_id, generate_text(item_id, item_id)) for item_id in range(1, 30)]
    items += [
        (40, generate_repetitive_text(40)),
        (41, "la " * 20),
        (42, None),
        (43, "--"),
    ]
    items += [
        (None, generate_text(50, 20)),
        items[20],
        (items[21][0], generate_text(51, 20)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 12,
        "LA, " * 14,
        generate_text(60, 20_000) + " " + generate_text(25, 25),
    ]
    texts += [generate_repetitive_text(80) for _ in range(10)]
    for seed in range(100, 220):
        item_words = (rng.choice(items)[1] or "").split()
        start = rng.randrange(3)
        passage = "-".join(item_words[start : start + rng.randint(11, 18)])
        texts.append(
            f"{generate_text(seed, seed % 3 * 140)} {passage} {generate_text(-seed, seed % 2 * 9)}"
        )
    rows = [
        *enumerate(texts),
        (None, texts[-1]),
        (9, texts[9]),
        (9, generate_text(28, 28)),
    ]

    result_df = benchmark_overlap(
        create_documents_df(spark, rows), table(spark, items, ITEMS_SCHEMA), settings
    )
    positions_expr = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    result_df = result_df.selectExpr(
        "doc_id", "n_words", "n_hit", positions_expr, "item_ids", "contaminated"
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, settings.window_words))
        for doc_id, text in rows
    ]
    assert to_sorted_rows(result_df) == to_sorted_rows(expected)


def test_winnowing_selects_about_two_sevenths_of_ngrams():
    positions, _, _ = winnow(split_words(pa.array([generate_text(0, 7000)])), 13, 8)
    assert len(positions) == pytest.approx(2000, rel=0.05)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text(1, 13)
    docs_df = create_documents_df(
        spark,
        [(1, f"{item} {generate_text(2, 247)}"), (2, f"{item} {generate_text(2, 248)}")]
        * 2,
    )
    clean_df = drop_contaminated(docs_df, table(spark, [(0, item)], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert to_sorted_rows(clean_df.select("doc_id")) == [(2,), (2,)]
    assert drop_contaminated(docs_df, table(spark, [], ITEMS_SCHEMA)).count() == 4
