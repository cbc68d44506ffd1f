"""Helpers for building small test corpora. All text, including the malformed text, is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.plans.materialize import create_local_dataframe

SYLLABLES = ["ka", "lo", "mi", "né", "sta", "ver", "ün", "ting", "ro", "pha", "du", "e"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "One",
    "ÉCOLE école",
    "a\x00b\u00a0c\x0bd",
    "x" * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "row_hash",
    "group",
    "size",
    "score",
    "copies",
    "load",
    "draw",
    "offset",
]


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_cols = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
    }
    return (
        create_local_dataframe(spark, rows, schema)
        .withColumns(extra_cols)
        .repartition(3)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id bigint, text string")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component using naive label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
