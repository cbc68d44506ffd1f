"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by hashing their word n-grams and keeping the
minimum hash in each sliding window. A shared passage at least one window long has the same minimum
on both sides, so a join on fingerprints cannot miss it. Each fingerprint stores its surrounding
words, which are used to extend a match in both directions and verify that a full window is shared.

A Bloom filter of the benchmark fingerprints drops nearly all non-matching ones during the scan.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.arrays import to_list_array, matrix_to_list_array
from floorsmith.llm.bloom import build_filter, possible_hits
from floorsmith.llm.frames import skew_join, workspace
from floorsmith.llm.selection import row_hash, select_documents
from floorsmith.llm.words import ALPHANUMERIC, Words, split_words, text_chunks
from floorsmith.plans.materialize import checkpoint

_FINGERPRINTS_SCHEMA = (
    "n_words bigint, marks array<struct<"
    "fingerprint: bigint, position: bigint, before: array<bigint>, after: array<bigint>>>"
)
# Padding sentinels for positions outside a text. They differ so that padding never extends a match.
_PAST_DOCUMENT, _PAST_ITEM = 0, 1


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for matching passages of at least ``window_words`` via n-grams of ``gram_words``.

    A document is contaminated if such passages cover at least ``1 / one_word_in`` of its words.
    """

    window_words: int = 13
    gram_words: int = 8
    one_word_in: int = 20

    def __post_init__(self):
        if not 0 < self.gram_words <= self.window_words:
            raise ValueError(
                "a gram needs at least one word and must fit into a window"
            )

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond an n-gram it contains."""
        return self.window_words - self.gram_words


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Compute each document's overlap with a benchmark of (``item_id``, ``text``) rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a matching window),
    ``spans`` of those words (zero-based ``start``, exclusive ``end``), sorted ``item_ids``,
    ``contaminated`` and ``row_hash``.

    Null and empty texts have no words and never match; long texts are not truncated. Duplicate
    rows and rows with a null id each get their own result. Item ids are deduplicated, and an item
    with a null id contributes matches but is not listed. An empty benchmark produces no matches,
    and empty ``documents`` produce no rows.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    texts = documents.select(F.col("doc_id").cast("bigint"), row_hash(), "text")
    with workspace(documents.sparkSession) as store:
        items = store(
            benchmark.select("item_id", "text")
            .mapInArrow(
                partial(_fingerprint_items, settings),
                f"item_id {id_type}, {_FINGERPRINTS_SCHEMA}",
            )
            .withColumn("window", F.least("n_words", F.lit(settings.window_words)))
        )
        window_sizes, max_id_bytes = items.agg(
            F.collect_set("window"),
            F.max(F.octet_length(F.col("item_id").cast("string"))),
        ).first()
        item_index = items.select("item_id", "window", F.inline("marks")).drop(
            "position"
        )
        item_index = item_index.withColumnsRenamed(
            {"before": "item_before", "after": "item_after"}
        )
        bloom = build_filter(item_index.select("fingerprint"), bits_per_key=48)
        fingerprint_fn = partial(
            _fingerprint_documents, settings, sorted(set(window_sizes) - {0}), bloom
        )
        fingerprinted_docs = store(
            texts.mapInArrow(
                fingerprint_fn,
                f"doc_id bigint, row_hash bigint, {_FINGERPRINTS_SCHEMA}",
            ).withColumn("row", F.monotonically_increasing_id())
        )
        bloom.unpersist()
        matches = skew_join(
            fingerprinted_docs.select("row", F.inline("marks")),
            item_index,
            ["fingerprint"],
            salt_by="row",
            row_bytes=96 + 16 * settings.reach + (max_id_bytes or 0),
        )
        n_hit = F.coalesce("n_hit", F.lit(0))
        contaminated = (n_hit > 0) & (n_hit * settings.one_word_in >= F.col("n_words"))
        return checkpoint(
            fingerprinted_docs.join(
                _shared_passages(matches, settings), "row", "left"
            ).select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                F.coalesce("spans", F.array()).alias("spans"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                contaminated.alias("contaminated"),
                "row_hash",
            )
        )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns."""
    overlap = benchmark_overlap(documents, benchmark, settings)
    return select_documents(documents, overlap, F.count_if(~F.col("contaminated")))


def _shared_passages(matches: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Extend fingerprint matches, keep those at least a window long and merge them per document."""

    def count_matching_words(side: str) -> Column:
        mismatch_offsets = (
            F.when(F.col(side)[offset] != F.col(f"item_{side}")[offset], offset)
            for offset in range(settings.reach)
        )
        return F.coalesce(*mismatch_offsets, F.lit(settings.reach))

    ngram_size = F.least("window", F.lit(settings.gram_words))
    start = F.col("position") - count_matching_words("before")
    end = F.col("position") + ngram_size + count_matching_words("after")
    span_positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span.start, span.end - 1),
    )
    positions = F.col("hit")
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return (
        matches.withColumns({"start": start, "end": end})
        .filter(F.col("end") - F.col("start") >= F.col("window"))
        .groupBy("row")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(span_positions))).alias("hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select(
            "row",
            F.size(positions).cast("bigint").alias("n_hit"),
            spans.alias("spans"),
            "item_ids",
        )
    )


def winnow(words: Words, window_size: int, gram_words: int) -> np.ndarray:
    """Select the minimum-hash n-gram in every ``window_size`` words, taking the rightmost on ties.

    Returns an array with three rows: position, length and hash.
    """
    ngram_size = min(window_size, gram_words)
    hashes, words_remaining = words.grams(ngram_size)
    n_windows = max(len(hashes) - (window_size - ngram_size), 0)
    min_hashes = hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int16)
    for shift in range(1, window_size - ngram_size + 1):
        shifted_hashes = hashes[shift : shift + n_windows]
        np.maximum(
            min_offsets,
            (shifted_hashes <= min_hashes) * np.int16(shift),
            out=min_offsets,
        )
        np.minimum(min_hashes, shifted_hashes, out=min_hashes)
    window_starts = np.flatnonzero(words_remaining[:n_windows] >= window_size)
    positions = window_starts + min_offsets[window_starts]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return np.stack(
        [
            positions,
            np.full_like(positions, ngram_size),
            hashes[positions].view(np.int64),
        ]
    )


def _fingerprint_items(
    settings: OverlapSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"], ALPHANUMERIC)
        window_size_per_word = np.repeat(
            np.minimum(words.counts, settings.window_words), words.counts
        )
        fingerprints = []
        for window_size in np.unique(window_size_per_word).tolist():
            positions, _, _ = ngrams = winnow(words, window_size, settings.gram_words)
            fingerprints.append(
                ngrams[:, window_size_per_word[positions] == window_size]
            )
        yield _with_fingerprints(chunk, words, fingerprints, settings.reach, _PAST_ITEM)


def _fingerprint_documents(
    settings: OverlapSettings,
    window_sizes: Sequence[int],
    bloom: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"], ALPHANUMERIC)
        fingerprints = []
        for window_size in window_sizes:
            _, _, hashes = ngrams = winnow(words, window_size, settings.gram_words)
            fingerprints.append(ngrams[:, possible_hits(bloom.value, hashes)])
        yield _with_fingerprints(
            chunk, words, fingerprints, settings.reach, _PAST_DOCUMENT
        )


def _with_fingerprints(
    chunk: pa.RecordBatch,
    words: Words,
    fingerprints: list[np.ndarray],
    context_size: int,
    pad_value: int,
) -> pa.RecordBatch:
    """Replace ``text`` with its word count and fingerprints, including their context words."""
    positions, lengths, hashes = np.unique(
        np.hstack([np.empty((3, 0), np.int64), *fingerprints]), axis=1
    )
    text_idx = np.searchsorted(words.bounds, positions, side="right") - 1
    text_starts = words.bounds[text_idx]
    text_ends = words.bounds[text_idx + 1]

    def get_word_hashes(indices: np.ndarray) -> pa.Array:
        in_bounds = (indices >= text_starts[:, None]) & (indices < text_ends[:, None])
        word_hashes = words.hashes.view(np.int64)[np.where(in_bounds, indices, 0)]
        return matrix_to_list_array(np.where(in_bounds, word_hashes, pad_value))

    fields = {
        "fingerprint": hashes,
        "position": positions - text_starts,
        "before": get_word_hashes(positions[:, None] - 1 - np.arange(context_size)),
        "after": get_word_hashes(
            (positions + lengths)[:, None] + np.arange(context_size)
        ),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return (
        chunk.drop_columns("text")
        .append_column("n_words", pa.array(words.counts))
        .append_column(
            "marks", to_list_array(structs, np.searchsorted(positions, words.bounds))
        )
    )
