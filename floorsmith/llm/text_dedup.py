"""Near-duplicate text detection using DartMinHash LSH banding and exact verification.

1. Texts with identical word sequences are deduplicated to one representative.
2. Representatives with a matching signature band share a bucket. A sketch with one byte per
   coordinate filters out pairs that only share boilerplate. The rest form *candidate groups*.
3. Only texts in candidate groups are shuffled, and they are compared exactly within each group.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    expand_runs,
    matrix_to_list_array,
    nth_hash,
)
from floorsmith.llm.components import connected_components
from floorsmith.llm.darts import dart_signatures
from floorsmith.llm.frames import (
    CheckpointStore,
    broadcast_if_fits,
    skew_join,
    workspace,
)
from floorsmith.llm.selection import row_hash, select_documents
from floorsmith.llm.tiles import spanning_edges
from floorsmith.llm.words import (
    Words,
    chunk_slices,
    count_per_text,
    split_words,
    text_chunks,
)
from floorsmith.plans.materialize import checkpoint

_CONTENT_HASH_COLUMNS = ["content_low", "content_high"]
_SIGNATURES_SCHEMA = (
    "doc_id bigint, row_hash bigint, content_low bigint, content_high bigint, load bigint, "
    "buckets array<bigint>, sketch binary"
)
_WORDS_PER_LOAD_UNIT = 1500
_SHINGLES_PER_BATCH = 4096
# Margin in standard deviations; the false negative rate at the threshold is about 1 in 100,000.
_SKETCH_MARGIN = 4.5


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and LSH parameters for near-duplicate detection.

    Shingles are weighted by frequency, or by 1 if ``count_repeats`` is false. With the default
    bands, a pair at the threshold shares a bucket with probability 0.9998.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    count_repeats: bool = True
    bands: int = 28
    rows_per_band: int = 6

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows_per_band


def near_duplicate_classes(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id``, ``kept`` and ``row_hash`` per row.

    Two texts share an edge if the weighted Jaccard similarity of their word shingles meets the
    threshold. Words are split on ASCII whitespace, with A-Z lowercased. ``class_id`` is the
    smallest id in the connected component, and that document is marked as ``kept``.

    A text shorter than a shingle is a single shingle, so null, empty and blank texts form one
    cluster. Long texts are not truncated. Rows that share an id are versions of one document. Rows
    with a null id never match: they are kept with a null ``class_id``. Empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), row_hash(), "text")
    with workspace(documents.sparkSession) as store:
        signatures = texts.mapInArrow(
            partial(_compute_signatures, settings), _SIGNATURES_SCHEMA
        )
        signatures = store(
            signatures.withColumn("row", F.monotonically_increasing_id())
        )
        rows_with_id = signatures.filter(F.col("doc_id").isNotNull())
        exact_duplicate_groups = store.compact(
            rows_with_id.groupBy(*_CONTENT_HASH_COLUMNS)
            .agg(
                F.min("doc_id").alias("id"),
                F.min_by("row", "doc_id").alias("first_row"),
                F.count("*").alias("copies"),
            )
            .filter(F.col("copies") > 1)
        )
        rows = skew_join(
            rows_with_id, exact_duplicate_groups, _CONTENT_HASH_COLUMNS, "row", "left"
        ).withColumns(
            {
                "id": F.nvl("id", "doc_id"),
                "is_copy": F.col("row") != F.nvl("first_row", "row"),
            }
        )
        id_mapping = store(rows.select("row", "doc_id", "row_hash", "id", "is_copy"))
        duplicate_rows = broadcast_if_fits(id_mapping.filter("is_copy").select("row"))
        representatives = rows_with_id.join(
            duplicate_rows, "row", "anti"
        ).withColumnRenamed("doc_id", "id")

        candidates = broadcast_if_fits(
            _find_candidate_groups(representatives, settings, store)
        )
        candidate_texts = texts.select(F.col("doc_id").alias("id"), "text").join(
            candidates, "id"
        )
        if not id_mapping.filter("is_copy AND id = doc_id").isEmpty():
            candidate_texts = candidate_texts.distinct()
        edges = spanning_edges(
            store(candidate_texts), partial(_make_jaccard_comparator, settings), store
        )
        clusters = skew_join(
            id_mapping, connected_components(edges, store), ["id"], "row", "left"
        )
        null_id_rows = signatures.filter(F.col("doc_id").isNull()).select(
            "doc_id", "row_hash"
        )
        class_id = F.coalesce("root", "id")
        return checkpoint(
            clusters.unionByName(null_id_rows, allowMissingColumns=True).select(
                "doc_id",
                class_id.alias("class_id"),
                class_id.eqNullSafe(F.col("doc_id")).alias("kept"),
                "row_hash",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one document per cluster, preserving all columns. Repeated rows are also deduplicated."""
    clusters = near_duplicate_classes(documents, settings)
    return select_documents(documents, clusters, F.max(F.col("kept").cast("int")))


def _find_candidate_groups(
    signatures: DataFrame, settings: MinHashSettings, store: CheckpointStore
) -> DataFrame:
    """Group near-duplicate candidates into connected components of likely matches."""
    bucket_entries = signatures.select("id", F.explode("buckets").alias("group"))
    # Similar texts collide in many bands, so deduplicate buckets with identical members.
    buckets = store.compact(
        bucket_entries.groupBy("group")
        .agg(
            F.count("*").alias("total_load"),
            F.min("id").alias("leader"),
            F.sum(F.shiftright(F.xxhash64("id"), 32)).alias("membership"),
        )
        .filter(F.col("total_load") > 1)
        .groupBy("membership", "total_load", "leader")
        .agg(F.min("group").alias("group"))
        .drop("membership")
    )
    candidates = store.compact(
        skew_join(bucket_entries, buckets, ["group"], "id")
        .join(signatures.select("id", "sketch", F.col("load").alias("text_load")), "id")
        .withColumn("load", F.lit(1))
    )
    candidate_edges = spanning_edges(
        candidates, partial(_make_sketch_comparator, settings), store
    )
    # The text in the largest buckets is the most representative of its group, so use it as leader.
    group_members = store.compact(
        candidates.groupBy("id")
        .agg(F.sum("total_load").alias("company"), F.max("text_load").alias("load"))
        .join(connected_components(candidate_edges, store), "id", "left")
        .select(F.coalesce("root", "id").alias("group"), "id", "company", "load")
    )
    groups = store.compact(
        group_members.groupBy("group")
        .agg(
            F.sum("load").alias("total_load"),
            F.max_by("id", F.struct("company", "id")).alias("leader"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") > 1)
        .drop("members")
    )
    return store(skew_join(group_members.drop("company"), groups, ["group"], "id"))


def _weighted_shingles(
    words: Words, settings: MinHashSettings
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and weight of a chunk's distinct shingles, at least one per text."""
    ngrams, words_remaining = words.grams(settings.shingle_words)
    is_complete = words_remaining >= settings.shingle_words
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)[is_complete]
    ngrams = ngrams[is_complete]
    short_text_indices = np.flatnonzero(words.counts < settings.shingle_words)
    if len(short_text_indices):
        text_indices = np.concatenate([text_indices, short_text_indices])
        ngrams = np.concatenate([ngrams, words.sequence_hashes()[short_text_indices]])
    text_indices, shingles, counts = count_per_text(text_indices, ngrams)
    return (
        text_indices,
        shingles,
        counts if settings.count_repeats else np.ones_like(counts),
    )


def _compute_signatures(
    settings: MinHashSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        signatures = dart_signatures(
            *_weighted_shingles(words, settings), settings.coordinates
        )
        coordinate_hashes = nth_hash(signatures, np.arange(settings.coordinates))
        buckets = coordinate_hashes.reshape(len(signatures), settings.bands, -1).sum(
            axis=2
        )
        sketch_offsets = np.arange(len(signatures) + 1) * settings.coordinates
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "row_hash": chunk["row_hash"],
                "content_low": words.sequence_hashes(1).view(np.int64),
                "content_high": words.sequence_hashes(2).view(np.int64),
                "load": words.counts // _WORDS_PER_LOAD_UNIT + 1,
                "buckets": matrix_to_list_array(buckets.view(np.int64)),
                "sketch": to_binary_array(
                    coordinate_hashes.astype(np.uint8).ravel(), sketch_offsets
                ),
            }
        )


def _make_sketch_comparator(
    settings: MinHashSettings, rows: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    sketches = get_bytes_and_offsets(rows["sketch"])[0].reshape(rows.num_rows, -1)
    expected_matches = settings.coordinates * settings.threshold
    min_matches = expected_matches - _SKETCH_MARGIN * math.sqrt(
        expected_matches * (1 - settings.threshold)
    )

    def compare(left: slice, right: slice) -> np.ndarray:
        matches = sketches[left, None] == sketches[None, right]
        return matches.sum(axis=2, dtype=np.uint16) >= min_matches

    return compare


def _make_jaccard_comparator(
    settings: MinHashSettings, rows: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    """Build a weighted Jaccard comparator, numbering shingle occurrences to reduce it to set Jaccard."""
    element_chunks, sizes = [], []
    for chunk in chunk_slices(rows["text"]):
        text_indices, shingles, weights = _weighted_shingles(
            split_words(rows["text"][chunk]), settings
        )
        shingle_indices, occurrence_indices = expand_runs(weights)
        element_chunks.append(nth_hash(shingles[shingle_indices], occurrence_indices))
        sizes.append(np.bincount(text_indices[shingle_indices]))
    elements, sizes = np.concatenate(element_chunks), np.concatenate(sizes)
    offsets = lengths_to_offsets(sizes)

    def compare(left: slice, right: slice) -> np.ndarray:
        tile = slice(left.start, right.stop)
        intersections = _intersection_sizes(
            elements[offsets[tile.start] : offsets[tile.stop]], sizes[tile]
        )
        intersections = intersections[
            : left.stop - tile.start, right.start - tile.start :
        ]
        return (
            intersections / (sizes[left, None] + sizes[None, right] - intersections)
            >= settings.threshold
        )

    return compare


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of concatenated sets. Only off-diagonal entries are valid."""
    _, element_ids, set_counts = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = set_counts[element_ids] > 1
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    column_indices = (np.cumsum(set_counts > 1) - 1)[element_ids[is_shared]]
    num_columns = np.count_nonzero(set_counts > 1)
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, num_columns, _SHINGLES_PER_BATCH):
        width = min(_SHINGLES_PER_BATCH, num_columns - start)
        in_batch = (column_indices >= start) & (column_indices < start + width)
        incidence_matrix = np.zeros((len(sizes), width), np.float32)
        incidence_matrix[set_indices[in_batch], column_indices[in_batch] - start] = 1
        intersections += incidence_matrix @ incidence_matrix.T
    return intersections
