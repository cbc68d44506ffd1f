"""Document scoring with a hashed maximum-entropy language model trained on the corpus.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased and an end-of-sequence (EOS) token
appended. All training tokens are counted exactly. The most frequent get their own leaf in the class
tree of :mod:`floorsmith.llm.maxent`. The rest share a rare-token class, within which probabilities
come from add-one smoothed counts; those counts stay in a table and are looked up with a join.
Every token therefore has its own probability, and unseen tokens are treated as one extra token.

Training runs for one epoch, split into several steps. In each step, every task starts from the same
weights and runs gradient updates on its own texts. Executors then merge the updates row by row,
weighted by each row's evidence (its gradient count).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.llm.arrays import aligned_copy, to_list_array, sum_runs
from floorsmith.llm.frames import skew_join, small_batches, workspace
from floorsmith.llm.maxent import (
    BRANCHES,
    FEATURES,
    PRIOR_EVIDENCE,
    ClassTree,
    context_features,
    update_weights,
    log_probabilities,
)
from floorsmith.llm.words import split_words, text_chunks
from floorsmith.plans.materialize import checkpoint

_EOS_HASH = 1
_TOKENS_PER_COUNT_BATCH = 1 << 22
_BLOCK_ROWS = 1 << 12
_FETCH_BYTES = 8 << 20
_UPDATES_SCHEMA = "first_row bigint, content binary"
_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, log_counts double, log_score double, rare array<bigint>"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model size and training settings.

    Broadcast size is bounded by ``frequent_tokens`` and the ``2 ** hash_bits`` weight rows.

    If ``hash_bits`` is not set, the weight table has one row per feature per training token,
    capped by ``max_hash_bits``. The cap bounds memory use, as a training task needs 80 bytes per
    row. Beyond the cap hash collisions increase, but all contexts are still trained and scored.

    Each of the ``steps`` trains on one shard of the texts, in tasks of ``tokens_per_task`` or
    more, so that the updates a task sends are small relative to its input.
    """

    frequent_tokens: int = 1 << 19
    hash_bits: int | None = None
    steps: int = 4
    tokens_per_task: int = 5_000_000
    max_hash_bits: int = 21

    def table_rows(self, train_tokens: int) -> int:
        """Return the number of weight rows for a corpus of this size, always a power of two."""
        if self.hash_bits is not None:
            return 1 << self.hash_bits
        return 1 << min((len(FEATURES) * train_tokens).bit_length(), self.max_hash_bits)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``vocabulary`` holds the frequent tokens' hashes and counts and the fields of the class tree,
    whose last token represents the rare class. ``rare_counts`` has columns ``token`` and ``count``.
    """

    vocabulary: Broadcast
    weights: Broadcast
    rare_counts: DataFrame
    rare_total: int
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    documents: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Train on every token in ``text``, treating nulls as empty and including duplicate rows.

    Token counts are exact. As with any stochastic training, the weights depend slightly on how
    the input is partitioned. Empty input produces a model with an empty vocabulary that assigns
    probability 1 to every text.
    """
    texts = documents.select("text")
    sc = documents.sparkSession.sparkContext
    with workspace(documents.sparkSession) as store:
        partial_counts = texts.mapInArrow(_count_tokens, "token bigint, count bigint")
        counts = store(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        min_count = _min_count_threshold(counts, settings.frequent_tokens)
        n_tokens, n_distinct = counts.agg(
            F.nvl(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        frequent_counts = (
            counts.where(F.col("count") >= min_count).toArrow().sort_by("token")
        )
        rare_counts = checkpoint(counts.where(F.col("count") < min_count))
    smoothed_counts = frequent_counts["count"].to_numpy() + 1
    rare_total = n_tokens + n_distinct + 1 - int(smoothed_counts.sum())
    tree = ClassTree.by_frequency(np.append(smoothed_counts, rare_total))
    vocabulary = sc.broadcast(
        (frequent_counts["token"].to_numpy(), smoothed_counts, *tree)
    )

    weights = np.zeros((settings.table_rows(n_tokens), BRANCHES), np.float32)
    evidence = np.full(len(weights), PRIOR_EVIDENCE)
    for step in range(settings.steps if n_tokens else 0):
        n_tasks = math.ceil(n_tokens / settings.steps / settings.tokens_per_task)
        shard = texts.where(F.pmod(F.xxhash64("text"), F.lit(settings.steps)) == step)
        initial_state = sc.broadcast((weights, evidence))
        update_fn = partial(_local_update, vocabulary, initial_state)
        _apply_updates(
            weights,
            evidence,
            shard.coalesce(n_tasks).mapInArrow(update_fn, _UPDATES_SCHEMA),
        )
        initial_state.destroy()
    weights = sc.broadcast(weights)
    return LanguageModel(
        vocabulary, weights, rare_counts, rare_total, n_tokens, n_distinct
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under an
    add-one smoothed unigram model. ``n_known`` counts the tokens seen in training. A null or empty
    text consists of only the EOS token. Duplicate rows and rows with a null id each get their own
    result, and empty input produces no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    with workspace(documents.sparkSession) as store:
        scored = texts.mapInArrow(
            partial(_score_batches, model.vocabulary, model.weights),
            _PARTIAL_SCORES_SCHEMA,
        )
        scored = store(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_tokens = scored.select("row", F.explode("rare").alias("token"))
        known_rare_stats = (
            skew_join(rare_tokens, model.rare_counts, ["token"], "row")
            .groupBy("row")
            .agg(
                F.count("*").alias("seen"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
            )
        )
        totals = scored.withColumn("n_rare", F.size("rare")).drop("rare")
        log_normaliser = math.log10(model.train_tokens + model.distinct_tokens + 1)
        base_score = (
            F.col("log_counts") + F.col("log_rare") - F.col("n_tokens") * log_normaliser
        )
        within_rare_score = F.col("log_rare") - F.col("n_rare") * math.log10(
            model.rare_total
        )
        return checkpoint(
            totals.join(known_rare_stats, "row", "left")
            .fillna(0, ["seen", "log_rare"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - F.col("n_rare") + F.col("seen")).alias("n_known"),
                base_score.alias("base_score"),
                (F.col("log_score") + within_rare_score).alias("score"),
            )
        )


def _min_count_threshold(counts: DataFrame, max_vocab_size: int) -> int:
    """Return the lowest count threshold that keeps at most ``max_vocab_size`` tokens."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens"))
    # N tokens have fewer than sqrt(2 N) distinct counts, so this window is small.
    vocab_size = F.sum("tokens").over(
        Window.partitionBy(F.col("count") > 0).orderBy(F.desc("count"))
    )
    over_limit = histogram.withColumn("reaching", vocab_size).where(
        F.col("reaching") > max_vocab_size
    )
    return (over_limit.agg(F.max("count")).first()[0] or 0) + 1


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes, including EOS tokens, and the offsets of each text."""
    words = split_words(texts)
    tokens = np.insert(words.hashes, words.bounds[1:], _EOS_HASH)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_buffered_tokens() -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    buffer = []
    for chunk in text_chunks(batches):
        buffer.append(_hash_tokens(chunk["text"])[0])
        if sum(map(len, buffer)) >= _TOKENS_PER_COUNT_BATCH:
            yield count_buffered_tokens()
            buffer = []
    if buffer:
        yield count_buffered_tokens()


class _Encoder:
    """Task-local token encoder built from the broadcast vocabulary."""

    def __init__(self, vocabulary: Broadcast):
        hashes, smoothed_counts, *tree_fields = vocabulary.value
        self.tree = ClassTree(*tree_fields)
        self.rare = len(hashes)
        self.log_counts = np.append(np.log10(smoothed_counts), 0)
        self._index = pd.Index(hashes)

    def encode(self, tokens: np.ndarray) -> np.ndarray:
        """Map token hashes to their ids in the class tree, falling back to the rare-class id."""
        token_ids = self._index.get_indexer(tokens.view(np.int64))
        return np.where(token_ids < 0, self.rare, token_ids)


def _local_update(
    vocabulary: Broadcast, start: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on a partition and yield each row's evidence-scaled weight delta and evidence delta.

    Rows are emitted in blocks to avoid another full copy of the weight table.
    """
    encoder = _Encoder(vocabulary)
    initial_weights, initial_evidence = start.value
    # Unpickled arrays carry a copy of their dtype, which puts ``np.add.at`` on its slow path.
    weights = aligned_copy(initial_weights, np.float32)
    evidence = initial_evidence.astype(np.float64)
    for chunk in text_chunks(batches):
        tokens, offsets = _hash_tokens(chunk["text"])
        features = context_features(tokens, np.diff(offsets))
        update_weights(
            encoder.tree, weights, evidence, features, encoder.encode(tokens)
        )
    for first_row in range(0, len(weights), _BLOCK_ROWS):
        rows = slice(first_row, first_row + _BLOCK_ROWS)
        evidence_delta = evidence[rows] - initial_evidence[rows]
        if evidence_delta.any():
            weighted_delta = (weights[rows] - initial_weights[rows]) * evidence[
                rows, None
            ]
            yield _serialise_block(
                first_row, np.column_stack([weighted_delta, evidence_delta])
            )


def _serialise_block(first_row: int, update: np.ndarray) -> pa.RecordBatch:
    content = update.astype(np.float32).tobytes()
    return pa.record_batch({"first_row": [first_row], "content": [content]})


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for first_row, content in zip(batch["first_row"].to_pylist(), batch["content"]):
            update = np.frombuffer(content.as_py(), np.float32)
            totals[first_row] = totals.get(first_row, 0) + update
    return (_serialise_block(first_row, total) for first_row, total in totals.items())


def _apply_updates(
    weights: np.ndarray, evidence: np.ndarray, updates: DataFrame
) -> None:
    """Sum task updates on the executors, then apply them in place one partition at a time."""
    with small_batches(updates.sparkSession):
        block_sums = (
            updates.repartition("first_row")
            .mapInArrow(_sum_blocks, _UPDATES_SCHEMA)
            .rdd
        )
        block_sums.persist(StorageLevel.DISK_ONLY).count()
    n_partitions = math.ceil(weights.nbytes / _FETCH_BYTES)
    for first_row, content in block_sums.coalesce(n_partitions).toLocalIterator():
        rows = slice(first_row, first_row + _BLOCK_ROWS)
        merged = np.frombuffer(content, np.float32).reshape(-1, BRANCHES + 1)
        evidence[rows] += merged[:, -1]
        weights[rows] += merged[:, :-1] / evidence[rows, None]
    # Each task's shuffle output is as large as the weight table and would otherwise stay on disk
    # through later steps.
    block_sums.unpersist().cleanShuffleDependencies(blocking=True)


def _score_batches(
    vocabulary: Broadcast, weights: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(vocabulary)
    weight_table = aligned_copy(weights.value, np.float32)
    for chunk in text_chunks(batches):
        tokens, offsets = _hash_tokens(chunk["text"])
        token_ids = encoder.encode(tokens)
        features = context_features(tokens, np.diff(offsets))
        log_probs = log_probabilities(encoder.tree, weight_table, features, token_ids)
        rare_idx = np.flatnonzero(token_ids == encoder.rare)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "log_counts": sum_runs(encoder.log_counts[token_ids], offsets),
                "log_score": sum_runs(log_probs, offsets) / math.log(10),
                "rare": to_list_array(
                    tokens[rare_idx].view(np.int64), np.searchsorted(rare_idx, offsets)
                ),
            }
        )
