"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al., 2004).

On the unit sphere, high cosine similarity is equivalent to short Euclidean distance. Each hash
table projects the normalised vectors onto Gaussian directions and quantises the results. Vectors
in the same bins for all of a table's projections share a bucket, where they are compared by exact
cosine similarity.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.llm.arrays import (
    lengths_to_offsets,
    list_array_to_matrix,
    matrix_to_list_array,
    nth_hash,
    mix64,
)
from floorsmith.llm.components import connected_components
from floorsmith.llm.frames import skew_join, workspace
from floorsmith.llm.tiles import count_edges
from floorsmith.plans.materialize import checkpoint

_CONTENT_HASH_COLUMNS = ["content_low", "content_high"]
# A bin width of about this multiple of the threshold distance best separates near-duplicates
# from unrelated vectors.
_CELL_WIDTH = 5
_FALSE_CANDIDATES_PER_BUCKET = 64
_MIN_PROJECTIONS = 4
_VECTORS_PER_BATCH = 2048


@dataclass(frozen=True)
class HashTables:
    """A set of ``tables`` LSH tables, each with ``projections`` directions binned by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> "HashTables":
        """Size the tables to find a pair exactly at the threshold with probability ``recall``.

        Larger inputs get more projections to keep buckets small, and more tables to compensate,
        so recall is independent of input size.
        """
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = _CELL_WIDTH * distance
        target_buckets = max(n_vectors / _FALSE_CANDIDATES_PER_BUCKET, 1)
        required_projections = math.log(target_buckets) / -math.log(
            _collision_probability(width / math.sqrt(2))
        )
        projections = max(math.ceil(required_projections), _MIN_PROJECTIONS)
        miss_prob = 1 - _collision_probability(_CELL_WIDTH) ** projections
        return cls(
            math.ceil(math.log(1 - recall) / math.log(miss_prob)),
            projections,
            width,
            seed,
        )

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a 32-bit bucket code for each unit vector in each table."""
        rng = np.random.default_rng(self.seed)
        total_projections = self.tables * self.projections
        shifts = rng.random(total_projections)
        directions = rng.standard_normal((unit_vectors.shape[1], total_projections))
        bins = np.floor(unit_vectors @ directions / self.width + shifts).astype(
            np.int64
        )
        bin_hashes = nth_hash(mix64(bins.view(np.uint64)), np.arange(total_projections))
        return (
            bin_hashes.reshape(len(unit_vectors), self.tables, -1)
            .sum(axis=2)
            .astype(np.int32)
        )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    within: str | None = None,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``) rows into groups of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``component_id`` is the minimum
    id in the connected component, and the row with that id is marked as ``kept``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold`` and they
    have the same value in the ``within`` column, if given. Pairs below the threshold are never
    linked. A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability.

    A row has no links if its id or ``within`` value is null, or if its vector is null, empty, zero
    or has a null or non-finite element. Vectors of different dimensions are never linked.
    Identical vectors, including duplicate rows, are linked and count towards each other's
    ``n_links``, but are hashed and compared only once. Empty input produces no rows.
    """
    scope = F.col(within) if within else F.lit(0)
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.xxhash64(scope, F.size("embedding")).alias("scope"),
        F.xxhash64(scope, "embedding").alias("content_low"),
        F.xxhash64(F.lit(1), "embedding", scope).alias("content_high"),
        (F.col("vec_id").isNotNull() & scope.isNotNull() & _is_valid_embedding()).alias(
            "usable"
        ),
    )
    with workspace(vectors.sparkSession) as store:
        distinct_vectors = store(
            rows.filter("usable")
            .groupBy(*_CONTENT_HASH_COLUMNS, "scope")
            .agg(
                F.min("vec_id").alias("id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        max_scope_size = (
            distinct_vectors.groupBy("scope").count().agg(F.max("count")).first()[0]
            or 0
        )
        tables = HashTables.sized_for(max_scope_size, threshold, recall, seed)
        lsh_input = distinct_vectors.drop(*_CONTENT_HASH_COLUMNS).withColumn(
            "codes", F.lit(None).cast("array<int>")
        )
        bucket_members = (
            store(
                lsh_input.mapInArrow(
                    partial(_compute_lsh_codes, tables), lsh_input.schema
                )
            )
            .select("*", F.posexplode("codes").alias("table", "code"))
            .withColumn("group", F.xxhash64("scope", "table", "code"))
            .drop("scope", "code")
        )
        edges = store.compact(
            count_edges(
                bucket_members, partial(_make_cosine_comparator, threshold), store
            )
        )
        degrees = edges.groupBy("id").agg(F.sum("links").alias("partners"))
        duplicates = store.compact(
            distinct_vectors.join(degrees, "id", "left")
            .join(connected_components(edges, store), "id", "left")
            .select(
                *_CONTENT_HASH_COLUMNS,
                F.lit(True).alias("usable"),
                (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                F.coalesce("root", "id").alias("root"),
            )
            .filter(F.col("n_links") > 0)
        )
        join_keys = [*_CONTENT_HASH_COLUMNS, "usable"]
        component_id = F.coalesce("root", "vec_id")
        return checkpoint(
            skew_join(
                rows.select("vec_id", *join_keys),
                duplicates,
                join_keys,
                "vec_id",
                "left",
            ).select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _is_valid_embedding() -> Column:
    """Check that ``embedding`` is finite, non-zero and null-free. Spark sorts NaN above infinity."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = ~F.exists("embedding", lambda value: value.isNull())
    return F.coalesce((max_abs > 0) & (max_abs < math.inf) & has_no_nulls, F.lit(False))


def _collision_probability(ratio: float) -> float:
    """Return one projection's collision probability, where ``ratio`` is bin width / distance."""
    boundary_term = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - boundary_term


def _normalise_vectors(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalise the vectors and return their flattened values and offsets."""
    lengths = embeddings.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths),
        offsets,
    )


def _compute_lsh_codes(
    tables: HashTables, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS_PER_BATCH):
            rows = batch[start : start + _VECTORS_PER_BATCH]
            values, offsets = _normalise_vectors(rows["embedding"])
            lengths = np.diff(offsets)
            codes = np.empty((rows.num_rows, tables.tables), np.int32)
            for length in np.unique(lengths):
                mask = lengths == length
                codes[mask] = tables.codes(
                    values[np.repeat(mask, lengths)].reshape(-1, length)
                )
            yield rows.drop_columns("codes").append_column(
                "codes", matrix_to_list_array(codes)
            )


def _make_cosine_comparator(
    threshold: float, rows: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    """Build a comparator that flags pairs with cosine similarity of at least ``threshold``.

    A pair that collides in several tables is reported only by the first, to avoid double counting.
    """
    values, offsets = _normalise_vectors(rows["embedding"])
    codes = list_array_to_matrix(rows["codes"])
    table_ids = rows["table"].to_numpy()

    def get_unit_vectors(span: slice) -> np.ndarray:
        return values[offsets[span.start] : offsets[span.stop]].reshape(
            span.stop - span.start, -1
        )

    def compare(left: slice, right: slice) -> np.ndarray:
        is_match = get_unit_vectors(left) @ get_unit_vectors(right).T >= threshold
        left_idx, right_idx = is_match.nonzero()
        prior_tables = slice(table_ids[left.start])
        prior_collisions = (
            codes[left, prior_tables][left_idx] == codes[right, prior_tables][right_idx]
        )
        is_match[left_idx, right_idx] = ~prior_collisions.any(axis=1)
        return is_match

    return compare
