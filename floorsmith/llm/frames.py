"""Shared DataFrame utilities: checkpoints, skew joins, cumulative offsets and array reduction."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorsmith.plans.materialize import get_shared_folder, repartition_across_cores
from floorsmith.sources.storage import Storage

BROADCAST_BYTES = 16 << 20
ROWS_PER_SALT = 50_000
MAX_SALTED_KEYS = 100_000
OFFSET_SLICES = 1024
_SEGMENT_BYTES = 1 << 15
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


class CheckpointStore:
    """Materialises intermediate tables in a folder so they are computed once and survive failures."""

    def __init__(self, folder: str):
        self._folder = folder

    def __call__(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def compact(self, df: DataFrame) -> DataFrame:
        """Materialise a narrow shuffle output as one file per core to avoid many small files."""
        return self(repartition_across_cores(df))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for all subsequent jobs in the session.

    By default a batch of documents is tens of megabytes, and an executor holds several copies of
    it off-heap. The batch size does not affect results.
    """
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`use_small_batches` within the block and restore the setting on exit."""
    original_batch_bytes = spark.conf.get(_BATCH_SETTING)
    use_small_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, original_batch_bytes)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[CheckpointStore]:
    """Yield a temporary store in the shared folder.

    The store is deleted on exit, so checkpoint any result before leaving the block.
    """
    with small_batches(spark), Storage(spark).staging(
        get_shared_folder(spark)
    ) as folder:
        yield CheckpointStore(folder)


def fits_broadcast(stored: DataFrame, row_bytes: int = 64) -> bool:
    """Return whether a materialised table with rows of at most ``row_bytes`` can be broadcast."""
    return stored.count() * row_bytes <= BROADCAST_BYTES


def broadcast_if_fits(stored: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Intended for joins without hot keys."""
    return F.broadcast(stored) if fits_broadcast(stored, row_bytes) else stored


def skew_join(
    rows: DataFrame,
    stored: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    row_bytes: int = 64,
) -> DataFrame:
    """Inner- or left-join ``rows``, which may be arbitrarily skewed, to a materialised table.

    A small table is broadcast. Otherwise each hot key is salted using the ``salt_by`` column to
    spread its rows across tasks, and the table's rows for that key are replicated for every salt.
    """
    join_keys = list(join_keys)
    if fits_broadcast(stored, row_bytes):
        return rows.join(F.broadcast(stored), join_keys, how)
    hot_keys = F.broadcast(
        rows.groupBy(F.xxhash64(*join_keys).alias("_key"))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key", F.xxhash64(*join_keys)).join(
            hot_keys, "_key", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    salted_left = add_salt(rows, F.pmod(F.xxhash64(salt_by), n_salts))
    replicated_right = add_salt(stored, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_left.join(replicated_right, [*join_keys, "_salt"], how).drop("_salt")


def with_offset(
    stored: DataFrame, by: Sequence[str], weight: Column, tiers: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``: the cumulative weight of the preceding rows in the same group.

    Rows are ordered by ``tiers``, then pseudo-randomly based on the hash column ``draw``. The hash
    also splits each group into slices, so no task has to process more of a group than one slice,
    or one subtotal per slice. The referenced columns must not be null.
    """
    slice_keys = [*by, *tiers, "_slice"]
    sliced = stored.withColumns(
        {"_slice": F.pmod("draw", F.lit(OFFSET_SLICES)), "_weight": weight}
    )
    group_window = Window.partitionBy(*by).orderBy(*tiers, "_slice")
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("_weight").alias("_total"))
        .select(
            *slice_keys,
            (F.sum("_total").over(group_window) - F.col("_total")).alias("_start"),
        )
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_start") + F.sum("_weight").over(slice_window) - F.col("_weight")
    return sliced.join(slice_offsets, slice_keys).select(
        *stored.columns, offset.alias("offset")
    )


def reduce_partitions(
    df: DataFrame,
    summarise: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate each partition into a fixed-shape array and reduce the arrays, starting from 0.

    Executors reduce the arrays segment by segment, so the driver receives a single array
    regardless of the partition count. All-zero segments are not shuffled.
    """
    segment_size = _SEGMENT_BYTES // np.dtype(dtype).itemsize
    schema = "start bigint, content binary"

    def serialise_segments(segments: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if segments:
            content = [segment.tobytes() for segment in segments.values()]
            yield pa.record_batch({"start": list(segments), "content": content})

    def emit_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = summarise(batches).astype(dtype, copy=False).ravel()
        segments = {
            start: values[start : start + segment_size]
            for start in range(0, len(values), segment_size)
        }
        yield from serialise_segments(
            {start: segment for start, segment in segments.items() if segment.any()}
        )

    def reduce_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, content in zip(batch["start"].to_pylist(), batch["content"]):
                totals[start] = combine(
                    totals.get(start, 0), np.frombuffer(content.as_py(), dtype)
                )
        yield from serialise_segments(totals)

    combined = (
        df.mapInArrow(emit_segments, schema)
        .repartition("start")
        .mapInArrow(reduce_segments, schema)
    )
    result = np.zeros(shape, dtype)
    for start, content in combined.collect():
        result.ravel()[start : start + segment_size] = np.frombuffer(content, dtype)
    return result
