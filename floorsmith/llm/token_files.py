"""Store token ids as Parquet list columns, optimized for selective reads.

A token dataset is a directory with two tables. ``tokens`` has one file per shard, sorted by
``doc_id``, with ``doc_id``, ``shard``, ``offset`` (the document's token offset within its shard),
``n_tokens`` and ``ids``. ``shards`` holds each shard's global start offset; it is written last and
serves as the completion marker.

Row groups and pages are kept small and every page is indexed, so a lookup by document id or token
offset reads only a few pages. Queries for lengths or offsets do not read the token ids at all.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorsmith.llm.arrays import to_list_array, lengths_to_offsets
from floorsmith.llm.frames import broadcast_if_fits, small_batches
from floorsmith.llm.tokenizing import TextEncoder
from floorsmith.llm.words import text_chunks
from floorsmith.plans.materialize import checkpoint

_TOKENS_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
# The Parquet v2 writer delta-encodes integer columns when dictionary encoding is disabled.
_ID_ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary#ids.list.element": "true"},
    "delta": {"parquet.enable.dictionary#ids.list.element": "false"},
}


@dataclass(frozen=True)
class TokenLayout:
    """Parquet settings: token id encoding (``dictionary`` or ``delta``), row group and page sizes."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            **_ID_ENCODINGS[self.encoding],
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary widely, so check the page size every few rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            "compression": "zstd",
        }


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each document in full, append ``eos_id``, and write the dataset to a new directory.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file whose content is broadcast to executors.
    A null or empty text produces only the EOS token. Every row is written: null document ids sort
    first, and rows with the same id are ordered by text hash. Empty input produces an empty
    dataset.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers cache broadcast values across tasks, so an encoder stored in this dict is reused too.
    tokenizer_bc = spark.sparkContext.broadcast({"definition": definition})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            # Release memory that Arrow's allocator would otherwise retain from earlier jobs.
            pa.default_memory_pool().release_unused()
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"]
            )
        encoder = tokenizer_bc.value["encoder"]
        shard_offset = 0
        for chunk in text_chunks(batches):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "offset": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
            )
            shard_offset += len(ids)

    sort_keys = "doc_id", F.xxhash64("text")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    writer = (
        sorted_texts.mapInArrow(encode, _TOKENS_SCHEMA)
        .withColumn("shard", F.spark_partition_id())
        .write
    )
    with small_batches(spark):
        writer.options(**layout.writer_options()).parquet(f"{path}/tokens")
    tokenizer_bc.unpersist()

    # A single-partition window is safe here because there is only one row per shard.
    running_total = F.sum("n_tokens").over(
        Window.partitionBy(F.col("shard") >= 0).orderBy("shard")
    )
    shards = (
        _read_token_rows(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    shards.withColumn("start", running_total - F.col("n_tokens")).write.parquet(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` skip row groups and pages, and ``ids`` is read only if it is used.
    """
    return _with_global_offset(
        _read_token_rows(spark, path), spark.read.parquet(f"{path}/shards")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Like :func:`read_tokens`, but only for documents whose global offset is in ``[start, end)``."""
    shards = spark.read.parquet(f"{path}/shards")
    overlapping = shards.filter(
        (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
    )
    shard_position = F.struct("shard", "start")
    first, last = overlapping.agg(F.min(shard_position), F.max(shard_position)).first()
    predicate = F.lit(False)
    if first:
        shard, offset = F.col("shard"), F.col("offset")
        predicate = (
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (offset >= start - first.start))
            & ((shard < last.shard) | (offset < end - last.start))
        )
    return _with_global_offset(_read_token_rows(spark, path).filter(predicate), shards)


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian uint32 values."""

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
            offsets = lengths_to_offsets(
                batch["ids"].value_lengths().to_numpy()
            ).tolist()
            checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    schema = tokens.drop("ids").schema.add("ids_crc32", "long")
    with small_batches(tokens.sparkSession):
        return checkpoint(tokens.mapInArrow(compute_checksums, schema))


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_TOKENS_SCHEMA}, shard int").parquet(f"{path}/tokens")


def _with_global_offset(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return tokens.join(
        broadcast_if_fits(shards.select("shard", "start")), "shard"
    ).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )
