"""Read and write WARC records (ISO 28500) as DataFrame rows on any Hadoop file system.

Each record has a ``header`` (the raw version line and named fields) and a binary content ``block``.
Use :func:`header_field` to extract a single field from the header.
"""

import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.plans.concurrency import run_concurrently
from floorsmith.sources.storage import Storage

RECORD_SCHEMA = "header string, block binary"
_MAGIC = b"WARC/1."
_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_VERSION = re.compile(rb"\d+\r\n")
_NON_REPEATABLE_FIELD = re.compile(
    rb"\r\n(warc-(?:type|record-id|date|target-uri)|content-(?:type|length)):"
)
_GZIP_WBITS = 31
_BATCH_BYTES = 4 << 20


def header_field(name: str, header: Column | str = "header") -> Column:
    """Extract the first value of the named field (case-insensitive); null if missing or empty."""
    pattern = rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return F.nullif(F.regexp_extract(header, pattern, 1), F.lit(""))


def sha1_label(content: Column) -> Column:
    """Compute a digest in WARC format: ``sha1:`` followed by the Base32-encoded SHA-1."""
    hex_chunks = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda x: F.lpad(F.conv(x, 16, 32), 8, "0")), ""
    )
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    base32 = F.translate(digits, f"0123456789{letters[:22]}", f"{letters}234567")
    return F.concat(F.lit("sha1:"), base32)


def build_response_records(pages: DataFrame, fetched_at: Column) -> DataFrame:
    """Build a WARC response record from each row of ``page_id``, ``url`` and ``html``.

    ``fetched_at`` is a string such as ``2024-01-01T00:00:00Z``. The page id is stored in the
    ``Page-ID`` field. Null fields are omitted, line breaks in the URL are percent-encoded, and null
    HTML is treated as an empty page. Identical rows produce identical records.
    """
    payload = F.nvl("html", F.lit("")).cast("binary")
    http_header = F.lit(
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    )
    responses = pages.select(
        "page_id",
        "url",
        fetched_at.alias("date"),
        sha1_label(payload).alias("payload_digest"),
        F.concat(http_header, payload).alias("block"),
    )
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "date", "payload_digest")))
    uuid_format = "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    fields = {
        "WARC-Type": F.lit("response"),
        "WARC-Record-ID": F.regexp_replace(record_hash, *uuid_format),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.regexp_replace(
            F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"
        ),
        "Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.col("payload_digest"),
        "WARC-Block-Digest": sha1_label(F.col("block")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return responses.select(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).alias("header"), "block"
    )


def write_warc(
    records: DataFrame, path: str, gzip_level: int = 1, records_per_file: int = 100_000
) -> None:
    """Write ``.warc.gz`` files to a new directory, with each record in its own gzip member.

    Uses Spark's text writer, so failed and retried tasks leave no partial output. The writer
    appends a line separator to every row, which here supplies the gzip member's trailing zero byte.
    Rows with a null header are dropped; a null block is treated as empty.
    """

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _gzip_member(record.as_py(), gzip_level)[:-1] for record in batch[0]
            ]
            yield pa.record_batch({"value": pa.array(members, pa.binary())})

    header = F.col("header").cast("binary")
    block = F.nvl("block", F.lit(b""))
    record = F.concat(
        header, F.lit(_HEADER_TERMINATOR), block, F.lit(_HEADER_TERMINATOR)
    )
    members = (
        records.select(record.alias("value"))
        .dropna()
        .mapInArrow(compress, "value binary")
    )
    writer = members.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    storage = Storage(records.sparkSession)
    parts = [
        f"{path}/{name[:-4]}" for name in storage.names(path) if name.endswith(".txt")
    ]
    renames = [
        partial(storage.put_in_place, f"{part}.txt", f"{part}.warc.gz")
        for part in parts
    ]
    run_concurrently(records.sparkSession, *renames)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Incrementally parse plain or gzipped WARC files, flagging complete records as ``intact``.

    Malformed data, such as the end of a truncated file, is returned as a row with a null header and
    ``intact`` set to false. Headers and blocks may themselves contain ``WARC/1.``.

    Distinguishing a record from one embedded in a block requires the preceding records, so each
    file is parsed sequentially by one task. Uncompressed files are read in splits, which are then
    shuffled into the same partition.
    """
    fragments = spark.read.text(path, lineSep=_MAGIC.decode()).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").endswith(".gz").alias("gzipped"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary"),
    )
    if not all(name.endswith(".gz") for name in fragments.inputFiles()):
        uncompressed = fragments.filter("not gzipped").withColumn(
            "place", F.monotonically_increasing_id()
        )
        ordered = uncompressed.repartition("file").sortWithinPartitions(
            "file", "split", "place"
        )
        fragments = fragments.filter("gzipped").union(ordered.drop("place"))
    return fragments.select("file", "value").mapInArrow(
        _parse_batches, f"{RECORD_SCHEMA}, intact boolean"
    )


def to_record_batches(
    records: Iterable[tuple[str | None, bytes]],
) -> Iterator[pa.RecordBatch]:
    """Group (header, block) pairs into Arrow record batches of a few megabytes each."""

    def build_batch() -> pa.RecordBatch:
        columns = [pa.array(headers, pa.string()), pa.array(blocks, pa.binary())]
        return pa.record_batch(columns, ["header", "block"])

    headers, blocks, size = [], [], 0
    for header, block in records:
        headers.append(header)
        blocks.append(block)
        size += len(header or "") + len(block)
        if size >= _BATCH_BYTES:
            yield build_batch()
            headers, blocks, size = [], [], 0
    yield build_batch()


def _gzip_member(record: bytes, gzip_level: int) -> bytes:
    """Gzip a record so that the output ends in a zero byte.

    The last byte is the high byte of the length field. If it is nonzero, append an empty member.
    """
    member = zlib.compress(record, gzip_level, _GZIP_WBITS)
    return (
        member
        if member[-1] == 0
        else member + zlib.compress(b"", gzip_level, _GZIP_WBITS)
    )


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(batch[0].to_pylist(), batch[1]) for batch in batches)
    for _, file_rows in groupby(rows, key=itemgetter(0)):
        for batch in to_record_batches(
            _reassemble_records(fragment.as_py() for _, fragment in file_rows)
        ):
            yield batch.append_column("intact", batch["header"].is_valid())


def _reassemble_records(
    fragments: Iterator[bytes],
) -> Iterator[tuple[str | None, bytes]]:
    """Reassemble records from fragments split on ``WARC/1.``, using each ``Content-Length``."""
    lookahead: deque[bytes] = deque()

    def read_fragment() -> bytes | None:
        return lookahead.popleft() if lookahead else next(fragments, None)

    while (fragment := read_fragment()) is not None:
        while (
            _HEADER_TERMINATOR not in fragment
            and (next_fragment := read_fragment()) is not None
        ):
            if not _continues_header(fragment, next_fragment):
                lookahead.appendleft(next_fragment)
                break
            fragment += _MAGIC + next_fragment
        header_end = fragment.find(_HEADER_TERMINATOR)
        length_match = _CONTENT_LENGTH.search(fragment, 0, header_end + 2)
        if not length_match:
            if fragment:
                yield None, _MAGIC + fragment
            continue
        block_start = header_end + len(_HEADER_TERMINATOR)
        block_end = block_start + int(length_match[1])
        consumed, size = [fragment], len(fragment)
        while (
            size < block_end + len(_HEADER_TERMINATOR)
            and (next_fragment := read_fragment()) is not None
        ):
            consumed.append(next_fragment)
            size += len(_MAGIC) + len(next_fragment)
        record = _MAGIC.join(consumed)
        if record.startswith(_HEADER_TERMINATOR, block_end):
            header = (_MAGIC + record[:header_end]).decode(errors="replace")
            yield header, record[block_start:block_end]
        else:
            lookahead.extendleft(reversed(consumed[1:]))
            yield None, _MAGIC + fragment


def _continues_header(fragment: bytes, next_fragment: bytes) -> bool:
    """Check whether the ``WARC/1.`` between two fragments is part of a header field value.

    Otherwise it starts a new record after a truncated header.
    """
    last_line = fragment.rpartition(b"\r\n")[2]
    if not _VERSION.match(fragment) or not (
        b":" in last_line or last_line.startswith((b" ", b"\t"))
    ):
        return False
    if not _VERSION.match(next_fragment):
        return True
    # The end of a value can look like a version line, but only a new record repeats these fields.
    next_fields = _NON_REPEATABLE_FIELD.findall(
        next_fragment.partition(_HEADER_TERMINATOR)[0].lower()
    )
    return set(_NON_REPEATABLE_FIELD.findall(fragment.lower())).isdisjoint(next_fields)
