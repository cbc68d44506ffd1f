"""Derive metadata and plain-text records from WARC response records.

The derived records are also WARC records. Each references its source response in ``WARC-Refers-To``
and copies that response's target URI, date and digests, so any text can be traced back to its
source bytes. Rows are processed independently, with no shuffle.
"""

import base64
import hashlib
import json
import logging
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from floorsmith.llm.warc import (
    RECORD_SCHEMA,
    header_field,
    read_warc,
    to_record_batches,
    write_warc,
)
from floorsmith.llm.web_pages import parse_fields, parse_response, extract_page

logger = logging.getLogger(__name__)

# Fields specific to the response record. Derived records inherit all other fields.
_NON_INHERITED_FIELDS = {
    "content-length",
    "content-type",
    "warc-block-digest",
    "warc-concurrent-to",
    "warc-identified-payload-type",
    "warc-ip-address",
    "warc-payload-digest",
    "warc-record-id",
    "warc-type",
    "warc-warcinfo-id",
}


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record for every response and a ``conversion`` record for text pages.

    The conversion record holds the full visible text of an HTML or plain-text page. The metadata
    record is JSON with the response's WARC and HTTP fields in their original order, its digests and
    their verification results, and the page's title and links. It references the conversion record
    in ``WARC-Concurrent-To``.

    Record ids are hashed from the response, so reruns and duplicate rows produce identical records.
    Other record types and rows with a null header are skipped, and empty input produces no rows. A
    null block is treated as empty, an empty page produces an empty conversion record, and
    undecodable bytes become U+FFFD. ``WARC-Refers-To`` is omitted if the response has no id.
    """

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            derivative
            for batch in batches
            for header, block in zip(batch["header"], batch["block"])
            for derivative in _derive_from_response(
                header.as_py(), block.as_py() or b""
            )
        )

    responses = records.filter(F.lower(F.trim(header_field("WARC-Type"))) == "response")
    return responses.select("header", "block").mapInArrow(derive_batches, RECORD_SCHEMA)


def build_derivatives(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Derive records from a WARC directory, write them to a new directory, and read them back.

    Corrupt input rows are skipped, and their count is logged as a warning.
    """
    observation = Observation()
    corrupt_metric = F.count_if(~F.col("intact")).alias("damaged")
    write_warc(
        derive_records(
            read_warc(spark, input_path).observe(observation, corrupt_metric)
        ),
        output_path,
    )
    if count := observation.get["damaged"]:
        logger.warning(
            "%d rows of %s are not intact and have no derivatives", count, input_path
        )
    return read_warc(spark, output_path)


def describe_derivatives(records: DataFrame) -> DataFrame:
    """Extract derived records' lineage fields into columns and decode the block as ``content``."""
    return records.select(
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Record-ID").alias("record_id"),
        header_field("WARC-Refers-To").alias("refers_to"),
        header_field("WARC-Concurrent-To").alias("concurrent_to"),
        header_field("WARC-Target-URI").alias("url"),
        header_field("WARC-Block-Digest").alias("block_digest"),
        header_field("Source-Payload-Digest").alias("source_payload_digest"),
        "header",
        F.col("block").cast("string").alias("content"),
    )


def _derive_from_response(header: str, block: bytes) -> Iterator[tuple[str, bytes]]:
    _, fields = parse_fields(header)
    fields_by_name = {name.lower(): value for name, value in reversed(fields)}
    response = parse_response(block)
    digests = {
        "block": _check_digest(fields_by_name.get("warc-block-digest"), block),
        "payload": _check_digest(
            fields_by_name.get("warc-payload-digest"), response.body
        ),
    }
    inherited_fields = [
        ("WARC-Refers-To", fields_by_name.get("warc-record-id")),
        *(pair for pair in fields if pair[0].lower() not in _NON_INHERITED_FIELDS),
        ("Source-Block-Digest", digests["block"]["digest"]),
        ("Source-Payload-Digest", digests["payload"]["digest"]),
    ]
    source_key = header + digests["block"]["digest"]
    metadata = {
        "warc_fields": fields,
        "http_status_line": response.status_line,
        "http_fields": response.fields,
        "digests": digests,
    }
    conversion_id = None
    if page := extract_page(response):
        conversion_id = _record_id("conversion", source_key)
        text = page.text.encode(errors="replace")
        yield _build_record(
            "conversion",
            conversion_id,
            inherited_fields,
            "text/plain; charset=utf-8",
            text,
        )
        metadata |= {"title": page.title, "links": page.links}
    metadata_fields = [*inherited_fields, ("WARC-Concurrent-To", conversion_id)]
    content = json.dumps(metadata).encode()
    yield _build_record(
        "metadata",
        _record_id("metadata", source_key),
        metadata_fields,
        "application/json",
        content,
    )


def _build_record(
    record_type: str,
    record_id: str,
    fields: list[tuple[str, str | None]],
    content_type: str,
    block: bytes,
) -> tuple[str, bytes]:
    all_fields = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        *fields,
        ("WARC-Block-Digest", _sha1_label(block)),
        ("Content-Type", content_type),
        ("Content-Length", len(block)),
    ]
    lines = [f"{name}: {value}" for name, value in all_fields if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]), block


def _record_id(record_type: str, source_key: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_type + source_key)}>"


def _sha1_label(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _check_digest(expected: str | None, content: bytes) -> dict:
    """Verify ``content`` against the expected digest, returning the digest and the result.

    ``holds`` is None if the digest is missing or uses an unsupported algorithm. A missing digest is
    replaced with a computed SHA-1.
    """
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return {"digest": expected or _sha1_label(content), "holds": None}
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return {"digest": expected, "holds": value.rstrip("=") in encoded_digests}
