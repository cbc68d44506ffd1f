"""Tests for WARC files and their derivatives. All pages, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from pyspark.sql import functions as F

from floorsmith.llm.warc import (
    RECORD_SCHEMA,
    read_warc,
    build_response_records,
    write_warc,
)
from floorsmith.llm.warc_derivatives import (
    build_derivatives,
    derive_records,
    describe_derivatives,
)
from floorsmith.llm.web_pages import parse_fields, parse_response, extract_page
from tests.llm.corpus import table
from tests.support import to_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
SAMPLE_HTML = """<!DOCTYPE html><head><title> Tea &amp;
cake</title><script>var end = "</p>";</script></head><!-- <p>hidden</p> -->
<p>Crème <b title="a>b">brûlée</b>
is&#32;3 < 4<br><A class=x HREF='/menu?a=1&amp;b=2'>Menu</a><li><a href=next>WARC/1.1"""


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(block, *fields):
    return "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}"]), block


def serialize_warc_record(header, block):
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_records_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    nested = serialize_warc_record(*record(b"inner")) * 2
    blocks = [
        b"",
        bytes(range(256)),
        nested,
        b"WARC/1.WARC/1.",
        b"\r\n\r\n",
        bytes(17 << 20),
    ]
    records = [
        record(block, "WARC-Type: resource", "X-Note: né")
        for block in blocks + blocks[:2]
    ]
    write_warc(
        table(spark, [*records, (None, b"x")], RECORD_SCHEMA), str(tmp_path / "out")
    )
    assert to_sorted_rows(read_warc(spark, str(tmp_path / "out"))) == to_sorted_rows(
        (*r, True) for r in records
    )

    members = []
    for path in (tmp_path / "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert sorted(filter(None, members)) == sorted(
        serialize_warc_record(*r) for r in records
    )


def test_corrupt_records_are_flagged_without_losing_valid_records(spark, tmp_path):
    valid_record = serialize_warc_record(*record(b"good"))
    bad_length_record = valid_record.replace(b"length: 4", b"length: 30")
    (tmp_path / "a.warc").write_bytes(
        valid_record
        + bad_length_record
        + valid_record
        + valid_record
        + valid_record[:-6]
    )
    (tmp_path / "b.warc").write_bytes(valid_record)
    actual = to_sorted_rows(read_warc(spark, str(tmp_path)).select("intact", "block"))
    assert actual == to_sorted_rows(
        [(False, bad_length_record), (False, valid_record[:-6])] + [(True, b"good")] * 4
    )


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_reads_headers_containing_version_string(spark, tmp_path, name, pack):
    urls = [
        f"http://a.test/{suffix}"
        for suffix in ("WARC/1.1/", "WARC/1.1", "WARC/1.WARC/1.0")
    ]
    records = [
        record(b"page", "WARC-Type: response", f"WARC-Target-URI: {url}")
        for url in urls
    ]
    truncated_header = b"WARC/1.0\r\nWARC-Type: resp"
    (tmp_path / name).write_bytes(
        pack(truncated_header + b"".join(serialize_warc_record(*r) for r in records))
    )
    expected = [(None, truncated_header, False), *((*r, True) for r in records)]
    assert to_sorted_rows(read_warc(spark, str(tmp_path))) == to_sorted_rows(expected)


def test_records_with_nested_records_stay_intact_across_splits(spark, tmp_path):
    nested = b"see WARC/1.1 " + serialize_warc_record(*record(b"inner"))
    records = [record(nested * count, "WARC-Type: resource") for count in range(20)]
    content = b"".join(serialize_warc_record(*r) for r in records)
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b.warc").write_bytes(content)
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(content))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    assert to_sorted_rows(read_warc(session, str(tmp_path))) == to_sorted_rows(
        (*r, True) for r in records * 3
    )


def test_build_derivatives_logs_corrupt_row_count(spark, tmp_path, caplog):
    valid_record = serialize_warc_record(
        *record(b"HTTP/1.1 200 OK\r\n\r\n<p>page", "WARC-Type: response")
    )
    (tmp_path / "a.warc").write_bytes(
        valid_record[:25] + valid_record + valid_record[:-6]
    )
    assert (
        build_derivatives(
            spark, str(tmp_path / "a.warc"), str(tmp_path / "out")
        ).count()
        > 0
    )
    assert f"2 rows of {tmp_path / 'a.warc'} are not intact" in caplog.text


def test_derivatives_reference_source_response_and_preserve_its_fields(spark, tmp_path):
    pages = [
        (1, "http://a.test/", SAMPLE_HTML),
        (2, None, None),
        (None, "http://b.test/\r\nX: y", ""),
    ]
    pages += [(4, "http://c.test/", "<p>long" * 200_000)]
    responses_df = build_response_records(
        table(spark, pages, PAGES_SCHEMA), F.lit("2024-05-06T07:08:09Z")
    )
    write_warc(responses_df, str(tmp_path / "crawl"))
    derived = build_derivatives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "derived")
    )
    derived = {
        (r.refers_to, r.record_type): r for r in describe_derivatives(derived).collect()
    }
    assert len(derived) == len({row.record_id for row in derived.values()}) == 8

    contents = {}
    for header, block in responses_df.collect():
        source_fields = dict(parse_fields(header)[1])
        conversion_row, metadata_row = (
            derived[source_fields["WARC-Record-ID"], k]
            for k in ("conversion", "metadata")
        )
        assert source_fields["WARC-Block-Digest"] == digest(block)
        assert metadata_row.concurrent_to == conversion_row.record_id
        for row in (conversion_row, metadata_row):
            assert row.source_payload_digest == digest(block.partition(b"\r\n\r\n")[2])
            assert row.block_digest == digest(row.content.encode())
            assert row.url == source_fields.get("WARC-Target-URI")
            assert "\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in row.header
        metadata = json.loads(metadata_row.content)
        assert (
            dict(metadata["warc_fields"]) == source_fields and "X" not in source_fields
        )
        assert metadata["http_fields"] == [["Content-Type", "text/html; charset=utf-8"]]
        assert [check["holds"] for check in metadata["digests"].values()] == [
            True,
            True,
        ]
        contents[source_fields.get("Page-ID")] = (
            metadata["title"],
            metadata["links"],
            conversion_row.content,
        )
    assert contents == {
        "1": (
            "Tea & cake",
            ["/menu?a=1&b=2", "next"],
            "Crème brûlée is 3 < 4\nMenu\nWARC/1.1",
        ),
        "2": (None, [], ""),
        None: (None, [], ""),
        "4": (None, [], "\n".join(["long"] * 200_000)),
    }


def test_only_responses_are_derived_and_only_text_is_converted(spark, tmp_path):
    image_block = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    response = record(
        image_block, "warc-type: Response", "WARC-Block-Digest: sha1:WRONG"
    )
    rows = [
        response,
        response,
        (response[0], None),
        record(b"", "WARC-Type: request"),
        (None, b""),
    ]
    actual = describe_derivatives(
        derive_records(table(spark, rows, RECORD_SCHEMA))
    ).collect()
    assert [(row.record_type, row.refers_to) for row in actual] == [
        ("metadata", None)
    ] * 3
    assert {json.loads(row.content)["digests"]["block"]["holds"] for row in actual} == {
        False
    }

    write_warc(derive_records(table(spark, [], RECORD_SCHEMA)), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize(
    "fields, body, text",
    [
        ("text/html; charset=ISO-8859-1", b"<p>caf\xe9", "café"),
        ("text/html", b'<meta charset="latin-1">caf\xe9', "café"),
        ("text/html; charset=unheard-of", b"caf\xe9", "caf\ufffd"),
        (
            "text/plain\r\nTransfer-Encoding: chunked",
            b"2\r\n<a\r\n1;x\r\n>\r\n0\r\n\r\n",
            "<a>",
        ),
        (
            "text/html\r\nContent-Encoding: gzip",
            gzip.compress(b"<p>packed", mtime=0),
            "packed",
        ),
        ("text/html", b"<a " * 50_000, " ".join(["<a"] * 50_000)),
    ],
    ids=["field", "meta", "unknown charset", "chunked", "gzip", "unclosed tags"],
)
def test_decodes_body_using_declared_encoding(fields, body, text):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: {fields}\r\n\r\n".encode() + body
    assert extract_page(parse_response(block)).text == text
