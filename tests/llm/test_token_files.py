"""Tests for token files, using direct tokenization of each full text as the reference."""

import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from floorsmith.llm import tokenizing
from floorsmith.llm.token_files import (
    TokenLayout,
    read_token_range,
    read_tokens,
    token_checksums,
    write_tokens,
)
from floorsmith.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import to_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,!1²aZéß×яあ😀\u0301",
    "'s",
    "'ll",
    "the",
    "  ",
]


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_piecewise_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


def test_encoder_handles_full_cache_and_special_token_literals(
    tokenizer_file, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 16)
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    for text in [
        generate_text(1, 100),
        generate_text(2, 100),
        generate_text(1, 100),
        "a<|endoftext|>",
    ]:
        assert encode_texts(encoder, [text]) == [plain_ids(text)]
    assert len(encode_texts(encoder, ["<|endoftext|>"])[0]) > 1


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_file):
    tokenizer_json = (
        Path(tokenizer_file).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Tea, CAKE", add_special_tokens=False)
        .ids
    )
    assert encode_texts(TextEncoder(tokenizer_json), [None, "Tea, CAKE"]) == [
        [],
        expected,
    ]


@pytest.mark.parametrize(
    "encoding, stored_as", [("dictionary", "DICTIONARY"), ("delta", "DELTA")]
)
def test_token_ids_round_trip_in_order_with_configured_layout(
    spark, tmp_path, tokenizer_file, plain_ids, encoding, stored_as
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, 200) for seed in range(300)],
        generate_text(0, 100_000),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    path = str(tmp_path / "set")
    layout = TokenLayout(encoding, 1 << 15, 1 << 12)
    write_tokens(create_documents_df(spark, rows), path, tokenizer_file, 2, layout)

    token_ids = [[*plain_ids(text), 2] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, token_ids)
    ]
    assert to_sorted_rows(read_tokens(spark, path)) == expected
    expected_checksums = [
        (*row[:3], zlib.crc32(struct.pack(f"<{row[2]}I", *row[3]))) for row in expected
    ]
    assert (
        to_sorted_rows(token_checksums(read_tokens(spark, path))) == expected_checksums
    )
    start, end = expected[20][1], expected[250][1]
    assert to_sorted_rows(read_token_range(spark, path, start, end)) == expected[20:250]
    assert read_token_range(spark, path, 10**9, 10**10).count() == 0

    footers = [
        pq.read_metadata(file) for file in Path(path, "tokens").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers)
    for row_group in row_groups:
        assert (
            row_group.column(0).has_column_index
            and row_group.column(3).has_offset_index
        )
    assert any(
        stored_as in name
        for row_group in row_groups
        for name in row_group.column(3).encodings
    )
