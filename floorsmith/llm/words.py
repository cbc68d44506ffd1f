"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorsmith.llm.arrays import (
    SPLITMIX_GAMMA,
    lengths_to_offsets,
    get_bytes_and_offsets,
    expand_runs,
    nth_hash,
    sum_runs,
    mix64,
)

CHUNK_BYTES = 1 << 19
_ROW_BYTES = 512


def byte_lookup_table(characters: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(characters))


# Two definitions of which bytes belong to a word. Both include all non-ASCII characters.
NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")
ALPHANUMERIC = np.array([bytes([code]).isalnum() or code > 127 for code in range(256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of about :data:`CHUNK_BYTES` each, to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks based on the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]


@dataclass(frozen=True)
class Words:
    """Flat arrays with the 64-bit hash and byte span of each word in a batch of texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word and the words remaining in its text.

        A hash is only valid where at least ``n`` words remain, counting the starting word.
        """
        num_words = len(self.hashes)
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        ngrams = np.full(num_words, n, np.uint64)
        for shift in range(n):
            ngrams *= SPLITMIX_GAMMA
            ngrams += padded[shift : shift + num_words]
        return mix64(ngrams), np.repeat(self.bounds[1:], self.counts) - np.arange(
            num_words
        )

    def sequence_hashes(self, seed: int = 0) -> np.ndarray:
        """Return an order-sensitive hash of each text's words."""
        _, position = expand_runs(self.counts)
        positional_hashes = nth_hash(mix64(self.hashes + np.uint64(seed)), position)
        return sum_runs(positional_hashes, self.bounds, np.uint64)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Tokenize texts into maximal runs of ``word_bytes``, lowercasing A-Z. Nulls yield no words."""
    data, text_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    is_word_byte = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    hashes = hash_spans(data, starts, ends - starts)
    return Words(hashes, starts, ends, np.searchsorted(starts, text_offsets))


def count_per_text(
    text_index: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (text index, 52-bit hash) pairs of one chunk and their counts."""
    pairs, counts = np.unique(
        text_index.astype(np.uint64) << 52 | hashes >> 12, return_counts=True
    )
    return (pairs >> 52).astype(np.int64), pairs & np.uint64((1 << 52) - 1), counts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks. Most words fit in a single block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = nth_hash(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) // 8
    span, index = expand_runs(num_extra_blocks)
    span, offsets = long_spans[span], 8 * (index + 1)
    blocks = (
        uint64_view[starts[span] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offsets, 8)]
    )
    hashes[long_spans] += sum_runs(
        nth_hash(mix64(blocks), index), lengths_to_offsets(num_extra_blocks), np.uint64
    )
    return hashes
