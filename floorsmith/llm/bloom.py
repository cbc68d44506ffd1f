"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) over 64-bit hashes.

A key sets one bit in each of the eight words of a single 64-byte block, so a lookup touches one
cache line. There are no false negatives. The filter size is capped; exceeding its capacity only
raises the false positive rate, and the downstream exact join removes those false positives.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from floorsmith.llm.arrays import mix64
from floorsmith.llm.frames import reduce_partitions

MAX_FILTER_BYTES = 64 << 20
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def build_filter(hashes: DataFrame, bits_per_key: float = 24) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of non-null hashes."""
    required_blocks = int(hashes.count() * bits_per_key / _BLOCK_BITS) + 1
    shape = min(required_blocks, MAX_FILTER_BYTES * 8 // _BLOCK_BITS), _WORDS_PER_BLOCK

    def build_partition_filter(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        blocks = np.zeros(shape, np.uint64)
        for batch in batches:
            block_idx, pattern = _locate(blocks, batch[0].to_numpy())
            for word_idx in range(_WORDS_PER_BLOCK):
                np.bitwise_or.at(
                    blocks[:, word_idx], block_idx, _bit_mask(pattern, word_idx)
                )
        return blocks

    blocks = reduce_partitions(
        hashes, build_partition_filter, shape, np.uint64, np.bitwise_or
    )
    return hashes.sparkSession.sparkContext.broadcast(blocks)


def possible_hits(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices, in ascending order, of hashes that may be in the filter."""
    block_idx, pattern = _locate(blocks, hashes)
    positions = np.arange(len(hashes))
    for word_idx in range(_WORDS_PER_BLOCK):
        matches = np.flatnonzero(
            blocks[block_idx, word_idx] & _bit_mask(pattern, word_idx)
        )
        positions = positions[matches]
        block_idx = block_idx[matches]
        pattern = pattern[matches]
    return positions


def _locate(blocks: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unsigned = hashes.view(np.uint64)
    return (unsigned % np.uint64(len(blocks))).astype(np.int64), mix64(unsigned)


def _bit_mask(pattern: np.ndarray, word_idx: int) -> np.ndarray:
    return np.uint64(1) << (pattern >> 6 * word_idx & 63)
