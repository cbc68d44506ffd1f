"""Document-level text quality features for any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from floorsmith.llm.arrays import get_bytes_and_offsets
from floorsmith.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    byte_lookup_table,
    chunk_slices,
    count_per_text,
    split_words,
)

_PUNCTUATION = byte_lookup_table(b".,;:'\"()-?")
_BYTE_SHARES = {
    "upper_case": byte_lookup_table(string.ascii_uppercase.encode()),
    "digits": byte_lookup_table(string.digits.encode()),
    "punctuation": _PUNCTUATION,
    "symbols": NOT_SPACE & ~ALPHANUMERIC & ~_PUNCTUATION,
    "line_breaks": byte_lookup_table(b"\n"),
}
STATISTICS = (
    *_BYTE_SHARES,
    "log_words",
    "log_word_length",
    "short_words",
    "words_starting_with_symbol",
    "words_ending_in_symbol",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per :data:`STATISTICS` entry.

    Null and empty texts produce all-zero rows.
    """
    features = np.empty((len(texts), len(STATISTICS)))
    for chunk in chunk_slices(texts):
        stats = _statistics(texts[chunk])
        features[chunk] = np.column_stack([stats[name] for name in STATISTICS])
    return features


def _statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    n_texts, sizes = len(texts), np.diff(offsets)
    byte_counts = np.bincount(
        np.repeat(np.arange(n_texts) * 256, sizes) + data, None, n_texts * 256
    )
    byte_ratios = byte_counts.reshape(n_texts, 256) / np.maximum(sizes, 1)[:, None]

    words = split_words(texts)
    text_ids = np.repeat(np.arange(n_texts), words.counts)
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    trigrams, remaining = words.grams(3)
    word_text_ids, _, word_counts = count_per_text(text_ids, words.hashes)
    trigram_text_ids, _, trigram_counts = count_per_text(
        text_ids[remaining >= 3], trigrams[remaining >= 3]
    )
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, word_text_ids, word_counts - 1)
    is_symbol = _BYTE_SHARES["symbols"]

    def mean_per_word(
        values: np.ndarray | None, group_ids: np.ndarray = text_ids
    ) -> np.ndarray:
        return np.bincount(group_ids, values, n_texts) / n_words

    return {
        **{
            name: byte_ratios[:, mask].sum(axis=1)
            for name, mask in _BYTE_SHARES.items()
        },
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(mean_per_word(word_lengths)),
        "short_words": mean_per_word(word_lengths <= 3),
        "words_starting_with_symbol": mean_per_word(is_symbol[data[words.starts]]),
        "words_ending_in_symbol": mean_per_word(is_symbol[data[words.ends - 1]]),
        "distinct_words": mean_per_word(None, word_text_ids),
        "commonest_word": max_repeats / n_words,
        "doubled_words": mean_per_word(
            (words.hashes == np.roll(words.hashes, -1)) & (remaining >= 2)
        ),
        "repeated_trigrams": mean_per_word(trigram_counts - 1, trigram_text_ids),
    }
