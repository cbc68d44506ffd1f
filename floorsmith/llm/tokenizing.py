"""Encoding the texts of one task with a tokenizer of the ``tokenizers`` library."""

import codecs
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, models, pre_tokenizers

from floorsmith.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from floorsmith.llm.words import hash_spans

CACHE_SLOTS = 1 << 20
# A slot holds a piece's bytes and its ids, each followed by their number.
_SLOT_BYTES, _SLOT_IDS = 24, 12
# A word of Latin or Cyrillic letters, which the tokenizer's own pattern would not split further.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


def _byte_symbols() -> str:
    """How a byte-level vocabulary spells each byte: as itself if visible, else from U+0100 on."""
    substitutes = map(chr, count(256))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


def _build_safe_split_table() -> np.ndarray:
    """For each byte and the next one, whether the byte-level pattern always splits between them."""
    byte = np.arange(256)
    letter = np.array([bytes([code]).isalpha() for code in range(256)])
    visible = (byte > 0x20) & (byte < 0x7F)
    white = np.isin(byte, list(b" \t\r\n"))
    return np.outer(visible, white) | np.outer(letter, visible & ~letter)


_BYTE_SYMBOLS = _byte_symbols()
_SAFE_SPLIT_TABLE = _build_safe_split_table()


class _PieceCache:
    """The ids of short pieces, in a table of fixed size where a new piece evicts an old one."""

    def __init__(self, vocabulary_size: int):
        self._keys = np.zeros((CACHE_SLOTS, _SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (CACHE_SLOTS, _SLOT_IDS), np.min_scalar_type(vocabulary_size)
        )

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """A list of ids for each piece; those that are not in the table are encoded and added."""
        data, bounds = get_bytes_and_offsets(pieces)
        keys = _to_padded_rows(data, bounds, _SLOT_BYTES).view(np.uint64)
        slots = (
            hash_spans(data, bounds[:-1], np.diff(bounds)) % len(self._keys)
        ).astype(np.int64)
        is_new = (self._keys.take(slots, axis=0) != keys).any(axis=1)
        rows = self._ids.take(slots[~is_new], axis=0)
        known_ids = rows[np.arange(_SLOT_IDS) < rows[:, -1:]].astype(np.int32)

        encoded = encode(pieces.filter(is_new))
        new = np.flatnonzero(is_new)
        lengths = encoded.value_lengths().to_numpy()
        fitting = np.flatnonzero(
            (np.diff(bounds)[new] < _SLOT_BYTES) & (lengths < _SLOT_IDS)
        )
        filled, winners = np.unique(slots[new[fitting]], return_index=True)
        new_rows = _to_padded_rows(
            encoded.flatten().to_numpy(), lengths_to_offsets(lengths), _SLOT_IDS
        )
        self._keys[filled] = keys[new[fitting[winners]]]
        self._ids[filled] = new_rows[fitting[winners]]

        known_first = pa.concat_arrays(
            [to_list_array(known_ids, lengths_to_offsets(rows[:, -1])), encoded]
        )
        return known_first.take(_stable_partition_indices(is_new))


class TextEncoder:
    """Gives the ids of ``Tokenizer.encode`` without special tokens, padding or truncation.

    A special token's spelling within a text is ordinary text, so no document can forge one.

    A plain byte-level BPE never merges across the start of a word. With such a tokenizer, texts
    are cut there and each distinct piece is encoded once, which is several times faster.
    """

    def __init__(self, definition: str):
        tokenizer = self._tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        splitter = tokenizer.pre_tokenizer
        self._by_piece = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.model, models.BPE)
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._cache = _PieceCache(tokenizer.get_vocab_size())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's. Null is empty."""
        if not self._by_piece:
            return _flatten(self._encode_each(texts.fill_null("").to_pylist()))
        data, text_bounds = get_bytes_and_offsets(texts)
        cuts = _pretoken_boundaries(data, text_bounds)
        pieces = to_binary_array(data, cuts).dictionary_encode()
        encoded = self._cache.ids_of(pieces.dictionary, self._encode_pieces).take(
            pieces.indices
        )
        bounds = encoded.offsets.to_numpy()[np.searchsorted(cuts, text_bounds)]
        return encoded.flatten().to_numpy(), bounds.astype(np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(
            pieces.view(pa.string()), _SINGLE_WORD_PATTERN
        )
        is_word, pieces = (
            each.to_numpy(zero_copy_only=False) for each in (is_word, pieces)
        )
        others = [piece.decode(errors="replace") for piece in pieces[~is_word]]
        words_first = chain(
            self._encode_words(pieces[is_word]), self._encode_each(others)
        )
        return to_list_array(*_flatten(words_first)).take(
            _stable_partition_indices(~is_word)
        )

    def _encode_words(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        merge = self._tokenizer.model.tokenize
        for word in words:
            yield [
                token.id
                for token in merge(codecs.charmap_decode(word, None, _BYTE_SYMBOLS)[0])
            ]

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        # The batch methods start a thread and a heap per core of the machine, but a task has one.
        return (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )


def _to_padded_rows(values: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Runs of values as rows, padded with zeros and ending in their length, at most ``width``."""
    lengths = np.minimum(np.diff(bounds), width)
    padded = np.concatenate([values, np.zeros(width, values.dtype)])
    rows = sliding_window_view(padded, width)[bounds[:-1]]
    rows *= np.tri(width + 1, width, -1, values.dtype).take(lengths, axis=0)
    rows[:, -1] = lengths
    return rows


def _stable_partition_indices(comes_last: np.ndarray) -> np.ndarray:
    """Where each item stands once the marked ones have been moved to the end."""
    among_last = np.cumsum(comes_last) + np.count_nonzero(~comes_last)
    return np.where(comes_last, among_last, np.cumsum(~comes_last)) - 1


def _flatten(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = [], [0]
    for each in lists:
        ids += each
        bounds.append(len(ids))
    return np.array(ids, np.int32), np.array(bounds)


def _pretoken_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Places where the tokenizer splits whatever surrounds them."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _SAFE_SPLIT_TABLE.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    # No character that starts with a byte from C3 to DF, and so has two bytes, is white space.
    cut[2:-1] |= (data[2:] == ord(" ")) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    lone_breaks = np.flatnonzero(cut[:-2] & (data[:-1] == ord("\n")))
    cut[lone_breaks + 1] = (data[lone_breaks + 1] > 0x20) & (
        data[lone_breaks + 1] < 0x7F
    )
    cut[text_bounds] = True
    return np.flatnonzero(cut)
