"""Ragged array, tokenization and hashing utilities for executor-side code.

A ragged array is a flat array with ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array, returning 0 for empty rows."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), np.result_type(values, np.int64))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ragged view of the bytes in a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_ragged_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list array to a ragged array. Null lists become empty rows."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of 64-bit word hashes, tokenizing each row of bytes as in :func:`split_words`."""
    is_word_byte = np.concatenate(
        [[False], (data != 0x20) & (data - np.uint8(0x09) > 4), [False]]
    )
    is_mid_word = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~is_mid_word)
    ends = np.flatnonzero(is_word_byte[:-1] & ~is_mid_word)
    lengths = ends - starts
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    prefixes = uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
    hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_view[np.minimum(starts[pending] + offset, ends[pending] - 8)]
        )
        pending = pending[lengths[pending] > offset + 8]
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return hashes, np.searchsorted(starts, offsets)


def compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return an order-independent 128-bit digest of each row of distinct hashes, as two 64-bit halves."""
    return [
        row_sums(values.view(np.int64), offsets) for values in (hashes, mix64(hashes))
    ]


def compute_parity_sketches(
    hashes: np.ndarray, set_sizes: np.ndarray, num_words: int
) -> np.ndarray:
    """Build a parity sketch of ``num_words`` 64-bit words per set, in which each element toggles one bit.

    Shared elements cancel, so the Hamming distance of two sketches is a lower bound on the symmetric difference size.
    """
    sketches = np.zeros(len(set_sizes) * num_words, np.uint64)
    word_indices = lengths_to_row_indices(set_sizes) * num_words + (
        (hashes >> 6) & (num_words - 1)
    ).astype(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches.view(np.int64).reshape(len(set_sizes), num_words)


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded text segments, such as words, stored as a ragged array of indices into ``distinct``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, segments: pa.Array, offsets: np.ndarray) -> Self:
        encoded = segments.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct segment."""
        return np.bincount(self.index, minlength=len(self.distinct))

    def expand(self, segment_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists for each text's segments, given one list per distinct segment."""
        gathered = segment_lists.take(self.index)
        return to_list_array(gathered.values, gathered.offsets.to_numpy()[self.offsets])


def split_words(texts: pa.Array) -> TextSegments:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = lengths_to_offsets(is_word)[offsets]
    return TextSegments.of(words, offsets)
