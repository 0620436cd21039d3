"""Byte-level BPE encoding and decoding, with merges vectorized over padded matrices.

Texts are pre-tokenized into pieces with a regex, and pieces of similar length are batched as the rows of a matrix. In
each iteration every row merges its leftmost lowest-ranked pair, the matrix shrinks by one column, and the two new pairs
are looked up in a hash table. Rows with no merges left are removed from the batch. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from cargotide.llm.arrays import (
    GOLDEN_RATIO,
    TextSegments,
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    to_ragged_array,
    lengths_to_offsets,
    concat_ranges,
)
from cargotide.llm.corpus import Chunks, Columns, map_chunks, select_texts
from cargotide.llm.tokens import tokenize

# Pre-tokenization pattern for the rank files: contractions, letters, digits, other symbols and whitespace.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches code points missing from Arrow's Unicode tables. Regex engines disagree on whether they are letters or digits.
RECENT_CHARACTER = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{C}]"

# Matrix merging is quadratic in the width, so longer pieces use a heap-based implementation of the same merge rule.
MATRIX_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
MATRIX_CELLS = 1 << 16
TEXTS_PER_SEARCH = 1024
NO_MERGE = np.iinfo(np.int32).max
PADDING = NO_MERGE - 1
_EMPTY_SLOT = -1


@dataclass(frozen=True)
class MergeRankTable:
    """A linear-probing hash table that maps a pair of adjacent tokens to the rank of their concatenation."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> Self:
        left, right, ranks = np.array(merges, np.int64).reshape(-1, 3).T
        capacity = 1 << (3 * len(merges) + 1).bit_length()
        table = cls(
            np.full(capacity, _EMPTY_SLOT), np.full(capacity, NO_MERGE, np.int32)
        )
        keys, slots = table._home(left, right)
        while len(keys):
            is_empty = table.keys[slots] == _EMPTY_SLOT
            table.keys[slots[is_empty]] = keys[is_empty]
            inserted = table.keys[slots] == keys
            table.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % capacity
        return table

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE`` if the pair is not in the table."""
        keys, slots = self._home(left.ravel(), right.ravel())
        slot_keys = self.keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self.keys)
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return self.ranks[slots].reshape(left.shape)

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * GOLDEN_RATIO
        return keys, (hashes >> (65 - len(self.keys).bit_length())).view(np.int64)


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer. A token's id is its rank, and lower ranks merge first."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: MergeRankTable

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a rank file in which each line holds a base64-encoded token and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Self:
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                "a vocabulary needs every single byte and ranks from 0 without gaps"
            )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            pa.array(sorted(ranks, key=ranks.get), pa.binary()),
            byte_ids,
            MergeRankTable.of(merges),
        )

    @property
    def size(self) -> int:
        return len(self.tokens)

    def split(self, texts: pa.Array) -> TextSegments:
        data, offsets = to_ragged_bytes(texts)
        is_boundary = _find_safe_boundaries(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return TextSegments.of(
            to_binary_array(data, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = _split_by_pattern(texts)
        return pieces.expand(self._encode_pieces(pieces.distinct))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids, offsets = to_ragged_array(ids)
        data, token_offsets = to_ragged_bytes(self.tokens.take(flat_ids))
        return to_binary_array(data, token_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = to_ragged_bytes(pieces)
        ids = self.byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        # A piece found in the vocabulary is encoded as that token, even if no sequence of merges produces it.
        vocab_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens).fill_null(-1).to_numpy()
        )
        ids[starts[vocab_ids >= 0]], lengths[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )
        buckets = np.where(lengths > 1, np.searchsorted(MATRIX_WIDTHS, lengths), -1)
        for rows, width in _iter_matrix_batches(buckets):
            matrix = np.full((len(rows), width), PADDING, np.int32)
            matrix[np.arange(width) < lengths[rows, None]] = ids[
                concat_ranges(starts[rows], lengths[rows])
            ]
            for finished, merged in self._merge_rows(matrix):
                finished_rows = rows[finished]
                is_token = merged != PADDING
                lengths[finished_rows] = is_token.sum(axis=1)
                ids[concat_ranges(starts[finished_rows], lengths[finished_rows])] = (
                    merged[is_token]
                )
        long_rows = np.flatnonzero(buckets == len(MATRIX_WIDTHS))
        ranks = (
            {token: rank for rank, token in enumerate(self.tokens.to_pylist())}
            if len(long_rows)
            else {}
        )
        for row in long_rows:
            merged = _merge_long_piece(
                data[offsets[row] : offsets[row + 1]].tobytes(), ranks
            )
            ids[starts[row] : starts[row] + len(merged)], lengths[row] = merged, len(
                merged
            )
        return to_list_array(
            ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to each row, yielding row indices and padded token ids as rows finish."""
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=PADDING)
        ranks = self.pairs.look_up(ids[:, :-1], ids[:, 1:])
        row_ids = np.arange(len(ids))
        while len(row_ids):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            can_merge = merged != NO_MERGE
            if not can_merge.all():
                yield row_ids[~can_merge], ids[~can_merge]
                row_ids, ids, ranks, pos, merged = (
                    arr[can_merge] for arr in (row_ids, ids, ranks, pos, merged)
                )
            rows = np.arange(len(pos))
            left_of_merge = np.arange(ranks.shape[1]) < pos[:, None]
            ids = np.where(left_of_merge, ids[:, :-1], ids[:, 1:])
            ranks = np.where(left_of_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, pos] = merged
            ranks[rows, pos - 1] = self.pairs.look_up(ids[rows, pos - 1], merged)
            ranks[rows, pos] = self.pairs.look_up(merged, ids[rows, pos + 1])


def encode_texts(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return ``doc_id, ids`` for every row, including duplicates and null ids. Null or empty text yields no tokens.

    Special tokens are not recognized and are encoded as ordinary text.
    """

    def encode(chunks: Chunks) -> Iterator[Columns]:
        return ([chunk["doc_id"], ids] for chunk, ids in tokenize(chunks, tokenizer))

    return map_chunks(select_texts(docs), encode, "doc_id long, ids array<int>")


def decode_ids(encoded_df: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return ``doc_id, ids, decoded`` for every row. Null ``ids`` decode to empty bytes; out-of-vocabulary ids raise.

    ``decoded`` is binary because a token sequence may end in the middle of a multi-byte character.
    """

    def decode(chunks: Chunks) -> Iterator[Columns]:
        return (
            [chunk["doc_id"], chunk["ids"], tokenizer.decode(chunk["ids"])]
            for chunk in chunks
        )

    return map_chunks(
        encoded_df.select("doc_id", "ids"),
        decode,
        "doc_id long, ids array<int>, decoded binary",
    )


def _iter_matrix_batches(buckets: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the piece indices and width of each matrix. Buckets are split into batches that fit in the CPU cache."""
    for bucket, width in enumerate(MATRIX_WIDTHS):
        piece_indices = np.flatnonzero(buckets == bucket)
        batch_size = MATRIX_CELLS // width
        for start in range(0, len(piece_indices), batch_size):
            yield piece_indices[start : start + batch_size], width


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are followed, within the same text, by a byte that cannot start whitespace."""
    # In UTF-8, whitespace is either a single byte up to 0x20 or starts with one of these four lead bytes.
    is_non_whitespace = np.arange(256) > 0x20
    is_non_whitespace[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & is_non_whitespace.take(data[1:])
    is_boundary[offsets[1:] - 1] = False
    return is_boundary


def _split_by_pattern(texts: pa.Array) -> TextSegments:
    """Pre-tokenize texts with ``PATTERN``, searching adjacent texts as one string where no match can span them.

    Strings matching ``RECENT_CHARACTER`` use the slower ``tokenizers`` engine, which has tiktoken's Unicode tables.
    """
    pattern = regex.compile(PATTERN)
    fallback = tokenizers.pre_tokenizers.Split(tokenizers.Regex(PATTERN), "isolated")

    def pre_tokenize(string: str, use_fallback: bool) -> list[str]:
        return (
            [piece for piece, _ in fallback.pre_tokenize_str(string)]
            if use_fallback
            else pattern.findall(string)
        )

    data, offsets = to_ragged_bytes(texts)
    must_split = ~_find_safe_boundaries(data, offsets)[offsets]
    must_split[::TEXTS_PER_SEARCH] = True
    strings = to_binary_array(data, offsets[must_split]).view(pa.string())
    needs_fallback = pc.match_substring_regex(strings, RECENT_CHARACTER)
    matches = chain.from_iterable(
        map(
            pre_tokenize,
            *(arr.to_numpy(zero_copy_only=False) for arr in (strings, needs_fallback))
        )
    )
    batches = iter(lambda: list(islice(matches, 1 << 14)), [])
    pieces = pa.chunked_array(map(pa.array, batches), pa.string()).combine_chunks()
    return TextSegments.of(pieces, np.searchsorted(to_ragged_bytes(pieces)[1], offsets))


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece using a heap of candidate merges. Tokens are tracked as byte spans; stale entries are skipped."""
    end_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = [
        (ranks[piece[i : i + 2]], i, i + 2)
        for i in range(len(piece) - 1)
        if piece[i : i + 2] in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) != end:
            continue
        del end_by_start[middle], start_by_end[middle]
        end_by_start[start], start_by_end[end] = end, start
        for pair_start, pair_end in (
            (start_by_end.get(start), end),
            (start, end_by_start.get(end)),
        ):
            if (
                pair_start is not None
                and pair_end is not None
                and piece[pair_start:pair_end] in ranks
            ):
                heapq.heappush(
                    heap, (ranks[piece[pair_start:pair_end]], pair_start, pair_end)
                )
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]
