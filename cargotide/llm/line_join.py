"""Executor-side steps of the line-level set-similarity join: prefix generation and candidate pair filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Two sets that must
share ``overlap`` tokens have their k-th common token within the first ``size - overlap + k`` of both. Long lines yield
too many false positives, so they must match on one extra prefix token for every ``TOKENS_PER_EXTRA`` tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cargotide.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    hash_words,
    mix64,
    lengths_to_offsets,
    compute_parity_sketches,
    concat_ranges,
    lengths_to_row_indices,
    compute_set_digests,
)
from cargotide.llm.corpus import Chunks, Columns

TOKENS_PER_EXTRA = 100
# Word counts are quantized to log-scale frequency levels, with this many levels per doubling.
LEVELS_PER_OCTAVE = 4
SKETCH_WORDS = 2

# A posting is one prefix token of one line. Every posting is indexed; its role flags say whether it is also a probe.
POSTING_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("sketch", "<u8", SKETCH_WORDS),
        ("token", "<u4"),
        ("line", "<i4"),
        ("size", "<i4"),
        ("position", "<i4"),
        ("role", "u1"),
    ]
)
WAITS, PROBES, SEES_ONLY_PART = 0, 1, 2


def word_counters(bits: int, chunk: pa.RecordBatch) -> np.ndarray:
    """Return the counter index, out of ``2 ** bits``, of each word in the chunk's texts."""
    return _get_counter_indices(
        hash_words(*to_ragged_bytes(pc.ascii_lower(chunk["text"])))[0] >> 32, bits
    )


def prefix_counters(bits: int, chunk: pa.RecordBatch) -> np.ndarray:
    """Return the counter index, out of ``2 ** bits``, of each prefix token in the chunk."""
    return _get_counter_indices(to_ragged_bytes(chunk["prefix"])[0].view("<u4"), bits)


@dataclass(frozen=True)
class PrefixIndex:
    """A global ordering of words by frequency, and the size above which a posting list is sharded."""

    percent: int
    levels: np.ndarray
    piece_size: int

    @classmethod
    def of(cls, word_counts: np.ndarray, percent: int, shard_size: int) -> Self:
        log_counts = np.log2(np.maximum(word_counts, 1, dtype=np.float32))
        return cls(
            percent,
            np.ceil(LEVELS_PER_OCTAVE * log_counts).astype(np.uint8),
            shard_size,
        )

    @property
    def bits(self) -> int:
        return len(self.levels).bit_length() - 1

    def describe_lines(self, chunks: Chunks) -> Iterator[Columns]:
        """Yield the document id, line number, digest, set size, sketch and prefix of each line that contains a word."""
        for chunk in chunks:
            data, offsets = to_ragged_bytes(pc.ascii_lower(chunk["text"]))
            line_starts = np.union1d(offsets, np.flatnonzero(data == 0x0A) + 1)
            words, sizes = self._rarest_first(*hash_words(data, line_starts))
            non_empty = np.flatnonzero(sizes)
            sizes = sizes[non_empty]
            rows = np.searchsorted(offsets, line_starts[non_empty], "right") - 1
            lengths = np.minimum(
                sizes,
                sizes
                - _ceil_div(sizes * self.percent, 100)
                + 1
                + sizes // TOKENS_PER_EXTRA,
            )
            prefixes = (
                words[concat_ranges(lengths_to_offsets(sizes)[:-1], lengths)] >> 32
            ).astype("<u4")
            sketches = compute_parity_sketches(words, sizes, SKETCH_WORDS).ravel()
            yield [
                chunk["doc_id"].take(rows),
                non_empty - np.searchsorted(line_starts, offsets[rows]),
                *compute_set_digests(words, lengths_to_offsets(sizes)),
                sizes,
                to_binary_array(sketches, np.arange(len(rows) + 1) * SKETCH_WORDS),
                to_binary_array(prefixes, lengths_to_offsets(lengths)),
            ]

    def deal_to_own_piece(self, num_tasks: int, chunks: Chunks) -> Iterator[Columns]:
        """Route each posting to one shard of its posting list. It is indexed there and probes only that shard."""
        for postings, num_shards, line_hashes in map(self._postings, chunks):
            postings["role"] = PROBES | SEES_ONLY_PART * (num_shards > 1)
            yield _pack_postings(postings, line_hashes % num_shards, num_tasks)

    def deal_to_grid(
        self, role: int, probe_shard_counts: np.ndarray, num_tasks: int, chunks: Chunks
    ) -> Iterator[Columns]:
        """Replicate postings to cross each word's probe shards with its list shards. Skip lists with no probes."""
        for postings, grid_rows, line_hashes in map(self._postings, chunks):
            postings["role"] = role
            grid_columns = probe_shard_counts[
                _get_counter_indices(postings["token"], self.bits)
            ].astype(np.int64)
            replicas = lengths_to_row_indices(
                grid_rows if role == PROBES else grid_columns
            )
            if role == PROBES:
                column = line_hashes[replicas] % grid_columns[replicas]
                row = concat_ranges(0, grid_rows)
            else:
                column = concat_ranges(0, grid_columns)
                row = line_hashes[replicas] % grid_rows[replicas]
            yield _pack_postings(
                postings.take(replicas), column * grid_rows[replicas] + row, num_tasks
            )

    def _rarest_first(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's distinct words, sorted by frequency level and then by hash, and their count per line."""
        codes, distinct = pd.factorize(words)
        order = np.argsort(distinct)
        order = order[
            np.argsort(
                self.levels.take(
                    _get_counter_indices(distinct[order] >> 32, self.bits)
                ),
                kind="stable",
            )
        ]
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        keys = np.sort(lengths_to_row_indices(np.diff(offsets)) << 32 | ranks[codes])
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return distinct[order][keys & 0xFFFFFFFF], np.diff(
            np.searchsorted(keys, np.arange(len(offsets)) << 32)
        )

    def _postings(
        self, chunk: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the postings of words that occur more than once, with each one's list shard count and line hash."""
        data, offsets = to_ragged_bytes(chunk["prefix"])
        tokens = data.view("<u4")
        lengths = np.diff(offsets) // 4
        levels = self.levels.take(_get_counter_indices(tokens, self.bits))
        lines = np.zeros(chunk.num_rows, POSTING_DTYPE)
        for name in ("doc_id", "line", "size"):
            lines[name] = chunk[name].to_numpy()
        lines["sketch"] = (
            to_ragged_bytes(chunk["sketch"])[0].view("<u8").reshape(-1, SKETCH_WORDS)
        )
        repeated = np.flatnonzero(levels)
        rows = lengths_to_row_indices(lengths)[repeated]
        postings = lines.take(rows)
        postings["token"], postings["position"] = (
            tokens[repeated],
            concat_ranges(0, lengths)[repeated],
        )
        shards_by_level = np.ceil(
            np.exp2(np.arange(256) / LEVELS_PER_OCTAVE) / self.piece_size
        )
        return (
            postings,
            shards_by_level[levels[repeated]].astype(np.int64),
            chunk["digest_a"].to_numpy()[rows],
        )


def search_lists(
    percent: int, enough: float, patience: float, chunks: Chunks
) -> Iterator[Columns]:
    """Yield candidate pairs (line, earlier line, required token matches), once per list where they pass the filters.

    A row whose earlier line is null marks an incomplete search.
    """
    buffers = [to_ragged_bytes(chunk["postings"])[0] for chunk in chunks]
    if not buffers:
        return
    index = PostingLists(np.concatenate(buffers).view(POSTING_DTYPE), percent)
    if matches := list(index.partners(enough, patience)):
        probes, candidates = map(np.concatenate, zip(*matches))
        left = index.postings.take(probes)
        right = index.postings.take(candidates)
        yield [
            left["doc_id"],
            left["line"],
            right["doc_id"],
            right["line"],
            index.tokens_needed(probes, candidates),
        ]
    incomplete = index.postings[index.unfinished]
    yield [
        incomplete["doc_id"],
        incomplete["line"],
        pa.nulls(len(incomplete)),
        pa.nulls(len(incomplete)),
        np.zeros(len(incomplete), int),
    ]


class PostingLists:
    """Postings sorted by token, set size and line order, so the length filter gives each probe a contiguous range."""

    def __init__(self, postings: np.ndarray, percent: int) -> None:
        keys = postings["token"].astype(np.int64) << 31 | postings["size"]
        # The order within a set size only affects how soon a probe finds a match, so an overflow here is harmless.
        order = np.argsort(postings["doc_id"] * (1 << 16) + postings["line"])
        order = order[np.argsort(keys[order], kind="stable")]
        self.postings = postings.take(order)
        self._keys = keys[order]
        self._percent = percent
        self._sizes = self.postings["size"].astype(np.int64)
        self._sketches = np.ascontiguousarray(self.postings["sketch"].T)
        self.unfinished = (self.postings["role"] & SEES_ONLY_PART) > 0

    def partners(
        self, enough: float, patience: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of probes and of the postings of earlier lines that pass all filters.

        A probe starts with lines of its own set size. It stops early after ``enough`` matches or ``patience``
        comparisons, and is then marked ``unfinished``.
        """
        probes = np.flatnonzero(self.postings["role"] & PROBES)
        sizes = self._sizes[probes]
        percent = self._percent
        max_overlap = (
            sizes - self.postings["position"][probes] + sizes // TOKENS_PER_EXTRA
        )
        max_size = np.minimum(
            sizes * 100 // percent, max_overlap * (100 + percent) // percent - sizes
        )
        size_bounds = _ceil_div(sizes * percent, 100), sizes, max_size + 1
        start, cursor, end = (
            np.searchsorted(self._keys, self._keys[probes] - sizes + size)
            for size in size_bounds
        )
        match_counts, comparisons = np.zeros(len(probes), np.int64), 0
        while len(probes):
            has_more = end - start > comparisons
            is_active = has_more & (match_counts < enough) & (comparisons < patience)
            if not is_active.all():
                self.unfinished[probes[has_more & ~is_active]] = True
                active = np.flatnonzero(is_active)
                probes, start, cursor, end, match_counts = (
                    array.take(active)
                    for array in (probes, start, cursor, end, match_counts)
                )
            cursor = np.where(cursor < end, cursor, start)
            matched = self._passing(probes, cursor)
            if len(matched):
                yield probes[matched], cursor[matched]
            match_counts[matched] += 1
            cursor, comparisons = cursor + 1, comparisons + 1

    def tokens_needed(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the number of posting lists in which each pair must pass the filters."""
        return (
            1
            + np.minimum(self._sizes[probes], self._sizes[candidates])
            // TOKENS_PER_EXTRA
        )

    def _passing(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        size_sums = self._sizes.take(probes) + self._sizes.take(candidates)
        percent = self._percent
        hamming_distances = sum(
            np.bitwise_count(word.take(probes) ^ word.take(candidates))
            for word in self._sketches
        )
        is_similar = hamming_distances.astype(np.int64) * (
            100 + percent
        ) <= size_sums * (100 - percent)
        similar = np.flatnonzero(is_similar & (probes != candidates))
        left = self.postings.take(probes[similar])
        right = self.postings.take(candidates[similar])
        min_overlap = _ceil_div(size_sums[similar] * percent, 100 + percent)
        remaining = np.minimum(
            left["size"] - left["position"], right["size"] - right["position"]
        )
        passes_positional = (
            remaining + self.tokens_needed(probes[similar], candidates[similar])
            > min_overlap
        )
        same_doc = right["doc_id"] == left["doc_id"]
        return similar[
            passes_positional
            & np.where(
                same_doc, right["line"] < left["line"], right["doc_id"] < left["doc_id"]
            )
        ]


def _pack_postings(
    postings: np.ndarray, tile_ids: np.ndarray, num_tasks: int
) -> Columns:
    """Return ``task, postings`` with one binary value per task, since shuffling individual rows costs far more."""
    # Salt each token with its tile id, so that tiles stay separate even within the same task.
    postings["token"] += (tile_ids * 0x9E3779B1).astype(np.uint32)
    task_ids = (mix64(postings["token"].astype(np.uint64)) % num_tasks).astype(
        np.min_scalar_type(num_tasks)
    )
    counts = np.bincount(task_ids)
    sorted_bytes = postings.take(np.argsort(task_ids, kind="stable")).view(np.uint8)
    return [
        np.flatnonzero(counts),
        to_binary_array(
            sorted_bytes,
            lengths_to_offsets(counts[counts > 0]) * POSTING_DTYPE.itemsize,
        ),
    ]


def _get_counter_indices(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Return the top ``bits`` bits of each token as its counter index. A token is the upper 32 bits of a word hash."""
    return (tokens >> (32 - bits)).astype(np.int64)


def _ceil_div(dividend: np.ndarray, divisor: int) -> np.ndarray:
    return -(-dividend // divisor)
