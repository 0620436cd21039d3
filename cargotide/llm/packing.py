"""Bin packing of documents into training sequences: greedy matching for large pieces, best fit for small ones.

A sequence holds at most two pieces longer than a third of its capacity. The largest such piece is paired with the
largest that still fits, until none remain. The smaller pieces are then packed by best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length histogram, which has
at most ``capacity`` entries. Each piece is then joined to the plan by its length and its rank within that length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotide.llm.arrays import to_binary_array, concat_ranges, lengths_to_row_indices
from cargotide.llm.corpus import (
    Chunks,
    Columns,
    map_chunks,
    with_group_rank,
    materialize_and_cleanup,
    select_texts,
    uniform,
)
from cargotide.llm.tokens import Tokenizer, tokenize, append_end_token


class Placement(NamedTuple):
    """An assignment of equal-length pieces with consecutive ranks to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 values. A null or empty text
    yields one piece containing only ``end_id``. Duplicate rows and rows with a null id are treated like any other.
    """

    def tokenize_and_split(chunks: Chunks) -> Iterator[Columns]:
        for chunk, token_lists in tokenize(chunks, tokenizer):
            ids, offsets = append_end_token(token_lists, end_id, "<u4")
            piece_counts = -(-np.diff(offsets) // capacity)
            rows = lengths_to_row_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            bounds = np.append(offsets[rows] + piece_indices * capacity, len(ids))
            yield [
                chunk["doc_id"].take(rows),
                piece_indices,
                piece_indices * capacity,
                np.diff(bounds),
                to_binary_array(ids, bounds),
            ]

    return map_chunks(
        select_texts(docs),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset``, replacing those columns if present.

    Requires ``doc_id``, ``piece`` and ``length``. Length ties are broken by a hash of the first two, so the result does
    not depend on partitioning. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).alias("length")
    tiebreaker = uniform(0, "doc_id", "piece").alias("draw")
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = materialize_and_cleanup(
        pieces.select(F.struct("*").alias("row"), "doc_id", "piece", length, tiebreaker)
    )
    histogram = dict(keyed_pieces.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = spark.createDataFrame(pa.table(list(placements.T), names=Placement._fields))
    assigned = (
        with_group_rank(keyed_pieces, ["length"], "draw", ["doc_id", "piece"])
        .join(F.broadcast(plan), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .where((F.col("nth") >= 0) & (F.col("nth") < F.col("pieces")))
    )
    sequence_id = F.expr("first_sequence + nth div per_sequence").alias("sequence_id")
    return assigned.select(
        "row.*",
        sequence_id,
        F.expr("first_offset + nth % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces by sequence, returning ``sequence_id, ids, doc_ids, offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    doc_ids = F.col("parts.doc_id").alias("doc_ids")
    offsets = F.col("parts.offset").alias("offsets")
    return sequences.select("sequence_id", ids, doc_ids, offsets)


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Sequences with the same contents are handled as one run. Each length adds at most three runs, and a run holds fewer
    than ``sqrt(2 * capacity)`` distinct lengths, so the plan's size depends on ``capacity`` and not on the corpus.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        length = large_lengths[-1]
        candidates = large_lengths if plan.waiting[length] > 1 else large_lengths[:-1]
        num_fitting = bisect_right(candidates, capacity - length)
        plan.match(length, candidates[num_fitting - 1] if num_fitting else None)
        large_lengths = [length for length in large_lengths if plan.waiting[length]]
    for length in sorted(histogram, reverse=True):
        while plan.waiting[length]:
            plan.fill_tightest_gap(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.waiting = dict(histogram)
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._sequences = 0
        # Runs of sequences as (free space, first sequence id, number of sequences), sorted by ascending free space.
        self._runs: list[tuple[int, int, int]] = []

    def match(self, length: int, paired_length: int | None) -> None:
        """Open as many sequences as possible that start with ``length`` and, if given, ``paired_length``."""
        if paired_length == length:
            pattern = {length: 2}
        else:
            pattern = {length: 1, paired_length: 1} if paired_length else {length: 1}
        free_space, first_id, num_sequences = self._open(
            min(self.waiting[size] // count for size, count in pattern.items())
        )
        for size, count in pattern.items():
            free_space = self._place(size, count, free_space, first_id, num_sequences)
        insort(self._runs, (free_space, first_id, num_sequences))

    def fill_tightest_gap(self, length: int) -> None:
        """Fill the best-fit run with as many pieces as fit, since the best fit for one is also best for the next."""
        index = bisect_left(self._runs, (length,))
        if index < len(self._runs):
            free_space, first_id, num_sequences = self._runs.pop(index)
        else:
            free_space, first_id, num_sequences = self._open(
                max(1, self.waiting[length] // (self._capacity // length))
            )
        per_sequence = min(free_space // length, self.waiting[length])
        num_filled = min(num_sequences, self.waiting[length] // per_sequence)
        insort(
            self._runs,
            (
                self._place(length, per_sequence, free_space, first_id, num_filled),
                first_id,
                num_filled,
            ),
        )
        if num_filled < num_sequences:
            insort(
                self._runs,
                (free_space, first_id + num_filled, num_sequences - num_filled),
            )

    def _open(self, num_sequences: int) -> tuple[int, int, int]:
        self._sequences += num_sequences
        return self._capacity, self._sequences - num_sequences, num_sequences

    def _place(
        self,
        length: int,
        per_sequence: int,
        free_space: int,
        first_id: int,
        num_sequences: int,
    ) -> int:
        rank = self._histogram[length] - self.waiting[length]
        self.placements.append(
            Placement(
                length,
                rank,
                num_sequences * per_sequence,
                first_id,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self.waiting[length] -= num_sequences * per_sequence
        return free_space - per_sequence * length
