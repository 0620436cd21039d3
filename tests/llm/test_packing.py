"""Tests for sequence packing against a sequential bin-packing reference and the tokenizers library."""

import random
from collections import Counter

import numpy as np
import pytest
import tokenizers

from cargotide.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing,
)
from cargotide.llm.tokens import WordTokenizer, resolve_tokenizer_path
from tests.comparison import sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_ids, generate_text

VOCABULARY = "word_bpe_49k.json"


def reference_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if bin_loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            bin_loads[-1] += candidate_lengths[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def get_sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return sorted sequence lengths from ``(sequence_id, offset, length)`` tuples, asserting there are no gaps."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def test_histogram_plan_matches_sequential_packing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 2, 9, 30, 64])
        length_choices = [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))]
        lengths = rng.choices(length_choices, k=rng.randint(0, 80))
        plan = plan_packing(Counter(lengths), capacity)
        placements = [
            (
                sequence_id + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for length, _, n_pieces, sequence_id, per_sequence, offset in plan
            for n in range(n_pieces)
        ]
        ranks = sorted(
            (run.length, run.first_rank + n) for run in plan for n in range(run.pieces)
        )
        assert ranks == sorted(
            (length, rank)
            for length, count in Counter(lengths).items()
            for rank in range(count)
        )
        assert get_sequence_lengths(placements) == reference_sequence_lengths(
            lengths, capacity
        )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(2)
    assert (
        len(
            plan_packing(
                {length: rng.randint(1, 10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_pieces_match_reference_tokenizer_and_round_trip_through_packing(spark):
    texts = [
        generate_text(n, n * 3, lang).title() + " It's 42!'s"
        for n, lang in enumerate(["aa", "bb", "cc"] * 8)
    ]
    records = assign_ids(
        [*EDGE_CASE_TEXTS, *texts, generate_text(0, 30_000), "a " * 63, "a " * 64]
    )
    records += [records[9], (None, "no id")]
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(VOCABULARY)
    )
    expected = []
    for doc_id, text in records:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        ]

    pieces_df = split_into_pieces(
        documents(spark, records),
        WordTokenizer.from_file(resolve_tokenizer_path(VOCABULARY)),
        64,
    )
    packed_df = pack_pieces(pieces_df, 64)
    actual = rows(
        packed_df, "doc_id", "piece", "start", "ids", "sequence_id", "offset", "length"
    )
    assert [row[:4] for row in actual] == sort_rows(expected)
    assert get_sequence_lengths(
        [row[4:] for row in actual]
    ) == reference_sequence_lengths([row[6] for row in actual], 64)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert all(
        sequences[sequence_id][4 * offset : 4 * (offset + length)] == ids
        for *_, ids, sequence_id, offset, length in actual
    )


def test_rejects_oversized_piece_and_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
    with pytest.raises(ValueError, match="not a lower-casing BPE"):
        WordTokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
