"""Tests for the training-order permutation and for writing and reading token shards."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cargotide.llm import training_order
from cargotide.llm.bpe import BytePairTokenizer
from cargotide.llm.queries import BYTE_VOCABULARY
from cargotide.llm.tokens import resolve_tokenizer_path
from cargotide.llm.training_order import (
    Permutation,
    ShardLayout,
    read_sequences,
    write_training_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_ids, generate_text


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, key=-7)
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices) == list(permutation.backward(slots))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(10_000)
    slots_a, slots_b = (Permutation(10_000, key).forward(indices) for key in (0, 1))
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    large_permutation = Permutation(10**15, 0)
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError, match="from 0 to 9"):
        Permutation(10, 0).forward(np.array([10]))


@pytest.mark.parametrize("keep_order", [False, True])
def test_shards_round_trip_all_texts_and_resume_from_any_slot(
    spark, tmp_path, keep_order
):
    tokenizer = BytePairTokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    output_dir = f"{tmp_path}/with space"
    records = [
        *assign_ids(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 3_000),
                *(generate_text(n, n) for n in range(40)),
            ]
        ),
        (1, "one"),
        (None, "no id"),
    ]
    docs = documents(spark, records)
    index = sorted(
        write_training_shards(
            docs, output_dir, tokenizer, 32, 50, key=5, keep_order=keep_order
        ).collect()
    )
    tokens_dir = f"{output_dir}/tokens"
    layout = ShardLayout.of(tokens_dir)
    sequences = np.array(list(read_sequences(tokens_dir)))

    file_sizes = [
        file.stat().st_size for file in sorted(Path(tokens_dir).glob("*.bin"))
    ]
    assert (
        len(file_sizes) > 3
        and set(file_sizes[:-1]) == {50 * 64}
        and sum(file_sizes) == 64 * len(index)
    )
    assert [(row.slot, row.shard, row.byte_offset, row.ids_crc32) for row in index] == [
        (slot, slot // 50, slot % 50 * 64, zlib.crc32(ids))
        for slot, ids in enumerate(sequences)
    ]
    for slot in (49, 50, 123, len(index), len(index) + 99):
        assert [list(ids) for ids in read_sequences(tokens_dir, slot)] == sequences[
            slot:
        ].tolist()

    token_stream = sequences[np.argsort([row.sequence_id for row in index])].ravel()
    assert sum(row.n_tokens for row in index) == layout.tokens and set(
        token_stream[layout.tokens :]
    ) <= {layout.end_id}
    ends = np.flatnonzero(token_stream[: layout.tokens] == layout.end_id)
    starts = [0, *(ends[:-1] + 1)]
    texts = tokenizer.decode(
        pa.array([token_stream[start:end].tolist() for start, end in zip(starts, ends)])
    ).to_pylist()
    doc_id_by_start = {
        32 * row.sequence_id + offset: doc_id
        for row in index
        for doc_id, offset in zip(row.doc_ids, row.doc_starts)
    }
    actual = [(doc_id_by_start[start], text) for start, text in zip(starts, texts)]
    expected = [(row.doc_id, (row.text or "").encode()) for row in docs.collect()]
    assert Counter(actual) == Counter(expected) and (actual == expected) == keep_order


def test_shards_are_independent_of_input_partitioning_and_order(
    spark, tmp_path, monkeypatch
):
    tokenizer = BytePairTokenizer.from_ranks(
        {bytes([byte]): byte for byte in range(256)}
    )
    records = [
        *assign_ids([None, "", *(generate_text(n, n) for n in range(30))]),
        (1, "one"),
        (1, "one"),
        (None, "a"),
        (None, "b"),
    ]

    def write_and_read_shards(docs, subdir: str) -> list[bytes]:
        write_training_shards(
            docs, f"{tmp_path}/{subdir}", tokenizer, 32, 20, key=5, waves=1
        )
        return [
            file.read_bytes()
            for file in sorted(tmp_path.glob(f"{subdir}/tokens/*.bin"))
        ]

    expected = write_and_read_shards(documents(spark, records).coalesce(1), "whole")
    monkeypatch.setattr(training_order, "SLICES_PER_TASK", 1)
    assert (
        len(expected) > 1
        and write_and_read_shards(
            documents(spark, records[::-1]).repartition(5), "split"
        )
        == expected
    )
