"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cargotide.llm import line_dedup, queries
from cargotide.llm.arrays import to_ragged_bytes, hash_words
from cargotide.llm.line_dedup import remove_repeated_lines
from cargotide.llm.line_join import PrefixIndex
from tests.comparison import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    documents,
    ascii_lower,
    assign_ids,
    generate_text,
    split_words,
)


def brute_force(records: list[tuple], percent: int = 80) -> list[tuple]:
    def meets_jaccard_threshold(left: set, right: set) -> bool:
        return (100 + percent) * len(left & right) >= percent * (len(left) + len(right))

    seen_word_sets, removed_lines = [], {None: []}
    for doc_id, text in sorted({row for row in records if row[0] is not None}):
        removed_lines[doc_id] = []
        for line_no, line in enumerate(ascii_lower(text).split("\n")):
            if words := set(split_words(line)):
                removed_lines[doc_id] += [line_no] * any(
                    meets_jaccard_threshold(words, seen) for seen in seen_word_sets
                )
                seen_word_sets.append(words)
    expected = []
    for doc_id, text in records:
        lines = [] if text is None else text.split("\n")
        deduped_text = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_lines[doc_id]
        )
        expected.append(
            (doc_id, text and deduped_text, len(lines), removed_lines[doc_id])
        )
    return sort_rows(expected)


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    originals = [
        " ".join(f"w{rng.randrange(5_000)}" for _ in range(size))
        for size in (5, 9, 18, 40, 99, 210, 1_500)
    ]
    lines = [
        replace_random_words(line, n, rng.randint(0, line.count(" ") // 7 + 1))
        for n in range(30)
        for line in originals
    ]
    lines += [
        " ".join(rng.sample("abcdefghijKL", rng.randint(1, 10))) for _ in range(300)
    ] + ["", "  "] * 20
    lines += ["All rights reserved."] * 150
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    records = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *texts,
            "same\nsame\n",
            generate_text(1, 100_000),
            generate_text(1, 99_000),
        ]
    )
    return [*records, records[10], (None, "All rights reserved.")]


@pytest.mark.parametrize("percent", [80, 50])
def test_matches_brute_force_for_varied_line_lengths_near_threshold(spark, percent):
    records = make_edge_case_corpus()
    assert rows(
        remove_repeated_lines(documents(spark, records), percent, rarity_bits=16)
    ) == brute_force(records, percent)


def test_matches_brute_force_with_split_posting_lists_early_stopping_and_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "FIRST_PASS_PATIENCE", 2)
    split_index_factory = SimpleNamespace(
        of=lambda counts, percent, _: PrefixIndex.of(counts, percent, 500)
    )
    monkeypatch.setattr(line_dedup, "PrefixIndex", split_index_factory)
    records = make_edge_case_corpus()
    assert rows(
        remove_repeated_lines(documents(spark, records), rarity_bits=8)
    ) == brute_force(records)


def test_matches_brute_force_on_sample_corpus(spark, data_root):
    arrow_table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    records = list(
        zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist())
    )
    assert rows(
        queries.deduplicated_lines(spark, str(data_root / "sf0.001"))
    ) == brute_force(records)


def test_word_hashes_match_iff_words_are_equal():
    rng = random.Random(2)
    words = [
        "a" * n + char + "a" * m
        for n in range(70)
        for m in (0, 1, 8, 9)
        for char in ("a", "b", "\x00", "é")
    ]
    texts = [
        "".join(rng.choice(words) + rng.choice(["", " ", "\n\t"]) for _ in range(n % 9))
        for n in range(3_000)
    ]
    hashes, offsets = hash_words(*to_ragged_bytes(pa.array(texts)))
    expected_words = [word for text in texts for word in split_words(text)]
    assert list(offsets[1:] - offsets[:-1]) == [
        len(split_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected_words, hashes)))
        == len(set(expected_words))
        == len(set(hashes))
    )
