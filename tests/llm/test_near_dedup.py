"""Tests for near-duplicate connected components against a brute-force all-pairs comparison."""

from itertools import combinations

import pyarrow.parquet as pq

from cargotide.llm import near_dedup, queries
from cargotide.llm.near_dedup import find_near_duplicates
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    documents,
    ascii_lower,
    assign_ids,
    generate_text,
    split_words,
)


def brute_force(records: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in records:
        if doc_id is not None:
            words = split_words(ascii_lower(text))
            shingles[doc_id] = {
                " ".join(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
            } - {""}
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingles[left] & shingles[right]) >= 4 * (min_size + max_size)
        ):
            min_root, max_root = sorted((component[left], component[right]))
            component = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in component.items()
    )


def make_edge_case_corpus() -> list[tuple]:
    words = [f"w{n}" for n in range(200)]
    # Only adjacent texts in the chain meet the similarity threshold.
    chain = [" ".join(words[start : start + 100]) for start in range(0, 100, 10)]
    original = generate_text(1, 200)
    variants = [
        replace_random_words(original, seed, 1 + seed % 7) for seed in range(300)
    ]
    passage = generate_text(2, 60)
    shared_passage_texts = [
        f"{passage} {generate_text(seed, 10 + seed % 30)}" for seed in range(10, 110)
    ]
    long_text = generate_text(3, 60_000)
    short_texts = ["a b", "A  B", "a b c", "a a a a a a", "a a a a a"]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *variants,
        original,
        *shared_passage_texts,
        long_text,
        replace_random_words(long_text, 1, 900),
        *short_texts,
    ]
    records = assign_ids([*texts, *[generate_text(4, 30)] * 200])
    return [*records, records[12], (None, original)]


def test_matches_brute_force_on_chains_large_clusters_shared_passages_and_edge_cases(
    spark,
):
    records = make_edge_case_corpus()
    assert rows(
        find_near_duplicates(documents(spark, records), region_size=16)
    ) == brute_force(records, 5)


def test_region_search_alone_finds_all_duplicates_and_threshold_is_inclusive(
    spark, monkeypatch
):
    original_likeliest_pairs = near_dedup._likeliest_pairs
    monkeypatch.setattr(
        near_dedup,
        "_likeliest_pairs",
        lambda forest: original_likeliest_pairs(forest).limit(0),
    )
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 4))
        for prefix, size in zip("aabb", (100, 80, 100, 79))
    ]
    records = assign_ids(
        [
            *boundary_texts,
            generate_text(1, 200),
            *(
                replace_random_words(generate_text(1, 200), seed, 1 + seed % 7)
                for seed in range(60)
            ),
        ]
    )
    actual = rows(find_near_duplicates(documents(spark, records)))
    assert actual == brute_force(records, 5)
    assert [is_kept for *_, is_kept in actual[:4]] == [True, False, True, True]


def test_matches_brute_force_on_sample_corpus(spark, data_root):
    arrow_table = pq.read_table(data_root / "sf0.01" / "documents.parquet")
    records = list(
        zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist())
    )
    assert rows(
        queries.near_duplicates(spark, str(data_root / "sf0.01"))
    ) == brute_force(records, 4)
