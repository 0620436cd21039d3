"""Tests that shard assignments are balanced, contiguous, stratified by source and deterministic."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from cargotide.llm import queries
from cargotide.llm.sharding import assign_shards, write_shards
from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_ids

SOURCES = ["hot"] * 2_000 + ["mild"] * 703 + [None] * 200 + ["rare"] * 20


def assert_balanced_and_contiguous(assignments: list[tuple], n_shards: int) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )
    assert assignments == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]


def test_shards_are_stratified_regardless_of_input_partitioning(spark):
    docs = documents(
        spark, [(doc_id, "", None, source) for doc_id, source in enumerate(SOURCES)]
    )
    assignments = rows(assign_shards(docs, 10), "shard", "slot", "source", "doc_id")
    assert_balanced_and_contiguous([row[:2] for row in assignments], 10)
    counts = Counter((shard, source) for shard, _, source, _ in assignments)
    assert all(
        abs(counts[shard, source] - total / 10) <= 2
        for shard in range(10)
        for source, total in Counter(SOURCES).items()
    )
    assert (
        rows(
            assign_shards(docs.repartition(5), 10), "shard", "slot", "source", "doc_id"
        )
        == assignments
    )
    reseeded = rows(
        assign_shards(docs, 10, seed=1), "shard", "slot", "source", "doc_id"
    )
    assert len(set(reseeded) & set(assignments)) < 30


def test_single_row_sources_are_distributed_across_shards(spark):
    docs = documents(
        spark, [(n, "", None, "hot" if n % 5 else f"only {n}") for n in range(2_000)]
    )
    singleton_counts = Counter(
        shard
        for shard, source in rows(assign_shards(docs, 4), "shard", "source")
        if source != "hot"
    )
    assert all(70 <= singleton_counts[shard] <= 130 for shard in range(4))


def test_fewer_rows_than_shards_with_duplicates_and_nulls(spark, tmp_path):
    records = [*assign_ids(EDGE_CASE_TEXTS), (1, "one"), (None, "no id")]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    sharded_df = queries.stratified_shards(spark, str(tmp_path))
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 40)
    encoded = [(text or "").encode() for _, text in records]
    assert rows(sharded_df, "size", "text_crc32") == sorted(
        (len(text) + 16, zlib.crc32(text)) for text in encoded
    )


def test_writes_one_file_per_shard_sorted_by_slot(spark, output_dir):
    records = [
        (doc_id, f"text {doc_id}", None, SOURCES[doc_id * 29]) for doc_id in range(100)
    ]
    written_df = write_shards(
        documents(spark, [*records, records[0], (None, "no id")]), output_dir, 3
    )
    assert rows(written_df, "doc_id", "text") == [row[:2] for row in records]
    slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in sorted(Path(output_dir).glob("shards/*/*.parquet"))
    ]
    assert slots == [list(range(34)), list(range(33)), list(range(33))]
