"""Tests for all queries and the pipeline on empty, blank and deliberately dirty corpora."""

import pytest

import corpus_pipeline
from cargotide.llm import queries
from cargotide.llm.corpus import DOCUMENTS, LABELS, materialize_and_cleanup
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    replace_random_words,
    documents,
    generate_text,
)

QUERIES = [
    queries.exact_duplicates,
    queries.stratified_shards,
    queries.packed_pieces,
    queries.near_duplicates,
    queries.document_languages,
    queries.training_shards,
    queries.bpe_round_trip,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.language_model_scores,
    corpus_pipeline.run,
]


def write_labels(spark, data_dir: str, labels: list[tuple]) -> None:
    spark.createDataFrame(labels, LABELS.schema).coalesce(1).write.parquet(
        LABELS.path(data_dir)
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    documents(spark, []).write.parquet(DOCUMENTS.path(data_dir))
    write_labels(spark, data_dir, [])
    return data_dir


@pytest.mark.parametrize("query", QUERIES)
def test_empty_corpus_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("blank"))
    for row in [(1, None), (2, ""), (3, " \n")]:
        documents(spark, [row]).coalesce(1).write.mode("append").parquet(
            DOCUMENTS.path(data_dir)
        )
    write_labels(spark, data_dir, [(1, 1, 0)])
    return data_dir


@pytest.mark.parametrize("query", QUERIES)
def test_partitions_with_only_blank_text_return_expected_row_counts(
    spark, blank_dir, query
):
    expected_counts = {queries.training_shards: 1, corpus_pipeline.run: 0}
    assert len(query(spark, blank_dir).collect()) == expected_counts.get(query, 3)


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    clean_rows += [
        (60, generate_text(60, 120), None),
        (61, generate_text(61, 600), "aa"),
    ]
    spam_rows = [
        (100 + n, generate_text(100 + n, 80).replace(" ", "$$$ "), "aa")
        for n in range(5)
    ]
    short_rows = list(enumerate(EDGE_CASE_TEXTS, 110))
    multilingual_row = (
        120,
        " ".join(generate_text(120, 40, lang) for lang in SYLLABLES),
        None,
    )
    duplicate = (130, clean_rows[0][1].upper(), "aa")
    near_duplicate = (140, replace_random_words(clean_rows[3][1], 1, 1))
    null_id_row = (None, generate_text(7, 99))
    docs = documents(
        spark,
        [
            *clean_rows,
            *spam_rows,
            *short_rows,
            multilingual_row,
            duplicate,
            near_duplicate,
            null_id_row,
            clean_rows[1],
        ],
    )
    write_labels(
        spark,
        str(tmp_path),
        [(n, 1, None) for n in range(0, 60, 2)] + [(100, 0, 0), (None, 1, 0)] * 2,
    )

    dropped_ids = {}
    original_rows = set(rows(docs, "doc_id", "text", "lang"))
    columns = docs.columns
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        ids_before, docs = set(rows(docs, "doc_id")), materialize_and_cleanup(
            stage(spark, docs, str(tmp_path))
        )
        dropped_ids[name] = {
            doc_id for (doc_id,) in ids_before - set(rows(docs, "doc_id"))
        }
        assert (
            docs.columns == columns
            and set(rows(docs, "doc_id", "text", "lang")) <= original_rows
        )
    assert dropped_ids == {
        "quality_rules": {row[0] for row in spam_rows + short_rows},
        "language_id": {120},
        "exact_dedup": {0, None},
        "near_dedup": {140},
    }
    assert rows(
        pack_stage(spark, docs, str(tmp_path)).where("piece = 0"), "doc_id"
    ) == [(n,) for n in [*range(1, 62), 130]]
