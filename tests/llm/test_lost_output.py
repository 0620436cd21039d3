"""Fault tolerance tests: every query returns the same rows when shuffle output is lost during execution."""

import pytest

import corpus_pipeline
from cargotide.llm import queries
from cargotide.llm.corpus import DOCUMENTS, LABELS
from tests.comparison import assert_same_rows, rows
from tests.faults import losing_shuffle_output
from tests.llm.test_queries import QUERIES


@pytest.fixture(scope="module")
def split_dir(spark, data_root, tmp_path_factory) -> str:
    """Write each sample table as multiple files, so that only some tasks are retried."""
    data_dir = str(tmp_path_factory.mktemp("split"))
    for table in (DOCUMENTS, LABELS):
        table.load(spark, str(data_root / "sf0.001")).repartition(
            4, "doc_id"
        ).write.parquet(table.path(data_dir))
    return data_dir


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if query is not corpus_pipeline.run]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, split_dir, query):
    expected = rows(query(spark, split_dir))
    with losing_shuffle_output(spark) as lost_outputs:
        assert_same_rows(rows(query(spark, split_dir)), expected)
    # BPE encoding has no shuffle stage, so there is no shuffle output to lose.
    assert expected and bool(lost_outputs) == (query is not queries.bpe_round_trip)
