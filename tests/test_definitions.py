"""Compare each query with its reference SQL on the sample, edge-case and empty datasets."""

import functools
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cargotide.catalog import discover_queries, load_reference_sql
from tests.comparison import assert_matches_sql_definition, rows
from tests.tables import Tables

QUERIES = discover_queries()
DEFINED = [name for name, query in QUERIES.items() if load_reference_sql(query)]


@pytest.fixture(scope="module")
def comparisons(spark, data_root, awkward, tmp_path_factory):
    """Return a cached function that compares a query with its reference SQL on all three datasets concurrently."""
    empty_tables = Tables(tmp_path_factory.mktemp("empty"))
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward.dir,
        "empty": empty_tables.dir,
    }

    def compare(name: str, data_dir: str) -> int:
        return assert_matches_sql_definition(
            QUERIES[name](spark, data_dir), QUERIES[name], data_dir
        )

    @functools.cache
    def run_comparisons(name: str) -> dict[str, Future]:
        with ThreadPoolExecutor(len(data_dirs)) as executor:
            return {
                kind: executor.submit(compare, name, data_dir)
                for kind, data_dir in data_dirs.items()
            }

    return run_comparisons


@pytest.mark.parametrize("kind", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", DEFINED)
def test_query_matches_reference_sql(comparisons, name, kind):
    assert comparisons(name)[kind].result() > 0 or kind == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in (*DEFINED, "stream_health_report")]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, tables, name
):
    assert QUERIES[name](spark, tables.dir).collect() == []


def test_health_report_lists_all_stages_for_empty_input(spark, tables):
    report = rows(
        QUERIES["stream_health_report"](spark, tables.dir),
        "stage",
        "consumed",
        "warning",
    )
    assert report == [
        (stage, 0, None) for stage in ("demand_counts", "supply_counts", "totals")
    ]
