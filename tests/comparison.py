"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cargotide.catalog import Query, load_reference_sql
from tests.tables import COLUMNS


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns or df.columns).collect())


def count_stored_rows(directory: str | Path) -> int:
    """Count the rows in all Parquet files under a directory, including stale files."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (0,) if value is None else (1, value)

    return sorted(records, key=lambda row: [sort_key(value) for value in row])


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], sort_rows(
            result.fetchall()
        )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(
    df: DataFrame, query: Query, data_dir: str | Path
) -> int:
    """Assert that ``df`` matches the reference SQL for ``query``, and return the number of rows compared."""
    columns, expected = run_sql(load_reference_sql(query), data_dir)
    assert_same_rows(rows(df, *columns), expected)
    return len(expected)
