"""Discover the library's queries and load the reference SQL that tests validate them against."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from cargotide import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public batch and streaming functions whose required parameters are ``(spark, data_dir)``."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                required = [
                    p.name
                    for p in inspect.signature(func).parameters.values()
                    if p.default is p.empty
                ]
                if (
                    func.__module__ == module.name
                    and not name.startswith("_")
                    and required == ["spark", "data_dir"]
                ):
                    queries[name] = func
    return queries


def load_reference_sql(query: Query) -> str | None:
    """Return DuckDB SQL that reproduces ``query`` from the input tables, or None if it has no SQL equivalent.

    Reads ``sql/<query name>.sql`` next to the query's module and prepends the shared CTEs.
    """
    query_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    if not query_file.is_file():
        return None
    shared_ctes_file = resources.files(plans) / "sql" / "shared_subqueries.sql"
    return f"{shared_ctes_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
