"""Per-truck message histories ordered by event time."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.columns import all_not_null, is_not_true
from cargotide.operators.feeds import flatten_statuses
from cargotide.operators.ordered import (
    OrderedGroups,
    lead_row,
    latest,
    lag_row,
    running_count,
    running_sum,
)


def build_truck_histories(messages: DataFrame) -> OrderedGroups:
    """Order each truck's messages by event time, then arrival order. Skewed trucks are split into slices."""
    return OrderedGroups.of(messages, ["truck_id"], ["ts_ms", "seq"])


def matches_neighbour(neighbour_col: str, *columns: str) -> Column:
    """Return whether ``columns`` equal the same fields of the struct ``neighbour_col``, or null if it is null."""
    return reduce(and_, (F.col(name) == F.col(neighbour_col)[name] for name in columns))


def find_truck_runs(
    messages: DataFrame,
    run_cols: Sequence[str],
    max_gap_ms: int | None = None,
    singles: bool = True,
) -> DataFrame:
    """Return one row per maximal run of a truck's consecutive messages with equal ``run_cols`` (gaps and islands).

    A null in ``run_cols`` ends a run without starting another, and a gap longer than ``max_gap_ms`` starts a new run.
    Single-message runs are included only if ``singles`` is true. The output has ``truck_id``, ``run_cols``, a 1-based
    ``run_no``, ``first_ms``, ``last_ms``, the ``messages`` count and ``next_ms``, the time of the following message.
    """

    def is_run_boundary(neighbour_col: str) -> Column:
        is_same_run = matches_neighbour(neighbour_col, *run_cols)
        if max_gap_ms is not None:
            is_same_run &= (
                F.abs(F.col("ts_ms") - F.col(neighbour_col)["ts_ms"]) <= max_gap_ms
            )
        return is_not_true(is_same_run)

    is_first = is_run_boundary("before")
    is_last = is_run_boundary("after")
    histories = build_truck_histories(
        messages.select("truck_id", "ts_ms", "seq", *run_cols)
    )
    # Only the first and last row of each run are needed to compute its number and length.
    boundaries = (
        histories.scan(
            before=lag_row("ts_ms", *run_cols),
            after=lead_row("ts_ms", *run_cols),
            nth=running_count(),
        )
        .where(
            all_not_null(*run_cols)
            & (is_first | is_last if singles else is_first != is_last)
        )
        .materialized()
        .scan(
            run_no=running_sum(is_first.cast("int")),
            first=latest(F.when(is_first, F.struct("ts_ms", "nth"))),
        )
    )
    return boundaries.rows.where(is_last).select(
        "truck_id",
        "run_no",
        *run_cols,
        F.col("first.ts_ms").alias("first_ms"),
        F.col("ts_ms").alias("last_ms"),
        (F.col("nth") - F.col("first.nth") + 1).alias("messages"),
        F.col("after.ts_ms").alias("next_ms"),
    )


def find_city_moves(statuses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per change in a truck's reported city, ignoring cities that are not in the directory."""
    valid_statuses = flatten_statuses(statuses, "truck_id", "ts_ms").join(
        cities, "city", "left_semi"
    )
    with_previous = (
        build_truck_histories(valid_statuses)
        .scan(before=lag_row("city", "available"))
        .rows
    )
    return with_previous.where(~matches_neighbour("before", "city")).select(
        "truck_id",
        F.col("before.city").alias("from_city"),
        F.col("city").alias("to_city"),
        (F.col("before.available") & F.col("available")).alias("is_empty"),
    )
