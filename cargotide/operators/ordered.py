"""Skew-resistant window functions over ordered groups of any size.

``Window.partitionBy(key)`` processes a whole group in one task, which fails when one truck or city produces a
third of all messages. This module range-partitions large groups into slices by sort key. Each slice is an ordinary
window partition, and one summary row per slice supplies the state carried over from the other slices.
Results match those of a plain window regardless of the slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cargotide.functions.columns import as_column, with_pushdown_barrier
from cargotide.functions.time import floor_to
from cargotide.operators.joins import get_shuffle_partitions
from cargotide.sources.workspace import materialize

# Several slices per task balance the load under hash partitioning. MAX_SLICES bounds the size of both broadcasts.
SLICES_PER_TASK = 4
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 32
VALUES_PER_REGULAR_SLICE = 1 << 16
# Up to this row count, sorting in a single task is faster than computing slice boundaries.
UNCUT_ROWS = 1 << 18


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into within-slice and cross-slice computations."""

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_aggregate(
    value: Column | str, aggregate: Callable, merge: Callable, frame: Callable = _so_far
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda rows: aggregate(value).over(frame(rows)),
        summary=lambda _: aggregate(value),
        carried=lambda summary, summary_window: aggregate(summary).over(
            _preceding_frame(summary_window)
        ),
        merge=merge,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row, treating nulls as 0."""
    return _cumulative_aggregate(
        F.zeroifnull(value),
        F.sum,
        lambda slice_sum, carry: slice_sum + F.zeroifnull(carry),
    )


def running_count() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> SlicedWindowFunction:
    return _cumulative_aggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> SlicedWindowFunction:
    return _cumulative_aggregate(value, F.min, F.least)


def preceding_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum over all preceding rows, or null for a group's first row."""
    return _cumulative_aggregate(value, F.max, F.greatest, _preceding_frame)


def latest(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        inside=lambda rows: F.last(value, ignorenulls=True).over(_so_far(rows)),
        summary=lambda sort_key: F.max_by(
            value, F.when(as_column(value).isNotNull(), sort_key)
        ),
        carried=lambda summary, summary_window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(summary_window)
        ),
        merge=F.coalesce,
    )


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of the previous row's ``columns``, or null for a group's first row."""
    return _adjacent_row(F.struct(*columns), F.lag, F.max_by)


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of the next row's ``columns``, or null for a group's last row."""
    return _adjacent_row(F.struct(*columns), F.lead, F.min_by)


def _adjacent_row(
    row: Column, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda rows: offset_fn(row).over(rows),
        summary=lambda sort_key: boundary_agg(row, sort_key),
        carried=lambda summary, summary_window: offset_fn(summary).over(summary_window),
        merge=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null keys and ordered within each group, for use with :meth:`scan`."""

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[Column, ...]
    _sampled: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Split only the large groups, using sampled boundaries to get slices of roughly equal size.

        ``rows`` is read to find the boundaries and again by each scan, so materialize it if it is expensive to compute.
        """
        order_by = tuple(as_column(column) for column in order_by)
        return cls(
            _slice_large_groups(rows, list(keys), _build_sort_key(order_by)),
            tuple(keys),
            order_by,
            True,
        )

    @classmethod
    def regular(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Column | str, step: int = 1
    ) -> OrderedGroups:
        """Split at fixed intervals, for groups with at most one row per ``step`` of an integer sort key.

        Examples are window start times and log offsets, where slice sizes are bounded without reading the data.
        """
        sliced = rows.withColumn(
            "_slice", floor_to(order_by, step * VALUES_PER_REGULAR_SLICE)
        )
        return cls(sliced, tuple(keys), (as_column(order_by),), False)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice", "_is_cut")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. A subsequent scan needs no additional shuffle."""
        return replace(self, _sliced=self._sliced.where(condition))

    def materialized(self) -> OrderedGroups:
        """Materialize the rows and their slice IDs so that later scans do not recompute earlier ones."""
        return replace(self, _sliced=materialize(self._sliced))

    def scan(self, **window_fns: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function."""
        slice_columns = [
            name for name in ("_is_cut", "_slice") if name in self._sliced.columns
        ]
        slice_window = Window.partitionBy(*self._keys, *slice_columns).orderBy(
            *self._order
        )
        scanned = self._sliced.withColumns(
            {name: fn.inside(slice_window) for name, fn in window_fns.items()}
        )
        if slice_columns:
            merged = {
                name: fn.merge(F.col(name), F.col("_carried")[name])
                for name, fn in window_fns.items()
            }
            scanned = scanned.join(
                self._carried(window_fns), [*self._keys, "_slice"], "left"
            )
            scanned = scanned.withColumns(merged).drop("_carried")
        return replace(self, _sliced=scanned)

    def _carried(self, window_fns: dict[str, SlicedWindowFunction]) -> DataFrame:
        rows = self._sliced.where("_is_cut") if self._sampled else self._sliced
        sort_key = _build_sort_key(self._order)
        summaries = rows.groupBy(*self._keys, "_slice").agg(
            *(fn.summary(sort_key).alias(name) for name, fn in window_fns.items())
        )
        summary_window = Window.partitionBy(*self._keys).orderBy("_slice")
        values = F.struct(
            *(
                fn.carried(F.col(name), summary_window).alias(name)
                for name, fn in window_fns.items()
            )
        )
        carry_state = summaries.select(*self._keys, "_slice", values.alias("_carried"))
        # Safe to broadcast: sampling yields at most MAX_SLICES boundaries, each adding at most two summary rows.
        return F.broadcast(carry_state) if self._sampled else carry_state


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its ``ts_ms``, as the struct ``name``.

    Ties are broken by largest ``seq``. With ``forward``, match the earliest right row at or after that time and break
    ties by smallest ``seq``. Both sides are unioned and sorted, so each left row is compared with at most one right row.
    """
    right_struct = F.struct(*(column for column in right.columns if column not in keys))
    combined = left.withColumn("_is_probe", F.lit(True)).unionByName(
        right.select(
            *keys,
            "ts_ms",
            "seq",
            right_struct.alias(name),
            F.lit(False).alias("_is_probe"),
        ),
        allowMissingColumns=True,
    )
    sort_expr = F.bitwise_not if forward else F.col
    groups = OrderedGroups.of(
        combined, keys, [sort_expr("ts_ms"), "_is_probe", sort_expr("seq")]
    )
    joined = groups.scan(_found=latest(name)).rows.where("_is_probe")
    return joined.select(*left.columns, F.col("_found").alias(name))


def _build_sort_key(order_by: Sequence[Column]) -> Column:
    return F.struct(
        *(column.alias(f"by_{index}") for index, column in enumerate(order_by))
    )


def _slice_large_groups(
    rows: DataFrame, keys: list[str], sort_key: Column
) -> DataFrame:
    """Add each row's slice ID as ``_slice``, or return ``rows`` unchanged if no group needs splitting."""
    num_slices = min(
        MAX_SLICES, SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    row_count = rows.count()
    if row_count <= UNCUT_ROWS:
        return rows
    sample_size = min(row_count, num_slices * SAMPLES_PER_SLICE)
    stride = max(2, math.ceil(sample_size / num_slices))
    boundaries = (
        rows.select(*keys, sort_key.alias("_cut"))
        .sample(sample_size / row_count, seed=0)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .where(F.col("_rank") % stride == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )
    # There are only about ``num_slices`` boundaries. Collect them to the driver so retried tasks see the same values.
    boundary_table = boundaries.toArrow()
    if not boundary_table.num_rows:
        return rows
    sliced = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(boundary_table)), keys, "left"
    )
    sliced = sliced.withColumns(
        {"_is_cut": F.col("_cuts").isNotNull(), "_at": sort_key, "_slice": F.lit(0)}
    )
    # Binary search for the number of boundaries at or before the row, unrolled so that it stays in codegen.
    for bit in reversed(range(max(map(len, boundary_table["_cuts"])).bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        reached_boundary = F.get("_cuts", candidate_slice - 1) <= F.col("_at")
        sliced = sliced.withColumn(
            "_slice",
            F.when(reached_boundary, candidate_slice).otherwise(F.col("_slice")),
        )
    # Without the barrier, Catalyst inlines these steps to trace the join key, tripling the expression size per bit.
    return sliced.select(
        *rows.columns, "_is_cut", with_pushdown_barrier(F.col("_slice"))
    )
