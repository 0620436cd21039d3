"""Aggregate each supply count's partners (matching demand counts) at a cost independent of the number of pairs.

For sparse time bins, a pairwise join is fastest. For dense bins that would be quadratic, so each supply count's
time range is decomposed into aligned blocks of 1, 2, 4, ... milliseconds, as in a segment tree.
Every demand count in such a block is a partner, so sorting the block by count gives the sum of the smaller counts
as a running total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.operators.feeds import DEMAND, SUPPLY, is_side
from cargotide.operators.matching import bin_width, time_bin, candidate_bins
from cargotide.operators.ordered import OrderedGroups, running_max, running_sum
from cargotide.operators.rows import union_all
from cargotide.sources.workspace import materialize

# A bin with more distinct demand counts than this is treated as dense.
MAX_PAIRED_COUNTS = 500


def time_range(label: int | str, from_ms: Column, to_ms: Column) -> Column:
    """Build a labelled, inclusive time range in which to match partners for a supply count at ``ts_ms``."""
    return F.struct(
        F.lit(label).alias("label"), from_ms.alias("from_ms"), to_ms.alias("to_ms")
    )


def within(tolerance_ms: int) -> Column:
    return time_range(
        tolerance_ms, F.col("ts_ms") - tolerance_ms, F.col("ts_ms") + tolerance_ms
    )


def compute_partner_sums(
    supply: DataFrame,
    demand: DataFrame,
    max_tolerance_ms: int,
    ranges: Sequence[Column] = (),
    keys: Sequence[str] = ("city",),
) -> DataFrame:
    """Compute partial sums over the partners of collapsed supply counts, for the caller to aggregate.

    Each row has the supply columns, a range ``label``, the number of ``partners``, the tasks ``credited`` for them
    and the latest partner timestamp ``partner_ms``. Unmatched counts are omitted. Ranges must stay within
    ``max_tolerance_ms`` of ``ts_ms`` in both directions; the default is a single range covering that whole interval.
    """
    join_keys = [*keys, "bin"]
    exploded_ranges = F.inline(F.array(*ranges or [within(max_tolerance_ms)]))
    left = supply.withColumn("bin", F.explode(candidate_bins(max_tolerance_ms)))
    right = demand.select(
        *keys,
        time_bin(max_tolerance_ms).alias("bin"),
        F.col("ts_ms").alias("partner_ms"),
        F.col("trucks").alias("partner_trucks"),
        F.col("copies").alias("partners"),
    )
    columns = [*supply.columns, "label", "partners", "credited", "partner_ms"]
    dense_bins = (
        right.groupBy(*join_keys)
        .count()
        .where(F.col("count") > MAX_PAIRED_COUNTS)
        .drop("count")
    )
    if dense_bins.isEmpty():
        return _sum_by_pairs(left, right, join_keys, exploded_ranges).select(*columns)
    dense_bins = materialize(dense_bins)
    sparse, dense = (
        [df.join(dense_bins, join_keys, how) for df in (left, right)]
        for how in ("left_anti", "left_semi")
    )
    block_sums = _sum_by_blocks(
        *dense, join_keys, exploded_ranges, bin_width(max_tolerance_ms)
    )
    return (
        _sum_by_pairs(*sparse, join_keys, exploded_ranges)
        .select(*columns)
        .union(block_sums.select(*columns))
    )


def to_contributions(partial_sums: DataFrame) -> DataFrame:
    """Convert each row from :func:`compute_partner_sums` to its contribution to the city's totals."""
    return partial_sums.select(
        "city",
        "label",
        (F.col("copies") * F.col("partners")).alias("pair_count"),
        (F.col("copies") * F.col("credited")).alias("number_of_tasks"),
        F.greatest("ts_ms", "partner_ms").alias("ts_ms"),
    )


def compute_incremental_contributions(
    batch: DataFrame,
    history: DataFrame,
    tolerance_ms: int,
    span_ms: Sequence[int | None] | None = None,
) -> DataFrame:
    """Compute contributions from matching a ``batch`` of collapsed supply and demand counts with itself and ``history``.

    ``span_ms`` optionally provides the precomputed minimum and maximum timestamps of ``batch``.
    """
    # Literal bounds enable Parquet predicate pushdown, which skips history outside the tolerance.
    min_ms, max_ms = (
        F.lit(ms).cast("long")
        for ms in span_ms or batch.agg(F.min("ts_ms"), F.max("ts_ms")).first()
    )
    history = history.where(
        F.col("ts_ms").between(min_ms - tolerance_ms, max_ms + tolerance_ms)
    )
    # Match new supply against all demand, and historical supply against new demand only.
    match_groups = F.when(is_side(SUPPLY), F.lit([True])).otherwise(
        F.lit([True, False])
    )
    combined = union_all(
        [
            batch.withColumn("of_new_supply", F.explode(match_groups)),
            history.withColumn("of_new_supply", is_side(DEMAND)),
        ]
    )
    supply = combined.where(is_side(SUPPLY))
    demand = combined.where(is_side(DEMAND))
    return to_contributions(
        compute_partner_sums(
            supply, demand, tolerance_ms, keys=["city", "of_new_supply"]
        )
    ).drop("label")


def _sum_by_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str], exploded_ranges: Column
) -> DataFrame:
    return (
        left.join(right, join_keys)
        .select("*", exploded_ranges)
        .where(F.col("partner_ms").between(F.col("from_ms"), F.col("to_ms")))
        .withColumn("credited", F.col("partners") * F.least("trucks", "partner_trucks"))
    )


def _sum_by_blocks(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    exploded_ranges: Column,
    width_ms: int,
) -> DataFrame:
    block_keys = [*join_keys, "block_ms", "block_no"]
    block_sizes = F.explode(
        F.lit([1 << level for level in range(width_ms.bit_length())])
    ).alias("block_ms")

    def to_block_offset(ts_ms: Column) -> Column:
        return F.least(
            F.greatest(ts_ms - F.col("bin"), F.lit(0)), F.lit(width_ms)
        ) / F.col("block_ms")

    # At each level, only the first and last block of a range can be left uncovered by the next larger block size.
    start = F.ceil(to_block_offset(F.col("from_ms")))
    end = F.floor(to_block_offset(F.col("to_ms") + 1))
    boundary_blocks = F.array(
        F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1)
    )
    supply_queries = (
        left.select("*", exploded_ranges)
        .select("*", block_sizes)
        .where(start < end)
        .select(
            *left.columns,
            "label",
            "block_ms",
            F.explode(boundary_blocks).alias("block_no"),
        )
        .where(F.isnotnull("block_no"))
    )
    # Sweep each block by truck count: all demand rows enter at the start, and each exits at its own truck count.
    # A supply row is credited the truck counts of exited rows, plus its own truck count for each row still active.
    partners = F.col("partners")
    partner_trucks = F.col("partner_trucks")
    enter_event = F.struct(
        F.lit(None).alias("trucks"),
        partners.alias("entering"),
        F.lit(0).alias("leaving"),
    )
    exit_event = F.struct(
        partner_trucks.alias("trucks"),
        F.lit(0).alias("entering"),
        partners.alias("leaving"),
    )
    sweep_events = (
        right.select("*", block_sizes)
        .withColumn("block_no", F.floor(to_block_offset(F.col("partner_ms"))))
        .select(*block_keys, "partner_ms", F.inline(F.array(enter_event, exit_event)))
        .groupBy(*block_keys, "trucks")
        .agg(
            *(F.sum(name).alias(name) for name in ("entering", "leaving")),
            F.max("partner_ms").alias("newest_ms"),
        )
    )
    scanned = OrderedGroups.of(
        materialize(union_all([supply_queries, sweep_events])), block_keys, ["trucks"]
    ).scan(
        partners=running_sum("entering"),
        smaller=running_sum("leaving"),
        smaller_sum=running_sum(F.col("leaving") * F.col("trucks")),
        partner_ms=running_max("newest_ms"),
    )
    credited = F.col("smaller_sum") + (F.col("partners") - F.col("smaller")) * F.col(
        "trucks"
    )
    return scanned.rows.where(
        F.isnotnull("label") & (F.col("partners") > 0)
    ).withColumn("credited", credited)
