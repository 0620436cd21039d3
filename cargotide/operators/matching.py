"""Range join of supply and demand counts by city, within a time tolerance.

City has low cardinality, so joining on it alone would compare each count with the city's entire history. Timestamps
are therefore grouped into bins as wide as the match window. A window overlaps at most two bins, and the bin is used
alongside the city as an equi-join key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargotide.functions.time import MINUTE_MS, floor_to
from cargotide.operators.feeds import SIDES, is_side
from cargotide.operators.joins import fanout_join

# Minimum width of the time buckets used to compute distances. A bucket holds at most one row per millisecond.
_TIME_BUCKET_MS = 10 * MINUTE_MS


def bin_width(tolerance_ms: int) -> int:
    return max(1, 2 * tolerance_ms)


def time_bin(tolerance_ms: int, ts_col: Column | str = "ts_ms") -> Column:
    return floor_to(ts_col, bin_width(tolerance_ms))


def candidate_bins(tolerance_ms: int, width_ms: int | None = None) -> Column:
    """Return the one or two bins that can contain a match for a count at ``ts_ms``."""
    width_ms = width_ms or bin_width(tolerance_ms)
    first_bin, last_bin = (
        floor_to(F.col("ts_ms") + offset_ms, width_ms)
        for offset_ms in (-tolerance_ms, tolerance_ms)
    )
    return F.when(first_bin == last_bin, F.array(first_bin)).otherwise(
        F.array(first_bin, last_bin)
    )


def collapse_copies(counts: DataFrame, *further_keys: str) -> DataFrame:
    """Deduplicate counts so that resends do not multiply pairs, storing the number of occurrences in ``copies``."""
    return counts.groupBy("side", "city", "ts_ms", "trucks", *further_keys).agg(
        F.count("*").alias("copies")
    )


def bin_for_join(
    supply: DataFrame, demand: DataFrame, tolerance_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Prepare both sides for a join on ``city`` and ``bin``, prefixing the other columns with the side name."""

    def prefix_columns(counts: DataFrame, side: str) -> list[Column]:
        return [
            F.col(name).alias(f"{side}_{name}")
            for name in counts.columns
            if name not in ("side", "city")
        ]

    return (
        supply.select(
            "city",
            F.explode(candidate_bins(tolerance_ms)).alias("bin"),
            *prefix_columns(supply, "supply"),
        ),
        demand.select(
            "city",
            time_bin(tolerance_ms).alias("bin"),
            *prefix_columns(demand, "demand"),
        ),
    )


def near_pairs(
    supply: DataFrame, demand: DataFrame, tolerance_ms: int, sparse: bool = False
) -> DataFrame:
    """Return all pairs of supply and demand counts in the same city that are within ``tolerance_ms``, inclusive.

    Set ``sparse`` to skip skew detection when each city is known to have only a few counts per bin.
    """
    left, right = bin_for_join(supply, demand, tolerance_ms)
    joined = (
        left.join(right, ["city", "bin"])
        if sparse
        else fanout_join(left, right, ["city", "bin"])
    )
    return with_pair_metrics(
        joined.where(
            F.abs(F.col("supply_ts_ms") - F.col("demand_ts_ms")) <= tolerance_ms
        ).drop("bin")
    )


def with_pair_metrics(pairs: DataFrame) -> DataFrame:
    """Add ``ts_ms`` (the later timestamp) and ``servable`` (the smaller truck count) to each pair."""
    return pairs.withColumns(
        {
            "ts_ms": F.greatest("supply_ts_ms", "demand_ts_ms"),
            "servable": F.least("supply_trucks", "demand_trucks"),
        }
    )


def aggregate_city_totals(contributions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate contributions by city. Totals share the contribution schema, so they can be re-aggregated."""
    return contributions.groupBy("city").agg(
        F.sum("pair_count").alias("pair_count"),
        F.sum("number_of_tasks").alias("number_of_tasks"),
        F.max("ts_ms").alias("ts_ms"),
        *extra_aggs,
    )


def find_unmatched_demand(
    demand: DataFrame, supply: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Return the demand counts with no matching supply count, without enumerating pairs.

    The match windows of the supply counts in a bin overlap, so they merge into one contiguous interval. Each demand
    count is compared with at most three intervals: those of its own bin and the two adjacent bins.
    """
    ts_col = F.col("ts_ms")
    intervals = supply.groupBy(
        F.col("city").alias("covered_city"), time_bin(tolerance_ms)
    ).agg(
        (F.min(ts_col) - tolerance_ms).alias("from_ms"),
        (F.max(ts_col) + tolerance_ms).alias("to_ms"),
    )
    boundary_bins = (time_bin(tolerance_ms, bound) for bound in ("from_ms", "to_ms"))
    binned_intervals = intervals.withColumn(
        "bin", F.explode(F.sequence(*boundary_bins, F.lit(bin_width(tolerance_ms))))
    )
    same_city_and_bin = (F.col("city") == F.col("covered_city")) & (
        time_bin(tolerance_ms) == F.col("bin")
    )
    return demand.join(
        binned_intervals,
        same_city_and_bin & ts_col.between(F.col("from_ms"), F.col("to_ms")),
        "left_anti",
    )


def find_nearest_counts(counts: DataFrame, max_distance_ms: int) -> DataFrame:
    """Count ``supply`` and ``demand`` rows per city and timestamp, and compute the time to the nearest of each.

    ``to_supply_ms`` and ``to_demand_ms`` are exact up to ``max_distance_ms``; beyond that they may be overestimated
    or null.
    """
    ts_col = F.col("ts_ms")
    bucket_width_ms = max(_TIME_BUCKET_MS, bin_width(max_distance_ms))
    bucket_window = Window.partitionBy("city", "stretch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def distance_to(side: str) -> Column:
        side_ts = F.when(F.col(side) > 0, ts_col)
        prev_ts = F.max(side_ts).over(bucket_window.orderBy(ts_col))
        next_ts = F.min(side_ts).over(bucket_window.orderBy(ts_col.desc()))
        return F.least(ts_col - prev_ts, next_ts - ts_col).alias(f"to_{side}_ms")

    return (
        counts.groupBy("city", "ts_ms")
        .agg(*(F.count_if(is_side(side)).alias(side) for side in SIDES))
        .withColumn(
            "stretch", F.explode(candidate_bins(max_distance_ms, bucket_width_ms))
        )
        .select("*", *map(distance_to, SIDES))
        .where(F.col("stretch") == floor_to(ts_col, bucket_width_ms))
        .drop("stretch")
    )
