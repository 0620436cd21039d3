"""Fleet reports derived from each truck's status history, ordered by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import sum_if
from cargotide.functions.time import DAY_MS, MINUTE_MS, floor_to
from cargotide.operators.feeds import flatten_statuses
from cargotide.operators.histories import (
    find_city_moves,
    build_truck_histories,
    find_truck_runs,
)
from cargotide.operators.ordered import OrderedGroups, lead_row, lag_row
from cargotide.results import JobResult
from cargotide.sources.tables import CITIES, TRUCK_STATUSES, write_table
from cargotide.sources.workspace import materialize, scratch_dir


def run_spell_history(
    spark: SparkSession, statuses_path: str, output_dir: str
) -> JobResult:
    """Write ``spells``, an SCD Type 2 history of each truck's city and availability with no gaps or overlaps."""
    statuses = flatten_statuses(
        TRUCK_STATUSES.read(spark, statuses_path),
        "truck_id",
        "ts_ms",
        "available",
        "city",
    )
    intervals = find_truck_runs(statuses, ["city", "available"]).select(
        "truck_id",
        F.col("run_no").alias("spell_no"),
        "city",
        "available",
        F.col("first_ms").alias("valid_from_ms"),
        F.col("next_ms").alias("valid_to_ms"),
        F.col("messages").alias("reports"),
    )
    return JobResult("spell history", write_table(intervals, output_dir, "spells"))


def availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's city and availability as validity intervals. The latest interval is open-ended."""
    return run_spell_history(
        spark, TRUCK_STATUSES.path(data_dir), scratch_dir(spark, "spells")
    ).table


def fleet_snapshots(
    spark: SparkSession, data_dir: str, expiry_minutes: int = 5
) -> DataFrame:
    """Count total and available trucks per city at each minute boundary, ignoring expired reports."""
    statuses = flatten_statuses(
        TRUCK_STATUSES.load(spark, data_dir), "truck_id", "ts_ms", "available", "city"
    )
    next_minute = floor_to(F.col("ts_ms") + (MINUTE_MS - 1), MINUTE_MS)
    # Only a truck's latest report in each minute can appear in a snapshot, so drop the others map-side.
    latest_reports = statuses.groupBy("truck_id", next_minute.alias("from_ms")).agg(
        F.max(F.struct("ts_ms", "seq", "city", "available")).alias("state")
    )
    valid_to_ms = F.least(
        "after.from_ms", F.col("from_ms") + expiry_minutes * MINUTE_MS
    )
    return (
        OrderedGroups.regular(
            materialize(latest_reports), ["truck_id"], "from_ms", MINUTE_MS
        )
        .scan(after=lead_row("from_ms"))
        .rows.withColumn(
            "snapshot_ms",
            F.explode(F.sequence("from_ms", valid_to_ms - 1, F.lit(MINUTE_MS))),
        )
        .groupBy("snapshot_ms", "state.city")
        .agg(
            F.count("*").alias("trucks"),
            F.count_if("state.available").alias("available_trucks"),
        )
    )


def truck_utilization(
    spark: SparkSession, data_dir: str, max_gap_ms: int = MINUTE_MS
) -> DataFrame:
    """Return each truck's busy, available and unobserved time.

    A status is carried forward to the next report. Gaps longer than ``max_gap_ms`` count as unobserved.
    """
    statuses = flatten_statuses(
        TRUCK_STATUSES.load(spark, data_dir), "truck_id", "ts_ms", "available"
    )
    gap_ms = F.col("ts_ms") - F.col("before.ts_ms")
    is_observed = gap_ms <= max_gap_ms
    was_available = F.col("before.available")
    return (
        build_truck_histories(statuses)
        .scan(before=lag_row("ts_ms", "available"))
        .rows.groupBy("truck_id")
        .agg(
            F.count("*").alias("reports"),
            sum_if(is_observed & ~was_available, gap_ms).alias("busy_ms"),
            sum_if(is_observed & was_available, gap_ms).alias("available_ms"),
            sum_if(~is_observed, gap_ms).alias("unobserved_ms"),
        )
        .withColumn(
            "utilization",
            F.try_divide("busy_ms", F.col("busy_ms") + F.col("available_ms")),
        )
    )


def truck_daily_mileage(
    spark: SparkSession, data_dir: str, max_delta_km: float = 100.0
) -> DataFrame:
    """Return each truck's total distance and distance driven empty per UTC day.

    Odometer decreases and spikes are counted as anomalies and excluded from the distances.
    """
    statuses = flatten_statuses(
        TRUCK_STATUSES.load(spark, data_dir), "truck_id", "ts_ms"
    )
    readings = statuses.where(
        (F.col("mileage") > 0) & (F.col("mileage") < float("inf"))
    )
    delta_km = F.col("mileage") - F.col("before.mileage")
    is_valid_delta = delta_km.between(0, max_delta_km)
    return (
        build_truck_histories(readings)
        .scan(before=lag_row("mileage", "available"))
        .rows.groupBy("truck_id", floor_to("ts_ms", DAY_MS).alias("day_ms"))
        .agg(
            F.count("*").alias("readings"),
            sum_if(is_valid_delta, delta_km).alias("distance"),
            sum_if(is_valid_delta & F.col("before.available"), delta_km).alias(
                "empty_distance"
            ),
            F.count_if(delta_km < 0).alias("falls"),
            F.count_if(delta_km > max_delta_km).alias("spikes"),
        )
    )


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves, distinct trucks and empty moves per origin-destination pair of cities in the lookup table."""
    cities = CITIES.load(spark, data_dir).select("city", "country")
    flows = (
        find_city_moves(TRUCK_STATUSES.load(spark, data_dir), cities)
        .groupBy("from_city", "to_city")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("truck_id").alias("trucks"),
            F.count_if("is_empty").alias("empty_moves"),
        )
    )
    return (
        flows.join(cities.toDF("from_city", "from_country"), "from_city")
        .join(cities.toDF("to_city", "to_country"), "to_city")
        .select(
            *flows.columns,
            (F.col("from_country") != F.col("to_country")).alias("cross_border")
        )
    )
