"""Approximate aggregations using bounded-size sketches, which are built map-side and then merged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.time import HOUR_MS, floor_to
from cargotide.operators.directory import cross_join_cities
from cargotide.operators.feeds import flatten_statuses
from cargotide.results import JobResult
from cargotide.sources.tables import CITIES, SEND_RECEIPTS, TRUCK_STATUSES, write_table
from cargotide.sources.workspace import scratch_dir

# 2 ** 14 entries give both the HyperLogLog and theta sketches a standard error below 1%.
SKETCH_SIZE_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# The count error of the frequent-items sketch is below 3 / TRACKED_TRUCKS of the total message count.
TRACKED_TRUCKS = 10_000
# Table-wide sketches are partially merged in this many tasks, so no single task merges one sketch per input file.
MERGE_TASKS = 64


def run_fleet_sketches(
    spark: SparkSession, statuses_path: str, output_dir: str
) -> JobResult:
    """Write ``fleet_sketches``: per city and hour, the count of available statuses and a HyperLogLog of their trucks."""
    sketches = (
        flatten_statuses(
            TRUCK_STATUSES.read(spark, statuses_path), "truck_id", "ts_ms", "city"
        )
        .where("available")
        .groupBy("city", floor_to("ts_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(_truck_hash(), SKETCH_SIZE_BITS).alias("sketch"),
        )
    )
    return JobResult(
        "fleet sketches", write_table(sketches, output_dir, "fleet_sketches")
    )


def active_trucks(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trucks per city and hour, per city and overall, using only the stored fleet sketches."""
    grain = (
        F.when(F.grouping("hour_ms") == 0, "city_hour")
        .when(F.grouping("city") == 0, "city")
        .otherwise("all")
    )
    truck_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.rollup("city", "hour_ms")
        .agg(
            grain.alias("grain"),
            F.sum("messages").alias("messages"),
            truck_estimate.alias("trucks"),
        )
        .select("grain", "city", "hour_ms", "messages", "trucks")
    )


def approx_active_trucks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of available statuses and their approximate distinct truck count, at three grains."""
    result = run_fleet_sketches(
        spark, TRUCK_STATUSES.path(data_dir), scratch_dir(spark, "fleet-sketches")
    )
    return active_trucks(result.table)


def approx_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 and the maximum acknowledgement latency per topic and producer."""
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "latency_ms",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    latency_ms = F.unix_millis("answered_at") - F.unix_millis("sent_at")
    return (
        SEND_RECEIPTS.load(spark, data_dir)
        .where(F.isnull("error_text") & (latency_ms >= 0))
        .select("send_id", "topic", "producer", latency_ms.alias("latency_ms"))
        .distinct()
        .groupBy("topic", "producer")
        .agg(
            F.count("*").alias("sends"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def approx_chatty_trucks(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in one pass: trucks with at least ``min_share`` of all statuses, and possibly some just below."""
    # Lower the threshold to allow for the sketch's estimation error.
    threshold = 0.75 * min_share
    partial_sketches = (
        flatten_statuses(TRUCK_STATUSES.load(spark, data_dir), "truck_id")
        .withColumn("merge_task", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            F.count("*").alias("messages"),
            F.expr(f"approx_top_k_accumulate(truck_id, {TRACKED_TRUCKS}) AS sketch"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_TRUCKS}), {int(1 / threshold) + 1})"
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(top_k_expr).alias("leaders"),
            F.sum("messages").alias("total_messages"),
        )
        .select(F.inline("leaders").alias("truck_id", "messages"), "total_messages")
        .where(F.col("messages") >= threshold * F.col("total_messages"))
    )


def approx_shared_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of cities in the cities table, estimate the distinct trucks seen in either and in both.

    The join uses one theta sketch per city, so its cost does not grow with the number of trucks.
    """
    cities = CITIES.load(spark, data_dir)
    city_sketches = (
        flatten_statuses(TRUCK_STATUSES.load(spark, data_dir), "truck_id")
        .join(cities, "city", "left_semi")
        .groupBy("city")
        .agg(F.theta_sketch_agg(_truck_hash(), SKETCH_SIZE_BITS).alias("fleet"))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("fleet_a", "fleet_b", SKETCH_SIZE_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("fleet_a", "fleet_b")
    )
    return (
        cross_join_cities(city_sketches.toDF("city_a", "fleet_a"), cities, "city_b")
        .where(F.col("city_a") < F.col("city_b"))
        .join(city_sketches.toDF("city_b", "fleet_b"), "city_b")
        .select(
            "city_a",
            "city_b",
            union_size.alias("either_trucks"),
            F.least(intersection_size, union_size).alias("shared_trucks"),
        )
    )


def _truck_hash() -> Column:
    """Hash ``truck_id`` so that empty ids are counted, since the sketch functions ignore empty strings."""
    return F.xxhash64("truck_id")
