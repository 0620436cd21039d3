"""Streaming aggregations over watermarked event-time windows.

Each job is a single query that appends a window once the watermark has passed it. The watermark advances between
micro-batches, so a late message still counts if it shares a micro-batch with the message that closed its window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.time import MINUTE_MS
from cargotide.operators.feeds import (
    DEMAND,
    EVENT_TABLES,
    SIDES,
    SUPPLY,
    to_events,
    flatten_statuses,
    is_countable_event,
    is_side,
)
from cargotide.operators.positions import to_grid_cell, parse_valid_positions
from cargotide.operators.rows import union_all
from cargotide.results import JobResult
from cargotide.rules import WindowRule
from cargotide.sizing import limit_split_size
from cargotide.sources.tables import (
    CITIES,
    LOCATION_MESSAGES,
    LOGISTIC_TASKS,
    TRUCK_STATUSES,
)
from cargotide.streaming.event_time import (
    EVENT_TIME,
    format_duration,
    event_window,
    watermarked,
    window_start_ms,
)
from cargotide.streaming.runner import Run, append_to_table, create_scratch_run


def run_city_balance(
    spark: SparkSession,
    statuses_path: str,
    tasks_path: str,
    output_dir: str,
    run: Run,
    window: WindowRule = WindowRule(),
) -> JobResult:
    """Append supply, demand and shortage per city to ``city_balance`` once both feeds' watermarks pass a window."""
    paths = {SUPPLY: statuses_path, DEMAND: tasks_path}
    feeds = (
        to_events(EVENT_TABLES[side].stream(spark, paths[side]), side).where(
            is_countable_event()
        )
        for side in SIDES
    )
    balance = (
        union_all(watermarked(events, window.grace_ms) for events in feeds)
        .groupBy("city", event_window(window.window_ms))
        .agg(*(F.count_if(is_side(side)).alias(side) for side in SIDES))
        .select("city", window_start_ms().alias("window_start_ms"), *SIDES)
        .withColumn("shortage", F.greatest(F.col(DEMAND) - F.col(SUPPLY), F.lit(0)))
    )
    return append_to_table(balance, output_dir, "city_balance", run)


def run_country_demand(
    spark: SparkSession,
    tasks_path: str,
    cities_path: str,
    output_dir: str,
    run: Run,
    length_ms: int = MINUTE_MS,
    window: WindowRule = WindowRule(),
) -> JobResult:
    """Append task counts per country and sliding window to ``country_demand``.

    Windows are ``length_ms`` long and slide by ``window.window_ms``.
    """
    tasks = (
        to_events(LOGISTIC_TASKS.stream(spark, tasks_path), DEMAND)
        .where(is_countable_event())
        .select("ts_ms", "city")
    )
    demand = (
        watermarked(
            tasks.join(CITIES.read(spark, cities_path), "city"), window.grace_ms
        )
        .groupBy("country", event_window(length_ms, window.window_ms))
        .agg(
            F.count("*").alias("tasks"),
            F.count_if("special_laws").alias("special_law_tasks"),
        )
        .select(
            "country",
            window_start_ms().alias("window_start_ms"),
            "tasks",
            "special_law_tasks",
        )
    )
    return append_to_table(demand, output_dir, "country_demand", run)


def run_truck_sessions(
    spark: SparkSession,
    statuses_path: str,
    output_dir: str,
    run: Run,
    silence_ms: int = MINUTE_MS,
    lateness_ms: int = 0,
) -> JobResult:
    """Append a truck's session to ``truck_sessions`` once event time is ``silence_ms`` past its last report.

    ``lateness_ms`` is the watermark delay, which keeps sessions open longer for late reports.
    """
    statuses = flatten_statuses(
        TRUCK_STATUSES.stream(spark, statuses_path), "truck_id", "ts_ms"
    )
    sessions = (
        watermarked(statuses, lateness_ms)
        .groupBy("truck_id", F.session_window(EVENT_TIME, format_duration(silence_ms)))
        .agg(
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("last_ms"),
            F.count("*").alias("reports"),
            F.count_if("available").alias("available_reports"),
        )
        .drop("session_window")
    )
    # Merging before the shuffle limits skew: a high-volume truck's reports become a few partial sessions per task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    # Limit the split size because merging buffers a task's entire input twice: once in a hash table and once sorted.
    with limit_split_size(spark):
        return append_to_table(
            sessions, output_dir, "truck_sessions", run, settings=settings
        )


def run_position_heatmap(
    spark: SparkSession,
    messages_path: str,
    output_dir: str,
    run: Run,
    window: WindowRule = WindowRule(MINUTE_MS),
) -> JobResult:
    """Append position and distinct truck counts per window and 0.1-degree grid cell to ``heatmap``."""
    positions = parse_valid_positions(LOCATION_MESSAGES.stream(spark, messages_path))
    # Streaming does not support exact distinct counts, so aggregate to one row per truck and then count those rows.
    heatmap = (
        watermarked(
            positions.select("ts_ms", "truck_id", *to_grid_cell(decimals=1)),
            window.grace_ms,
        )
        .groupBy(event_window(window.window_ms), "lat_cell", "lon_cell", "truck_id")
        .count()
        .groupBy("window", "lat_cell", "lon_cell")
        .agg(F.sum("count").alias("positions"), F.count("*").alias("trucks"))
        .select(
            window_start_ms().alias("minute_ms"),
            "lat_cell",
            "lon_cell",
            "positions",
            "trucks",
        )
    )
    return append_to_table(heatmap, output_dir, "heatmap", run)


def city_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supply and demand per city for each window that has closed in both feeds."""
    paths = TRUCK_STATUSES.path(data_dir), LOGISTIC_TASKS.path(data_dir)
    return run_city_balance(
        spark, *paths, *create_scratch_run(spark, "city-balance")
    ).table


def sliding_country_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task counts per country for closed one-minute windows that slide every ten seconds."""
    paths = LOGISTIC_TASKS.path(data_dir), CITIES.path(data_dir)
    return run_country_demand(
        spark, *paths, *create_scratch_run(spark, "country-demand")
    ).table


def truck_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's closed sessions, in which consecutive reports are at most one minute apart."""
    return run_truck_sessions(
        spark, TRUCK_STATUSES.path(data_dir), *create_scratch_run(spark, "sessions")
    ).table


def position_heatmap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position and distinct truck counts per closed one-minute window and grid cell."""
    return run_position_heatmap(
        spark, LOCATION_MESSAGES.path(data_dir), *create_scratch_run(spark, "heatmap")
    ).table
