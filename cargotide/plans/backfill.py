"""Backfill jobs that reproduce the exact output of the streaming jobs from stored feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotide.functions.time import to_utc_date
from cargotide.operators.feeds import (
    DEMAND,
    EVENT_TABLES,
    SIDES,
    SUPPLY,
    to_events,
    is_side,
)
from cargotide.operators.matching import near_pairs
from cargotide.operators.rows import union_all
from cargotide.operators.windows import (
    COUNTED,
    STILL_OPEN,
    outcome_totals,
    get_final_counts,
    has_outcome,
    aggregate_events,
    classify_events,
)
from cargotide.plans.ingest import run_topic_ingest
from cargotide.results import JobResult
from cargotide.rules import MatchRule, WindowRule
from cargotide.sources.quarantine import accepted
from cargotide.sources.tables import (
    LOGISTIC_TASKS,
    TOPIC_LOG,
    TRUCK_STATUSES,
    write_table,
)
from cargotide.sources.topics import (
    STATUS_TOPIC,
    TASK_TOPIC,
    TOTALS_TOPIC,
    to_topic_records,
)
from cargotide.sources.workspace import materialize, scratch_dir


def run_count_backfill(
    spark: SparkSession,
    side: str,
    input_path: str,
    output_dir: str,
    window: WindowRule = WindowRule(),
) -> JobResult:
    """Replay stored statuses or tasks in arrival order and write ``counts``, partitioned by window date.

    The metrics account for every input row, including those rejected for a missing timestamp, city or availability.
    """
    events = to_events(EVENT_TABLES[side].read(spark, input_path), side)
    aggregated = materialize(aggregate_events(classify_events(events, window)))
    counts = get_final_counts(aggregated, side).withColumn(
        "date", to_utc_date("window_start_ms")
    )
    written = write_table(counts, output_dir, "counts", ["date"])
    return JobResult(
        f"{side} backfill",
        written.drop("date"),
        aggregated.agg(*outcome_totals()).first().asDict(),
    )


def run_dispatch_backfill(
    spark: SparkSession,
    statuses_path: str,
    tasks_path: str,
    output_dir: str,
    window: WindowRule = WindowRule(),
    match: MatchRule = MatchRule(),
) -> JobResult:
    """Count both stored feeds, match the counts and write each city's servable tasks to ``totals``."""
    paths = {SUPPLY: statuses_path, DEMAND: tasks_path}
    events = union_all(
        to_events(EVENT_TABLES[side].read(spark, paths[side]), side) for side in SIDES
    )
    aggregated = materialize(aggregate_events(classify_events(events, window)))
    totals = write_table(
        _compute_servable_tasks(aggregated, match).drop("ts_ms"), output_dir, "totals"
    )
    side_metrics = [
        row.asDict()
        for row in aggregated.groupBy("side").agg(*outcome_totals()).collect()
    ]
    return JobResult(
        "dispatch backfill",
        totals,
        {metrics.pop("side"): metrics for metrics in side_metrics},
    )


def run_log_backfill(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    window: WindowRule = WindowRule(),
    match: MatchRule = MatchRule(),
) -> JobResult:
    """Backfill ``totals`` from a raw broker dump, writing one Avro record of servable tasks per city, keyed by city.

    Offsets are ordered only within a partition, so each partition has its own clock. The end of the dump closes every
    window. Undecodable records are quarantined. A total that overflows 32 bits cannot be encoded and fails the job.
    """
    feeds = {
        side: accepted(run_topic_ingest(spark, topic, log_path, output_dir).table)
        for side, topic in ((SUPPLY, STATUS_TOPIC), (DEMAND, TASK_TOPIC))
    }
    events = union_all(
        to_events(feeds[side].withColumnRenamed("log_offset", "seq"), side)
        for side in SIDES
    )
    classified = classify_events(
        events, window, clocks=["side", "log_partition"]
    ).replace(STILL_OPEN, COUNTED, "fate")
    totals = _compute_servable_tasks(
        materialize(aggregate_events(classified)), match
    ).withColumn("seq", F.col("ts_ms"))
    records = to_topic_records(
        totals, TOTALS_TOPIC.name, TOTALS_TOPIC.encoded(), key="city"
    )
    offset = (
        F.row_number()
        .over(Window.partitionBy("log_partition").orderBy("log_offset", "msg_key"))
        .cast("long")
    )
    return JobResult(
        "log backfill",
        write_table(records.withColumn("log_offset", offset), output_dir, "totals"),
    )


def available_trucks_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available-truck reports per city and closed window, without deduplicating by truck."""
    return run_count_backfill(
        spark, SUPPLY, TRUCK_STATUSES.path(data_dir), scratch_dir(spark, "supply")
    ).table


def aggregated_tasks_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trucks required per city and closed window, one per task message."""
    return run_count_backfill(
        spark, DEMAND, LOGISTIC_TASKS.path(data_dir), scratch_dir(spark, "demand")
    ).table


def dispatch_end_to_end_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tasks each city's available trucks could serve, across all stored statuses and tasks."""
    paths = TRUCK_STATUSES.path(data_dir), LOGISTIC_TASKS.path(data_dir)
    return run_dispatch_backfill(spark, *paths, scratch_dir(spark, "dispatch")).table


def possible_tasks_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the broker dump and decode the output records into servable tasks per city."""
    records = run_log_backfill(
        spark, TOPIC_LOG.path(data_dir), scratch_dir(spark, "log-backfill")
    ).table
    return TOTALS_TOPIC.decode(records).select(
        "city", F.col("number_of_tasks").cast("long")
    )


def _compute_servable_tasks(aggregated: DataFrame, match: MatchRule) -> DataFrame:
    """Sum servable tasks per city. Counts are joined on time tolerance, not window, so a count can have two matches."""
    counts = aggregated.where(has_outcome(COUNTED)).select(
        "side", "city", "ts_ms", F.col("messages").alias("trucks")
    )
    pairs = near_pairs(
        *(counts.where(is_side(side)) for side in SIDES),
        match.tolerance_ms,
        sparse=True,
    )
    return pairs.groupBy("city").agg(
        F.sum("servable").alias("number_of_tasks"), F.max("ts_ms").alias("ts_ms")
    )
