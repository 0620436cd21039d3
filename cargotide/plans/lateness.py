"""Reports on how windowing, the grace period and shared stream time (``clock_ms``) affect the counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import sum_if, total
from cargotide.functions.time import floor_to
from cargotide.operators.feeds import (
    EVENT_TABLES,
    SIDES,
    SUPPLY,
    to_events,
    is_countable_event,
    load_events,
)
from cargotide.operators.joins import look_up
from cargotide.operators.ordered import (
    OrderedGroups,
    lead_row,
    running_count,
    running_max,
)
from cargotide.operators.rows import explode_choices, union_all, pad_with_null_rows
from cargotide.operators.windows import (
    COUNTED,
    LATE,
    STILL_OPEN,
    build_clock_history,
    window_close_time,
    outcome_totals,
    get_final_counts,
    has_outcome,
    aggregate_events,
    classify_events,
)
from cargotide.results import JobResult
from cargotide.rules import WindowRule
from cargotide.sources.tables import write_table
from cargotide.sources.workspace import materialize, scratch_dir

GRACE_PERIODS_MS = (0, 10, 100, 1_000, 10_000, 60_000)


def run_measured_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    window: WindowRule = WindowRule(),
) -> JobResult:
    """Write ``supply_counts``, ``demand_counts`` and a ``metrics`` table of message outcomes per side."""
    aggregated = materialize(
        aggregate_events(classify_events(load_events(spark, data_dir), window))
    )
    for side in SIDES:
        write_table(get_final_counts(aggregated, side), output_dir, f"{side}_counts")
    metrics = (
        pad_with_null_rows(aggregated, side=SIDES)
        .groupBy("side")
        .agg(*outcome_totals())
    )
    return JobResult("measured counts", write_table(metrics, output_dir, "metrics"))


def run_late_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    window: WindowRule = WindowRule(),
) -> JobResult:
    """Write messages dropped as late to ``late_records`` so that the counts can be corrected."""
    missed_by_ms = (F.col("clock_ms") - window_close_time(window)).alias("missed_by_ms")
    late_events = (
        build_clock_history(load_events(spark, data_dir), window)
        .where("is_late")
        .select(
            "side",
            "seq",
            "message_id",
            "city",
            "ts_ms",
            "window_start_ms",
            "clock_ms",
            missed_by_ms,
        )
    )
    return JobResult(
        "late export", write_table(late_events, output_dir, "late_records")
    )


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of consumed, rejected, filtered, late, pending and counted messages per side."""
    return run_measured_counts(
        spark, data_dir, scratch_dir(spark, "measured-counts")
    ).table


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each late message with the stream time at arrival and the time elapsed since its window closed."""
    return run_late_export(spark, data_dir, scratch_dir(spark, "late-records")).table


def open_windows(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Return each open window's pending count and how far stream time must advance to close it."""

    def get_pending_counts(side: str) -> DataFrame:
        feed = EVENT_TABLES[side].load(spark, data_dir)
        stream_time_ms = (
            to_events(feed, side)
            .where(is_countable_event())
            .agg(F.max("ts_ms"))
            .first()[0]
            or 0
        )
        # A literal cutoff lets Parquet predicate pushdown skip data before the earliest open window.
        cutoff_ts = F.timestamp_millis(
            floor_to(F.lit(stream_time_ms - window.grace_ms), window.window_ms)
        )
        return (
            to_events(feed.where(F.col("ts") >= cutoff_ts), side)
            .where(is_countable_event())
            .groupBy(
                "side",
                "city",
                floor_to("ts_ms", window.window_ms).alias("window_start_ms"),
            )
            .agg(F.count("*").alias("pending"), F.max("ts_ms").alias("ts_ms"))
            .withColumn("closes_in_ms", window_close_time(window) - stream_time_ms)
        )

    return union_all(map(get_pending_counts, SIDES))


def window_count_updates(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Return a changelog of running supply counts per city and window. Only ``is_final`` rows are ever published."""
    classified = classify_events(
        load_events(spark, data_dir, [SUPPLY]).where(is_countable_event()), window
    )
    updates = (
        OrderedGroups.of(classified, ["city", "window_start_ms"], ["seq"])
        .where(has_outcome(COUNTED, STILL_OPEN))
        .scan(
            fleet_size=running_count(),
            newest_ms=running_max("ts_ms"),
            later=lead_row("seq"),
        )
    )
    return updates.rows.select(
        "seq",
        "city",
        "window_start_ms",
        "fleet_size",
        "country",
        F.col("newest_ms").alias("ts_ms"),
        (has_outcome(COUNTED) & F.isnull("later")).alias("is_final"),
    )


def grace_sweep(
    spark: SparkSession,
    data_dir: str,
    grace_periods_ms: Sequence[int] = GRACE_PERIODS_MS,
    window_ms: int = WindowRule.window_ms,
) -> DataFrame:
    """Count late messages and affected windows per side and candidate grace period."""
    lateness_ms = F.col("clock_ms") - F.col("window_start_ms") - window_ms
    late_count_exprs = [
        F.struct(
            F.lit(grace_ms).cast("long").alias("grace_ms"),
            F.count_if(lateness_ms >= grace_ms).alias("late"),
        )
        for grace_ms in grace_periods_ms
    ]
    events = load_events(spark, data_dir).drop("message_id")
    # An event that is late under any grace period is also late under the shortest, so filter on that one.
    late_counts = (
        build_clock_history(events, WindowRule(window_ms, min(grace_periods_ms)))
        .where("is_late")
        .groupBy("side", "city", "window_start_ms")
        .agg(F.array(*late_count_exprs).alias("outcomes"))
        .select("side", F.inline("outcomes"))
    )
    totals = pad_with_null_rows(
        events.where(is_countable_event())
        .groupBy("side")
        .agg(F.count("*").alias("messages")),
        side=SIDES,
    )
    has_late_events = F.col("late") > 0
    return (
        union_all([late_counts, explode_choices(totals, grace_ms=grace_periods_ms)])
        .groupBy("side", "grace_ms")
        .agg(
            total("messages").alias("messages"),
            sum_if(has_late_events, "late").alias("late_messages"),
            F.count_if(has_late_events).alias("windows_hit"),
        )
    )


def clock_scope_comparison(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Compare late message counts per side and city under shared and per-city stream time."""
    events = load_events(spark, data_dir).where(is_countable_event())
    with_shared_lateness = classify_events(events, window).withColumn(
        "late_shared", has_outcome(LATE)
    )
    return (
        classify_events(with_shared_lateness, window, clocks=["side", "city"])
        .groupBy("side", "city")
        .agg(
            F.count("*").alias("messages"),
            F.count_if("late_shared").alias("late_shared"),
            F.count_if(has_outcome(LATE)).alias("late_own"),
        )
    )


def clock_jumps(
    spark: SparkSession,
    data_dir: str,
    min_jump_ms: int = 5_000,
    window: WindowRule = WindowRule(),
) -> DataFrame:
    """Find statuses that advance stream time by more than ``min_jump_ms``.

    ``late_rows`` counts the late messages that arrive before stream time advances again.
    """
    events = load_events(spark, data_dir, [SUPPLY])
    jump_ms = F.col("ts_ms") - F.col("clock_ms")
    jump = F.when(
        jump_ms > max(min_jump_ms, 0), F.struct("seq", jump_ms.alias("jump_ms"))
    )
    # Only one status advances stream time to a given value, so grouping by it links late rows to that status.
    jumps = (
        build_clock_history(events.drop("message_id"), window)
        .where(jump.isNotNull() | F.col("is_late"))
        .groupBy(F.greatest("ts_ms", "clock_ms"))
        .agg(F.max(jump).alias("jump"), F.count_if("is_late").alias("late_rows"))
        .where(F.isnotnull("jump"))
        .select("jump.*", "late_rows")
    )
    jump_events = look_up(events, jumps, ["seq"], salt_by="seq").where(
        F.isnotnull("jump_ms")
    )
    return jump_events.select(
        "seq",
        F.col("message_id").alias("truck_id"),
        "city",
        "ts_ms",
        "jump_ms",
        "late_rows",
    )
