"""Streaming counts of available and required trucks per city and window.

Spark's watermark advances only between micro-batches, so the rows it drops depend on batch boundaries. These jobs
apply the backfill's per-message lateness rule to each micro-batch instead. The only state is the open windows, which
also give the stream time (the maximum event time seen), because the latest message always falls in one of them. There
is no ordering across a topic's partitions, so each tracks its own stream time, and a window closes once all of them
have passed it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import sum_if, total
from cargotide.operators.feeds import (
    COUNT_TABLES,
    DEMAND,
    EVENT_TABLES,
    SUPPLY,
    to_events,
    is_countable_event,
)
from cargotide.operators.rows import union_all, with_seq
from cargotide.operators.windows import (
    COUNTED,
    FILTERED,
    LATE,
    REJECTED,
    STILL_OPEN,
    window_close_time,
    get_final_counts,
    has_outcome,
    aggregate_events,
    classify_events,
)
from cargotide.results import JobResult, compute_metrics
from cargotide.rules import WindowRule
from cargotide.sources.outputs import AppendOnlyTable, VersionedTable
from cargotide.sources.tables import LOGISTIC_TASKS, TRUCK_STATUSES
from cargotide.sources.workspace import materialize
from cargotide.streaming.runner import (
    MIN_LONG,
    Publisher,
    Run,
    Stage,
    run_stages,
    create_scratch_run,
)

_WINDOW_COUNTS_SCHEMA = (
    "side string, fate string, window_start_ms bigint, city string, messages bigint, ts_ms bigint, country string,"
    " log_partition int"
)
# Markers for state rows that hold no messages: one partition's stream time, and the shared one that closes windows.
_OWN_CLOCK = "own_clock"
_SHARED_CLOCK = "shared_clock"


def count_table(spark: SparkSession, output_dir: str, side: str) -> AppendOnlyTable:
    """Return the table of one side's published counts. Any job that reads a count feed can read it."""
    feed_table = COUNT_TABLES[side]
    return AppendOnlyTable(
        spark,
        feed_table.path(output_dir),
        f"{feed_table.schema}, window_start_ms bigint",
    )


def counting_stage(
    feed_df: DataFrame,
    side: str,
    publish: Publisher,
    run: Run,
    window: WindowRule,
    partitions: int | None = None,
) -> Stage:
    """Build a stage that counts statuses or tasks and passes each micro-batch's final counts to ``publish``.

    If the feed was decoded from a topic, ``partitions`` is that topic's partition count. A count's ``seq`` is unique,
    increases with event time and is independent of batch boundaries.
    """
    name = f"{side}_counts"
    state_table = VersionedTable(
        feed_df.sparkSession, f"{run.state_dir}/{name}/tally", _WINDOW_COUNTS_SCHEMA
    )
    update_state = (
        _advance
        if partitions is None
        else partial(_advance_partition_clocks, partitions)
    )

    def process_batch(events: DataFrame, batch_id: int) -> dict:
        state_table.apply(batch_id, lambda before: update_state(before, events, window))
        metrics = _compute_batch_metrics(state_table.read(), state_table.read(back=1))
        if metrics["emitted"]:
            counts_df = get_final_counts(state_table.read(), side).withColumn(
                "ts", F.timestamp_millis("ts_ms")
            )
            # A window's sequence numbers begin at its start time in microseconds.
            window_index = F.expr(f"window_start_ms div {window.window_ms}")
            publish(
                with_seq(
                    counts_df, window_index, 1_000 * window.window_ms, ["ts_ms", "city"]
                ),
                batch_id,
            )
        return metrics

    return Stage.per_batch(
        name, to_events(feed_df, side).drop("message_id"), process_batch
    )


def run_counts(
    spark: SparkSession,
    side: str,
    input_path: str,
    output_dir: str,
    run: Run,
    window: WindowRule = WindowRule(),
) -> JobResult:
    """Append each closed window's counts once to ``supply_counts.parquet`` or ``demand_counts.parquet``."""
    output_table = count_table(spark, output_dir, side)
    stage = counting_stage(
        EVENT_TABLES[side].stream(spark, input_path),
        side,
        output_table.add,
        run,
        window,
    )
    metrics = run_stages(spark, run, [stage])
    return JobResult(stage.name, output_table.read(), metrics)


def available_trucks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the count of available-truck reports per city and closed window."""
    counts_df = run_counts(
        spark,
        SUPPLY,
        TRUCK_STATUSES.path(data_dir),
        *create_scratch_run(spark, "supply"),
    ).table
    return counts_df.select(
        "city",
        "window_start_ms",
        "fleet_size",
        "country",
        F.unix_millis("ts").alias("ts_ms"),
    )


def aggregated_tasks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the count of required trucks per city and closed window."""
    counts_df = run_counts(
        spark,
        DEMAND,
        LOGISTIC_TASKS.path(data_dir),
        *create_scratch_run(spark, "demand"),
    ).table
    return counts_df.select(
        "city", "window_start_ms", "required_fleet", F.unix_millis("ts").alias("ts_ms")
    )


def _advance(before: DataFrame, events: DataFrame, window: WindowRule) -> DataFrame:
    """Aggregate a micro-batch's events together with the open windows from the previous state."""
    # Each open window sorts ahead of the new events, as a single event weighted by its message count.
    open_windows_df = before.where(has_outcome(STILL_OPEN)).withColumns(
        {"seq": F.lit(MIN_LONG), "active": F.lit(True)}
    )
    return aggregate_events(
        classify_events(union_all([open_windows_df, events]), window)
    )


def _advance_partition_clocks(
    partitions: int, before: DataFrame, events: DataFrame, window: WindowRule
) -> DataFrame:
    """Like :func:`_advance`, but track stream time per topic partition, so partitions can arrive in any order."""
    sentinel_cols = {"seq": F.lit(MIN_LONG), "active": F.lit(True), "city": F.lit("")}
    seeded_df = union_all(
        [before.where(has_outcome(_OWN_CLOCK)).withColumns(sentinel_cols), events]
    )
    partition_times_df = materialize(
        seeded_df.where(is_countable_event())
        .groupBy("side", "log_partition")
        .agg(F.max("ts_ms").alias("ts_ms"))
    )
    prev_shared_time = F.max(F.when(has_outcome(_SHARED_CLOCK), F.col("ts_ms")))
    min_partition_time = F.when(
        F.count("log_partition") >= partitions,
        F.min(F.when(F.isnull("fate"), F.col("ts_ms"))),
    )
    shared_times = (
        union_all([partition_times_df, before.where(has_outcome(_SHARED_CLOCK))])
        .agg(prev_shared_time, F.greatest(prev_shared_time, min_partition_time))
        .first()
    )
    prev_shared_time_ms, shared_time_ms = (
        F.lit(ms).cast("long") for ms in shared_times
    )

    classified_df = classify_events(
        seeded_df, window, clocks=["side", "log_partition"]
    ).where(F.isnotnull("messages"))
    outcome = (
        F.when(~has_outcome(COUNTED, STILL_OPEN), F.col("fate"))
        # Only a partition beyond the expected count can deliver a message for an already published window.
        .when(window_close_time(window) <= prev_shared_time_ms, LATE)
        .when(window_close_time(window) <= shared_time_ms, COUNTED)
        .otherwise(STILL_OPEN)
    )
    # There is no arrival order across partitions, so a count takes its country from the latest message by event time.
    combined_df = union_all(
        [before.where(has_outcome(STILL_OPEN)), classified_df]
    ).withColumn("seq", F.col("ts_ms"))
    shared_time_df = events.sparkSession.range(0, 1, 1, 1).select(
        shared_time_ms.alias("ts_ms")
    )
    return union_all(
        [
            aggregate_events(combined_df.withColumn("fate", outcome)),
            partition_times_df.withColumn("fate", F.lit(_OWN_CLOCK)),
            shared_time_df.withColumn("fate", F.lit(_SHARED_CLOCK)),
        ]
    )


def _compute_batch_metrics(state_df: DataFrame, before: DataFrame) -> dict:
    """Compute a micro-batch's metrics. Messages carried over in open windows are subtracted from ``consumed``."""
    carryover_df = before.where(has_outcome(STILL_OPEN)).select(
        (-F.col("messages")).alias("messages")
    )
    return compute_metrics(
        union_all([state_df, carryover_df]),
        consumed=total("messages"),
        **{
            outcome: sum_if(has_outcome(outcome), "messages")
            for outcome in (REJECTED, FILTERED, LATE)
        },
        emitted=F.count_if(has_outcome(COUNTED)),
        held=F.count_if(has_outcome(STILL_OPEN)),
        clock_ms=F.max(F.when(has_outcome(STILL_OPEN), F.col("ts_ms"))),
        eviction_ms=F.max(
            F.when(has_outcome(_SHARED_CLOCK), F.coalesce("ts_ms", F.lit(MIN_LONG)))
        ),
    )
