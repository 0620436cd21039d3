"""Streaming jobs that maintain per-truck state.

A keyed state function would process all messages of a high-volume truck in one Spark task. These jobs store their state
in a table instead, and use operators that split skewed keys. A micro-batch shuffles and writes only the trucks it contains.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import total
from cargotide.operators.feeds import flatten_statuses
from cargotide.operators.joins import semi_join
from cargotide.operators.ordered import OrderedGroups, preceding_max, lag_row
from cargotide.operators.positions import parse_valid_positions
from cargotide.operators.rows import union_all
from cargotide.results import JobResult, compute_metrics
from cargotide.sources.outputs import AppendOnlyTable, DeltaTable
from cargotide.sources.tables import LOCATION_MESSAGES, TRUCK_STATUSES
from cargotide.streaming.runner import (
    MIN_LONG,
    Run,
    Stage,
    run_stages,
    create_scratch_run,
)

REPORTS_SCHEMA = (
    "status struct<ts_ms: bigint, seq: bigint, available: boolean, city: string>,"
    " position struct<ts_ms: bigint, seq: bigint, latitude: double, longitude: double>"
)
_BOARD_SCHEMA = f"truck_id string, {REPORTS_SCHEMA}, messages bigint"
_AVAILABILITY_SCHEMA = (
    "truck_id string, ts_ms bigint, available boolean, since_ms bigint, messages bigint"
)
_CHANGES_SCHEMA = "seq bigint, truck_id string, ts_ms bigint, available boolean, city string, previous_state_ms bigint"


def run_availability_changes(
    spark: SparkSession, statuses_path: str, output_dir: str, run: Run
) -> JobResult:
    """Append an event to ``changes`` whenever a truck becomes available or busy.

    A report applies only if it is newer than all of the truck's previous reports, so duplicate and out-of-order reports
    are ignored.
    """
    changes = AppendOnlyTable(spark, f"{output_dir}/changes", _CHANGES_SCHEMA)
    state_table = DeltaTable(
        spark,
        f"{run.state_dir}/changes/trucks",
        _AVAILABILITY_SCHEMA,
        _merge_availability_updates,
    )

    def detect_changes(reports: DataFrame, batch_id: int) -> dict:
        previous_state = semi_join(
            state_table.unmerged(without=batch_id),
            reports.select("truck_id"),
            salt_by="ts_ms",
        )
        changes.add(
            _detect_availability_changes(
                _merge_availability_updates(previous_state), reports
            ),
            batch_id,
        )
        emitted = changes.read([batch_id])
        updates = emitted.withColumnRenamed("ts_ms", "since_ms"), reports.withColumn(
            "messages", F.lit(1)
        )
        state_table.add(
            batch_id, lambda: _merge_availability_updates(union_all(updates))
        )
        return {
            **_compute_batch_metrics(state_table, batch_id, F.col("ts_ms")),
            "emitted": emitted.count(),
        }

    reports = flatten_statuses(
        TRUCK_STATUSES.stream(spark, statuses_path), "truck_id", "ts_ms", "available"
    )
    metrics = run_stages(
        spark,
        run,
        [
            Stage.per_batch(
                "changes", reports.drop("mileage", "country"), detect_changes
            )
        ],
    )
    return JobResult("availability changes", changes.read(), metrics)


def board_updates(
    spark: SparkSession, statuses_path: str, messages_path: str
) -> DataFrame:
    """Union both feeds into one stream of ``truck_id`` with either a ``status`` or a ``position``."""
    statuses = flatten_statuses(
        TRUCK_STATUSES.stream(spark, statuses_path), "truck_id", "ts_ms", "available"
    )
    positions = parse_valid_positions(LOCATION_MESSAGES.stream(spark, messages_path))
    return union_all(
        [
            statuses.select(
                "truck_id",
                F.struct("ts_ms", "seq", "available", "city").alias("status"),
            ),
            positions.select(
                "truck_id",
                F.struct("ts_ms", "seq", "latitude", "longitude").alias("position"),
            ),
        ]
    )


def board_table(spark: SparkSession, output_dir: str) -> DeltaTable:
    """Return the table holding each truck's latest status and position, regardless of arrival order."""
    return DeltaTable(spark, f"{output_dir}/board", _BOARD_SCHEMA, _merge_board_updates)


def run_fleet_board(
    spark: SparkSession,
    statuses_path: str,
    messages_path: str,
    output_dir: str,
    run: Run,
) -> JobResult:
    """Upsert each truck's latest status and position into the ``board`` table."""
    board = board_table(spark, output_dir)

    def upsert_batch(updates: DataFrame, batch_id: int) -> dict:
        board.add(
            batch_id,
            lambda: _merge_board_updates(updates.withColumn("messages", F.lit(1))),
        )
        return _compute_batch_metrics(
            board, batch_id, F.greatest("status.ts_ms", "position.ts_ms")
        )

    stage = Stage.per_batch(
        "board", board_updates(spark, statuses_path, messages_path), upsert_batch
    )
    metrics = run_stages(spark, run, [stage])
    snapshot = board.read().select(
        "truck_id",
        F.col("status.ts_ms").alias("status_ms"),
        "status.available",
        "status.city",
        F.col("position.ts_ms").alias("position_ms"),
        "position.latitude",
        "position.longitude",
    )
    return JobResult("fleet board", snapshot, metrics)


def availability_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's transitions between available and busy, with the duration of the previous state."""
    return run_availability_changes(
        spark, TRUCK_STATUSES.path(data_dir), *create_scratch_run(spark, "changes")
    ).table


def fleet_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final fleet board: one row per truck, with nulls for a missing status or position."""
    paths = TRUCK_STATUSES.path(data_dir), LOCATION_MESSAGES.path(data_dir)
    return run_fleet_board(spark, *paths, *create_scratch_run(spark, "board")).table


def _detect_availability_changes(
    previous_state: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the availability changes in ``reports``, prepending each known truck's previous state as a seed row."""
    seed_rows = previous_state.drop("messages").withColumns(
        {"seq": F.lit(MIN_LONG), "is_new": F.lit(False)}
    )
    events = union_all(
        [
            seed_rows,
            reports.withColumns({"since_ms": F.col("ts_ms"), "is_new": F.lit(True)}),
        ]
    )
    # Invert seq so that ties on the latest timestamp resolve to the first arrival, which is the report that was applied.
    sortable_report = F.struct(
        "ts_ms", F.bitwise_not("seq").alias("earliness"), "available"
    )
    is_change = (F.col("ts_ms") > F.col("newest.ts_ms")) & (
        F.col("available") != F.col("newest.available")
    )
    return (
        OrderedGroups.of(events, ["truck_id"], ["seq"])
        .scan(newest=preceding_max(sortable_report))
        .where(F.isnull("newest") | is_change)
        .materialized()
        .scan(before=lag_row("since_ms"))
        .rows.where("is_new")
        .withColumn("previous_state_ms", F.col("ts_ms") - F.col("before.since_ms"))
    )


def _merge_board_updates(updates: DataFrame) -> DataFrame:
    latest_aggs = (F.max(name).alias(name) for name in ("status", "position"))
    return updates.groupBy("truck_id").agg(
        *latest_aggs, F.sum("messages").alias("messages")
    )


def _merge_availability_updates(news: DataFrame) -> DataFrame:
    """Aggregate each truck's latest report time, message count, and the state and time of its last change, if any."""
    return news.groupBy("truck_id").agg(
        F.max("ts_ms").alias("ts_ms"),
        F.max_by("available", "since_ms").alias("available"),
        F.max("since_ms").alias("since_ms"),
        F.sum("messages").alias("messages"),
    )


def _compute_batch_metrics(
    state_table: DeltaTable, batch_id: int, event_time_ms: Column
) -> dict:
    return compute_metrics(
        union_all(
            [
                state_table.changes(batch_id),
                state_table.unmerged(without=batch_id).select(),
            ]
        ),
        consumed=total("messages"),
        emitted=F.count("messages"),
        held=F.count("*"),
        clock_ms=F.max(event_time_ms),
    )
