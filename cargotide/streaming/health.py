"""Health metrics for a streaming job, computed from the progress records it writes to its state directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotide.functions.columns import is_not_true
from cargotide.functions.time import SECOND_MS
from cargotide.results import JobResult
from cargotide.sources.tables import LOGISTIC_TASKS, TRUCK_STATUSES
from cargotide.streaming.chain import run_chain
from cargotide.streaming.runner import PROGRESS_FOLDER, create_scratch_run

_STATE_METRICS_SCHEMA = "struct<held: bigint, eviction_ms: bigint>"
_PROGRESS_SCHEMA = (
    "stage string, run string, started_ms bigint, inputs int, idle_inputs int,"
    " so_far struct<triggers: bigint, batches: bigint, consumed: bigint, emitted: bigint, duration_ms: bigint,"
    f" growing: bigint, clock_ms: bigint, first: {_STATE_METRICS_SCHEMA}, last: {_STATE_METRICS_SCHEMA}>"
)


def stream_health(
    spark: SparkSession, state_dir: str, growth_batches: int = 5
) -> DataFrame:
    """Return one row per stage of the job that uses ``state_dir``, with metrics aggregated over all runs.

    ``clock_lag_ms`` is the stage's event-time lag behind the job's most advanced stage. ``idle_inputs`` counts the
    inputs with no new data at the last trigger, and ``held`` is the number of state rows. ``growing_batches`` counts
    the most recent consecutive batches in which state grew while the eviction watermark was stalled, as in a join with
    one idle input. ``warning`` is set once that count reaches ``growth_batches``.
    """
    progress = spark.read.schema(_PROGRESS_SCHEMA).json(
        f"{state_dir}/{PROGRESS_FOLDER}"
    )
    latest_progress = F.max_by(
        F.struct("started_ms", "inputs", "idle_inputs", "so_far.*"), "so_far.triggers"
    ).alias("newest")
    runs = (
        progress.groupBy("stage", "run")
        .agg(latest_progress)
        .select("stage", "newest.*")
    )

    stage_window = Window.partitionBy("stage").orderBy("started_ms")
    batch_count = F.col("batches")
    previous_state = F.last("last", ignorenulls=True).over(
        stage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_batch_grew = (F.col("first.held") > previous_state["held"]) & F.col(
        "first.eviction_ms"
    ).eqNullSafe(previous_state["eviction_ms"])
    # A run continues the previous run's growth streak if state grew in every batch, including the first.
    continues_streak = (batch_count == 0) | (
        (F.col("growing") == batch_count - 1) & first_batch_grew
    )
    last_stable_batch = F.when(
        is_not_true(continues_streak),
        F.sum(batch_count).over(stage_window) - F.col("growing"),
    )
    stage_metrics = (
        runs.withColumn("last_calm_batch", last_stable_batch)
        .groupBy("stage")
        .agg(
            *(F.sum(name).alias(name) for name in ("batches", "consumed", "emitted")),
            F.try_divide(F.sum("consumed") * SECOND_MS, F.sum("duration_ms")).alias(
                "rows_per_second"
            ),
            F.max("clock_ms").alias("clock_ms"),
            F.max("inputs").alias("inputs"),
            F.max_by("idle_inputs", "started_ms").alias("idle_inputs"),
            F.max_by("last.held", F.when(batch_count > 0, F.col("started_ms"))).alias(
                "held"
            ),
            F.zeroifnull(F.sum(batch_count) - F.max("last_calm_batch")).alias(
                "growing_batches"
            ),
        )
    )
    lag_ms = progress.agg(F.max("so_far.clock_ms")).scalar() - F.col("clock_ms")
    warning = F.when(F.col("growing_batches") >= growth_batches, "state keeps growing")
    return stage_metrics.withColumns({"clock_lag_ms": lag_ms, "warning": warning})


def run_health_check(
    spark: SparkSession, state_dir: str, growth_batches: int = 5
) -> JobResult:
    """Report each stage's throughput, clock lag, held state and idle inputs, and warn if its state keeps growing."""
    report = stream_health(spark, state_dir, growth_batches)
    return JobResult(
        "health check", report, {row["stage"]: row.asDict() for row in report.collect()}
    )


def stream_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline over the stored statuses and tasks, and return each stage's health metrics."""
    output_dir, run = create_scratch_run(spark, "health")
    run_chain(
        spark,
        TRUCK_STATUSES.path(data_dir),
        LOGISTIC_TASKS.path(data_dir),
        output_dir,
        run,
    )
    return stream_health(spark, run.state_dir)
