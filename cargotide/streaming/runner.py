"""Start and stop a job's streaming queries as a group, and record their progress."""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from cargotide.results import JobResult
from cargotide.sources.folders import Folder
from cargotide.sources.workspace import scratch_dir, scratch_scope
from cargotide.streaming.event_time import get_progress_time_ms

log = logging.getLogger(__name__)

# Defaults that apply unless set on the session. RocksDB allows state to exceed executor memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
PROGRESS_FOLDER = "progress"
# Progress records retained per stage. Each includes the stage's running totals, so those survive pruning.
KEPT_TRIGGERS = 100
POLL_SECONDS = 1.0

_QUERY_START_LOCK = threading.Lock()

# Gauges describe a stage after a micro-batch. All other metrics are per-batch row counts.
# State is evicted as eviction_ms advances; stages that do not report it fall back to clock_ms.
_GAUGE_METRICS = ("held", "clock_ms", "eviction_ms")

# The seq assigned to state carried over from earlier micro-batches, so that it sorts before all new messages.
MIN_LONG = -(1 << 63)

Publisher = Callable[[DataFrame, int], None]
BatchHandler = Callable[[DataFrame, int], Mapping[str, int | None]]


@dataclass(frozen=True)
class Run:
    """Run options for a streaming job. The job resumes from ``state_dir``, which is tied to one output directory.

    By default the job processes all available data and returns. With ``follow`` it runs until ``stop`` is set.
    """

    state_dir: str
    follow: bool = False
    trigger: str = "1 second"
    stop: threading.Event = field(default_factory=threading.Event)


@dataclass(frozen=True)
class Stage:
    """One streaming query of a job."""

    name: str
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)
    figures: dict[int, Mapping[str, int | None]] = field(default_factory=dict)

    @classmethod
    def per_batch(
        cls,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        settings: Mapping[str, str] | None = None,
    ) -> Stage:
        """Build a ``foreachBatch`` stage.

        ``handler(batch, batch_id)`` returns the batch's metrics and must tolerate a replay of the last batch.
        """
        metrics: dict[int, Mapping[str, int | None]] = {}

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(stream.sparkSession):
                metrics[batch_id] = handler(batch, batch_id)

        return cls(
            name,
            stream.writeStream.foreachBatch(process_batch),
            settings or {},
            metrics,
        )


def create_scratch_run(spark: SparkSession, purpose: str) -> tuple[str, Run]:
    """Return a new scratch output directory and a run config with empty state."""
    base_dir = scratch_dir(spark, purpose)
    return f"{base_dir}/output", Run(f"{base_dir}/state")


def run_stages(
    spark: SparkSession, run: Run, *tiers: Sequence[Stage]
) -> dict[str, dict[str, int]]:
    """Run tiers of stages, where each tier reads the output of earlier tiers.

    If a stage fails, all stages are stopped and its error is raised.
    Returns the number of rows that each stage consumed, emitted or rejected during this run.
    """
    recorder = _ProgressRecorder(Folder(spark, f"{run.state_dir}/{PROGRESS_FOLDER}"))
    if run.follow:
        tiers = ([stage for tier in tiers for stage in tier],)
    for stages in filter(None, tiers):
        _run_concurrently(spark, run, stages, recorder)
    return {name: dict(counts) for name, counts in recorder.totals.items()}


def append_to_table(
    stream: DataFrame,
    output_dir: str,
    name: str,
    run: Run,
    partition_by: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
) -> JobResult:
    """Run a job that appends ``stream`` to the Parquet table ``name`` with exactly-once semantics."""
    spark = stream.sparkSession
    path = f"{output_dir}/{name}"
    observed_stream = stream.observe("output", F.count(F.lit(1)).alias("emitted"))
    writer = (
        observed_stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    metrics = run_stages(spark, run, [Stage(name, writer, settings or {})])
    return JobResult(name, spark.read.schema(stream.schema).parquet(path), metrics)


@dataclass
class _StageSummary:
    """Cumulative metrics for one stage in the current run.

    ``growing`` counts the latest consecutive batches in which state grew while the eviction time did not advance.
    """

    triggers: int = 0
    batches: int = 0
    consumed: int = 0
    emitted: int = 0
    duration_ms: int = 0
    growing: int = 0
    clock_ms: int | None = None
    first: dict | None = None
    last: dict | None = None

    def add(self, entry: dict) -> None:
        self.triggers += 1
        self.consumed += entry["rows"]["consumed"]
        self.emitted += entry["rows"]["emitted"]
        self.duration_ms += entry["duration_ms"]
        self.clock_ms = max(
            (ms for ms in (self.clock_ms, entry["clock_ms"]) if ms is not None),
            default=None,
        )
        if entry["rows"]["consumed"]:
            eviction_ms = (
                self.clock_ms if entry["eviction_ms"] is None else entry["eviction_ms"]
            )
            eviction_stalled = (
                self.last
                and entry["held"] > self.last["held"]
                and eviction_ms == self.last["eviction_ms"]
            )
            self.batches += 1
            self.growing = self.growing + 1 if eviction_stalled else 0
            self.last = {"held": entry["held"], "eviction_ms": eviction_ms}
            self.first = self.first or self.last


class _ProgressRecorder:
    """Logs each trigger's progress, persists it for the health report and accumulates row counts per stage."""

    def __init__(self, folder: Folder) -> None:
        self.totals: dict[str, Counter] = {}
        self._folder = folder
        self._run_id = uuid.uuid4().hex
        self._own_files: dict[str, deque[str]] = defaultdict(deque)
        self._so_far: dict[str, _StageSummary] = defaultdict(_StageSummary)
        self._last: dict[str, StreamingQueryProgress] = {}

    def record(self, stage: Stage, query: StreamingQuery) -> None:
        totals = self.totals.setdefault(stage.name, Counter())
        for progress in self._new_triggers(stage.name, query):
            entry = _build_progress_entry(stage, json.loads(progress.json))
            totals.update(entry["rows"])
            log.info("progress: %s", entry)
            self._store(stage.name, entry)

    def _store(self, name: str, entry: dict) -> None:
        summary = self._so_far[name]
        files = self._own_files[name]
        summary.add(entry)
        files.append(f"{name}-{uuid.uuid4().hex}.json")
        self._folder.write_text(
            files[-1],
            json.dumps({**entry, "run": self._run_id, "so_far": asdict(summary)}),
        )
        if len(files) > KEPT_TRIGGERS:
            self._folder.remove(files.popleft())

    def _new_triggers(
        self, name: str, query: StreamingQuery
    ) -> Iterator[StreamingQueryProgress]:
        """Yield new progress updates, keeping only the first of any consecutive idle triggers."""
        for progress in query.recentProgress:
            previous = self._last.get(name)
            if previous is None or (
                progress.timestamp > previous.timestamp
                and (_has_executed_batch(progress) or _has_executed_batch(previous))
            ):
                self._last[name] = progress
                yield progress


def _has_executed_batch(progress: Mapping) -> bool:
    return "addBatch" in progress["durationMs"]


def _run_concurrently(
    spark: SparkSession, run: Run, stages: Sequence[Stage], recorder: _ProgressRecorder
) -> None:
    with ExitStack() as stack:
        queries = [
            stack.enter_context(_managed_query(spark, stage, run)) for stage in stages
        ]
        active_queries = queries
        while active_queries and not run.stop.is_set():
            active_queries[0].awaitTermination(POLL_SECONDS)
            active_queries = [query for query in queries if query.isActive]
            for stage, query in zip(stages, queries):
                recorder.record(stage, query)
                if error := query.exception():
                    raise error
            if run.follow and len(active_queries) < len(queries):
                raise RuntimeError(
                    "a stage was stopped from outside, so the others are stopped too"
                )


@contextmanager
def _managed_query(
    spark: SparkSession, stage: Stage, run: Run
) -> Iterator[StreamingQuery]:
    trigger = {"processingTime": run.trigger} if run.follow else {"availableNow": True}
    writer = stage.writer.trigger(**trigger).option(
        "checkpointLocation", f"{run.state_dir}/{stage.name}/checkpoint"
    )
    # A query copies the session config when it starts, so these settings can be unset immediately afterwards.
    with _QUERY_START_LOCK, ExitStack() as conf_cleanup:
        for key, value in {**STATE_SETTINGS, **stage.settings}.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                conf_cleanup.callback(spark.conf.unset, key)
        query = writer.start()
    try:
        yield query
    finally:
        query.stop()


def _build_progress_entry(stage: Stage, progress: dict) -> dict:
    """Build one trigger's progress entry. Metrics observed or reported by the stage override Spark's built-in ones."""
    metrics = {
        "consumed": progress["numInputRows"],
        "emitted": 0,
        "late": sum(
            operator["numRowsDroppedByWatermark"]
            for operator in progress["stateOperators"]
        ),
        "held": sum(
            operator["numRowsTotal"] for operator in progress["stateOperators"]
        ),
        "clock_ms": get_progress_time_ms(progress, "max"),
        "eviction_ms": get_progress_time_ms(progress, "watermark"),
        **{
            name: value
            for observation in progress.get("observedMetrics", {}).values()
            for name, value in observation.items()
        },
        **stage.figures.pop(
            progress["batchId"] if _has_executed_batch(progress) else None, {}
        ),
    }
    return {
        "stage": stage.name,
        "started_ms": round(
            datetime.fromisoformat(progress["timestamp"]).timestamp() * 1000
        ),
        "duration_ms": progress["batchDuration"],
        "inputs": len(progress["sources"]),
        "idle_inputs": sum(
            source["startOffset"] == source["endOffset"]
            for source in progress["sources"]
        ),
        **{name: metrics.pop(name) for name in _GAUGE_METRICS},
        "rows": metrics,
    }
