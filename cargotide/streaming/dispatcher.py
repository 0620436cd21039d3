"""Real-time assignment of tasks to free trucks in the same or a nearby city.

Decisions are made at fixed event-time ticks, once every feed has passed the tick plus a grace period. A message takes
effect at the first tick at or after its timestamp, or at the next unprocessed tick if that one is already finalized.
As long as lateness stays within the grace period, decisions are independent of micro-batch boundaries, and a single
feed running ahead cannot trigger a tick early.

* A truck is located in the city nearest to its recent position, falling back to its reported city if that is in the
  city directory.
* A truck is free if a recent status marks it available and it is not reserved. An assignment reserves it until it has
  reported busy and then available again, or until the reservation expires unused.
* The oldest tasks are served first, and a task that waits too long expires. Resent tasks are deduplicated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import all_not_null
from cargotide.functions.time import MINUTE_MS, SECOND_MS, floor_to, to_utc_date
from cargotide.operators.components import compute_star_forest
from cargotide.operators.dispatch import book_trucks
from cargotide.operators.ordered import (
    OrderedGroups,
    lead_row,
    running_count,
    running_max,
)
from cargotide.operators.proximity import find_neighbouring_cities, with_nearest_city
from cargotide.operators.rows import union_all
from cargotide.results import JobResult, compute_metrics
from cargotide.sizing import enough_partitions, limit_split_size
from cargotide.sources.outputs import DatePartitionedTable, VersionedTable
from cargotide.sources.tables import (
    CITIES,
    LOCATION_MESSAGES,
    LOGISTIC_TASKS,
    TRUCK_STATUSES,
)
from cargotide.sources.workspace import materialize
from cargotide.streaming.fleet import REPORTS_SCHEMA, board_updates
from cargotide.streaming.runner import Run, Stage, run_stages, create_scratch_run

ASSIGNED = "assigned"
LAPSED = "lapsed"
WAITING = "waiting"
UNKNOWN_CITY = "unknown_city"

_REQUEST_COLUMNS = ["task_id", "task_ms", "city"]
_RESULT_COLUMNS = [
    "task_seq",
    *_REQUEST_COLUMNS,
    "outcome",
    "decided_ms",
    "truck_id",
    "from_city",
    "distance_km",
]
_DECISION_SCHEMA = (
    "task_seq bigint, task_id string, task_ms bigint, city string, outcome string, decided_ms bigint, truck_id string,"
    " from_city string, distance_km double"
)
# Row types of the state table. All state shares one table so that a micro-batch can commit it in a single write.
_REPORT = "report"
_TASK = "task"
_RESERVATION = "reservation"
_CLOCKS = "clocks"
_STATE_SCHEMA = (
    f"kind string, tick_ms bigint, {_DECISION_SCHEMA}, {REPORTS_SCHEMA}, spell bigint, network string, expires_ms bigint,"
    " clocks array<bigint>"
)
_MIN_TIMESTAMP_MS = -(1 << 60)


@dataclass(frozen=True)
class DispatchRule:
    """Dispatch settings: tick interval, grace period, search radius, and timeouts for reports, tasks and reservations."""

    tick_ms: int = 10 * SECOND_MS
    grace_ms: int = 30 * SECOND_MS
    radius_km: float = 30.0
    report_life_ms: int = 5 * MINUTE_MS
    patience_ms: int = 15 * MINUTE_MS
    reservation_ms: int = 30 * MINUTE_MS

    def __post_init__(self) -> None:
        if (
            min(self.tick_ms, self.report_life_ms, self.reservation_ms) <= 0
            or min(self.grace_ms, self.patience_ms) < 0
        ):
            raise ValueError(f"spans of time must be positive: {self}")
        if self.patience_ms % self.tick_ms or self.reservation_ms % self.tick_ms:
            raise ValueError(f"patience and reservations must last whole ticks: {self}")

    def tick_of(self, ts_ms: Column) -> Column:
        return floor_to(ts_ms + (self.tick_ms - 1), self.tick_ms)


def run_dispatcher(
    spark: SparkSession,
    statuses_path: str,
    tasks_path: str,
    messages_path: str,
    cities_path: str,
    output_dir: str,
    run: Run,
    rule: DispatchRule = DispatchRule(),
) -> JobResult:
    """Append each request to ``decisions`` once its outcome is ``assigned``, ``lapsed`` or ``unknown_city``.

    The result also includes requests that are still ``waiting``. Tasks without a timestamp or city are rejected.
    """
    cities = CITIES.read(spark, cities_path)
    roads = _build_city_network(cities, rule.radius_km)
    state = VersionedTable(spark, f"{run.state_dir}/dispatcher/state", _STATE_SCHEMA)
    decisions = DatePartitionedTable(
        spark, f"{output_dir}/decisions", f"{_DECISION_SCHEMA}, date date"
    )

    def dispatch_batch(batch: DataFrame, batch_id: int) -> dict:
        batch = materialize(batch)
        with enough_partitions(spark, union_all([state.read(), batch]).count()):
            state.apply(
                batch_id,
                lambda before: _advance(before, batch, decisions, cities, roads, rule),
            )
        decided_tasks = state.read().where(F.col("outcome") != WAITING)
        decisions.add(
            decided_tasks.withColumn("date", to_utc_date("task_ms")), batch_id
        )
        return compute_metrics(
            union_all([state.read(), batch]),
            consumed=F.count_if(F.isnull("kind")),
            rejected=F.count_if(
                F.isnotnull("task_seq") & ~all_not_null("task_ms", "city")
            ),
            emitted=F.count_if(F.col("outcome") != WAITING),
            assigned=F.count_if(F.col("outcome") == ASSIGNED),
            held=F.count("kind"),
            clock_ms=F.max(F.array_max("clocks")),
            eviction_ms=F.max(F.when(_is_kind(_CLOCKS), F.col("tick_ms"))),
        )

    tasks = LOGISTIC_TASKS.stream(spark, tasks_path).select(
        F.col("seq").alias("task_seq"),
        "task_id",
        F.unix_millis("ts").alias("task_ms"),
        "city",
    )
    inputs = union_all([board_updates(spark, statuses_path, messages_path), tasks])
    # Limit the split size because each Spark task sorts its whole input to find the latest reports per truck.
    with limit_split_size(spark):
        metrics = run_stages(
            spark, run, [Stage.per_batch("dispatcher", inputs, dispatch_batch)]
        )
    requests = union_all(
        [decisions.read(), state.read().where(F.col("outcome") == WAITING)]
    )
    return JobResult("dispatcher", requests.select(*_RESULT_COLUMNS), metrics)


def cross_city_dispatch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dispatcher and return each request's outcome, with its truck and origin city if assigned."""
    paths = (
        table.path(data_dir)
        for table in (TRUCK_STATUSES, LOGISTIC_TASKS, LOCATION_MESSAGES, CITIES)
    )
    return run_dispatcher(spark, *paths, *create_scratch_run(spark, "dispatcher")).table


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def _build_city_network(cities: DataFrame, radius_km: float) -> DataFrame:
    """Return edges as ``network, from_city, city, distance_km``.

    Every city has a self-loop, so a city without centre coordinates is still served by its own trucks.
    """
    neighbours = materialize(
        find_neighbouring_cities(cities, radius_km).withColumnRenamed("to_city", "city")
    )
    networks = compute_star_forest(neighbours.select("from_city", "city")).toDF(
        "city", "network"
    )
    self_loops = cities.select(
        F.col("city").alias("from_city"), "city", F.lit(0.0).alias("distance_km")
    )
    roads = (
        neighbours.where("from_city <> city")
        .union(self_loops)
        .join(networks, "city", "left")
    )
    return materialize(roads.withColumn("network", F.coalesce("network", "city")))


def _advance(
    before: DataFrame,
    batch: DataFrame,
    decisions: DatePartitionedTable,
    cities: DataFrame,
    roads: DataFrame,
    rule: DispatchRule,
) -> DataFrame:
    """Process all ticks up to the watermark and return the new state, including the tasks decided in those ticks."""
    state_and_batch = union_all([before, batch])
    time_columns = enumerate(("status.ts_ms", "task_ms", "position.ts_ms"))
    last_tick_ms, *max_event_times = state_and_batch.agg(
        F.coalesce(
            F.max(F.when(_is_kind(_CLOCKS), F.col("tick_ms"))),
            floor_to(F.lit(_MIN_TIMESTAMP_MS), rule.tick_ms),
        ),
        *(
            F.max(F.greatest(column, F.get("clocks", index)))
            for index, column in time_columns
        ),
    ).first()
    until_ms = last_tick_ms
    # The position feed is optional, so it only holds back the watermark after its first message.
    if None not in max_event_times[:2]:
        watermark_ms = (
            min(ms for ms in max_event_times if ms is not None) - rule.grace_ms - 1
        )
        until_ms = max(last_tick_ms, watermark_ms - watermark_ms % rule.tick_ms)

    def get_effective_tick(ts_ms: Column) -> Column:
        return F.greatest(rule.tick_of(ts_ms), F.lit(last_tick_ms + rule.tick_ms))

    networks = roads.where("from_city = city").select("city", "network")
    reported_ms = F.greatest("status.ts_ms", "position.ts_ms")
    reports = state_and_batch.where(reported_ms.isNotNull()).withColumn(
        "tick_ms", get_effective_tick(reported_ms)
    )
    reports = materialize(_latest_reports(reports))
    new_tasks = _deduplicate_requests(before, batch, decisions).withColumn(
        "tick_ms", get_effective_tick(F.col("task_ms"))
    )
    tasks = (
        before.where(F.col("outcome") == WAITING)
        .select(*new_tasks.columns)
        .union(new_tasks)
    )
    tasks = materialize(tasks.join(networks, "city", "left"))
    city_queues = OrderedGroups.of(tasks, ["city"], ["tick_ms", "task_ms", "task_seq"])
    tasks = materialize(city_queues.scan(place=running_count()).rows)
    tasks = tasks.withColumn("expires_ms", F.col("tick_ms") + rule.patience_ms)
    queue_segments = tasks.where(F.isnotnull("network")).groupBy(
        "network", "city", "tick_ms", "expires_ms"
    )
    queue_segments = queue_segments.agg(
        F.min("place").alias("place"), F.count("*").alias("tasks")
    )
    reservations = before.where(F.col("expires_ms") > last_tick_ms).select(
        "network", "truck_id", "spell", "expires_ms"
    )
    offers = _offers(reports, cities, rule).join(networks, "city")
    bookings = book_trucks(
        roads, offers, queue_segments, reservations, until_ms, rule.reservation_ms
    )

    # Compact processed reports into one row per truck, retained while the report or a reservation may still apply.
    compacted_reports = _latest_reports(
        reports.withColumn("tick_ms", F.greatest("tick_ms", F.lit(until_ms)))
    )
    clock_columns = {
        "tick_ms": F.lit(until_ms),
        "clocks": F.lit(max_event_times).cast("array<bigint>"),
    }
    rows_by_kind = {
        _REPORT: compacted_reports.where(
            reported_ms > until_ms - rule.report_life_ms - rule.reservation_ms
        ),
        _TASK: _with_outcomes(tasks, bookings, until_ms, rule),
        _RESERVATION: reservations,
        _CLOCKS: batch.sparkSession.range(0, 1, 1, 1)
        .select()
        .withColumns(clock_columns),
    }
    return union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in rows_by_kind.items()
    )


def _deduplicate_requests(
    before: DataFrame, batch: DataFrame, decisions: DatePartitionedTable
) -> DataFrame:
    """Return the first occurrence of each request not already waiting or decided.

    Tasks without an id are never treated as duplicates.
    """
    tasks = batch.where(all_not_null("task_ms", "city"))
    deduplicated = tasks.groupBy(
        *_REQUEST_COLUMNS, F.when(F.isnull("task_id"), F.col("task_seq"))
    )
    deduplicated = deduplicated.agg(F.min("task_seq").alias("task_seq"))
    decided_tasks = decisions.on_dates_of(
        tasks.select(to_utc_date("task_ms").alias("date"))
    )
    seen_tasks = union_all([decided_tasks, before.where(F.col("outcome") == WAITING)])
    return deduplicated.select("task_seq", *_REQUEST_COLUMNS).join(
        seen_tasks, _REQUEST_COLUMNS, "left_anti"
    )


def _latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest status, position and busy timestamp (``spell``) per truck and tick."""
    busy_ms = F.when(~F.col("status.available"), F.col("status.ts_ms"))
    latest_aggs = (F.max(name).alias(name) for name in ("status", "position"))
    return reports.groupBy("truck_id", "tick_ms").agg(
        *latest_aggs, F.max(F.greatest("spell", busy_ms)).alias("spell")
    )


def _offers(reports: DataFrame, cities: DataFrame, rule: DispatchRule) -> DataFrame:
    """Return ``truck_id, spell, city, tick_ms`` with a ``step`` of +1 where availability starts and -1 where it ends."""
    running_aggs = {
        f"last_{name}": running_max(name) for name in ("status", "position", "spell")
    }
    histories = OrderedGroups.regular(reports, ["truck_id"], "tick_ms", rule.tick_ms)
    states = histories.scan(**running_aggs, next=lead_row("tick_ms"))
    status_expiry_ms = rule.tick_of(F.col("last_status.ts_ms") + rule.report_life_ms)
    position_expiry_ms = rule.tick_of(
        F.col("last_position.ts_ms") + rule.report_life_ms
    )
    start_ms = F.col("tick_ms")
    end_ms = F.least("next.tick_ms", status_expiry_ms)
    # Between reports, locate a truck by its position until that expires, then fall back to the city in its status.
    fallback_ms = F.least(F.greatest(start_ms, position_expiry_ms), end_ms)
    intervals = F.array(
        F.struct(
            start_ms.alias("from_ms"),
            fallback_ms.alias("to_ms"),
            F.col("last_position").alias("fix"),
        ),
        F.struct(
            fallback_ms.alias("from_ms"),
            end_ms.alias("to_ms"),
            F.lit(None).alias("fix"),
        ),
    )
    last_busy_ms = F.coalesce("last_spell", F.lit(_MIN_TIMESTAMP_MS)).alias("spell")
    available_intervals = (
        states.rows.where(F.col("last_status.available"))
        .select("truck_id", last_busy_ms, "last_status.city", F.inline(intervals))
        .where("from_ms < to_ms")
        .select("*", "fix.latitude", "fix.longitude")
    )
    return (
        with_nearest_city(available_intervals, cities, rule.radius_km, "nearest")
        .withColumn("city", F.coalesce("nearest", "city"))
        .selectExpr(
            "truck_id",
            "spell",
            "city",
            "stack(2, from_ms, 1, to_ms, -1) AS (tick_ms, step)",
        )
        .groupBy("truck_id", "spell", "city", "tick_ms")
        .agg(F.sum("step").alias("step"))
        .where("step <> 0")
    )


def _with_outcomes(
    tasks: DataFrame, bookings: DataFrame, until_ms: int, rule: DispatchRule
) -> DataFrame:
    """Add each task's outcome and decision time, and overwrite ``expires_ms`` with the reservation expiry if assigned."""
    lapsed_ms = F.when(
        F.isnotnull("network") & (F.col("expires_ms") <= until_ms), F.col("expires_ms")
    )
    outcome = (
        F.when(F.isnull("network"), UNKNOWN_CITY)
        .when(F.isnotnull("truck_id"), ASSIGNED)
        .when(lapsed_ms.isNotNull(), LAPSED)
        .otherwise(WAITING)
    )
    return tasks.join(bookings, ["city", "place"], "left").withColumns(
        {
            "outcome": outcome,
            "decided_ms": F.coalesce("decided_ms", lapsed_ms),
            "expires_ms": F.col("decided_ms") + rule.reservation_ms,
        }
    )
