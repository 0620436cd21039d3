"""Incremental tables, updated by merging one named load at a time.

Merges are idempotent and atomic: a replayed load or an interrupted merge leaves the table unchanged. Tables that
grow with fleet size or over time store only each load's delta, so small loads produce small writes.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.operators.feeds import (
    COUNT_TABLES,
    DEMAND,
    SIDES,
    SUPPLY,
    to_counts,
    to_events,
    flatten_statuses,
    is_usable_count,
)
from cargotide.operators.matching import aggregate_city_totals, collapse_copies
from cargotide.operators.partner_sums import compute_incremental_contributions
from cargotide.operators.rows import union_all
from cargotide.operators.windows import (
    LATE,
    get_final_counts,
    has_outcome,
    aggregate_events,
    classify_events,
)
from cargotide.results import JobResult
from cargotide.rules import MatchRule, WindowRule
from cargotide.sources.outputs import AppendOnlyTable, DeltaTable, VersionedTable
from cargotide.sources.tables import (
    DEMAND_COUNTS,
    LOGISTIC_TASKS,
    SUPPLY_COUNTS,
    TRUCK_STATUSES,
)
from cargotide.sources.workspace import scratch_dir

_TOTALS_SCHEMA = "city string, pair_count bigint, number_of_tasks bigint, ts_ms bigint"
_SEEN_COUNTS_SCHEMA = (
    "side string, city string, ts_ms bigint, trucks bigint, copies bigint"
)
_TRUCK_STATE_SCHEMA = (
    "truck_id string, seq bigint, ts_ms bigint, available boolean, mileage double, city string, country string,"
    " first_seen_ms bigint, reports bigint"
)
_DEMAND_SCHEMA = "city string, window_start_ms bigint, published_fleet bigint, required_fleet bigint, ts_ms bigint"
_MERGED_TASKS_SCHEMA = "seq bigint, city string, window_start_ms bigint, ts_ms bigint"


def merge_count_load(
    supply_counts: DataFrame,
    demand_counts: DataFrame,
    table_dir: str,
    load: str,
    match: MatchRule = MatchRule(),
) -> JobResult:
    """Update each city's totals with the pairs matched within this load of counts and against earlier loads."""
    spark = supply_counts.sparkSession
    totals = VersionedTable(spark, f"{table_dir}/totals", _TOTALS_SCHEMA)
    history = AppendOnlyTable(spark, f"{table_dir}/counts", _SEEN_COUNTS_SCHEMA)

    def update_totals(current_totals: DataFrame) -> DataFrame:
        counts = union_all(
            [to_counts(supply_counts, SUPPLY), to_counts(demand_counts, DEMAND)]
        )
        history.add(collapse_copies(counts.where(is_usable_count())), load)
        delta = compute_incremental_contributions(
            history.read([load]), history.read(totals.loads), match.tolerance_ms
        )
        return aggregate_city_totals(current_totals.unionByName(delta))

    return _build_merge_result("count load", totals, totals.apply(load, update_totals))


def truck_state_table(spark: SparkSession, table_dir: str) -> DeltaTable:
    """Return the table of each truck's latest report, first-seen time and report count."""
    return DeltaTable(
        spark, f"{table_dir}/trucks", _TRUCK_STATE_SCHEMA, _merge_truck_reports
    )


def demand_table(spark: SparkSession, table_dir: str) -> DeltaTable:
    """Return the table of published and corrected demand per city and closed window."""
    return DeltaTable(spark, f"{table_dir}/demand", _DEMAND_SCHEMA, _sum_demand)


def merge_status_load(statuses: DataFrame, table_dir: str, load: str) -> JobResult:
    """Upsert a load of statuses into the truck state table. Stale reports never overwrite newer ones."""
    state = truck_state_table(statuses.sparkSession, table_dir)
    reports = flatten_statuses(statuses, "truck_id", "ts_ms", "available").withColumns(
        {"first_seen_ms": F.col("ts_ms"), "reports": F.lit(1)}
    )
    return _build_merge_result(
        "status load", state, state.add(load, lambda: _merge_truck_reports(reports))
    )


def merge_published_demand(counts: DataFrame, table_dir: str, load: str) -> JobResult:
    """Merge a load of the live job's demand counts into the demand table, ahead of late-task corrections."""
    demand = demand_table(counts.sparkSession, table_dir)
    published = counts.withColumn("published_fleet", F.col("required_fleet"))
    return _build_merge_result(
        "published demand", demand, demand.add(load, lambda: published)
    )


def merge_late_tasks(late_tasks: DataFrame, table_dir: str, load: str) -> JobResult:
    """Add tasks that were dropped as late to their window counts, inserting any missing windows.

    Tasks are deduplicated across loads by tracking the ``seq`` of each merged task.
    """
    spark = late_tasks.sparkSession
    demand = demand_table(spark, table_dir)
    merged_tasks = AppendOnlyTable(
        spark, f"{table_dir}/late_tasks", _MERGED_TASKS_SCHEMA
    )

    def build_corrections() -> DataFrame:
        committed_tasks = merged_tasks.read(set(demand.loads) & set(merged_tasks.loads))
        merged_tasks.add(late_tasks.join(committed_tasks, "seq", "left_anti"), load)
        increments = {"published_fleet": F.lit(0), "required_fleet": F.lit(1)}
        return _sum_demand(merged_tasks.read([load]).withColumns(increments))

    return _build_merge_result(
        "late tasks", demand, demand.add(load, build_corrections)
    )


def run_count_merge(
    spark: SparkSession,
    supply_path: str,
    demand_path: str,
    table_dir: str,
    load: str,
    match: MatchRule = MatchRule(),
) -> JobResult:
    """Merge one stored load of supply and demand counts into the all-time totals."""
    supply = SUPPLY_COUNTS.read(spark, supply_path)
    demand = DEMAND_COUNTS.read(spark, demand_path)
    return merge_count_load(supply, demand, table_dir, load, match)


def run_status_merge(
    spark: SparkSession, statuses_path: str, table_dir: str, load: str
) -> JobResult:
    """Upsert one stored load of statuses into the truck state table."""
    return merge_status_load(TRUCK_STATUSES.read(spark, statuses_path), table_dir, load)


def run_demand_correction(
    spark: SparkSession,
    tasks_path: str,
    table_dir: str,
    window: WindowRule = WindowRule(),
) -> JobResult:
    """Update the demand table from a stored task feed, merging on-time counts first and then late tasks.

    Rerunning after the feed has grown adds only newly closed windows and new late tasks.
    """
    tasks = LOGISTIC_TASKS.read(spark, tasks_path)
    seq_range = "{} to {}".format(*tasks.agg(F.min("seq"), F.max("seq")).first())
    classified = classify_events(to_events(tasks, DEMAND), window)
    # Windows close in event-time order, so the latest published window serves as a high-water mark.
    published = (
        demand_table(spark, table_dir).unmerged().where(F.col("published_fleet") > 0)
    )
    (last_window_ms,) = published.agg(F.max("window_start_ms")).first()
    unpublished = (
        classified
        if last_window_ms is None
        else classified.where(F.col("window_start_ms") > last_window_ms)
    )
    merge_published_demand(
        get_final_counts(aggregate_events(unpublished), DEMAND),
        table_dir,
        f"on time {seq_range}",
    )
    return merge_late_tasks(
        classified.where(has_outcome(LATE)), table_dir, f"late {seq_range}"
    )


def split_by_arrival(feed: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split a stored feed into consecutive ``seq`` ranges with roughly equal row counts."""
    bounds = feed.approxQuantile(
        "seq", [i / num_loads for i in range(1, num_loads)], 0.01
    ) or [0] * (num_loads - 1)
    predicates = [
        F.lit(False),
        *(F.col("seq") <= F.lit(bound).cast("long") for bound in bounds),
        F.lit(True),
    ]
    return [
        feed.where(~up_to_lower & up_to_upper)
        for up_to_lower, up_to_upper in pairwise(predicates)
    ]


def compute_possible_tasks_incremental(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Merge the stored counts in ``num_loads`` loads and return each city's pair count and servable tasks."""
    table_dir = scratch_dir(spark, "totals")
    loads_by_side = [
        split_by_arrival(COUNT_TABLES[side].load(spark, data_dir), num_loads)
        for side in SIDES
    ]
    for load_index, (supply, demand) in enumerate(zip(*loads_by_side)):
        result = merge_count_load(supply, demand, table_dir, f"part-{load_index}")
    return result.table


def upsert_truck_state(
    spark: SparkSession, data_dir: str, num_loads: int = 2
) -> DataFrame:
    """Return each truck's latest report, first-seen time and report count after ``num_loads`` upserts."""
    table_dir = scratch_dir(spark, "truck-state")
    for load_index, statuses in enumerate(
        split_by_arrival(TRUCK_STATUSES.load(spark, data_dir), num_loads)
    ):
        result = merge_status_load(statuses, table_dir, f"part-{load_index}")
    return result.table


def merge_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per city and closed window, both as published and as corrected for late tasks."""
    corrected = run_demand_correction(
        spark, LOGISTIC_TASKS.path(data_dir), scratch_dir(spark, "demand")
    ).table
    published = F.col("published_fleet")
    change_type = F.when(published == F.col("required_fleet"), "unchanged").when(
        published == 0, "inserted"
    )
    return corrected.withColumn("correction", change_type.otherwise("updated"))


def _merge_truck_reports(reports: DataFrame) -> DataFrame:
    latest_report = F.max(
        F.struct("ts_ms", "seq", "available", "mileage", "city", "country")
    ).alias("newest")
    return (
        reports.groupBy("truck_id")
        .agg(
            latest_report,
            F.min("first_seen_ms").alias("first_seen_ms"),
            F.sum("reports").alias("reports"),
        )
        .select("truck_id", "newest.*", "first_seen_ms", "reports")
    )


def _sum_demand(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("published_fleet", "required_fleet"))
    return counts.groupBy("city", "window_start_ms").agg(
        *sums, F.max("ts_ms").alias("ts_ms")
    )


def _build_merge_result(
    job: str, table: VersionedTable | DeltaTable, applied: bool
) -> JobResult:
    return JobResult(job, table.read(), {"applied": applied, "loads": len(table.loads)})
