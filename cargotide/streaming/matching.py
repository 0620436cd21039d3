"""Match the supply and demand count streams to maintain each city's running total of servable tasks.

Counts read directly from the counting stages are ordered and unique per city and window, so a watermarked
stream-stream join matches them exactly. External counts can be late, duplicated or densely clustered. The standalone
job therefore classifies each count individually, which a watermark cannot do within a micro-batch, and aggregates
without materializing the pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import sum_if, total
from cargotide.operators.feeds import SIDES, is_usable_count, is_side, stream_counts
from cargotide.operators.joins import look_up
from cargotide.operators.matching import (
    bin_for_join,
    aggregate_city_totals,
    collapse_copies,
    with_pair_metrics,
)
from cargotide.operators.ordered import OrderedGroups, running_max
from cargotide.operators.partner_sums import compute_incremental_contributions
from cargotide.operators.rows import union_all, with_seq
from cargotide.operators.windows import COUNTED, LATE, REJECTED, has_outcome
from cargotide.results import JobResult, compute_metrics
from cargotide.rules import MatchRule
from cargotide.sources.outputs import AppendOnlyTable, DeltaTable, VersionedTable
from cargotide.sources.tables import DEMAND_COUNTS, SUPPLY_COUNTS
from cargotide.streaming.event_time import EVENT_TIME, format_duration, watermarked
from cargotide.streaming.runner import (
    MIN_LONG,
    Publisher,
    Run,
    Stage,
    run_stages,
    create_scratch_run,
)

_TOTALS_SCHEMA = "city string, pair_count bigint, number_of_tasks bigint, ts_ms bigint, new_pairs bigint"
_CHANGELOG_SCHEMA = "seq bigint, city string, number_of_tasks bigint, ts_ms bigint"
_PENDING_SCHEMA = "side string, log_partition int, city string, ts_ms bigint, trucks bigint, copies bigint, fate string"
# Number of hash buckets, and sequence numbers per bucket, used to assign seq to a micro-batch's changed totals.
_LANES, _LANE_SIZE = 1 << 8, 1 << 24
_MIN_TIMESTAMP_MS = -(1 << 62)


def totals_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table holding the latest total for each city."""
    return VersionedTable(spark, f"{output_dir}/totals", _TOTALS_SCHEMA)


def changelog_table(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """Return the changelog of published totals. For each city, the row with the highest ``seq`` supersedes the rest."""
    return AppendOnlyTable(spark, f"{output_dir}/changelog", _CHANGELOG_SCHEMA)


def match_watermark(condition: Column, match: MatchRule) -> Column:
    """Aggregate the counts satisfying ``condition`` into a watermark, before which a count can get no new matches."""
    max_event_times = (
        F.max(F.when(condition & is_side(side), F.col("ts_ms"))) for side in SIDES
    )
    slower_side_ms = F.least(
        *(F.coalesce(max_ms, F.lit(_MIN_TIMESTAMP_MS)) for max_ms in max_event_times)
    )
    return slower_side_ms - (match.lateness_ms + match.tolerance_ms)


def joining_stage(
    supply: DataFrame,
    demand: DataFrame,
    totals: VersionedTable,
    publish: Publisher,
    match: MatchRule,
) -> Stage:
    """Build a stage that joins the output of both counting stages, adds the pairs to ``totals`` and publishes changes."""
    # Add 1 ms because Spark drops rows exactly on the watermark, but a count exactly at the lateness limit must match.
    sides = (
        watermarked(counts.drop("seq"), match.lateness_ms + 1)
        for counts in (supply, demand)
    )
    left, right = bin_for_join(*sides, match.tolerance_ms)
    # The event-time range condition also lets Spark evict buffered counts from the join state.
    demand_time = F.col(f"demand_{EVENT_TIME}")
    tolerance = F.expr(f"INTERVAL {format_duration(match.tolerance_ms)}")
    within_tolerance = F.col(f"supply_{EVENT_TIME}").between(
        demand_time - tolerance, demand_time + tolerance
    )
    pairs = with_pair_metrics(
        left.join(right, ["city", "bin"]).where(within_tolerance)
    ).select(
        "city",
        F.lit(1).alias("pair_count"),
        F.col("servable").alias("number_of_tasks"),
        "ts_ms",
    )

    def add_batch(batch: DataFrame, batch_id: int) -> dict:
        if not totals.apply(batch_id, lambda current: _update_totals(current, batch)):
            # This batch was already applied to the totals, but it must still be consumed for the join to commit its state.
            batch.write.format("noop").mode("append").save()
        return _publish_changes(totals, publish, batch_id)

    # An inner join emits nothing when only the watermark advances, so state eviction can wait for the next input.
    return Stage.per_batch(
        "totals",
        pairs,
        add_batch,
        {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
    )


def matching_stage(
    counts: DataFrame,
    totals: VersionedTable,
    publish: Publisher,
    run: Run,
    match: MatchRule,
) -> Stage:
    """Build a stage that classifies supply and demand counts, adds their pairs to ``totals`` and publishes changes.

    For counts from topics, event time is tracked per ``log_partition``, and both sides must be co-partitioned by city.
    Each micro-batch writes only its own counts, so an idle side increases the state size but not the write cost.
    """
    pending_path = f"{run.state_dir}/totals/waiting"
    pending_table = DeltaTable(
        counts.sparkSession,
        pending_path,
        _PENDING_SCHEMA,
        lambda df: _filter_pending_counts(df, match),
    )
    if "log_partition" not in counts.columns:
        counts = counts.withColumn("log_partition", F.lit(0))

    def match_batch(batch: DataFrame, batch_id: int) -> dict:
        previous_counts = pending_table.unmerged(without=batch_id).where(
            has_outcome(COUNTED)
        )
        pending_table.add(
            batch_id, lambda: _classify_counts(previous_counts, batch, match)
        )
        classified_counts = pending_table.changes(batch_id)
        new_count_ms = F.when(
            has_outcome(COUNTED) & F.isnotnull("copies"), F.col("ts_ms")
        )
        metrics = compute_metrics(
            union_all([classified_counts, previous_counts.drop("copies")]),
            consumed=total("copies"),
            **{
                outcome: sum_if(has_outcome(outcome), "copies")
                for outcome in (REJECTED, LATE)
            },
            held=F.count_if(has_outcome(COUNTED)),
            eviction_ms=match_watermark(has_outcome(COUNTED), match),
            span_ms=F.array(F.min(new_count_ms), F.max(new_count_ms)),
        )
        new_counts = classified_counts.where(has_outcome(COUNTED))
        span_ms = metrics.pop("span_ms")
        totals.apply(
            batch_id,
            lambda current: _update_totals(
                current,
                compute_incremental_contributions(
                    new_counts, previous_counts, match.tolerance_ms, span_ms
                ),
            ),
        )
        return {**metrics, **_publish_changes(totals, publish, batch_id)}

    return Stage.per_batch("totals", counts, match_batch)


def run_matching(
    spark: SparkSession,
    supply_path: str,
    demand_path: str,
    output_dir: str,
    run: Run,
    match: MatchRule = MatchRule(),
) -> JobResult:
    """Maintain ``totals`` and their ``changelog`` from two count feeds, regardless of micro-batch boundaries.

    A count that lags its own feed by more than twice the tolerance plus the grace period is dropped as late.
    """
    totals = totals_table(spark, output_dir)
    changelog = changelog_table(spark, output_dir)
    stage = matching_stage(
        stream_counts(spark, supply_path, demand_path),
        totals,
        changelog.add,
        run,
        match,
    )
    metrics = run_stages(spark, run, [stage])
    return JobResult("matching", totals.read(), metrics)


def possible_tasks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's final total of servable tasks from the two count streams, and its latest pair's timestamp."""
    paths = SUPPLY_COUNTS.path(data_dir), DEMAND_COUNTS.path(data_dir)
    return run_matching(
        spark, *paths, *create_scratch_run(spark, "matching")
    ).table.select("city", "number_of_tasks", "ts_ms")


def _classify_counts(
    previous_counts: DataFrame, counts: DataFrame, match: MatchRule
) -> DataFrame:
    """Label a micro-batch's counts as rejected, late or counted in ``fate``, and collapse duplicates.

    The latest count per side and partition is never evicted, so ``previous_counts`` gives the max event time so far.
    """
    feed_keys = ["side", "log_partition"]
    seed_rows = (
        previous_counts.groupBy(*feed_keys)
        .agg(F.max("ts_ms").alias("tick_ms"))
        .withColumn("seq", F.lit(MIN_LONG))
    )
    new_counts = counts.withColumns(
        {"tick_ms": F.when(is_usable_count(), F.col("ts_ms")), "is_new": F.lit(True)}
    )
    with_max_time = OrderedGroups.of(
        union_all([seed_rows, new_counts]), feed_keys, ["seq"]
    ).scan(clock_ms=running_max("tick_ms"))
    is_late = F.col("clock_ms") - F.col("ts_ms") > match.lateness_ms
    outcome = (
        F.when(~is_usable_count(), REJECTED).when(is_late, LATE).otherwise(COUNTED)
    )
    return collapse_copies(
        with_max_time.rows.where("is_new").withColumn("fate", outcome),
        "fate",
        "log_partition",
    )


def _filter_pending_counts(stored_counts: DataFrame, match: MatchRule) -> DataFrame:
    """Return the counts that can still be matched: those at or after their partition's watermark."""
    counts = stored_counts.where(has_outcome(COUNTED))
    watermarks = counts.groupBy("log_partition").agg(
        match_watermark(F.lit(True), match).alias("settled_ms")
    )
    return look_up(counts, watermarks, ["log_partition"], salt_by="ts_ms").where(
        "ts_ms >= settled_ms"
    )


def _update_totals(totals: DataFrame, contributions: DataFrame) -> DataFrame:
    """Add ``contributions`` to ``totals``. ``new_pairs`` is null for unchanged cities."""
    combined = union_all(
        [
            totals.drop("new_pairs"),
            contributions.withColumn("new_pairs", F.col("pair_count")),
        ]
    )
    return aggregate_city_totals(combined, F.sum("new_pairs").alias("new_pairs"))


def _publish_changes(totals: VersionedTable, publish: Publisher, batch_id: int) -> dict:
    changed_totals = totals.read().where(F.isnotnull("new_pairs"))
    metrics = compute_metrics(
        changed_totals,
        pairs=total("new_pairs"),
        emitted=F.count("*"),
        clock_ms=F.max("ts_ms"),
    )
    if metrics["emitted"]:
        bucket_id = F.lit(batch_id * _LANES).cast("long") + F.pmod(
            F.hash("city"), F.lit(_LANES)
        )
        publish(with_seq(changed_totals, bucket_id, _LANE_SIZE, ["city"]), batch_id)
    return metrics
