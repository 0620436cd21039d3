"""Alerts for demand counts with no matching supply count.

An outer join would produce every matching pair just to find the unmatched rows. This job only checks whether a demand
count falls in a time interval covered by its city's supply, so its cost stays linear however dense the feeds are.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.operators.feeds import (
    DEMAND,
    SIDES,
    SUPPLY,
    is_usable_count,
    is_side,
    stream_counts,
)
from cargotide.operators.matching import find_unmatched_demand
from cargotide.operators.rows import union_all
from cargotide.results import JobResult, compute_metrics
from cargotide.rules import MatchRule
from cargotide.sources.outputs import AppendOnlyTable, VersionedTable
from cargotide.sources.tables import DEMAND_COUNTS, SUPPLY_COUNTS
from cargotide.streaming.matching import match_watermark
from cargotide.streaming.runner import Run, Stage, run_stages, create_scratch_run

_PENDING_SCHEMA = "side string, seq bigint, ts_ms bigint, city string, trucks bigint"
_ALERTS_SCHEMA = "seq bigint, city string, ts_ms bigint, required_fleet bigint"


def run_unserved_alerts(
    spark: SparkSession,
    supply_path: str,
    demand_path: str,
    output_dir: str,
    run: Run,
    match: MatchRule = MatchRule(),
) -> JobResult:
    """Append each unmatched demand count to ``unserved_demand`` once the watermark of both feeds rules out a match.

    A demand count that arrives behind the watermark is late and raises no alert.
    """
    alerts_table = AppendOnlyTable(
        spark, f"{output_dir}/unserved_demand", _ALERTS_SCHEMA
    )
    pending_table = VersionedTable(
        spark, f"{run.state_dir}/unserved_demand/waiting", _PENDING_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> dict:
        is_new = F.isnotnull("is_new")
        event_time = F.col("ts_ms")
        (prev_watermark_ms,) = (
            pending_table.read().agg(match_watermark(is_usable_count(), match)).first()
        )
        combined_df = union_all(
            [pending_table.read(), batch_df.withColumn("is_new", F.lit(True))]
        )
        metrics = compute_metrics(
            combined_df,
            until_ms=match_watermark(is_usable_count(), match),
            consumed=F.count_if(is_new),
            rejected=F.count_if(~is_usable_count()),
            late=F.count_if(
                is_usable_count() & is_side(DEMAND) & (event_time < prev_watermark_ms)
            ),
            clock_ms=F.max(F.when(is_usable_count(), event_time)),
        )
        watermark_ms = metrics.pop("until_ms")
        supply_df, demand_df = (
            combined_df.where(is_usable_count() & is_side(side)) for side in SIDES
        )
        unmatched_df = find_unmatched_demand(
            demand_df.where(
                (event_time >= prev_watermark_ms) & (event_time < watermark_ms)
            ),
            supply_df,
            match.tolerance_ms,
        )
        alerts_table.add(
            unmatched_df.withColumnRenamed("trucks", "required_fleet"), batch_id
        )
        should_retain = (event_time >= watermark_ms) | (
            is_side(SUPPLY) & (event_time >= watermark_ms - match.tolerance_ms)
        )
        pending_table.apply(
            batch_id, lambda _: combined_df.where(is_usable_count() & should_retain)
        )
        return {
            **metrics,
            "emitted": alerts_table.read([batch_id]).count(),
            "held": pending_table.read().count(),
        }

    stage = Stage.per_batch(
        "unserved_demand", stream_counts(spark, supply_path, demand_path), process_batch
    )
    metrics = run_stages(spark, run, [stage])
    return JobResult("unserved demand", alerts_table.read(), metrics)


def unserved_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched demand counts that can no longer be matched by any supply count."""
    paths = SUPPLY_COUNTS.path(data_dir), DEMAND_COUNTS.path(data_dir)
    return run_unserved_alerts(
        spark, *paths, *create_scratch_run(spark, "unserved")
    ).table
