"""The end-to-end streaming pipeline: statuses and tasks to windowed counts, then counts to servable tasks per city."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.operators.feeds import DEMAND, SIDES, SUPPLY, to_counts
from cargotide.results import JobResult
from cargotide.rules import MatchRule, WindowRule
from cargotide.sources.quarantine import accepted
from cargotide.sources.tables import LOGISTIC_TASKS, TOPIC_LOG, TRUCK_STATUSES
from cargotide.sources.topics import DEFAULT_PARTITIONS, STATUS_TOPIC, TASK_TOPIC, Topic
from cargotide.streaming.counting import count_table, counting_stage
from cargotide.streaming.feeds import ingest_stage
from cargotide.streaming.matching import changelog_table, joining_stage, totals_table
from cargotide.streaming.runner import Run, Stage, run_stages, create_scratch_run

EVENT_TOPICS = {SUPPLY: STATUS_TOPIC, DEMAND: TASK_TOPIC}


def run_chain(
    spark: SparkSession,
    statuses_path: str,
    tasks_path: str,
    output_dir: str,
    run: Run,
    window: WindowRule = WindowRule(),
    match: MatchRule = MatchRule(),
) -> JobResult:
    """Run both counting stages and the downstream matching stage that reads their output.

    Counts are written in window order, so they never arrive too late to match.
    """
    feeds = {
        SUPPLY: TRUCK_STATUSES.stream(spark, statuses_path),
        DEMAND: LOGISTIC_TASKS.stream(spark, tasks_path),
    }
    metrics = run_stages(
        spark,
        run,
        *_build_stage_tiers(spark, feeds, {}, output_dir, run, window, match)
    )
    return JobResult("chain", totals_table(spark, output_dir).read(), metrics)


def run_log_chain(
    spark: SparkSession,
    log_path: str,
    output_dir: str,
    run: Run,
    status_partitions: int = DEFAULT_PARTITIONS,
    task_partitions: int = DEFAULT_PARTITIONS,
    window: WindowRule = WindowRule(),
    match: MatchRule = MatchRule(),
) -> JobResult:
    """Run the pipeline on a growing dump of raw records, dropping duplicates and quarantining undecodable records.

    Each partition determines lateness from its own stream time, and a window closes once all partitions of its topic
    have passed it. Partitions may therefore be delivered in any order, but an idle partition stalls the counts.
    """
    log_df = TOPIC_LOG.stream(spark, log_path)
    decode_stages = {}
    feeds = {}
    for side, topic in EVENT_TOPICS.items():
        decode_stages[side], feeds[side] = build_decoded_feed(
            log_df, topic, output_dir, run
        )
    tiers = _build_stage_tiers(
        spark,
        feeds,
        {SUPPLY: status_partitions, DEMAND: task_partitions},
        output_dir,
        run,
        window,
        match,
    )
    metrics = run_stages(spark, run, list(decode_stages.values()), *tiers)
    return JobResult("log chain", totals_table(spark, output_dir).read(), metrics)


def build_decoded_feed(
    log_df: DataFrame, topic: Topic, output_dir: str, run: Run
) -> tuple[Stage, DataFrame]:
    """Return the stage that decodes one topic of ``log_df``, and a typed stream of its accepted records."""
    stage, table = ingest_stage(log_df, topic, output_dir, run)
    return stage, accepted(table.stream()).withColumnRenamed("log_offset", "seq")


def dispatch_end_to_end_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline over all stored statuses and tasks, and return the servable tasks per city."""
    paths = TRUCK_STATUSES.path(data_dir), LOGISTIC_TASKS.path(data_dir)
    return run_chain(spark, *paths, *create_scratch_run(spark, "chain")).table.select(
        "city", "number_of_tasks"
    )


def possible_tasks_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline over the broker dump, and return the servable tasks per city for closed windows."""
    partition_cols = (
        F.when(F.col("topic") == topic.name, F.col("log_partition"))
        for topic in EVENT_TOPICS.values()
    )
    partition_counts_df = (
        TOPIC_LOG.load(spark, data_dir)
        .select("topic", "log_partition")
        .distinct()
        .agg(*map(F.count, partition_cols))
    )
    result = run_log_chain(
        spark,
        TOPIC_LOG.path(data_dir),
        *create_scratch_run(spark, "log-chain"),
        *partition_counts_df.first()
    )
    return result.table.select("city", "number_of_tasks")


def _build_stage_tiers(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    partition_counts: Mapping[str, int],
    output_dir: str,
    run: Run,
    window: WindowRule,
    match: MatchRule,
) -> list[list[Stage]]:
    count_tables = {side: count_table(spark, output_dir, side) for side in SIDES}
    counting_stages = [
        counting_stage(
            feeds[side],
            side,
            count_tables[side].add,
            run,
            window,
            partition_counts.get(side),
        )
        for side in SIDES
    ]
    count_streams = (to_counts(count_tables[side].stream(), side) for side in SIDES)
    totals = totals_table(spark, output_dir)
    changelog = changelog_table(spark, output_dir)
    return [
        counting_stages,
        [joining_stage(*count_streams, totals, changelog.add, match)],
    ]
