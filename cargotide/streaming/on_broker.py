"""Run the streaming pipeline on a message broker, with stages connected by topics of framed Avro records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.operators.feeds import DEMAND, SIDES, SUPPLY, to_counts
from cargotide.operators.rows import union_all
from cargotide.results import JobResult
from cargotide.rules import MatchRule, WindowRule
from cargotide.sources.brokers import Broker, KafkaBroker, read_properties
from cargotide.sources.frames import replace_schema_id
from cargotide.sources.tables import TOPIC_LOG
from cargotide.sources.topics import (
    DEFAULT_PARTITIONS,
    DEMAND_TOPIC,
    POSITION_TOPIC_NAME,
    SUPPLY_TOPIC,
    TOTALS_TOPIC,
    Topic,
    to_topic_records,
)
from cargotide.sources.workspace import materialize
from cargotide.streaming.chain import EVENT_TOPICS, build_decoded_feed
from cargotide.streaming.counting import counting_stage
from cargotide.streaming.matching import matching_stage, totals_table
from cargotide.streaming.offsets import SeenOffsets
from cargotide.streaming.runner import Publisher, Run, Stage, run_stages

COUNT_TOPICS = {SUPPLY: SUPPLY_TOPIC, DEMAND: DEMAND_TOPIC}
ALL_PARTS = (SUPPLY, DEMAND, "matching")


def run_on_broker(
    spark: SparkSession,
    broker: Broker,
    output_dir: str,
    run: Run,
    records_path: str | None = None,
    parts: Sequence[str] = ALL_PARTS,
    window: WindowRule = WindowRule(),
    match: MatchRule = MatchRule(),
    partitions: int = DEFAULT_PARTITIONS,
) -> JobResult:
    """Aggregate the status and task topics into the count topics, then match the counts and publish the totals.

    The three ``parts`` communicate only through topics, so each can be deployed independently. If ``records_path`` is
    set, three producers first publish the statuses, tasks and positions stored there. Each topic has ``partitions``
    partitions, each with its own event-time clock. Malformed statuses and tasks are quarantined in ``output_dir``.
    """
    if unknown_parts := set(parts) - set(ALL_PARTS):
        raise ValueError(
            f"the parts of the chain are {ALL_PARTS}, not {sorted(unknown_parts)}"
        )

    def read_counts(side: str) -> DataFrame:
        # A malformed count decodes to all-null fields, so the matching stage rejects it.
        topic = broker.resolve(COUNT_TOPICS[side])
        return to_counts(
            topic.decode(broker.subscribe(topic.name)).withColumnRenamed(
                "log_offset", "seq"
            ),
            side,
        )

    def build_publisher(topic: Topic) -> Publisher:
        value = broker.resolve(topic).encoded()
        return lambda batch, batch_id: broker.send(
            topic.name,
            to_topic_records(
                batch, topic.name, value, key="city", partitions=partitions
            ),
            batch_id,
        )

    producer_stages = (
        _producer_stages(TOPIC_LOG.stream(spark, records_path), broker, run)
        if records_path
        else []
    )
    decode_stages = []
    count_stages = []
    match_stages = []
    totals = totals_table(spark, output_dir)
    for side, topic in EVENT_TOPICS.items():
        if side in parts:
            stage, feed = build_decoded_feed(
                broker.subscribe(topic.name), broker.resolve(topic), output_dir, run
            )
            decode_stages.append(stage)
            count_stages.append(
                counting_stage(
                    feed,
                    side,
                    build_publisher(COUNT_TOPICS[side]),
                    run,
                    window,
                    partitions,
                )
            )
    if "matching" in parts:
        match_stages.append(
            matching_stage(
                union_all(map(read_counts, SIDES)),
                totals,
                build_publisher(TOTALS_TOPIC),
                run,
                match,
            )
        )
    metrics = run_stages(
        spark, run, producer_stages, decode_stages, count_stages, match_stages
    )
    return JobResult("chain on a broker", totals.read(), metrics)


def run_from_properties(
    spark: SparkSession,
    properties_path: str,
    output_dir: str,
    run: Run,
    records_path: str | None = None,
    parts: Sequence[str] = ALL_PARTS,
    window: WindowRule = WindowRule(),
    match: MatchRule = MatchRule(),
    partitions: int = DEFAULT_PARTITIONS,
) -> JobResult:
    """Run the producers and the pipeline against the broker and schema registry configured in a properties file."""
    broker = KafkaBroker(spark, read_properties(properties_path))
    return run_on_broker(
        spark, broker, output_dir, run, records_path, parts, window, match, partitions
    )


def _producer_stages(topic_log: DataFrame, broker: Broker, run: Run) -> list[Stage]:
    """Build one producer stage per raw topic, replacing the default schema ids in stored frames with the broker's."""
    value = F.col("msg_value")
    values_by_topic = {POSITION_TOPIC_NAME: value}
    for topic in EVENT_TOPICS.values():
        values_by_topic[topic.name] = replace_schema_id(
            value, [topic.schema_id], broker.resolve(topic).schema_id
        )

    def build_stage(topic_name: str) -> Stage:
        seen_offsets = SeenOffsets(
            topic_log.sparkSession, f"{run.state_dir}/{topic_name}_producer/offsets"
        )

        def send_batch(records: DataFrame, batch_id: int) -> dict:
            new_records = materialize(seen_offsets.unseen(records, batch_id))
            broker.send(
                topic_name,
                new_records.withColumn("msg_value", values_by_topic[topic_name]),
                batch_id,
            )
            return {
                "consumed": records.count(),
                "emitted": new_records.count(),
                "held": seen_offsets.remember(new_records, batch_id),
            }

        return Stage.per_batch(
            f"{topic_name}_producer",
            topic_log.where(F.col("topic") == topic_name),
            send_batch,
        )

    return [build_stage(topic_name) for topic_name in values_by_topic]
