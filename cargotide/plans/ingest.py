"""Ingest raw messages into typed tables. Invalid messages are quarantined with a reason and never fail the job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import first_failure
from cargotide.functions.time import to_utc_date
from cargotide.operators.positions import parse_positions
from cargotide.operators.rows import union_all
from cargotide.results import JobResult
from cargotide.sources.quarantine import OUTCOME, verdict_counts, with_outcome
from cargotide.sources.schemas import decode_versioned_frames, load_registry_layouts
from cargotide.sources.tables import (
    DEMAND_COUNTS,
    LOCATION_MESSAGES,
    LOGISTIC_TASKS,
    SCHEMA_REGISTRY,
    STATUS_LOG,
    SUPPLY_COUNTS,
    TOPIC_LOG,
    TRUCK_STATUSES,
    Table,
    write_table,
)
from cargotide.sources.topics import STATUS_TOPIC, Topic
from cargotide.sources.workspace import scratch_dir

# Per feed, maps each rejection reason to a column that counting or matching requires. Checked in order.
REQUIRED_COLUMNS: Mapping[Table, Mapping[str, str]] = {
    TRUCK_STATUSES: {
        "no_time": "ts",
        "no_city": "location.city",
        "no_measure": "available",
    },
    LOGISTIC_TASKS: {"no_time": "ts", "no_city": "city"},
    SUPPLY_COUNTS: {"no_time": "ts", "no_city": "city", "no_measure": "fleet_size"},
    DEMAND_COUNTS: {"no_time": "ts", "no_city": "city", "no_measure": "required_fleet"},
}


def decode_topic_records(log: DataFrame, topic: Topic) -> DataFrame:
    """Decode a topic's records into partition, offset, timestamp, validation result and payload fields.

    Raw bytes are retained only for records that fail to decode.
    """
    return with_outcome(topic.decode(log.drop("msg_key", "headers")), "msg_value")


def run_topic_ingest(
    spark: SparkSession, topic: Topic, log_path: str, output_dir: str
) -> JobResult:
    """Decode one topic of a broker dump into a table of the same name, deduplicating by partition and offset."""
    records = decode_topic_records(TOPIC_LOG.read(spark, log_path), topic)
    deduplicated = records.dropDuplicates(["log_partition", "log_offset"])
    output_df = write_table(deduplicated, output_dir, topic.name, [OUTCOME])
    return JobResult(f"{topic.name} ingest", output_df, verdict_counts(output_df))


def run_versioned_status_ingest(
    spark: SparkSession, log_path: str, registry_path: str, output_dir: str
) -> JobResult:
    """Decode a status topic dump using each record's schema ID and write the deduplicated records to ``statuses``.

    The schema registry is read on every run, so new schema versions need no code change.
    """
    schema_versions = load_registry_layouts(SCHEMA_REGISTRY.read(spark, registry_path))
    decoded = decode_versioned_frames(
        STATUS_LOG.read(spark, log_path), STATUS_TOPIC.record, schema_versions
    )
    deduplicated = with_outcome(decoded, "msg_value").dropDuplicates(
        ["log_partition", "log_offset"]
    )
    output_df = write_table(deduplicated, output_dir, "statuses", [OUTCOME])
    return JobResult("versioned status ingest", output_df, verdict_counts(output_df))


def run_location_ingest(
    spark: SparkSession, messages_path: str, output_dir: str
) -> JobResult:
    """Parse position messages into the ``positions`` table, partitioned by outcome and UTC date."""
    parsed = parse_positions(LOCATION_MESSAGES.read(spark, messages_path)).drop(
        "ts", "location"
    )
    positions = with_outcome(parsed, "payload").withColumn("date", to_utc_date("ts_ms"))
    output_df = write_table(positions, output_dir, "positions", [OUTCOME, "date"])
    return JobResult("location ingest", output_df, verdict_counts(output_df))


def run_feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str
) -> JobResult:
    """Write the four typed feeds partitioned into valid and rejected rows, with row counts in ``verdicts``.

    All four schemas are validated before anything is written.
    """
    feeds = {table: table.load(spark, data_dir) for table in REQUIRED_COLUMNS}
    validation_results = []
    for table, feed in feeds.items():
        result = first_failure(
            **{
                reason: F.isnull(column)
                for reason, column in REQUIRED_COLUMNS[table].items()
            }
        )
        output_df = write_table(
            with_outcome(feed.withColumn("verdict", result)),
            output_dir,
            table.name,
            [OUTCOME],
        )
        validation_results.append(
            output_df.select(F.lit(table.name).alias("feed"), "verdict", "seq")
        )
    summary = (
        union_all(validation_results)
        .groupBy("feed", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    return JobResult("feed validation", write_table(summary, output_dir, "verdicts"))


def truck_status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every status record in the broker dump with its validation result and, if decodable, its fields."""
    result = run_topic_ingest(
        spark,
        STATUS_TOPIC,
        TOPIC_LOG.path(data_dir),
        scratch_dir(spark, "status-ingest"),
    )
    fields = "truck_id", "mileage", "available", "location.*"
    return result.table.select(
        "log_partition",
        "log_offset",
        F.unix_millis("ts").alias("ts_ms"),
        "verdict",
        *fields,
    )


def status_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's schema ID, validation result and fields for a status topic with mixed schema versions."""
    paths = STATUS_LOG.path(data_dir), SCHEMA_REGISTRY.path(data_dir)
    records = run_versioned_status_ingest(
        spark, *paths, scratch_dir(spark, "status-versions")
    ).table
    fields = "schema_id", "verdict", "truck_id", "mileage", "available", "location.*"
    return records.select(
        "log_partition", "log_offset", F.unix_millis("ts").alias("ts_ms"), *fields
    )


def location_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every position message with its validation result and, if valid, its truck ID and coordinates."""
    result = run_location_ingest(
        spark, LOCATION_MESSAGES.path(data_dir), scratch_dir(spark, "location-ingest")
    )
    return result.table.select(
        "seq", "ts_ms", "verdict", "truck_id", "latitude", "longitude"
    )


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and ``seq`` range per feed and validation result."""
    return run_feed_validation(spark, data_dir, scratch_dir(spark, "validation")).table
