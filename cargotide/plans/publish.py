"""Jobs that publish tables as broker records and archive statuses as Avro files.

Records are written to the ``records`` table with the topic log schema, so any job that reads a dump can read them
and :mod:`cargotide.streaming.on_broker` can forward them. Invalid rows are written to ``quarantine``.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import first_failure, is_not_true
from cargotide.functions.geo import has_valid_coordinates
from cargotide.functions.readings import format_location, scale_mileage
from cargotide.functions.time import to_utc_date
from cargotide.operators.positions import build_position_payload
from cargotide.operators.rows import union_all
from cargotide.results import JobResult
from cargotide.sources.avro_files import read_avro, write_avro
from cargotide.sources.folders import Folder
from cargotide.sources.frames import Record
from cargotide.sources.quarantine import is_ok
from cargotide.sources.tables import (
    CITIES,
    DEMAND_COUNTS,
    LOGISTIC_TASKS,
    SUPPLY_COUNTS,
    TRUCK_READINGS,
    TRUCK_STATUSES,
    write_table,
)
from cargotide.sources.topics import (
    DEFAULT_PARTITIONS,
    DEMAND_TOPIC,
    POSITION_TOPIC_NAME,
    STATUS_TOPIC,
    SUPPLY_TOPIC,
    TASK_TOPIC,
    TIMESTAMP_HEADER,
    to_topic_records,
    last_header,
)
from cargotide.sources.workspace import scratch_dir

# In hundredths of a kilometre. Larger readings are sensor faults and lose fractional precision as doubles.
MAX_RAW_MILEAGE = 1e15

ARCHIVED_STATUS = Record(
    "TruckStatus", {**STATUS_TOPIC.record.fields, "seq": "long", "ts_ms": "long"}
)
_ARCHIVE_COLUMN_NAMES = {"truck_id": "truckId", "ts_ms": "tsMs"}


def run_status_publish(
    spark: SparkSession,
    readings_path: str,
    cities_path: str,
    output_dir: str,
    topic: str = STATUS_TOPIC.name,
    partitions: int = DEFAULT_PARTITIONS,
) -> JobResult:
    """Publish deduplicated truck readings as statuses, with the city's country and the mileage in kilometres."""
    countries = CITIES.read(spark, cities_path).select("city", "country")
    verdict = first_failure(
        no_time=F.isnull("read_at"),
        no_truck_id=F.isnull("truck_id"),
        no_available=F.isnull("available"),
        bad_mileage=is_not_true(F.abs("raw_mileage") < MAX_RAW_MILEAGE),
        unknown_city=F.isnull("country"),
    )
    readings = TRUCK_READINGS.read(spark, readings_path).join(countries, "city", "left")
    statuses = _filter_valid_readings(readings, verdict, output_dir).withColumns(
        {
            "mileage": scale_mileage(F.col("raw_mileage")),
            "location": F.struct("city", "country"),
        }
    )
    records = to_topic_records(
        statuses, topic, STATUS_TOPIC.encoded(), stamped=True, partitions=partitions
    )
    return _publish("status publish", records, output_dir)


def run_task_publish(
    spark: SparkSession,
    tasks_path: str,
    output_dir: str,
    topic: str = TASK_TOPIC.name,
    partitions: int = DEFAULT_PARTITIONS,
) -> JobResult:
    """Publish each task row that has all required fields as a task message."""
    tasks = _quarantine_invalid_rows(
        _validate_required_fields(
            LOGISTIC_TASKS.read(spark, tasks_path), TASK_TOPIC.record
        ),
        output_dir,
    )
    records = to_topic_records(
        tasks, topic, TASK_TOPIC.encoded(), stamped=True, partitions=partitions
    )
    return _publish("task publish", records, output_dir)


def run_location_publish(
    spark: SparkSession,
    readings_path: str,
    output_dir: str,
    topic: str = POSITION_TOPIC_NAME,
    partitions: int = DEFAULT_PARTITIONS,
) -> JobResult:
    """Publish the coordinates of deduplicated truck readings as JSON position messages."""
    verdict = first_failure(
        no_time=F.isnull("read_at"),
        no_truck_id=F.isnull("truck_id"),
        bad_coordinates=is_not_true(has_valid_coordinates()),
    )
    readings = _filter_valid_readings(
        TRUCK_READINGS.read(spark, readings_path), verdict, output_dir
    )
    payload = build_position_payload(
        F.col("truck_id"), format_location(F.col("latitude"), F.col("longitude"))
    )
    return _publish(
        "location publish",
        to_topic_records(readings, topic, payload, partitions=partitions),
        output_dir,
    )


def run_counts_export(
    spark: SparkSession,
    supply_path: str,
    demand_path: str,
    output_dir: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> JobResult:
    """Publish both count feeds keyed by city and co-partitioned, so consumers can join them without repartitioning."""
    feeds = (
        (SUPPLY_TOPIC, SUPPLY_COUNTS.read(spark, supply_path)),
        (DEMAND_TOPIC, DEMAND_COUNTS.read(spark, demand_path)),
    )
    validated = union_all(
        _validate_required_fields(feed, topic.record).withColumn(
            "feed", F.lit(topic.name)
        )
        for topic, feed in feeds
    )
    counts = _quarantine_invalid_rows(validated, output_dir)
    records = union_all(
        to_topic_records(
            counts.where(F.col("feed") == topic.name),
            topic.name,
            topic.encoded(),
            "city",
            partitions=partitions,
        )
        for topic, _ in feeds
    )
    return _publish("counts export", records, output_dir)


def run_status_archive(
    spark: SparkSession, statuses_path: str, output_dir: str
) -> JobResult:
    """Write statuses to Avro, partitioned by UTC date. Fields are non-nullable, so rows with nulls are quarantined."""
    statuses = _quarantine_invalid_rows(
        _validate_required_fields(
            TRUCK_STATUSES.read(spark, statuses_path), STATUS_TOPIC.record
        ),
        output_dir,
    )
    archive_rows = statuses.select(
        *ARCHIVED_STATUS.fields, to_utc_date("ts_ms").alias("date")
    )
    write_avro(
        archive_rows.withColumnsRenamed(_ARCHIVE_COLUMN_NAMES),
        output_dir,
        "archive",
        ARCHIVED_STATUS.avro_schema(),
        ["date"],
    )
    return JobResult(
        "status archive", read_status_archive(spark, f"{output_dir}/archive")
    )


def read_status_archive(spark: SparkSession, path: str) -> DataFrame:
    archived = read_avro(spark, path, ARCHIVED_STATUS.avro_schema())
    renamed = archived.withColumnsRenamed(
        {avro_name: name for name, avro_name in _ARCHIVE_COLUMN_NAMES.items()}
    )
    return renamed.select(
        "seq", "ts_ms", "truck_id", "mileage", "available", "location.*"
    )


def truck_status_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialized value, timestamp header and decoded fields of each valid reading's status message."""
    paths = TRUCK_READINGS.path(data_dir), CITIES.path(data_dir)
    records = run_status_publish(
        spark, *paths, scratch_dir(spark, "status-publish")
    ).table
    fields = "truck_id", "mileage", "available", "location.*"
    return STATUS_TOPIC.decode(records).select(
        *_record_metadata_columns("reading_id"), *fields, *_header_and_value_columns()
    )


def logistic_task_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp header and serialized value of each valid task's message."""
    records = run_task_publish(
        spark, LOGISTIC_TASKS.path(data_dir), scratch_dir(spark, "task-publish")
    ).table
    return records.select(
        *_record_metadata_columns("seq"), *_header_and_value_columns()
    )


def location_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position message of each valid reading, with its two parsed JSON fields."""
    result = run_location_publish(
        spark, TRUCK_READINGS.path(data_dir), scratch_dir(spark, "location-publish")
    )
    payload = F.col("msg_value").cast("string")
    json_fields = F.json_tuple(payload, "truckId", "location").alias(
        "truck_id", "location"
    )
    return result.table.select(
        *_record_metadata_columns("reading_id"), json_fields, payload.alias("payload")
    )


def keyed_counts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, serialized value and event time of each exported supply and demand count."""
    paths = SUPPLY_COUNTS.path(data_dir), DEMAND_COUNTS.path(data_dir)
    return run_counts_export(
        spark, *paths, scratch_dir(spark, "counts-export")
    ).table.select(
        "topic",
        F.col("log_offset").alias("seq"),
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
        F.unix_millis("ts").alias("ts_ms"),
    )


def status_avro_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid statuses as Avro and return the rows read back from the archive."""
    return run_status_archive(
        spark, TRUCK_STATUSES.path(data_dir), scratch_dir(spark, "archive")
    ).table


def _validate_required_fields(feed: DataFrame, record_schema: Record) -> DataFrame:
    """Add ``ts_ms`` and a ``verdict`` naming the first null value: the timestamp or a field of ``record_schema``."""
    null_checks = {
        f"no_{path.rpartition('.')[2]}": F.isnull(path)
        for path, _ in record_schema.leaves()
    }
    return feed.withColumns(
        {
            "ts_ms": F.unix_millis("ts"),
            "verdict": first_failure(no_time=F.isnull("ts"), **null_checks),
        }
    )


def _quarantine_invalid_rows(validated: DataFrame, output_dir: str) -> DataFrame:
    """Write rows that failed validation to ``quarantine`` and return the valid rows."""
    write_table(validated.where(~is_ok()), output_dir, "quarantine")
    return validated.where(is_ok())


def _filter_valid_readings(
    readings: DataFrame, verdict: Column, output_dir: str
) -> DataFrame:
    valid_readings = _quarantine_invalid_rows(
        readings.withColumn("verdict", verdict), output_dir
    ).dropDuplicates(["reading_id"])
    return valid_readings.withColumns(
        {"seq": F.col("reading_id"), "ts_ms": F.unix_millis("read_at")}
    )


def _publish(job_name: str, records: DataFrame, output_dir: str) -> JobResult:
    """Append the records that are not in the output yet. The result's metrics count new records per partition.

    A record's offset is the id of its input row, so the write is idempotent: a rerun appends only the missing
    records, even after a failure or with additional input.
    """
    spark = records.sparkSession
    path = f"{output_dir}/records"
    new_records, existing_files = records, set()
    if any(Folder(spark, path).names()):
        published = spark.read.schema(records.schema).parquet(path)
        # Literal bounds enable Parquet predicate pushdown, skipping history outside this input's offset range.
        min_offset, max_offset = records.agg(
            F.min("log_offset"), F.max("log_offset")
        ).first()
        published_in_range = published.where(
            F.col("log_offset").between(F.lit(min_offset), F.lit(max_offset))
        )
        new_records = records.join(
            published_in_range, ["topic", "log_offset"], "left_anti"
        )
        existing_files = set(published.inputFiles())
    sorted_records = new_records.sortWithinPartitions(
        "topic", "log_partition", "log_offset"
    )
    sorted_records.write.mode("append").partitionBy("topic", "log_partition").parquet(
        path
    )
    all_records = spark.read.schema(records.schema).parquet(path)
    new_files = set(all_records.inputFiles()) - existing_files
    appended_records = (
        spark.read.schema(records.schema)
        .option("basePath", path)
        .parquet(*map(unquote, new_files))
    )
    partition_counts = sorted(
        appended_records.groupBy("topic", "log_partition").count().collect()
    )
    return JobResult(
        job_name,
        all_records,
        {f"{topic}/{partition}": count for topic, partition, count in partition_counts},
    )


def _record_metadata_columns(id_column: str) -> list[Column]:
    return [
        F.col("log_offset").alias(id_column),
        F.col("topic"),
        F.unix_millis("ts").alias("ts_ms"),
    ]


def _header_and_value_columns() -> list[Column]:
    timestamp_header = last_header(TIMESTAMP_HEADER)["value"].cast("string")
    return [
        timestamp_header.alias("header_value"),
        F.hex("msg_value").alias("value_hex"),
    ]
