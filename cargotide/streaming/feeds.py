"""Streaming jobs that clean, decode or enrich a feed for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import first_failure
from cargotide.functions.time import to_utc_date
from cargotide.operators.feeds import flatten_statuses
from cargotide.plans.ingest import decode_topic_records
from cargotide.results import JobResult, compute_metrics
from cargotide.sources.outputs import AppendOnlyTable, DatePartitionedTable
from cargotide.sources.quarantine import accepted, is_ok, with_outcome
from cargotide.sources.tables import CITIES, LOGISTIC_TASKS, TOPIC_LOG, TRUCK_STATUSES
from cargotide.sources.topics import TASK_TOPIC, Topic, to_topic_records
from cargotide.streaming.offsets import SeenOffsets
from cargotide.streaming.runner import (
    Run,
    Stage,
    append_to_table,
    run_stages,
    create_scratch_run,
)

RELAY_TOPIC_NAME = "available_statuses"
_RELAYED_STATUS_SCHEMA = "truck_id string, mileage double, country string"
_REQUESTS_SCHEMA = (
    f"{LOGISTIC_TASKS.schema}, ts_ms bigint, verdict string, outcome string, date date"
)


def run_status_relay(
    spark: SparkSession, statuses_path: str, output_dir: str, run: Run
) -> JobResult:
    """Publish the statuses of available trucks as records keyed by city, preserving their event time.

    Values are serialized as JSON because the Avro schema does not allow a null id, mileage or country.
    """
    statuses = flatten_statuses(
        TRUCK_STATUSES.stream(spark, statuses_path), "ts_ms", "city"
    ).where("available")
    value = F.to_json(F.struct("truck_id", "mileage", "country"))
    return append_to_table(
        to_topic_records(statuses, RELAY_TOPIC_NAME, value, key="city"),
        output_dir,
        "records",
        run,
    )


def parse_relayed_statuses(records: DataFrame) -> DataFrame:
    """Parse the relay's records into typed rows."""
    return records.select(
        F.col("log_offset").alias("seq"),
        F.col("msg_key").cast("string"),
        F.unix_millis("ts").alias("ts_ms"),
        F.inline(
            F.array(
                F.from_json(F.col("msg_value").cast("string"), _RELAYED_STATUS_SCHEMA)
            )
        ),
    )


def run_task_enrichment(
    spark: SparkSession, tasks_path: str, cities_path: str, output_dir: str, run: Run
) -> JobResult:
    """Enrich every task from the city directory and append it to ``enriched_tasks``, keyed by city."""
    city_attributes = "country", "number_of_citizens", "special_laws"
    city_lookup = CITIES.read(spark, cities_path).select(
        "city", F.lit(True).alias("listed"), *city_attributes
    )
    enriched = (
        LOGISTIC_TASKS.stream(spark, tasks_path)
        .join(city_lookup, "city", "left")
        .select(
            F.col("city").cast("binary").alias("msg_key"),
            "seq",
            F.unix_millis("ts").alias("ts_ms"),
            "task_id",
            "city",
            F.isnotnull("listed").alias("known_city"),
            *city_attributes,
        )
    )
    return append_to_table(enriched, output_dir, "enriched_tasks", run)


def ingest_stage(
    topic_log: DataFrame, topic: Topic, output_dir: str, run: Run
) -> tuple[Stage, AppendOnlyTable]:
    """Return a stage that deduplicates and decodes one topic's records, and its output table, named after the topic."""
    spark = topic_log.sparkSession
    records = decode_topic_records(topic_log, topic)
    table = AppendOnlyTable(spark, f"{output_dir}/{topic.name}", records.schema)
    seen_offsets = SeenOffsets(spark, f"{run.state_dir}/{topic.name}/offsets")

    def ingest_batch(batch: DataFrame, batch_id: int) -> dict:
        table.add(
            decode_topic_records(seen_offsets.unseen(batch, batch_id), topic), batch_id
        )
        written_rows = table.read([batch_id])
        state_row_count = seen_offsets.remember(written_rows, batch_id)
        return {
            "consumed": batch.count(),
            "held": state_row_count,
            **_compute_output_metrics(written_rows),
        }

    return (
        Stage.per_batch(
            topic.name, topic_log.where(F.col("topic") == topic.name), ingest_batch
        ),
        table,
    )


def run_live_ingest(
    spark: SparkSession, topic: Topic, log_path: str, output_dir: str, run: Run
) -> JobResult:
    """Decode one topic of a growing broker dump into a table named after it, quarantining malformed records.

    Duplicates are detected no matter how late they arrive.
    """
    stage, table = ingest_stage(
        TOPIC_LOG.stream(spark, log_path), topic, output_dir, run
    )
    metrics = run_stages(spark, run, [stage])
    return JobResult(topic.name, table.read(), metrics)


def run_task_dedup(
    spark: SparkSession, tasks_path: str, output_dir: str, run: Run
) -> JobResult:
    """Append each request's first occurrence to ``requests``, and quarantine tasks without an id, timestamp or city.

    The output table doubles as deduplication state: each micro-batch is anti-joined with the date partitions it
    touches. No task is ever dropped as late, and one producer's clock skew does not affect the others.
    """
    requests = DatePartitionedTable(spark, f"{output_dir}/requests", _REQUESTS_SCHEMA)
    dedup_keys = ["task_id", "ts_ms", "city"]

    def deduplicate_batch(tasks: DataFrame, batch_id: int) -> dict:
        earliest_aggs = F.min("seq").alias("seq"), F.min_by("ts", "seq").alias("ts")
        deduplicated = (
            tasks.where(is_ok())
            .groupBy(*dedup_keys, "date", "verdict")
            .agg(*earliest_aggs)
        )
        new_requests = deduplicated.join(
            requests.on_dates_of(tasks), dedup_keys, "left_anti"
        )
        requests.add(
            with_outcome(new_requests.unionByName(tasks.where(~is_ok()))), batch_id
        )
        return {
            "consumed": tasks.count(),
            **_compute_output_metrics(requests.read().where(F.col("load") == batch_id)),
        }

    validation_result = first_failure(
        no_task_id=F.isnull("task_id"), no_time=F.isnull("ts"), no_city=F.isnull("city")
    )
    derived_columns = {
        "ts_ms": F.unix_millis("ts"),
        "date": to_utc_date(F.unix_millis("ts")),
        "verdict": validation_result,
    }
    stage = Stage.per_batch(
        "requests",
        LOGISTIC_TASKS.stream(spark, tasks_path).withColumns(derived_columns),
        deduplicate_batch,
    )
    metrics = run_stages(spark, run, [stage])
    return JobResult("requests", requests.read(), metrics)


def available_statuses_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relay and return its parsed output: each status of an available truck that has a timestamp and a city."""
    return parse_relayed_statuses(
        run_status_relay(
            spark, TRUCK_STATUSES.path(data_dir), *create_scratch_run(spark, "relay")
        ).table
    )


def city_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every task with its city's country, population and special laws, which are null for an unknown city."""
    paths = LOGISTIC_TASKS.path(data_dir), CITIES.path(data_dir)
    return run_task_enrichment(
        spark, *paths, *create_scratch_run(spark, "enrichment")
    ).table.drop("msg_key")


def logistic_task_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successfully decoded, deduplicated task records from the broker dump."""
    result = run_live_ingest(
        spark,
        TASK_TOPIC,
        TOPIC_LOG.path(data_dir),
        *create_scratch_run(spark, "task-ingest"),
    )
    return accepted(result.table).select(
        "log_partition",
        "log_offset",
        F.unix_millis("ts").alias("ts_ms"),
        "task_id",
        "city",
    )


def task_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct request with the ``seq`` of one of its occurrences."""
    result = run_task_dedup(
        spark, LOGISTIC_TASKS.path(data_dir), *create_scratch_run(spark, "task-dedup")
    )
    return accepted(result.table).select(
        "task_id", F.unix_millis("ts").alias("ts_ms"), "city", "seq"
    )


def _compute_output_metrics(df: DataFrame) -> dict:
    return compute_metrics(
        df,
        emitted=F.count("*"),
        rejected=F.count_if(~is_ok()),
        clock_ms=F.max(F.unix_millis("ts")),
    )
