"""Dead-letter recovery for valid records sent to the wrong topic or framed with an equivalent schema's id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import is_not_true
from cargotide.operators.joins import look_up, semi_join
from cargotide.results import JobResult
from cargotide.sources.frames import decode_frames, replace_schema_id, extract_schema_id
from cargotide.sources.outputs import AppendOnlyTable
from cargotide.sources.quarantine import is_ok
from cargotide.sources.schemas import get_record_layout, load_registry_layouts
from cargotide.sources.tables import SCHEMA_REGISTRY, TOPIC_LOG, write_table
from cargotide.sources.topics import RECORD_ID_COLUMNS, STATUS_TOPIC, TASK_TOPIC
from cargotide.sources.workspace import materialize, scratch_dir

TOPICS = STATUS_TOPIC, TASK_TOPIC


def run_recovery(
    spark: SparkSession, log_path: str, registry_path: str, output_dir: str
) -> JobResult:
    """Write status and task records that fail to decode in their own topic to ``dead_letters``, with an ``outcome``.

    A record is ``recovered`` if it decodes for either topic after reframing with that topic's schema id, or
    ``already_there`` if that topic has an identical value. The rest are ``unrecoverable`` and keep their raw bytes.
    Recovered records are appended to ``records`` idempotently, with their key, timestamp, headers, partition,
    offset and ``source_topic``.
    """
    log = TOPIC_LOG.read(spark, log_path).where(
        F.col("topic").isin(*(topic.name for topic in TOPICS))
    )
    is_valid = (F.col("target_topic") == F.col("topic")) & (
        F.col("target_value") == F.col("msg_value")
    )
    log_with_targets = _with_recovery_targets(
        log, SCHEMA_REGISTRY.read(spark, registry_path)
    )
    dead_letters = materialize(
        log_with_targets.where(is_not_true(is_valid)).dropDuplicates(RECORD_ID_COLUMNS)
    )

    join_keys = ["target_topic", "target_value"]
    logged_values = log.select("topic", "msg_value", "log_offset").toDF(
        *join_keys, "log_offset"
    )
    existing_targets = (
        semi_join(logged_values, dead_letters.select(*join_keys), salt_by="log_offset")
        .select(*join_keys)
        .distinct()
    )
    joined = look_up(
        dead_letters,
        existing_targets.withColumn("outcome", F.lit("already_there")),
        join_keys,
        salt_by="log_offset",
    )
    outcome = F.when(F.isnull("target_topic"), "unrecoverable").otherwise(
        F.coalesce("outcome", F.lit("recovered"))
    )
    dead_letter_table = write_table(
        joined.withColumn("outcome", outcome), output_dir, "dead_letters", ["outcome"]
    )

    records_table = AppendOnlyTable(
        spark, f"{output_dir}/records", f"{TOPIC_LOG.schema}, source_topic string"
    )
    recovered = dead_letter_table.where(F.col("outcome") == "recovered").withColumns(
        {
            "source_topic": F.col("topic"),
            "topic": F.col("target_topic"),
            "msg_value": F.col("target_value"),
        }
    )
    new_records = recovered.join(
        records_table.read(),
        ["source_topic", "log_partition", "log_offset"],
        "left_anti",
    )
    records_table.add(new_records, len(records_table.loads))
    outcome_counts = sorted(
        dead_letter_table.groupBy("topic", "outcome").count().collect()
    )
    return JobResult(
        "recovery",
        dead_letter_table,
        {f"{topic}/{outcome}": count for topic, outcome, count in outcome_counts},
    )


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dead letter in the topic log dump with its recovery outcome, target topic and reframed value."""
    paths = TOPIC_LOG.path(data_dir), SCHEMA_REGISTRY.path(data_dir)
    dead_letters = run_recovery(spark, *paths, scratch_dir(spark, "recovery")).table
    return dead_letters.select(
        *RECORD_ID_COLUMNS,
        "outcome",
        "target_topic",
        F.hex("target_value").alias("value_hex"),
    )


def _with_recovery_targets(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the ``target_topic`` whose schema decodes a record and the reframed ``target_value``, or nulls if none."""
    layouts = load_registry_layouts(registry)
    null_target = F.lit(None).cast("struct<target_topic: string, target_value: binary>")
    records = log.withColumns({"original": F.col("msg_value"), "target": null_target})
    for topic in TOPICS:
        equivalent_ids = [
            schema_id
            for schema_id, layout in layouts.items()
            if layout == get_record_layout(topic.record)
        ]
        if not equivalent_ids:
            continue
        original_value = F.when(
            extract_schema_id(F.col("original")).isin(*equivalent_ids),
            F.col("original"),
        )
        reframed = records.withColumn(
            "msg_value",
            replace_schema_id(original_value, equivalent_ids, topic.schema_id),
        )
        candidate_target = F.struct(
            F.lit(topic.name).alias("target_topic"),
            F.col("msg_value").alias("target_value"),
        )
        decoded = decode_frames(reframed, topic.record, topic.schema_id)
        records = decoded.withColumn(
            "target", F.when(is_ok(), candidate_target).otherwise(F.col("target"))
        ).select(*records.columns)
    return records.withColumn("msg_value", F.col("original")).select(
        *log.columns, "target.*"
    )
