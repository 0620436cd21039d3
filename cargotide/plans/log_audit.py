"""Audits of a topic log dump and producer receipts, to run before the dump is consumed or replayed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotide.functions.columns import all_not_null
from cargotide.functions.time import MINUTE_MS, floor_to, parse_iso_instant
from cargotide.operators.joins import fanout_join
from cargotide.operators.ordered import (
    OrderedGroups,
    lag_row,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from cargotide.operators.rows import union_all
from cargotide.sources.frames import HEADER_BYTES, is_framed, extract_schema_id
from cargotide.sources.tables import SEND_RECEIPTS, TOPIC_LOG
from cargotide.sources.topics import RECORD_ID_COLUMNS, TIMESTAMP_HEADER, last_header
from cargotide.sources.workspace import materialize

_PARTITION_COLUMNS = ["topic", "log_partition"]


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered and failed sends, the offset range and the share of topic deliveries for each partition."""
    delivered_offset = F.when(F.col("is_delivered"), F.col("log_offset"))
    topic_total = F.sum("delivered").over(Window.partitionBy("topic"))
    return (
        SEND_RECEIPTS.load(spark, data_dir)
        .select(
            "send_id", *RECORD_ID_COLUMNS, F.isnull("error_text").alias("is_delivered")
        )
        .distinct()
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count_if("is_delivered").alias("delivered"),
            F.count_if(~F.col("is_delivered")).alias("failed"),
            F.min(delivered_offset).alias("first_offset"),
            F.max(delivered_offset).alias("last_offset"),
        )
        .withColumn("topic_share", F.try_divide("delivered", topic_total))
    )


def frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts and sizes by topic, frame kind and schema id, including records without a valid frame."""
    value = F.col("msg_value")
    frame_kind = (
        F.when(value.isNull(), "no_value")
        .when(F.length(value) < HEADER_BYTES, "too_short")
        .when(is_framed(value), "framed")
        .otherwise("unframed")
    )
    records = TOPIC_LOG.load(spark, data_dir).select(
        *RECORD_ID_COLUMNS,
        frame_kind.alias("frame_kind"),
        F.when(is_framed(value), extract_schema_id(value)).alias("schema_id"),
        F.zeroifnull(F.length(value)).cast("long").alias("bytes"),
    )
    return (
        records.distinct()
        .groupBy("topic", "frame_kind", "schema_id")
        .agg(
            F.count("*").alias("records"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("max_bytes"),
        )
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log offsets that have a receipt but no record, a record but no receipt, or multiple receipts."""
    receipts = SEND_RECEIPTS.load(spark, data_dir).where(
        F.isnull("error_text") & all_not_null(*RECORD_ID_COLUMNS)
    )
    logged_ids = TOPIC_LOG.load(spark, data_dir).select(*RECORD_ID_COLUMNS)
    is_receipt = F.isnotnull("send_id")
    offset_stats = (
        union_all(
            [
                receipts.select(*RECORD_ID_COLUMNS, "send_id", "producer").distinct(),
                logged_ids,
            ]
        )
        .groupBy(*RECORD_ID_COLUMNS)
        .agg(
            F.bool_or(~is_receipt).alias("is_logged"),
            F.count_if(is_receipt).alias("receipts"),
            F.min("send_id").alias("send_id"),
            F.min_by("producer", "send_id").alias("producer"),
        )
    )
    problem = (
        F.when(~F.col("is_logged"), "missing_record")
        .when(F.col("receipts") == 0, "no_receipt")
        .when(F.col("receipts") > 1, "claimed_twice")
    )
    return offset_stats.select(
        *RECORD_ID_COLUMNS, problem.alias("problem"), "receipts", "send_id", "producer"
    ).where(F.isnotnull("problem"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges within each partition, with the timestamps of the adjacent records."""
    records = OrderedGroups.regular(
        _load_record_timestamps(spark, data_dir), _PARTITION_COLUMNS, "log_offset"
    )
    offset = F.col("log_offset")
    prev_offset = F.col("before.log_offset")
    return (
        records.scan(before=lag_row("log_offset", "ts_ms"))
        .rows.where(offset - prev_offset > 1)
        .select(
            *_PARTITION_COLUMNS,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing"),
            F.col("before.ts_ms").alias("before_ts_ms"),
            F.col("ts_ms").alias("after_ts_ms"),
        )
    )


def header_clock_skew(
    spark: SparkSession, data_dir: str, tolerance_ms: int = 1_000
) -> DataFrame:
    """Report the clock skew between producer ``Timestamp`` headers and record timestamps per topic and partition."""
    timestamp_header = last_header(TIMESTAMP_HEADER)
    records = TOPIC_LOG.load(spark, data_dir).select(
        *RECORD_ID_COLUMNS, "ts", timestamp_header.alias("stamp")
    )
    has_header = F.col("has_header")
    skew_ms = F.col("sent_ms") - F.unix_millis("ts")
    return (
        records.withColumns(
            {
                "has_header": F.isnotnull("stamp"),
                "stamp": F.col("stamp.value").cast("string"),
            }
        )
        .select(
            *RECORD_ID_COLUMNS,
            "ts",
            "has_header",
            parse_iso_instant(F.col("stamp")).alias("sent_ms"),
        )
        .distinct()
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.count_if(~has_header).alias("no_header"),
            F.count_if(has_header & F.isnull("sent_ms")).alias("bad_header"),
            F.count(skew_ms).alias("compared"),
            F.count_if(F.abs(skew_ms) > tolerance_ms).alias("skewed"),
            F.min(skew_ms).alias("min_skew_ms"),
            F.max(skew_ms).alias("max_skew_ms"),
        )
    )


def replay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's start offset for a complete replay from each minute in which its topic has records.

    Timestamps can be out of order, so ``records_to_read`` also includes ``older_records`` from before that minute.
    """
    by_offset_desc = OrderedGroups.regular(
        _load_record_timestamps(spark, data_dir),
        _PARTITION_COLUMNS,
        F.bitwise_not("log_offset"),
    )
    minute_stats = materialize(
        by_offset_desc.scan(
            left=running_count(),
            timed_left=running_sum(F.isnotnull("ts_ms").cast("int")),
        )
        .rows.groupBy(
            *_PARTITION_COLUMNS, floor_to("ts_ms", MINUTE_MS).alias("minute_ms")
        )
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("left").alias("left"),
            F.max("timed_left").alias("timed_left"),
            F.count("*").alias("records"),
        )
    )
    restart_points = (
        minute_stats.select("topic", "minute_ms")
        .where(F.isnotnull("minute_ms"))
        .distinct()
    )
    partition_minutes = fanout_join(
        minute_stats.select(*_PARTITION_COLUMNS).distinct(), restart_points, ["topic"]
    )
    by_minute_desc = OrderedGroups.regular(
        partition_minutes.join(
            minute_stats, [*_PARTITION_COLUMNS, "minute_ms"], "left"
        ),
        _PARTITION_COLUMNS,
        -F.col("minute_ms"),
        MINUTE_MS,
    )
    return by_minute_desc.scan(
        start_offset=running_min("first_offset"),
        to_read=running_max("left"),
        timed_to_read=running_max("timed_left"),
        needed=running_sum("records"),
    ).rows.select(
        *_PARTITION_COLUMNS,
        "minute_ms",
        "start_offset",
        F.zeroifnull("to_read").alias("records_to_read"),
        (F.zeroifnull("timed_to_read") - F.col("needed")).alias("older_records"),
    )


def _load_record_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        TOPIC_LOG.load(spark, data_dir)
        .select(*RECORD_ID_COLUMNS, F.unix_millis("ts").alias("ts_ms"))
        .distinct()
    )
