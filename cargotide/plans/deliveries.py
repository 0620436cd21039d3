"""Per-delivery volume, idle time and lag metrics for the three live feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import total
from cargotide.functions.time import floor_to
from cargotide.operators.joins import look_up
from cargotide.operators.ordered import OrderedGroups, running_max, running_min
from cargotide.operators.rows import union_all
from cargotide.sources.tables import (
    FEED_DELIVERIES,
    LOCATION_MESSAGES,
    LOGISTIC_TASKS,
    TRUCK_STATUSES,
)
from cargotide.sources.workspace import materialize

# Maps each feed to the column of the deliveries table that holds its end offset.
OFFSET_COLUMNS = {
    TRUCK_STATUSES: "status_seq",
    LOGISTIC_TASKS: "task_seq",
    LOCATION_MESSAGES: "position_seq",
}
SEQ_BUCKETS = 1 << 14
_MAX_SEQ = (1 << 63) - 1


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, idle time and event-time lag per feed and delivery.

    Each message is assigned to the first delivery whose offset covers its ``seq``, or to the last if none does.
    ``silent_ms`` is the time since the feed last delivered a message, and ``lag_ms`` is the delivery time minus the
    feed's latest event time. Both are null before its first message. A join of two feeds must retain state for as long
    as either one lags.
    """
    deliveries = FEED_DELIVERIES.load(spark, data_dir).withColumn(
        "delivered_ms", F.unix_millis("delivered_at")
    )
    last_delivery_no = deliveries.agg(F.max("delivery_no")).first()[0]
    feed_dfs = []
    for table, offset_col in OFFSET_COLUMNS.items():
        end_offset = F.when(
            F.col("delivery_no") == F.lit(last_delivery_no), _MAX_SEQ
        ).otherwise(F.col(offset_col))
        offsets = deliveries.select(
            "delivery_no",
            "delivered_ms",
            end_offset.alias("seq"),
            F.lit(0).alias("messages"),
        )
        counts = _preaggregate_seq_ranges(
            table.load(spark, data_dir),
            deliveries.select(F.col(offset_col).alias("seq")),
        )
        feed_dfs.append(
            union_all([offsets, counts]).withColumn("feed", F.lit(table.name))
        )
    by_seq_desc = OrderedGroups.of(
        materialize(union_all(feed_dfs)), ["feed"], [F.bitwise_not("seq"), "messages"]
    )
    delivery_stats = materialize(
        by_seq_desc.scan(arrival=running_min("delivery_no"))
        .rows.where(F.isnotnull("arrival"))
        .groupBy("feed", F.coalesce("delivery_no", "arrival").alias("delivery_no"))
        .agg(
            total("messages").alias("messages"),
            *(F.max(name).alias(name) for name in ("delivered_ms", "ts_ms"))
        )
    )
    received_ms = F.when(F.col("messages") > 0, F.col("delivered_ms"))
    by_delivery = OrderedGroups.regular(delivery_stats, ["feed"], "delivery_no")
    return by_delivery.scan(
        heard_ms=running_max(received_ms), clock_ms=running_max("ts_ms")
    ).rows.select(
        "feed",
        "delivery_no",
        "delivered_ms",
        "messages",
        (F.col("delivered_ms") - F.col("heard_ms")).alias("silent_ms"),
        (F.col("delivered_ms") - F.col("clock_ms")).alias("lag_ms"),
    )


def _preaggregate_seq_ranges(feed: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Return ``seq, messages, ts_ms``, pre-aggregating map-side each ``seq`` bucket that contains no end offset."""
    min_offset, max_offset = (
        seq or 0 for seq in end_offsets.agg(F.min("seq"), F.max("seq")).first()
    )
    bucket = floor_to("seq", max(1, (max_offset - min_offset) // SEQ_BUCKETS)).alias(
        "stretch"
    )
    clamped_seq = F.least(
        F.greatest("seq", F.lit(min_offset)), F.lit(min(max_offset + 1, _MAX_SEQ))
    )
    messages = feed.withColumn("seq", clamped_seq).select("seq", "ts", bucket)
    boundary_buckets = end_offsets.select(
        bucket, F.lit(True).alias("is_divided")
    ).distinct()
    return (
        look_up(messages, boundary_buckets, ["stretch"], salt_by="ts")
        .groupBy(
            F.when(F.col("is_divided"), F.col("seq"))
            .otherwise(F.col("stretch"))
            .alias("seq")
        )
        .agg(F.count("*").alias("messages"), F.max(F.unix_millis("ts")).alias("ts_ms"))
    )
