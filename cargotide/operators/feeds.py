"""Normalize the typed feeds into the flat schemas used by the other operators.

*Events* are statuses and tasks: ``side, seq, ts_ms, message_id, city, country, active, messages``.
*Counts* are the messages of the two count feeds: ``side, seq, ts_ms, city, trucks``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import all_not_null
from cargotide.operators.rows import union_all
from cargotide.sources.tables import (
    DEMAND_COUNTS,
    LOGISTIC_TASKS,
    SUPPLY_COUNTS,
    TRUCK_STATUSES,
)

SUPPLY = "supply"
DEMAND = "demand"
SIDES = (SUPPLY, DEMAND)

EVENT_TABLES = {SUPPLY: TRUCK_STATUSES, DEMAND: LOGISTIC_TASKS}
COUNT_TABLES = {SUPPLY: SUPPLY_COUNTS, DEMAND: DEMAND_COUNTS}
COUNT_COLUMNS = {SUPPLY: "fleet_size", DEMAND: "required_fleet"}


def is_side(side: str) -> Column:
    return F.col("side") == side


def flatten_statuses(statuses: DataFrame, *required_cols: str) -> DataFrame:
    """Flatten statuses to expose ``ts_ms``, ``city`` and ``country``, dropping rows with nulls in ``required_cols``."""
    flattened = statuses.select(
        "seq",
        F.unix_millis("ts").alias("ts_ms"),
        "truck_id",
        "mileage",
        "available",
        "location.*",
    )
    return flattened.where(all_not_null(*required_cols))


def to_events(feed: DataFrame, side: str) -> DataFrame:
    """Convert statuses or tasks to events. A status is active if its truck is available; tasks are always active."""
    if side == SUPPLY:
        side_cols = (
            F.col("truck_id"),
            F.col("location.city"),
            F.col("location.country"),
            F.col("available"),
        )
    else:
        side_cols = (
            F.col("task_id"),
            F.col("city"),
            F.lit(None).cast("string"),
            F.lit(True),
        )
    return feed.select(
        F.lit(side).alias("side"),
        *_get_partition_columns(feed),
        "seq",
        F.unix_millis("ts").alias("ts_ms"),
        *(
            column.alias(name)
            for column, name in zip(
                side_cols, ("message_id", "city", "country", "active")
            )
        ),
        F.lit(1).cast("long").alias("messages"),
    )


def load_events(
    spark: SparkSession, data_dir: str, sides: Sequence[str] = SIDES
) -> DataFrame:
    return union_all(
        to_events(EVENT_TABLES[side].load(spark, data_dir), side) for side in sides
    )


def is_complete_event() -> Column:
    """Return whether an event has all fields required for counting. Incomplete events are rejected."""
    return all_not_null("ts_ms", "city", "active")


def is_countable_event() -> Column:
    """Return whether an event is complete and active. Only these events are counted and advance event time."""
    return is_complete_event() & F.col("active")


def to_counts(feed: DataFrame, side: str) -> DataFrame:
    """Convert count feed messages to the common count schema."""
    trucks = F.col(COUNT_COLUMNS[side]).cast("long").alias("trucks")
    ts_ms = F.unix_millis("ts").alias("ts_ms")
    return feed.select(
        F.lit(side).alias("side"),
        *_get_partition_columns(feed),
        "seq",
        ts_ms,
        "city",
        trucks,
    )


def is_usable_count() -> Column:
    """Return whether a count can be matched. ``least`` skips nulls, so null counts must be dropped before pairing."""
    return all_not_null("ts_ms", "city", "trucks")


def load_counts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the usable counts as ``[supply, demand]``."""
    return [
        to_counts(COUNT_TABLES[side].load(spark, data_dir), side).where(
            is_usable_count()
        )
        for side in SIDES
    ]


def stream_counts(spark: SparkSession, supply_path: str, demand_path: str) -> DataFrame:
    """Union both count feeds into a single unfiltered stream."""
    paths = zip(SIDES, (supply_path, demand_path))
    return union_all(
        to_counts(COUNT_TABLES[side].stream(spark, path), side) for side, path in paths
    )


def _get_partition_columns(feed: DataFrame) -> list[str]:
    """Return the topic partition column, if present. In topic feeds, ``seq`` is an offset within that partition."""
    return ["log_partition"] if "log_partition" in feed.columns else []
