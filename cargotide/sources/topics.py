"""Topic definitions, and helpers for broker records in the ``topic_log`` table schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.time import format_iso_instant
from cargotide.sources.frames import Record, decode_frames, encode_frame
from cargotide.sources.schemas import Layout, decode_versioned_frames

# These three columns uniquely identify a record. Rows that share them are duplicates.
RECORD_ID_COLUMNS = ["topic", "log_partition", "log_offset"]
TIMESTAMP_HEADER = "Timestamp"
DEFAULT_PARTITIONS = 6


@dataclass(frozen=True)
class Topic:
    """A topic of framed Avro values. The schema IDs below are defaults; a schema registry assigns its own.

    Values are encoded as ``record`` under ``schema_id``. If ``versions`` is set, each value is decoded with the layout
    for its own schema ID.
    """

    name: str
    schema_id: int
    record: Record
    versions: Mapping[int, Layout | None] | None = None

    def encoded(self) -> Column:
        return encode_frame(self.record, self.schema_id)

    def decode(self, log_df: DataFrame) -> DataFrame:
        """Return this topic's records from ``log_df``, each with a ``verdict`` and the decoded fields."""
        topic_df = log_df.where(F.col("topic") == self.name)
        if self.versions is None:
            return decode_frames(topic_df, self.record, self.schema_id)
        return decode_versioned_frames(topic_df, self.record, self.versions)


_LOCATION = Record("BasicLocation", {"city": "string", "country": "string"})

STATUS_TOPIC = Topic(
    "trucks_status",
    100001,
    Record(
        "TruckStatus",
        {
            "truck_id": "string",
            "mileage": "double",
            "available": "boolean",
            "location": _LOCATION,
        },
    ),
)
TASK_TOPIC = Topic(
    "logistic_tasks",
    100002,
    Record("LogisticTask", {"task_id": "string", "city": "string"}),
)
SUPPLY_TOPIC = Topic(
    "available_trucks",
    100003,
    Record(
        "AvailableTrucks", {"fleet_size": "int", "city": "string", "country": "string"}
    ),
)
DEMAND_TOPIC = Topic(
    "aggregated_tasks",
    100004,
    Record("AggregatedTasks", {"required_fleet": "int", "city": "string"}),
)
TOTALS_TOPIC = Topic(
    "possible_tasks",
    100005,
    Record("PossibleTasks", {"number_of_tasks": "int", "city": "string"}),
)
# This topic's values are JSON text rather than framed Avro.
POSITION_TOPIC_NAME = "LOCATION"


def to_topic_records(
    df: DataFrame,
    topic: str,
    value: Column,
    key: str | None = None,
    stamped: bool = False,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Convert each row to a topic record, using ``ts_ms`` as its timestamp and ``seq`` as its offset.

    Offsets therefore preserve the input order. Equal keys hash to the same partition in every topic, and records
    without a key are distributed evenly. ``stamped`` adds the event time as a ``Timestamp`` header.
    """
    if partitions < 1:
        raise ValueError(f"a topic needs at least one partition, not {partitions}")
    headers = [header(TIMESTAMP_HEADER, format_iso_instant("ts_ms"))] if stamped else []
    return df.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key or "seq"), F.lit(partitions))
        .cast("int")
        .alias("log_partition"),
        F.col("seq").alias("log_offset"),
        F.timestamp_millis("ts_ms").alias("ts"),
        (F.col(key) if key else F.lit(None)).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        F.array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def header(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))


def last_header(name: str) -> Column:
    """Return the last entry of ``headers`` whose key exactly matches ``name``, or null if there is none."""
    return F.try_element_at(
        F.filter("headers", lambda entry: entry["key"] == name), F.lit(-1)
    )
