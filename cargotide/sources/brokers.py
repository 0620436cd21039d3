"""Read and write Kafka topics, with schema registry support."""

import base64
import json
import re
from collections.abc import Mapping
from dataclasses import replace
from pathlib import Path
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.sources.schemas import get_record_layout, parse_layout
from cargotide.sources.topics import Topic, header, last_header

# Spark's Kafka sink cannot set a record's timestamp, so event time is stored in this header, in epoch milliseconds.
EVENT_TIME_HEADER = "EventTime"
REGISTRY_TIMEOUT_SECONDS = 30

# Schema registry properties, and properties that Spark manages itself and rejects as options.
_NON_CLIENT_PROPERTY_PATTERN = re.compile(
    r"(schema\.registry|basic\.auth)\..*|(key|value)\.(de)?serializer"
    r"|application\.id|group\.id|auto\.offset\.reset|enable\.auto\.commit"
)


class Broker(Protocol):
    """A message broker interface. Records are produced and consumed as rows with the ``topic_log`` schema."""

    def resolve(self, topic: Topic) -> Topic:
        """Return the topic with the schema ids that its values use on this broker."""

    def subscribe(self, topic: str) -> DataFrame:
        """Return a stream of the topic's records, starting from the earliest offset."""

    def send(self, topic: str, records: DataFrame, batch_id: int) -> None:
        """Append the records of one micro-batch to the topic."""


class KafkaBroker:
    """Requires Spark's ``spark-sql-kafka`` package. Delivery is at-least-once: retried batches can create duplicates."""

    def __init__(self, spark: SparkSession, properties: Mapping[str, str]) -> None:
        if not properties.get("bootstrap.servers"):
            raise ValueError("the properties name no bootstrap.servers")
        self._spark, self._properties = spark, properties
        self.options = {
            f"kafka.{key}": value
            for key, value in properties.items()
            if value and not _NON_CLIENT_PROPERTY_PATTERN.fullmatch(key)
        }

    def resolve(self, topic: Topic) -> Topic:
        """Fetch all versions of the topic's subject and select a matching writer schema, registering it if needed."""
        if not self._properties.get("schema.registry.url"):
            return topic
        endpoint = f"subjects/{quote(topic.name, safe='')}-value/versions"
        try:
            version_numbers = self._ask_registry(endpoint)
        except HTTPError as error:
            if error.code != 404:
                raise
            version_numbers = []
        responses = (
            self._ask_registry(f"{endpoint}/{version}") for version in version_numbers
        )
        versions = {
            response["id"]: parse_layout(response["schema"]) for response in responses
        }
        writer_layout = get_record_layout(topic.record)
        if writer_layout not in versions.values():
            versions[
                self._ask_registry(
                    endpoint, {"schema": json.dumps(topic.record.avro_schema())}
                )["id"]
            ] = writer_layout
        writer_schema_id = max(
            schema_id
            for schema_id, layout in versions.items()
            if layout == writer_layout
        )
        return replace(topic, schema_id=writer_schema_id, versions=versions)

    def subscribe(self, topic: str) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(**self.options)
        return from_kafka(
            reader.options(
                subscribe=topic, startingOffsets="earliest", includeHeaders=True
            ).load()
        )

    def send(self, topic: str, records: DataFrame, batch_id: int) -> None:
        to_kafka(records).write.format("kafka").options(
            **self.options, topic=topic
        ).save()

    def _ask_registry(self, endpoint: str, body: dict | None = None) -> dict | list:
        request = Request(
            f"{self._properties['schema.registry.url'].rstrip('/')}/{endpoint}"
        )
        if body is not None:
            request.data = json.dumps(body).encode()
            request.add_header("Content-Type", "application/json")
        if user_info := self._properties.get("basic.auth.user.info"):
            request.add_unredirected_header(
                "Authorization",
                f"Basic {base64.b64encode(user_info.encode()).decode()}",
            )
        with urlopen(request, timeout=REGISTRY_TIMEOUT_SECONDS) as response:
            return json.load(response)


def read_properties(path: str) -> dict[str, str]:
    """Parse the ``key=value`` lines of a client properties file. Supports backslash line continuations."""
    text = re.sub(r"\\\n[ \t]*", "", Path(path).read_text("utf-8"))
    return dict(
        re.findall(
            r"^[ \t]*([^\s#!=:][^\s=:]*)[ \t]*[=:][ \t]*(.*?)[ \t]*$",
            text,
            re.MULTILINE,
        )
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the schema of Spark's Kafka sink.

    Records with the same key are sent in order by one task, and Kafka assigns them the same partition as for any other
    producer. Records with a null key are not shuffled: each task sends its own in order.
    """
    event_time = header(EVENT_TIME_HEADER, F.unix_millis("ts").cast("string"))
    is_keyed = F.isnotnull("msg_key")
    return (
        records.where(is_keyed)
        .repartition("msg_key")
        .union(records.where(~is_keyed))
        .sortWithinPartitions("log_partition", "log_offset")
        .select(
            F.when(~is_keyed, F.col("log_partition")).alias("partition"),
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            F.coalesce(
                F.array_append("headers", event_time), F.array(event_time)
            ).alias("headers"),
        )
    )


def from_kafka(consumed: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, falling back to the Kafka timestamp if there is no event-time header."""
    event_time = last_header(EVENT_TIME_HEADER)
    header_timestamp = F.timestamp_millis(
        event_time["value"].cast("string").try_cast("long")
    )
    return consumed.select(
        "topic",
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.when(event_time.isNull(), F.col("timestamp"))
        .otherwise(header_timestamp)
        .alias("ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "headers",
    )
