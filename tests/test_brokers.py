"""Tests for the broker-backed pipeline. No network access: hosts, credentials and registry responses are all fake."""

import io
import json
from dataclasses import replace
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from cargotide.plans.backfill import dispatch_end_to_end_backfill
from cargotide.sources import brokers
from cargotide.sources.brokers import KafkaBroker, from_kafka, read_properties, to_kafka
from cargotide.sources.outputs import AppendOnlyTable
from cargotide.sources.tables import TOPIC_LOG
from cargotide.sources.topics import TASK_TOPIC, TOTALS_TOPIC
from cargotide.streaming import on_broker
from cargotide.streaming.on_broker import ALL_PARTS, run_from_properties, run_on_broker
from cargotide.streaming.runner import Run
from tests.comparison import rows
from tests.tables import frame, record

PROPERTIES = """
# A made-up secured cluster.
application.id=counter
bootstrap.servers = broker.example:9092
security.protocol: SASL_SSL
sasl.jaas.config=example.LoginModule required \\
    username='nobody' password='a=b';
client.id=
value.serializer=example.Serializer
schema.registry.url=https://registry.example/
basic.auth.user.info=nobody:nothing
"""


class FolderBroker:
    """Fake broker that stores each topic's records in its own directory."""

    def __init__(self, spark, topics_dir: str) -> None:
        self._spark, self._topics_dir = spark, topics_dir

    def log(self, topic: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self._spark, f"{self._topics_dir}/{topic}", TOPIC_LOG.schema
        )

    def resolve(self, topic):
        return topic

    def subscribe(self, topic: str):
        return self.log(topic).stream()

    def send(self, topic: str, records_df, batch_id: int) -> None:
        self.log(topic).add(records_df, batch_id)


@pytest.fixture
def broker(spark, tmp_path) -> FolderBroker:
    return FolderBroker(spark, str(tmp_path / "topics"))


@pytest.fixture
def kafka(spark, tmp_path) -> KafkaBroker:
    (tmp_path / "secured.properties").write_text(PROPERTIES)
    return KafkaBroker(spark, read_properties(str(tmp_path / "secured.properties")))


@pytest.fixture
def registry(monkeypatch):
    """Mock the schema registry and return its captured requests and its queue of responses or HTTP error codes."""
    requests, responses = [], []

    def mock_urlopen(request, timeout):
        requests.append(request)
        if isinstance(responses[0], int):
            raise HTTPError(request.full_url, responses.pop(0), "", None, None)
        return io.BytesIO(json.dumps(responses.pop(0)).encode())

    monkeypatch.setattr(brokers, "urlopen", mock_urlopen)
    return requests, responses


def test_only_client_settings_are_passed_to_kafka(kafka):
    assert kafka.options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": "example.LoginModule required username='nobody' password='a=b';",
    }


def test_bootstrap_servers_are_required(spark):
    with pytest.raises(ValueError, match="no bootstrap.servers"):
        KafkaBroker(spark, {"bootstrap.servers": ""})


def test_resolve_selects_matching_writer_schema_and_decodes_all_versions(
    spark, tables, kafka, registry
):
    def make_schema_version(schema_id: int, *field_names: str) -> dict:
        fields = [
            {"name": name, "type": {"type": "string", "hint": "x"}, "doc": ""}
            for name in field_names
        ]
        return {
            "id": schema_id,
            "schema": json.dumps(
                {"type": "record", "name": "other.Name", "fields": fields}
            ),
        }

    requests, responses = registry
    responses += [
        [1, 2],
        make_schema_version(7, "taskId", "city"),
        make_schema_version(9, "city", "note", "taskId"),
    ]
    topic = kafka.resolve(TASK_TOPIC)
    assert topic.schema_id == 7
    assert (
        requests[2].full_url
        == "https://registry.example/subjects/logistic_tasks-value/versions/2"
    )
    assert requests[0].get_header("Authorization") == "Basic bm9ib2R5Om5vdGhpbmc="
    values = (
        frame(7, "old", "A"),
        frame(9, "B", "", "new"),
        frame(10, "unheard of", "C"),
    )
    tables.add(
        "topic_log", [{"topic": topic.name, "msg_value": value} for value in values]
    )
    decoded = rows(
        topic.decode(TOPIC_LOG.load(spark, tables.dir)),
        "schema_id",
        "verdict",
        "task_id",
        "city",
    )
    assert decoded == [
        (7, "ok", "old", "A"),
        (9, "ok", "new", "B"),
        (10, "unknown_schema", None, None),
    ]


@pytest.mark.parametrize(
    "known",
    [[404], [[1], {"id": 9, "schema": json.dumps(TOTALS_TOPIC.record.avro_schema())}]],
)
def test_resolve_registers_schema_missing_from_subject(kafka, registry, known):
    requests, responses = registry
    responses += [*known, {"id": 8}]
    assert kafka.resolve(TASK_TOPIC).schema_id == 8
    assert (
        json.loads(json.loads(requests[-1].data)["schema"])
        == TASK_TOPIC.record.avro_schema()
    )


@pytest.mark.parametrize("answers", [[401], [404, 409]])
def test_resolve_propagates_registry_http_errors(kafka, registry, answers):
    registry[1].extend(answers)
    with pytest.raises(HTTPError):
        kafka.resolve(TASK_TOPIC)


def test_kafka_round_trip_preserves_event_time(spark, tables):
    tables.add(
        "topic_log",
        [
            record("logistic_tasks", 2, offset, ts)
            for offset, ts in ((2, -5), (1, 7), (3, None))
        ],
    )
    sent_df = to_kafka(TOPIC_LOG.load(spark, tables.dir))
    assert sent_df.columns == ["partition", "key", "value", "headers"]
    consumed_df = sent_df.withColumns(
        {
            "topic": F.lit("t"),
            "offset": F.lit(0),
            "timestamp": F.timestamp_millis(F.lit(999)),
        }
    )
    assert [
        row[0] for row in from_kafka(consumed_df).select(F.unix_millis("ts")).collect()
    ] == [7, -5, None]
    no_headers_df = consumed_df.withColumn("headers", F.slice("headers", 1, 0))
    assert [
        row[0]
        for row in from_kafka(no_headers_df).select(F.unix_millis("ts")).collect()
    ] == [999] * 3


def test_single_partition_pipeline_matches_backfill(
    spark, awkward, tables, broker, output_dir, run
):
    supply_messages = [
        (row, row["location"]["city"])
        for row in awkward.rows["truck_statuses"]
        if row["available"] and row["location"]
    ]
    demand_messages = [(row, row["city"]) for row in awkward.rows["logistic_tasks"]]
    for topic, messages in (
        ("trucks_status", supply_messages),
        ("logistic_tasks", demand_messages),
    ):
        tables.add(
            "topic_log",
            [
                record(topic, 0, row["seq"], row["ts"], city)
                for row, city in messages
                if city is not None
            ],
        )
    tables.add(
        "topic_log", [{**record("trucks_status", 0, 0, 10**9), "msg_value": b"damaged"}]
    )
    totals_df = run_on_broker(
        spark, broker, output_dir, run, tables.path("topic_log"), partitions=1
    ).table
    assert rows(totals_df, "city", "number_of_tasks") == rows(
        dispatch_end_to_end_backfill(spark, awkward.dir)
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/trucks_status").where(
        "outcome = 'quarantined'"
    )
    assert rows(quarantined_df, "msg_value", "verdict") == [(b"damaged", "bad_frame")]


def test_counts_delayed_partition_and_ignores_duplicates(
    spark, tables, broker, tmp_path, output_dir, run, monkeypatch
):
    monkeypatch.setattr(on_broker, "KafkaBroker", lambda *_: broker)
    properties_path = tmp_path / "client.properties"
    properties_path.write_text(PROPERTIES)
    timestamps = {
        "trucks_status": [1_000, 90_000, 1_000],
        "logistic_tasks": [1_000] * 9 + [90_000],
    }
    for partitions in ([0], [0, 1]):
        record_args = [
            (topic, p, offset, ts)
            for topic in timestamps
            for p in partitions
            for offset, ts in enumerate(timestamps[topic])
        ]
        tables.add("topic_log", [record(*args) for args in record_args])
        result = run_from_properties(
            spark,
            str(properties_path),
            output_dir,
            run,
            tables.path("topic_log"),
            partitions=2,
        )
        assert (
            result.figures["supply_counts"]["late"],
            result.figures["trucks_status_producer"]["emitted"],
        ) == (1, 3)
    assert rows(broker.log(TOTALS_TOPIC.name).read(), "msg_key", "msg_value") == [
        (b"A", frame(100005, 2, "A"))
    ]


def test_stages_run_independently_with_broker_schema_ids(
    spark, tables, broker, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(
        broker, "resolve", lambda topic: replace(topic, schema_id=topic.schema_id % 10)
    )
    for topic in ("trucks_status", "logistic_tasks"):
        tables.add(
            "topic_log", [record(topic, 0, 0, 1_000), record(topic, 0, 1, 90_000)]
        )
    run_on_broker(
        spark,
        broker,
        output_dir,
        Run(str(tmp_path / "producers")),
        tables.path("topic_log"),
        parts=[],
    )
    for stage in ALL_PARTS:
        result = run_on_broker(
            spark,
            broker,
            output_dir,
            Run(str(tmp_path / stage)),
            parts=[stage],
            partitions=1,
        )
        assert len(result.figures) == (1 if stage == "matching" else 2)
    assert rows(broker.log(TOTALS_TOPIC.name).read(), "msg_value") == [
        (frame(5, 1, "A"),)
    ]
