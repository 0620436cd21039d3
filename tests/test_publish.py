"""Tests for the output written by the publish and ingest jobs."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cargotide.plans import backfill, ingest, publish
from cargotide.sources.tables import LOGISTIC_TASKS, TRUCK_STATUSES, SchemaMismatch
from cargotide.sources.topics import STATUS_TOPIC
from tests.comparison import rows
from tests.tables import city, frame, position, status, task

READING = {
    "reading_id": 1,
    "read_at": 1_500,
    "truck_id": "t",
    "raw_mileage": 15049.5,
    "available": True,
    "city": "A",
}


def test_statuses_round_trip_through_publish_and_ingest(spark, tables, output_dir):
    tables.add("cities", [city("A", country="Y")])
    tables.add(
        "truck_readings", [READING, READING, {**READING, "reading_id": 2, "city": "a"}]
    )
    published = publish.run_status_publish(
        spark, *tables.paths("truck_readings", "cities"), output_dir, partitions=1
    )
    assert published.figures == {"trucks_status/0": 1}
    (record,) = published.table.collect()
    assert (record.msg_key, record.msg_value) == (
        None,
        frame(100001, "t", 150.5, True, "A", "Y"),
    )
    assert record.headers == [("Timestamp", b"1970-01-01T00:00:01.500Z")]
    assert rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "reading_id", "verdict"
    ) == [(2, "unknown_city")]

    ingest.run_topic_ingest(spark, STATUS_TOPIC, f"{output_dir}/records", output_dir)
    ingested = spark.read.parquet(f"{output_dir}/trucks_status/outcome=accepted")
    assert rows(ingested, "truck_id", "mileage", "location") == [
        ("t", 150.5, ("A", "Y"))
    ]


def test_rerun_publishes_only_new_records(spark, tables, output_dir):
    def publish_tasks() -> tuple[int, int]:
        result = publish.run_task_publish(
            spark,
            tables.path("logistic_tasks"),
            output_dir,
            topic="other",
            partitions=3,
        )
        assert all(name.startswith("other/") for name in result.figures)
        return sum(result.figures.values()), result.table.count()

    tables.add(
        "logistic_tasks", [task(ts) for ts in range(20)] + [task(1, task_id=None)]
    )
    assert publish_tasks() == (20, 20)
    assert publish_tasks() == (0, 20)
    tables.add("logistic_tasks", [task(3)])
    assert publish_tasks() == (1, 21)


def test_publish_raises_on_write_failure(spark, tables, output_dir):
    tables.add("logistic_tasks", [task(1)])
    Path(output_dir).write_text("a file where the folder should be")
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        publish.run_task_publish(spark, tables.path("logistic_tasks"), output_dir)


def test_count_topics_are_copartitioned_by_city_and_ordered_by_offset(
    spark, awkward, output_dir
):
    records = publish.run_counts_export(
        spark, *awkward.paths("supply_counts", "demand_counts"), output_dir
    ).table
    partitions_per_key = records.groupBy("msg_key").agg(
        F.count_distinct("log_partition").alias("partitions")
    )
    assert set(rows(partitions_per_key, "partitions")) == {(1,)}
    assert records.select("log_partition").distinct().count() > 1
    for path in Path(output_dir, "records").rglob("part-*.parquet"):
        offsets = pq.read_table(path)["log_offset"].to_pylist()
        assert offsets == sorted(offsets)
    input_count = len(awkward.rows["supply_counts"]) + len(
        awkward.rows["demand_counts"]
    )
    assert (
        records.count() + spark.read.parquet(f"{output_dir}/quarantine").count()
        == input_count
    )


def test_archive_has_non_nullable_schema_and_is_overwritten_on_rerun(
    spark, tables, output_dir
):
    tables.add("truck_statuses", [status(-1), status(0), status(1, country=None)])
    for _ in range(2):
        archived = publish.run_status_archive(
            spark, tables.path("truck_statuses"), output_dir
        ).table
    assert rows(archived, "seq", "ts_ms") == [(0, -1), (1, 0)]
    assert rows(spark.read.parquet(f"{output_dir}/quarantine"), "seq", "verdict") == [
        (2, "no_country")
    ]
    (path,) = Path(output_dir, "archive", "date=1969-12-31").glob("*.avro")
    content = path.read_bytes().decode("latin-1")
    schema, _ = json.JSONDecoder().raw_decode(content, content.index('{"type"'))
    types = {field["name"]: field["type"] for field in schema["fields"]}
    assert [field["type"] for field in types.pop("location")["fields"]] == [
        "string",
        "string",
    ]
    assert types == {
        "truckId": "string",
        "mileage": "double",
        "available": "boolean",
        "seq": "long",
        "tsMs": "long",
    }


def test_invalid_positions_are_quarantined_with_their_payload(
    spark, tables, output_dir
):
    tables.add(
        "location_messages", [position(0, "t", "1,2"), {"ts": 0, "payload": "{"}]
    )
    for _ in range(2):
        ingest.run_location_ingest(spark, tables.path("location_messages"), output_dir)
    accepted = spark.read.parquet(
        f"{output_dir}/positions/outcome=accepted/date=1970-01-01"
    )
    quarantined = spark.read.parquet(f"{output_dir}/positions/outcome=quarantined")
    assert rows(accepted, "truck_id", "latitude", "longitude") == [("t", 1.0, 2.0)]
    assert rows(quarantined, "payload", "verdict") == [("{", "bad_payload")]


def test_log_backfill_tracks_stream_time_per_partition_and_writes_keyed_frames(
    spark, tables, output_dir
):
    status_frame = frame(100001, "t", 1.0, True, "A", "X")
    task_frame = frame(100002, "t", "A")
    records = [
        ("trucks_status", 0, 90_000, status_frame),
        ("trucks_status", 0, 1_000, status_frame),
        ("trucks_status", 1, 1_000, status_frame),
    ]
    records += [
        ("logistic_tasks", 0, 2_000, value)
        for value in (task_frame, task_frame, status_frame)
    ]
    columns = "topic", "log_partition", "ts", "msg_value"
    tables.add(
        "topic_log",
        [
            {**dict(zip(columns, record)), "log_offset": i}
            for i, record in enumerate(records)
        ],
    )
    totals = backfill.run_log_backfill(
        spark, tables.path("topic_log"), output_dir
    ).table
    assert rows(totals, "topic", "msg_key", "msg_value") == [
        ("possible_tasks", b"A", frame(100005, 1, "A"))
    ]
    quarantined = spark.read.parquet(f"{output_dir}/logistic_tasks/outcome=quarantined")
    assert rows(quarantined, "log_partition", "log_offset", "msg_value", "verdict") == [
        (0, 5, status_frame, "wrong_schema")
    ]


@pytest.mark.parametrize(
    ("table", "columns", "problem"),
    [
        (LOGISTIC_TASKS, {"seq": [1]}, "column city is missing"),
        (LOGISTIC_TASKS, {"seq": ["1"]}, "column seq is string, not bigint"),
        (
            TRUCK_STATUSES,
            {"location": [{"city": "A"}]},
            "column location.country is missing",
        ),
    ],
)
def test_missing_column_or_wrong_type_raises_schema_mismatch(
    spark, tmp_path, table, columns, problem
):
    pq.write_table(pa.table(columns), table.path(str(tmp_path)))
    for read in (table.read, table.stream):
        with pytest.raises(SchemaMismatch, match=problem):
            read(spark, table.path(str(tmp_path)))


def test_read_handles_empty_directory_and_treats_naive_timestamps_as_utc(
    spark, tmp_path
):
    path = LOGISTIC_TASKS.path(str(tmp_path))
    Path(path).mkdir()
    assert rows(LOGISTIC_TASKS.read(spark, path)) == []
    naive = pa.table(
        {
            "seq": [1],
            "ts": pa.array([7_000], pa.timestamp("us")),
            "task_id": ["t"],
            "city": ["A"],
        }
    )
    pq.write_table(naive, f"{path}/part.parquet")
    assert rows(LOGISTIC_TASKS.read(spark, path).select(F.unix_millis("ts"))) == [(7,)]
