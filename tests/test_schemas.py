"""Test multi-schema topics and recovery of misrouted records. All schemas and corrupt payloads are synthetic."""

import io
import json
import math
import struct

import pyarrow.parquet as pq
import pytest

from cargotide.plans import ingest, recovery
from cargotide.sources.schemas import parse_layout
from tests.comparison import assert_same_rows, rows
from tests.tables import avro_bytes, frame


def make_record_schema(**fields) -> dict:
    return {
        "type": "record",
        "name": "Any",
        "fields": [{"name": name, "type": dtype} for name, dtype in fields.items()],
    }


LOCATION_SCHEMA = make_record_schema(
    city="string", country={"type": "string", "note": "annotated"}
)
V1_FIELDS = {
    "truckId": "string",
    "mileage": "double",
    "available": "boolean",
    "location": LOCATION_SCHEMA,
}
TRAILER_SCHEMA = make_record_schema(
    city="string", seal="bytes", axles=["int", "null"], available="boolean"
)
SCHEMAS = {
    100001: make_record_schema(**V1_FIELDS),
    100002: make_record_schema(taskId="string", city="string"),
    2: make_record_schema(
        available="boolean",
        trailer=["null", TRAILER_SCHEMA],
        nothing="null",
        location=make_record_schema(country="string", city="string"),
        mileage="long",
        truckId="string",
    ),
    3: make_record_schema(
        **{
            **V1_FIELDS,
            "mileage": ["float", "null"],
            "location": ["null", LOCATION_SCHEMA],
        }
    ),
    4: make_record_schema(**{**V1_FIELDS, "mileage": "int"}),
    5: make_record_schema(**{**V1_FIELDS, "mileage": "string"}),
    6: make_record_schema(**V1_FIELDS, stops={"type": "array", "items": "string"}),
    7: {**make_record_schema(**V1_FIELDS), "name": "Partner", "doc": "the same fields"},
}


@pytest.fixture
def registered(tables):
    schema_texts = {
        **{
            schema_id: json.dumps(schema, indent=1)
            for schema_id, schema in SCHEMAS.items()
        },
        8: "{ no schema",
    }
    tables.add(
        "schema_registry",
        [
            {"schema_id": schema_id, "schema_text": text}
            for schema_id, text in schema_texts.items()
        ],
    )
    return tables


def test_decodes_each_record_with_its_writer_schema(spark, registered):
    def encode_with_trailer(trailer: bytes, mileage: int = 7) -> bytes:
        return (
            frame(2, True)
            + trailer
            + b"".join(map(avro_bytes, ("X", "A", mileage, "t")))
        )

    def encode_with_float(
        mileage: float, remaining_fields: tuple = (True, 1, "A", "X")
    ) -> bytes:
        return (
            frame(3, "t", 0)
            + struct.pack("<f", mileage)
            + b"".join(map(avro_bytes, remaining_fields))
        )

    trailer_prefix = avro_bytes(1) + avro_bytes("elsewhere") + b"\x02\xff"
    cases = {
        frame(100001, "t", 1.5, True, "A", "X"): 1.5,
        frame(4, "t", -(2**31), True, "A", "X"): -(2.0**31),
        **{
            encode_with_trailer(b"\x00", n): float(n)
            for n in (0, -1, 2**34, 2**35, 2**63 - 1, -(2**63))
        },
        encode_with_trailer(trailer_prefix + b"\x00\x08\x00"): 7.0,
        encode_with_trailer(trailer_prefix + b"\x02\x00"): 7.0,
        **{
            encode_with_float(x): x
            for x in (0.15625, -(2.0**-149), 2.0**127, -math.inf, math.nan)
        },
        None: "no_value",
        b"\x01" + frame(4)[1:]: "bad_frame",
        frame(2**32 - 1): "unknown_schema",
        frame(100002, "t", "A"): "wrong_schema",
        **{frame(schema_id): "wrong_schema" for schema_id in (5, 6, 8)},
        frame(4, "t", 2**31, True, "A", "X"): "bad_body",
        encode_with_trailer(b"\x04"): "bad_body",
        encode_with_trailer(trailer_prefix + b"\x02\x02"): "bad_body",
        encode_with_trailer(b"\x02\x02\xff\x00\x02\x00"): "bad_body",
        encode_with_trailer(b"\x00", 2**63): "bad_body",
        encode_with_float(1.0) + b"\x00": "bad_body",
        **{
            encode_with_float(1.0)[:size]: "bad_body"
            for size in range(5, len(encode_with_float(1.0)))
        },
        encode_with_float(1.0, (True, 0)): "incomplete",
        frame(3, "t", 1, True, 1, "A", "X"): "incomplete",
    }
    records = [
        {"log_partition": 0, "log_offset": i, "ts": i, "msg_value": value}
        for i, value in enumerate(cases)
    ]
    registered.add("status_log", records + records[:3])
    expected = []
    for i, (value, outcome) in enumerate(cases.items()):
        schema_id = (
            None if outcome in ("no_value", "bad_frame") else int.from_bytes(value[1:5])
        )
        fields = (
            (outcome, *[None] * 5)
            if isinstance(outcome, str)
            else ("ok", "t", outcome, True, "A", "X")
        )
        expected.append((0, i, i, schema_id, *fields))
    assert_same_rows(
        rows(ingest.status_schema_evolution(spark, registered.dir)), expected
    )


@pytest.mark.parametrize(
    "kind",
    [
        ["int", "string"],
        ["null", "int", "string"],
        ["null"],
        ["null", ["null", "int"]],
        "Any",
        5,
    ],
)
def test_parse_layout_returns_none_for_unsupported_types(kind):
    assert parse_layout(json.dumps(make_record_schema(field=kind))) is None
    assert parse_layout(json.dumps(kind)) is None


def test_recovery_republishes_misrouted_records_once_and_preserves_raw_payloads(
    spark, registered, output_dir
):
    def encode_status(schema_id: int, truck_id: str) -> bytes:
        return frame(schema_id, truck_id, 1.0, True, "A", "X")

    status_topic = "trucks_status"
    task_topic = "logistic_tasks"
    task_payload = frame(100002, "t", "A")
    cases = [
        (status_topic, encode_status(100001, "intact"), None),
        (
            status_topic,
            encode_status(7, "intact"),
            ("already_there", status_topic, encode_status(100001, "intact")),
        ),
        (
            status_topic,
            encode_status(7, "foreign"),
            ("recovered", status_topic, encode_status(100001, "foreign")),
        ),
        (
            task_topic,
            encode_status(7, "foreign"),
            ("recovered", status_topic, encode_status(100001, "foreign")),
        ),
        (status_topic, task_payload, ("recovered", task_topic, task_payload)),
        (task_topic, task_payload + b"\x00", ("unrecoverable", None, None)),
        (status_topic, encode_status(5, "other layout"), ("unrecoverable", None, None)),
        (task_topic, None, ("unrecoverable", None, None)),
        ("LOCATION", task_payload, None),
    ]
    metadata = {
        "log_partition": 3,
        "ts": None,
        "msg_key": b"key",
        "headers": [{"key": "h", "value": b"v"}],
    }
    records = [
        {"topic": topic, "log_offset": offset, "msg_value": value, **metadata}
        for offset, (topic, value, _) in enumerate(cases)
    ]
    registered.add("topic_log", records * 2)
    for _ in range(2):
        result = recovery.run_recovery(
            spark, *registered.paths("topic_log", "schema_registry"), output_dir
        )
    dead_letters = [
        (offset, value, *resolution)
        for offset, (_, value, resolution) in enumerate(cases)
        if resolution
    ]
    assert (
        rows(
            result.table,
            "log_offset",
            "msg_value",
            "outcome",
            "target_topic",
            "target_value",
        )
        == dead_letters
    )
    assert (
        result.figures["trucks_status/recovered"]
        == result.figures["logistic_tasks/unrecoverable"]
        == 2
    )
    published_df = spark.read.parquet(f"{output_dir}/records")
    assert rows(
        published_df,
        "log_offset",
        "topic",
        "msg_value",
        "log_partition",
        "msg_key",
        "headers",
    ) == [
        (offset, topic, value, 3, b"key", [("h", b"v")])
        for offset, _, outcome, topic, value in dead_letters
        if outcome == "recovered"
    ]


def reference_decode(schema, body: bytes):
    """Decode Avro in plain Python, returning None unless ``body`` holds exactly one value of ``schema``."""
    stream = io.BytesIO(body)

    def read_bytes(size: int) -> bytes:
        if size < 0 or size > len(body) - stream.tell():
            raise ValueError("cut short")
        return stream.read(size)

    def read_long() -> int:
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] >= 128:
            varint_bytes.append(read_bytes(1)[0])
        zigzag = sum(byte % 128 << 7 * i for i, byte in enumerate(varint_bytes))
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    primitive_readers = {
        "null": lambda: None,
        "boolean": lambda: {0: False, 1: True}[read_bytes(1)[0]],
        "int": read_long,
        "long": read_long,
        "float": lambda: struct.unpack("<f", read_bytes(4))[0],
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
        "bytes": lambda: read_bytes(read_long()),
        "string": lambda: read_bytes(read_long()).decode(),
    }

    def read_value(dtype):
        if isinstance(dtype, list):
            return read_value(dict(enumerate(dtype))[read_long()])
        if isinstance(dtype, str):
            return primitive_readers[dtype]()
        return (
            {field["name"]: read_value(field["type"]) for field in dtype["fields"]}
            if "fields" in dtype
            else read_value(dtype["type"])
        )

    try:
        value = read_value(schema)
    except (ValueError, KeyError):
        return None
    return None if stream.read() else value


def sample_rows(data_root, table_name: str) -> list[dict]:
    return pq.read_table(data_root / "sf0.01" / f"{table_name}.parquet").to_pylist()


@pytest.fixture
def sample_schemas(data_root) -> dict[int, dict]:
    return {
        row["schema_id"]: json.loads(row["schema_text"])
        for row in sample_rows(data_root, "schema_registry")
    }


def test_sample_status_log_decoding_matches_python_reference(
    spark, data_root, sample_schemas
):
    expected = {}
    for row in sample_rows(data_root, "status_log"):
        value = row["msg_value"] or b""
        schema = (
            sample_schemas.get(int.from_bytes(value[:5])) if len(value) >= 5 else None
        )
        if record := schema and reference_decode(schema, value[5:]):
            location = record.get("location") or {}
            fields = (
                *map(record.get, ("truckId", "mileage", "available")),
                location.get("city"),
                location.get("country"),
            )
            if None not in fields and not isinstance(fields[1], str):
                expected[row["log_partition"], row["log_offset"]] = (
                    fields[0],
                    float(fields[1]),
                    *fields[2:],
                )
    decoded_df = ingest.status_schema_evolution(spark, str(data_root / "sf0.01")).where(
        "verdict = 'ok'"
    )
    assert decoded_df.select("schema_id").distinct().count() > 5
    actual = rows(decoded_df.drop("ts_ms", "schema_id", "verdict"))
    assert_same_rows(
        actual, [log_position + fields for log_position, fields in expected.items()]
    )


def test_sample_topic_log_recovery_matches_python_reference(
    spark, data_root, sample_schemas
):
    def normalize_schema(dtype):
        if isinstance(dtype, dict) and "fields" in dtype:
            return [
                (field["name"], normalize_schema(field["type"]))
                for field in dtype["fields"]
            ]
        return normalize_schema(dtype["type"]) if isinstance(dtype, dict) else dtype

    schema_id_by_topic = {"trucks_status": 100001, "logistic_tasks": 100002}
    log = [
        row
        for row in sample_rows(data_root, "topic_log")
        if row["topic"] in schema_id_by_topic
    ]
    existing = {(row["topic"], row["msg_value"]) for row in log}
    expected = set()
    for row in log:
        value = row["msg_value"] or b""
        resolution = ("unrecoverable", None, None)
        schema = (
            sample_schemas.get(int.from_bytes(value[:5])) if len(value) >= 5 else None
        )
        for topic, schema_id in schema_id_by_topic.items():
            if normalize_schema(schema) == normalize_schema(
                sample_schemas[schema_id]
            ) and reference_decode(schema, value[5:]):
                reframed = frame(schema_id) + value[5:]
                resolution = (
                    "already_there" if (topic, reframed) in existing else "recovered",
                    topic,
                    reframed.hex().upper(),
                )
        if resolution[1:] != (row["topic"], value.hex().upper()):
            expected.add(
                (row["topic"], row["log_partition"], row["log_offset"], *resolution)
            )
    assert {"recovered", "unrecoverable"} <= {row[3] for row in expected}
    assert_same_rows(
        rows(recovery.dead_letter_recovery(spark, str(data_root / "sf0.01"))), expected
    )
