"""Tests for Avro framing, position parsing and message field formatting. All corrupted input is synthetic."""

import random
import struct
from decimal import ROUND_FLOOR, Decimal

import pytest
from pyspark.sql import functions as F

from cargotide.functions.readings import format_location, scale_mileage
from cargotide.functions.time import format_iso_instant, parse_iso_instant
from cargotide.operators.positions import to_grid_cell, parse_positions
from cargotide.sources.frames import Record, decode_frames, encode_frame
from tests.tables import frame

ALL_TYPES_RECORD = Record(
    "Sample",
    {
        "text": "string",
        "number": "int",
        "inner": Record("Inner", {"real": "double", "flag": "boolean"}),
    },
)


def evaluate(spark, schema: str, values: list, expression) -> list:
    inputs = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(inputs, schema).select(expression).collect()
    ]


def test_frames_match_reference_encoder_and_round_trip_exactly(spark):
    rng = random.Random(7)
    texts = [
        "",
        "é\U0001f69a",
        "\x00",
        *("x" * size for size in (63, 64, 8191, 8192, 1 << 20)),
    ]
    numbers = [
        sign * (1 << bits) + step
        for bits in (0, 6, 13, 20, 27)
        for sign in (1, -1)
        for step in (-1, 0)
    ]
    numbers += [2**31 - 1, -(2**31)]
    boundaries = [
        (exponent << 52) + step for exponent in range(1, 2047) for step in (-1, 0, 1)
    ]
    patterns = [
        0,
        1,
        0x7FF << 52,
        (0x7FF << 52) - 1,
        *boundaries,
        *(rng.randrange(0x7FF << 52) for _ in range(2000)),
    ]
    doubles = [
        struct.unpack("<d", struct.pack("<Q", bits | sign << 63))[0]
        for bits in patterns
        for sign in (0, 1)
    ]
    samples = [(text, 1, 1.0, True) for text in texts] + [
        ("", number, float("nan"), False) for number in numbers
    ]
    samples += [("a", 0, real, True) for real in doubles]

    nested = [(text, number, (real, flag)) for text, number, real, flag in samples]
    schema = "text string, number int, inner struct<real: double, flag: boolean>"
    expected = [frame(4_000_000_000, *sample) for sample in samples]
    assert (
        evaluate(spark, schema, nested, encode_frame(ALL_TYPES_RECORD, 4_000_000_000))
        == expected
    )

    messages = spark.createDataFrame(
        [(value,) for value in expected], "msg_value binary"
    )
    decoded = decode_frames(messages, ALL_TYPES_RECORD, 4_000_000_000).collect()
    assert [
        frame(4_000_000_000, row.text, row.number, *row.inner) for row in decoded
    ] == expected


def test_corrupt_frames_are_classified_by_error(spark):
    header = frame(9)
    valid = frame(9, "ab", 1, 1.0, True)
    trailing_fields = valid[8:]
    cases = {
        valid: "ok",
        header + b"\x84\x80\x80\x80\x80\x80\x00ab" + trailing_fields: "ok",
        None: "no_value",
        b"": "bad_frame",
        header[:4]: "bad_frame",
        b"\x01" + valid[1:]: "bad_frame",
        frame(10, "ab", 1, 1.0, True): "wrong_schema",
        valid + b"\x00": "bad_body",
        valid[:-1] + b"\x02": "bad_body",
        header + b"\x03ab" + trailing_fields: "bad_body",
        header + b"\x04\xc3\x28" + trailing_fields: "bad_body",
        header + b"\x06\xed\xa0\x80" + trailing_fields: "bad_body",
        header + b"\xfe\xff\xff\xff\x7fab" + trailing_fields: "bad_body",
        header + b"\x84\x80\x80\x80\x80\x01ab" + trailing_fields: "bad_body",
        header + b"\xff" * 30: "bad_body",
        frame(9, "ab", 2**31, 1.0, True): "bad_body",
        **{valid[:size]: "bad_body" for size in range(5, len(valid))},
    }
    decoded = decode_frames(
        spark.createDataFrame([(value,) for value in cases], "msg_value binary"),
        ALL_TYPES_RECORD,
        9,
    )
    for row in decoded.collect():
        assert row.verdict == cases[row.msg_value]
        assert (row.text, row.number) == (
            ("ab", 1) if row.verdict == "ok" else (None, None)
        )


def test_encode_frame_raises_on_int32_overflow(spark):
    with pytest.raises(Exception, match="2147483648 does not fit a 32-bit Avro int"):
        evaluate(
            spark,
            "total bigint",
            [2**31],
            encode_frame(Record("Total", {"total": "int"}), 1),
        )


def test_coordinates_are_rounded_from_their_exact_binary_value(spark):
    values = [0.5, 12.0, 0.125, 0.375, 2.675, -0.001, -0.0, -179.996]
    values += [tie / 1000 for tie in range(-180_005, 180_006, 70)]
    formatted = evaluate(
        spark, "x double", values, format_location(F.col("x"), F.lit(1.0))
    )
    assert formatted[:8] == [
        f"{text},1"
        for text in ("0.5", "12", "0.12", "0.38", "2.67", "-0", "-0", "-180")
    ]
    assert formatted == [
        f"{value:.2f}".rstrip("0").rstrip(".") + ",1" for value in values
    ]


def test_scale_mileage_rounds_ties_up_and_normalizes_negative_zero(spark):
    scaled = evaluate(
        spark,
        "x double",
        [2.5, -2.5, -0.5, -0.0, 0.49999999999999994, 15000.49],
        scale_mileage(F.col("x")),
    )
    assert list(map(repr, scaled)) == ["0.03", "-0.02", "0.0", "0.0", "0.0", "150.0"]


def test_iso_instants_are_formatted_and_parsed_in_utc(spark):
    instants = {
        1577934245060: "2020-01-02T03:04:05.060Z",
        1583634600000: "2020-03-08T02:30:00Z",
        -1: "1969-12-31T23:59:59.999Z",
    }
    assert evaluate(
        spark, "ms bigint", list(instants), format_iso_instant("ms")
    ) == list(instants.values())
    invalid = [
        "2021-02-29T00:00:00Z",
        "2020-01-02T03:04:05",
        "2020-01-02T03:04:05.Z",
        "2020-01-02T03:04:05Z\n",
    ]
    texts = [*instants.values(), "1969-12-31T23:59:59.999999999Z", *invalid]
    parsed = evaluate(spark, "text string", texts, parse_iso_instant(F.col("text")))
    assert parsed == [*instants, -1, None, None, None, None]


def test_parse_positions_requires_single_valid_json_object(spark):
    members = '"truckId": "a", "location": "1,-0"'
    cases = {
        f" {{{members}}}\n": "ok",
        f'{{{members}, "x": {{"y": 1, "y": 2}}, "_end": 1}}': "ok",
        f"{{{members}}}{{}}": "bad_payload",
        f"{{{members}}},{{}}]": "bad_payload",
        f'{{{members}}},{{"_end":1}}] junk': "bad_payload",
        f'{{{members}, "x": {"7" * 1200}, "y": -0.{"7" * 1200}e5, "z": "\\\\\\"{"7" * 99_999}"}}': "ok",
        f'{{{members}, "x": 0{"7" * 1200}}}': "bad_payload",
        '{"truckId": "a", "location": "-090.000000000000000000000,0"}': "ok",
        '{"truckId": "a", "location": "90.00000000000000000001,0"}': "out_of_range",
        '{"truckId": "a", "location": "0,-180.00000000000000000001"}': "out_of_range",
        f"{{{members},}}": "bad_payload",
        f'{{{members}, "x": NaN}}': "bad_payload",
        f'{{{members}, "x": [1 2]}}': "bad_payload",
        f'{{{members}, "x": "a\tb"}}': "bad_payload",
        f'{{"x": "\\q", {members}}}': "bad_payload",
        '{"truckId": ["a"], "location": "1,0"}': "bad_payload",
        '{"truckId": "a", "location": "\\u0661,0"}': "bad_location",
        f'{{"truckId": "a", "location": "1{"0" * 400},0"}}': "out_of_range",
    }
    messages = spark.createDataFrame(
        [(payload,) for payload in cases], "payload string"
    )
    for row in parse_positions(
        messages.withColumn("ts", F.timestamp_millis(F.lit(0)))
    ).collect():
        assert row.verdict == cases[row.payload], row.payload
        assert repr(row.longitude) == ("0.0" if row.verdict == "ok" else "None")


def test_parse_positions_preserves_long_digit_sequences_in_strings(spark):
    payload = f'{{"location": "1,2", "truckId": "{"7" * 1200}"}}'
    messages = spark.range(1).select(
        F.lit(payload).alias("payload"), F.timestamp_millis("id").alias("ts")
    )
    assert parse_positions(messages).first().truck_id == "7" * 1200


@pytest.mark.parametrize("decimals", [1, 2])
def test_grid_cells_use_exact_decimal_floor(spark, decimals):
    texts = [
        "0.29",
        "0.3",
        "-0.01",
        "-0",
        "-0.000",
        "-1.10",
        "007.5",
        "-180",
        "1.999",
        "-1.1000000000000000000001",
    ]
    cells = evaluate(
        spark,
        "location string",
        [f"0,{text}" for text in texts],
        to_grid_cell(decimals)[1],
    )
    assert cells == [
        int(Decimal(text).scaleb(decimals).to_integral_value(ROUND_FLOOR))
        for text in texts
    ]
