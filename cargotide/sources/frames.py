"""Confluent wire format: a zero magic byte, a four-byte big-endian schema id, then one Avro record without unions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions import avro
from cargotide.functions.columns import (
    OK,
    with_pushdown_barrier,
    first_failure,
    is_not_true,
)

HEADER_BYTES = 5

_WRITERS = {
    "string": avro.write_string,
    "int": avro.write_int,
    "double": avro.write_double,
    "boolean": avro.write_boolean,
}


@dataclass(frozen=True)
class Record:
    """An Avro record type. Field names match the column names and are converted to camel case in the Avro schema."""

    name: str
    fields: Mapping[str, str | Record]

    def avro_schema(self) -> dict:
        fields = [
            {
                "name": camel_case(name),
                "type": (
                    field_type.avro_schema()
                    if isinstance(field_type, Record)
                    else field_type
                ),
            }
            for name, field_type in self.fields.items()
        ]
        return {"type": "record", "name": self.name, "fields": fields}

    def leaves(self, prefix: str = "") -> Iterator[tuple[str, str]]:
        """Yield the dotted path and type of each primitive field, in serialization order."""
        for name, field_type in self.fields.items():
            yield from (
                field_type.leaves(f"{prefix}{name}.")
                if isinstance(field_type, Record)
                else [(prefix + name, field_type)]
            )

    def nest(self, leaves: Iterator[Column]) -> list[Column]:
        """Build one column per field from the leaf values, using structs for nested records."""
        return [
            (
                F.struct(*field_type.nest(leaves))
                if isinstance(field_type, Record)
                else next(leaves)
            ).alias(name)
            for name, field_type in self.fields.items()
        ]


def camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def is_framed(value: Column) -> Column:
    return (F.length(value) >= HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(b"\x00")
    )


def extract_schema_id(value: Column) -> Column:
    return F.conv(F.hex(F.substring(value, 2, HEADER_BYTES - 1)), 16, 10).cast("long")


def encode_frame(record: Record, schema_id: int) -> Column:
    """Serialize the columns matching the record's fields into a frame. Return null if any of them is null."""
    body = (_WRITERS[field_type](F.col(path)) for path, field_type in record.leaves())
    return F.concat(F.lit(_header(schema_id)), *body)


def replace_schema_id(value: Column, old_ids: Sequence[int], new_id: int) -> Column:
    """Replace a frame's schema id with ``new_id`` if it is in ``old_ids``. Leave other values unchanged."""
    rewritten = F.overlay(value, F.lit(_header(new_id)), 1)
    return F.when(
        is_framed(value) & extract_schema_id(value).isin(*old_ids), rewritten
    ).otherwise(value)


def decode_frames(messages: DataFrame, record: Record, schema_id: int) -> DataFrame:
    """Decode ``msg_value``, adding a ``verdict`` column and the record's fields, which are null unless it is ``'ok'``.

    The other verdicts are ``no_value``, ``bad_frame``, ``wrong_schema`` and ``bad_body``. Malformed input never raises.
    """
    value = F.col("msg_value")
    decoded = messages.withColumn("_rest", F.substr(value, F.lit(HEADER_BYTES + 1)))
    is_valid_body = F.length("_rest") == 0
    leaves = []
    for index, (_, field_type) in enumerate(record.leaves()):
        decoded = _read_leaf(decoded, field_type, f"_leaf_{index}")
        leaves.append(F.col(f"_leaf_{index}"))
        is_valid_body &= leaves[-1].isNotNull()
    verdict = first_failure(
        no_value=value.isNull(),
        bad_frame=~is_framed(value),
        wrong_schema=F.substring(value, 1, HEADER_BYTES) != F.lit(_header(schema_id)),
        bad_body=is_not_true(is_valid_body),
    )
    return select_decoded_columns(messages, decoded, verdict, record, leaves)


def select_decoded_columns(
    messages: DataFrame,
    decoded: DataFrame,
    verdict: Column,
    record: Record,
    leaves: Sequence[Column],
) -> DataFrame:
    """Select the ``messages`` columns, the verdict and the record's fields (null unless ``'ok'``) from ``decoded``."""
    fields = [
        F.when(F.col("_verdict") == OK, field).alias(name)
        for name, field in zip(record.fields, record.nest(iter(leaves)))
    ]
    with_verdict = decoded.withColumn("_verdict", verdict)
    return with_verdict.select(
        *messages.columns,
        with_pushdown_barrier(F.col("_verdict").alias("verdict"), *fields),
    )


def peek_bytes(size: Column | int) -> Column:
    """Return the first ``size`` bytes of ``_rest``, or null if ``size`` is out of range."""
    remaining = F.col("_rest")
    return F.when(
        F.lit(size).between(0, F.length(remaining)),
        F.substring(remaining, 1, F.lit(size).cast("int")),
    )


def skip_bytes(size: Column | int) -> Column:
    """Return ``_rest`` without its first ``size`` bytes, or null if ``size`` is out of range."""
    remaining = F.col("_rest")
    return F.when(
        F.lit(size).between(0, F.length(remaining)),
        F.substr(remaining, F.lit(size).cast("int") + 1),
    )


def _header(schema_id: int) -> bytes:
    return schema_id.to_bytes(HEADER_BYTES, "big")


def _read_leaf(df: DataFrame, field_type: str, name: str) -> DataFrame:
    """Decode the next primitive value from ``_rest`` into the column ``name`` and advance past its bytes."""
    remaining = F.col("_rest")
    number = F.col("_number")
    if field_type == "boolean":
        return df.withColumns(
            {name: avro.read_boolean(peek_bytes(1)), "_rest": skip_bytes(1)}
        )
    if field_type == "double":
        df = df.withColumns(
            {"_number": avro.read_double_bits(peek_bytes(8)), "_rest": skip_bytes(8)}
        )
        return df.withColumn(name, avro.read_double(number))
    varint = F.col("_varint")
    df = df.withColumn("_varint", avro.extract_leading_varint(remaining))
    df = df.withColumns(
        {"_number": avro.read_varint(varint), "_rest": skip_bytes(F.length(varint) / 2)}
    )
    if field_type == "int":
        return df.withColumn(name, number.try_cast("int"))
    return df.withColumns(
        {name: avro.read_string(peek_bytes(number)), "_rest": skip_bytes(number)}
    )
