"""Decode a topic whose records have different Avro writer schemas, in a single pass and within the JVM.

Each schema is flattened into a *layout*: its values in serialization order. All records are decoded one layout position
at a time, and a record's schema ID determines the expected type and the target column at each position.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions import avro
from cargotide.functions.columns import (
    with_pushdown_barrier,
    all_not_null,
    first_failure,
    is_not_true,
)
from cargotide.sources.frames import (
    HEADER_BYTES,
    Record,
    skip_bytes,
    peek_bytes,
    is_framed,
    select_decoded_columns,
    extract_schema_id,
)

# Avro's primitive types: fixed-width types with their size in bytes, and types that start with a varint.
_FIXED_TYPE_SIZES = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_VARIABLE_LENGTH_TYPES = ("int", "long", "string", "bytes")
# Maps each reader type to the writer types that can be promoted to it.
_TYPE_PROMOTIONS = {"long": ("int",), "double": ("int", "long", "float")}


class LayoutEntry(NamedTuple):
    """A primitive at a field ``path``, or a union's branch index, whose ``null_branch`` skips ``span`` entries."""

    kind: str
    path: tuple[str, ...]
    null_branch: int = 0
    span: int = 0


Layout = tuple[LayoutEntry, ...]


def parse_layout(schema_text: str) -> Layout | None:
    """Parse the layout of a record of optionally nullable primitives and inline records, or return None otherwise."""
    try:
        schema = json.loads(schema_text)
        return (
            tuple(_flatten_schema(schema, ())) if schema["type"] == "record" else None
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return None


def get_record_layout(record: Record) -> Layout:
    return tuple(_flatten_schema(record.avro_schema(), ()))


def load_registry_layouts(registry_df: DataFrame) -> dict[int, Layout | None]:
    """Collect the layout for each schema ID. The registry has one row per schema and does not grow with the data."""
    return {
        row.schema_id: parse_layout(row.schema_text) for row in registry_df.collect()
    }


def decode_versioned_frames(
    messages_df: DataFrame, record: Record, writer_layouts: Mapping[int, Layout | None]
) -> DataFrame:
    """Decode ``msg_value``, adding its ``schema_id``, a ``verdict`` and, if that is ``'ok'``, the ``record`` fields.

    Fields are matched by name, and numeric types are widened. The other verdicts are ``no_value``, ``bad_frame``,
    ``unknown_schema``, ``wrong_schema`` if the schema lacks a field, ``bad_body``, and ``incomplete`` if a field is
    null. Malformed values and schemas never raise an error.
    """
    msg_value = F.col("msg_value")
    reader_layout = get_record_layout(record)
    compatible_layouts = {
        schema_id: layout
        for schema_id, layout in writer_layouts.items()
        if layout and _is_compatible(layout, reader_layout)
    }
    leaves = {f"_leaf_{position}": leaf for position, leaf in enumerate(reader_layout)}
    messages_df = messages_df.withColumn(
        "schema_id", F.when(is_framed(msg_value), extract_schema_id(msg_value))
    )
    decoded_df = messages_df.withColumns(
        {
            "_rest": F.substr(msg_value, F.lit(HEADER_BYTES + 1)),
            "_resume": F.lit(0),
            **{name: F.lit(None).cast(leaf.kind) for name, leaf in leaves.items()},
        }
    )
    reader = _ValueReader(leaves)
    for position in range(max(map(len, compatible_layouts.values()), default=0)):
        entries_by_schema = {
            schema_id: layout[position]
            for schema_id, layout in compatible_layouts.items()
            if position < len(layout)
        }
        decoded_df = reader.take(decoded_df, position, entries_by_schema)
    verdict = first_failure(
        no_value=msg_value.isNull(),
        bad_frame=F.isnull("schema_id"),
        unknown_schema=~F.col("schema_id").isin(*writer_layouts),
        wrong_schema=~F.col("schema_id").isin(*compatible_layouts),
        bad_body=is_not_true(F.length("_rest") == 0),
        incomplete=~all_not_null(*leaves),
    )
    return select_decoded_columns(
        messages_df, decoded_df, verdict, record, [F.col(name) for name in leaves]
    )


def _flatten_schema(
    schema: str | list | dict, path: tuple[str, ...]
) -> Iterator[LayoutEntry]:
    if isinstance(schema, list):
        branches = [
            tuple(_flatten_schema(branch, path))
            for branch in schema
            if not isinstance(branch, list)
        ]
        null_layout = (LayoutEntry("null", path),)
        if len(schema) != 2 or len(branches) != 2 or branches.count(null_layout) != 1:
            raise ValueError("a union must be of null and one other type")
        non_null_layout = branches[1 - branches.index(null_layout)]
        yield from (
            LayoutEntry(
                "union", path, branches.index(null_layout), len(non_null_layout)
            ),
            *non_null_layout,
        )
    elif isinstance(schema, str):
        if schema not in (*_FIXED_TYPE_SIZES, *_VARIABLE_LENGTH_TYPES):
            raise ValueError(f"{schema} is not a primitive type")
        yield LayoutEntry(schema, path)
    elif schema["type"] == "record":
        if len({field["name"] for field in schema["fields"]}) < len(schema["fields"]):
            raise ValueError("a record must not repeat a field")
        for field in schema["fields"]:
            yield from _flatten_schema(field["type"], (*path, field["name"]))
    else:
        yield from _flatten_schema(schema["type"], path)


def _is_compatible(writer_layout: Layout, reader_layout: Layout) -> bool:
    writer_types = {entry.path: entry.kind for entry in writer_layout}
    return all(
        writer_types.get(leaf.path) in (leaf.kind, *_TYPE_PROMOTIONS.get(leaf.kind, ()))
        for leaf in reader_layout
    )


class _ValueReader:
    """Decodes one layout position per step. Expressions over the temporary columns are built once and reused."""

    def __init__(self, leaves: Mapping[str, LayoutEntry]) -> None:
        number, data, size, bits = map(F.col, ("_number", "_data", "_size", "_bits"))
        self._leaves = leaves
        self._varints = {
            is_long: (
                avro.extract_leading_varint(F.col("_rest"), is_long),
                avro.read_varint(F.col("_varint"), is_long),
            )
            for is_long in (False, True)
        }
        self._after_varint = skip_bytes(F.shiftright(F.length("_varint"), 1))
        self._cut = {"_data": peek_bytes(size), "_rest": skip_bytes(size)}
        self._bits = avro.read_double_bits(data)
        strict_decoders = {
            "string": avro.read_string(data),
            "boolean": avro.read_boolean(data),
            "int": number.try_cast("int"),
        }
        self._typed = {
            **strict_decoders,
            "long": number,
            "float": avro.read_float(bits),
            "double": avro.read_double(bits),
        }
        self._checks = {
            avro_type: value.isNotNull() for avro_type, value in strict_decoders.items()
        } | {"union": number.between(0, 1)}

    def take(
        self, df: DataFrame, position: int, entries_by_schema: Mapping[int, LayoutEntry]
    ) -> DataFrame:
        """Consume each record's value at ``position`` from ``_rest``, which becomes null if the value is malformed."""
        active_schema_id = F.col("_due")
        number = F.col("_number")
        avro_types = {entry.kind for entry in entries_by_schema.values()}

        def build_case(
            get_result: Callable[[LayoutEntry], Column | int | None],
            default: Column | int | str | None,
        ) -> Column:
            """Select ``get_result(entry)`` by schema ID, or ``default`` if that is None or the entry is skipped."""
            cases: dict[int, tuple] = {}
            for schema_id, entry in entries_by_schema.items():
                if (result := get_result(entry)) is not None:
                    cases.setdefault(id(result), (result, []))[1].append(schema_id)
            column = F.lit(default)
            for result, schema_ids in cases.values():
                column = F.when(active_schema_id.isin(*schema_ids), result).otherwise(
                    column
                )
            return column

        def get_resume_position(entry: LayoutEntry) -> Column | None:
            if entry.kind == "union":
                return F.when(
                    number == entry.null_branch, position + 1 + entry.span
                ).otherwise(0)
            return None

        varint, varint_value = self._varints["long" in avro_types]
        sizes = {**_FIXED_TYPE_SIZES, "string": number, "bytes": number}
        leaf_cols = {
            name: build_case(
                lambda entry: (
                    self._typed.get(entry.kind) if entry.path == leaf.path else None
                ),
                F.col(name),
            )
            for name, leaf in self._leaves.items()
        }
        is_valid = build_case(lambda entry: self._checks.get(entry.kind), True)
        resume_position = build_case(get_resume_position, F.col("_resume"))
        return (
            df.withColumn(
                "_due", F.when(F.col("_resume") <= position, F.col("schema_id"))
            )
            .withColumn(
                "_varint",
                build_case(
                    lambda entry: None if entry.kind in _FIXED_TYPE_SIZES else varint,
                    "",
                ),
            )
            .withColumns({"_number": varint_value, "_rest": self._after_varint})
            .withColumn("_size", build_case(lambda entry: sizes.get(entry.kind), 0))
            .withColumns(self._cut)
            .withColumn(
                "_bits",
                build_case(
                    lambda entry: (
                        self._bits if entry.kind in ("float", "double") else None
                    ),
                    0,
                ),
            )
            .withColumns(
                {
                    **leaf_cols,
                    "_rest": F.when(is_valid, F.col("_rest")),
                    "_resume": resume_position,
                }
            )
            # The barrier gives each step its own method in the generated code, small enough for the JVM to compile.
            .select(with_pushdown_barrier(*df.columns))
        )
