"""Parse and validate the position feed, whose JSON payloads have no enforced schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.columns import (
    OK,
    with_pushdown_barrier,
    first_failure,
    is_not_true,
)
from cargotide.functions.geo import has_valid_coordinates

_LOCATION_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?\z"
# Catches coordinates that exceed their limit by too little to detect at double precision.
_JUST_OUT_OF_RANGE = r"\A-?0*90\.0*[1-9]|,-?0*180\.0*[1-9]"
# Captures a whole JSON string, or the first 30 digits of a longer digit sequence outside a string.
_STRING_OR_LONG_NUMBER = r'("(?:[^"\\]++|\\.)*+"?)|([0-9]{30})[0-9]+'
# Fast path: nearly all payloads have just these two fields and no escapes, so they can be split on quotes.
_PLAIN_PAYLOAD = (
    r'\A\{ ?"truckId": ?"[^"\\\x00-\x1f]*", ?"location": ?"[^"\\\x00-\x1f]*" ?\}\z'
)
_PAYLOAD_SCHEMA = "array<struct<truckId: variant, location: variant, _end: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_position_payload(truck_id: Column, location: Column) -> Column:
    return F.to_json(F.struct(truck_id.alias("truckId"), location.alias("location")))


def parse_positions(messages: DataFrame) -> DataFrame:
    """Add ``ts_ms``, a validation ``verdict`` and, for ``'ok'`` rows, ``truck_id, location, latitude, longitude``.

    Invalid rows are marked ``no_time``, ``bad_payload``, ``bad_location`` or ``out_of_range``.
    """
    truck_id = F.col("_truck_id")
    location = F.col("_location")
    # Adding zero normalizes -0.0 to 0.0.
    latitude, longitude = (
        text.try_cast("double") + 0.0 for text in _split_location(location)
    )
    validation_status = first_failure(
        no_time=F.isnull("ts"),
        bad_payload=truck_id.isNull() | location.isNull(),
        bad_location=~location.rlike(_LOCATION_PATTERN),
        out_of_range=is_not_true(has_valid_coordinates("_latitude", "_longitude"))
        | location.rlike(_JUST_OUT_OF_RANGE),
    )
    fields = [
        F.when(F.col("_verdict") == OK, F.col(f"_{name}")).alias(name)
        for name in ("truck_id", "location", "latitude", "longitude")
    ]
    return (
        _with_payload_fields(messages)
        .withColumns({"_latitude": latitude, "_longitude": longitude})
        .withColumn("_verdict", validation_status)
        .select(
            *messages.columns,
            F.unix_millis("ts").alias("ts_ms"),
            with_pushdown_barrier(F.col("_verdict").alias("verdict"), *fields),
        )
    )


def parse_valid_positions(messages: DataFrame) -> DataFrame:
    parsed = parse_positions(messages).where(F.col("verdict") == OK)
    return parsed.select(
        "seq", "ts_ms", "truck_id", "location", "latitude", "longitude"
    )


def to_grid_cell(decimals: int) -> list[Column]:
    """Return a position's ``lat_cell`` and ``lon_cell`` on a grid of ``10 ** -decimals`` degrees.

    Uses the digits of ``location`` to avoid floating-point error: as a double, 0.29 * 100 would fall into cell 28.
    """

    def to_cell_index(text: Column) -> Column:
        integer_part, fraction = (
            F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2)
        )
        truncated = F.concat(integer_part, F.rpad(fraction, decimals, "0")).cast("int")
        needs_floor = text.startswith("-") & (
            F.btrim(F.substr(fraction, F.lit(decimals + 1)), F.lit("0")) != ""
        )
        return truncated - needs_floor.cast("int")

    latitude, longitude = _split_location(F.col("location"))
    return [
        to_cell_index(latitude).alias("lat_cell"),
        to_cell_index(longitude).alias("lon_cell"),
    ]


def _with_payload_fields(messages: DataFrame) -> DataFrame:
    """Add ``_truck_id`` and ``_location``, each null unless the payload is a JSON object with that string field."""
    payload = F.col("payload")
    is_plain = F.col("_is_plain")
    items = F.col("_items")
    # Truncate long numbers: the parser rejects those over 1,000 digits, and their values are not used here.
    sanitized = F.regexp_replace(payload, _STRING_OR_LONG_NUMBER, "$1$2")
    # from_json stops after the first value, so wrap the payload in an array with a sentinel to detect trailing data.
    # The sentinel is the payload's own hash, which the payload cannot contain.
    sentinel = F.sha2(payload, 256)
    wrapped = F.concat(
        F.lit("["), sanitized, F.lit(',{"_end":"'), sentinel, F.lit('"}]')
    )
    is_single_object = (F.size(items) == 2) & (F.get(items, 1)["_end"] == sentinel)

    def get_string_field(name: str, closing_quote_index: int) -> Column:
        plain_value = F.substring_index(
            F.substring_index(payload, '"', closing_quote_index), '"', -1
        )
        parsed_value = F.get(items, 0)[name]
        is_string = is_single_object & (F.schema_of_variant(parsed_value) == "STRING")
        return F.when(is_plain, plain_value).when(
            is_string, parsed_value.try_cast("string")
        )

    return (
        messages.withColumn("_is_plain", payload.rlike(_PLAIN_PAYLOAD))
        .withColumn(
            "_items",
            F.from_json(
                F.when(~is_plain, wrapped), _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS
            ),
        )
        .withColumns(
            {
                "_truck_id": get_string_field("truckId", 4),
                "_location": get_string_field("location", 8),
            }
        )
    )


def _split_location(location: Column) -> tuple[Column, Column]:
    return F.substring_index(location, ",", 1), F.substring_index(location, ",", -1)
