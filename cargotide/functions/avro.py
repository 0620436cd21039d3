"""Avro binary encoding and decoding of strings, numbers and booleans using built-in Spark expressions.

``to_avro`` and ``from_avro`` require a package that is not bundled with Spark, and ``from_avro`` accepts trailing
bytes, invalid UTF-8 and invalid boolean bytes, all of which must be quarantined during ingestion.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# IEEE 754 double-precision bit layout.
_FRACTION_BITS = 52
_MIN_EXPONENT = -1022
_INFINITY_BITS = 0x7FF0000000000000
_NAN_BITS = 0x7FF8000000000000
_SIGN_BIT = -(1 << 63)

# A 32-bit varint takes up to five bytes with seven payload bits each. Writers may zero-pad it to ten bytes.
_VARINT_BYTES = 5
_VARINT_HEX = r"\A(?:(?:[89A-F].){0,4}[0-7].|(?:[89A-F].){5}(?:80){0,4}00)"
_LONG_VARINT_HEX = r"\A(?:(?:[89A-F].){0,8}[0-7].|(?:[89A-F].){9}0[01])"


def write_int(value: Column) -> Column:
    """Encode ``value`` as a zigzag varint. A 32-bit overflow fails the job instead of wrapping around."""
    value = value.cast("long")
    overflow_error = F.raise_error(
        F.concat(value.cast("string"), F.lit(" does not fit a 32-bit Avro int"))
    )
    zigzag = F.shiftleft(value, 1).bitwiseXOR(F.shiftright(value, 63))
    return F.when(~value.between(-(1 << 31), (1 << 31) - 1), overflow_error).otherwise(
        _varint(zigzag)
    )


def write_string(value: Column) -> Column:
    return F.concat(
        _varint(F.shiftleft(F.zeroifnull(F.octet_length(value)).cast("long"), 1)),
        value.cast("binary"),
    )


def write_boolean(value: Column) -> Column:
    return F.when(value, F.lit(b"\x01")).when(~value, F.lit(b"\x00"))


def write_double(value: Column) -> Column:
    """Encode ``value`` as eight little-endian bytes, exactly preserving subnormals, infinities and negative zero."""
    magnitude = F.abs(value)
    rounded_log2 = F.floor(F.log2(magnitude) + 0.5)
    exponent = F.greatest(
        rounded_log2 - (magnitude < F.pow(2.0, rounded_log2)).cast("long"),
        F.lit(_MIN_EXPONENT),
    )
    significand = (magnitude / F.pow(2.0, exponent - _FRACTION_BITS)).cast("long")
    bits = (
        F.when(F.isnan(value), _NAN_BITS)
        .when(magnitude == float("inf"), _INFINITY_BITS)
        .otherwise(F.shiftleft(exponent - _MIN_EXPONENT, _FRACTION_BITS) + significand)
    )
    is_negative = F.when(value == 0, F.pow(value, -1.0)).otherwise(value) < 0
    signed_bits = bits.bitwiseOR(F.when(is_negative, _SIGN_BIT).otherwise(0))
    return _reverse_bytes(F.unhex(F.lpad(F.hex(signed_bits), 16, "0")))


def extract_leading_varint(data: Column, is_long: bool = False) -> Column:
    """Return the leading varint of ``data`` as hex, or null if truncated or too large. ``is_long`` allows 64 bits."""
    pattern = _LONG_VARINT_HEX if is_long else _VARINT_HEX
    return F.regexp_substr(
        F.hex(F.substring(data, 1, 2 * _VARINT_BYTES)), F.lit(pattern)
    )


def read_varint(varint_hex: Column, is_long: bool = False) -> Column:
    """Decode the output of :func:`extract_leading_varint` as a signed integer."""
    zigzag = _decode_unsigned_varint(varint_hex)
    if is_long:
        high_bits = _decode_unsigned_varint(
            F.substring(varint_hex, 2 * _VARINT_BYTES + 1, 2 * _VARINT_BYTES)
        )
        zigzag = zigzag.bitwiseOR(F.shiftleft(high_bits, 7 * _VARINT_BYTES))
    return F.shiftrightunsigned(zigzag, 1).bitwiseXOR(-zigzag.bitwiseAND(1))


def read_string(data: Column) -> Column:
    """Decode ``data`` as a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def read_boolean(data: Column) -> Column:
    """Decode a single byte as a boolean, returning null unless it is 0 or 1."""
    return F.when(data == F.lit(b"\x01"), True).when(data == F.lit(b"\x00"), False)


def read_double_bits(data: Column) -> Column:
    """Read eight little-endian bytes as a signed 64-bit integer."""
    return F.conv(F.hex(_reverse_bytes(data)), 16, -10).cast("long")


def read_double(bits: Column) -> Column:
    """Decode the output of :func:`read_double_bits` as a double."""
    abs_bits = bits.bitwiseAND(~_SIGN_BIT)
    exponent_offset = F.greatest(F.shiftright(abs_bits, _FRACTION_BITS) - 1, F.lit(0))
    significand = abs_bits - F.shiftleft(exponent_offset, _FRACTION_BITS)
    magnitude = significand * F.pow(
        2.0, exponent_offset + (_MIN_EXPONENT - _FRACTION_BITS)
    )
    return (
        F.when(abs_bits > _INFINITY_BITS, float("nan"))
        .when(bits < 0, -magnitude)
        .otherwise(magnitude)
    )


def read_float(bits: Column) -> Column:
    """Decode a 32-bit float from :func:`read_double_bits` applied to four bytes, returning a double."""
    abs_bits = bits.bitwiseAND(0x7FFFFFFF)
    exponent_offset = F.greatest(F.shiftright(abs_bits, 23) - 1, F.lit(0))
    finite_magnitude = (abs_bits - F.shiftleft(exponent_offset, 23)) * F.pow(
        2.0, exponent_offset - 149
    )
    magnitude = F.when(abs_bits < 0x7F800000, finite_magnitude).when(
        abs_bits == 0x7F800000, float("inf")
    )
    return (
        F.when(abs_bits > 0x7F800000, float("nan"))
        .when(bits > abs_bits, -magnitude)
        .otherwise(magnitude)
    )


def _decode_unsigned_varint(varint_hex: Column) -> Column:
    """Decode the first five bytes of a varint as an unsigned integer."""
    packed = F.conv(F.rpad(varint_hex, 2 * _VARINT_BYTES, "0"), 16, 10).cast("long")
    groups = (
        F.shiftright(packed, 8 * shift).bitwiseAND(0x7F)
        for shift in reversed(range(_VARINT_BYTES))
    )
    return reduce(
        add,
        (F.shiftleft(group, 7 * byte_index) for byte_index, group in enumerate(groups)),
    )


def _varint(value: Column) -> Column:
    """Encode a varint: seven bits per byte, least significant first, with a continuation bit on all but the last."""
    packed = value.bitwiseAND(0x7F)
    for byte_index in range(1, _VARINT_BYTES):
        group = F.shiftleft(value, byte_index).bitwiseAND(0x7F << 8 * byte_index)
        continuation_bit = F.shiftleft(
            (value >= 1 << 7 * byte_index).cast("long"), 8 * byte_index - 1
        )
        packed = packed.bitwiseOR(group).bitwiseOR(continuation_bit)
    return F.when(value < 0x80, F.unhex(F.hex(value))).otherwise(
        _reverse_bytes(F.unhex(F.hex(packed)))
    )


def _reverse_bytes(data: Column) -> Column:
    return F.encode(F.reverse(F.decode(data, "ISO-8859-1")), "ISO-8859-1")
