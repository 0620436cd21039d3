"""Event-time helpers using integer epoch milliseconds, the resolution of broker record timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargotide.functions.columns import as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z\z"


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values also round toward negative infinity."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def to_utc_date(epoch_ms: Column | str) -> Column:
    return F.date_from_unix_date((floor_to(epoch_ms, DAY_MS) / DAY_MS).cast("int"))


def format_iso_instant(epoch_ms: Column | str) -> Column:
    """Text like ``2020-01-02T03:04:05.060Z``. A whole second is written without a fraction."""
    ms_of_day = F.pmod(as_column(epoch_ms), F.lit(DAY_MS))

    def format_part(unit_ms: int, modulus: int, width: int) -> Column:
        return F.lpad(
            (F.floor(ms_of_day / unit_ms) % modulus).cast("string"), width, "0"
        )

    hms = F.concat_ws(
        ":",
        format_part(HOUR_MS, 24, 2),
        format_part(MINUTE_MS, 60, 2),
        format_part(SECOND_MS, 60, 2),
    )
    fraction = F.when(ms_of_day % SECOND_MS > 0, format_part(1, SECOND_MS, 3))
    return F.concat(
        to_utc_date(epoch_ms).cast("string"),
        F.lit("T"),
        F.concat_ws(".", hms, fraction),
        F.lit("Z"),
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 UTC instant with up to nine fractional digits to epoch milliseconds, or null if invalid."""
    return F.when(
        text.rlike(_ISO_INSTANT), F.unix_millis(text.try_cast("timestamp_ltz"))
    )
