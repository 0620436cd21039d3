"""Format vehicle telemetry readings for message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_mileage(hundredths_km: Column) -> Column:
    """Convert hundredths of a kilometre to kilometres, rounded to two decimals with ties toward positive infinity."""
    floored = F.floor(hundredths_km)
    return (floored + (hundredths_km - floored >= 0.5).cast("long")) / 100


def format_location(latitude: Column, longitude: Column) -> Column:
    """Format as ``lat,lon``, rounding half to even to at most two decimals. Negative values keep their sign."""
    formatted = (
        F.call_function("format_number", degrees, F.lit("0.##"))
        for degrees in (latitude, longitude)
    )
    return F.concat_ws(",", *formatted)
