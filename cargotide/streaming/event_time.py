"""Watermark and window helpers for epoch-millisecond timestamps.

Spark's watermark starts at the Unix epoch and drops rows at or before it, such as reports from a device whose clock was
never set. Event time is therefore shifted forward by a fixed offset, and shifted back on output.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.time import DAY_MS

EVENT_TIME = "event_time"

# Large enough to shift year 1 past the Unix epoch.
_EPOCH_SHIFT_MS = 720_000 * DAY_MS


def watermarked(stream: DataFrame, delay_ms: int) -> DataFrame:
    """Add a watermarked ``event_time`` from ``ts_ms``. Filter first, as any input row can advance the watermark."""
    shifted_time = F.timestamp_millis(F.col("ts_ms") + _EPOCH_SHIFT_MS)
    return stream.withColumn(EVENT_TIME, shifted_time).withWatermark(
        EVENT_TIME, format_duration(delay_ms)
    )


def event_window(length_ms: int, slide_ms: int | None = None) -> Column:
    """Return epoch-aligned windows over ``event_time``, starting every ``slide_ms`` (tumbling by default)."""
    slide_ms = slide_ms or length_ms
    return F.window(
        EVENT_TIME,
        format_duration(length_ms),
        format_duration(slide_ms),
        format_duration(_EPOCH_SHIFT_MS % slide_ms),
    )


def window_start_ms() -> Column:
    return F.unix_millis("window.start") - _EPOCH_SHIFT_MS


def get_progress_time_ms(progress: dict, field: str) -> int | None:
    """Return the ``max`` event time or the ``watermark`` from a trigger's progress report, without the epoch shift."""
    timestamp = progress.get("eventTime", {}).get(field)
    return (
        int(np.datetime64(timestamp.strip("+Z"), "ms").astype(np.int64))
        - _EPOCH_SHIFT_MS
        if timestamp
        else None
    )


def format_duration(ms: int) -> str:
    return f"{ms} milliseconds"
