"""Count events per city and window, evaluating lateness for each event individually.

A feed's *clock* is its stream time: the maximum event time of its countable events so far, in arrival order. A window
closes when the clock reaches the window end plus the grace period, and events that arrive for it afterwards are late.

An event is therefore late if and only if it arrived after the event that closed its window. The closing events come
from a small aggregate with one row per window, so events can be classified and counted map-side,
without being sorted or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargotide.functions.columns import sum_if, total
from cargotide.functions.time import floor_to
from cargotide.operators.feeds import (
    DEMAND,
    SUPPLY,
    is_complete_event,
    is_countable_event,
    is_side,
)
from cargotide.operators.joins import can_broadcast, salted_join
from cargotide.operators.ordered import OrderedGroups, preceding_max, running_min
from cargotide.operators.rows import union_all
from cargotide.rules import WindowRule
from cargotide.sources.workspace import materialize, materialize_with_size

# Event outcomes, stored in the ``fate`` column.
REJECTED = "rejected"
FILTERED = "filtered"
LATE = "late"
STILL_OPEN = "still_open"
COUNTED = "counted"
OUTCOMES = (REJECTED, FILTERED, LATE, STILL_OPEN, COUNTED)


def has_outcome(*outcomes: str) -> Column:
    return F.col("fate").isin(*outcomes)


def classify_events(
    events: DataFrame, rule: WindowRule, clocks: Sequence[str] = ("side",)
) -> DataFrame:
    """Add each event's outcome as ``fate`` and, for countable events, ``window_start_ms``.

    Events with the same values in the ``clocks`` columns share a clock.
    """
    windowed = events.withColumn(
        "window_start_ms",
        F.when(is_countable_event(), floor_to("ts_ms", rule.window_ms)),
    )
    outcome = (
        F.when(~is_complete_event(), REJECTED)
        .when(~F.col("active"), FILTERED)
        .when(F.isnull("closed_by"), STILL_OPEN)
        .when(F.col("seq") > F.col("closed_by"), LATE)
        .otherwise(COUNTED)
    )
    return (
        _with_closed_by(windowed, rule, clocks)
        .withColumn("fate", outcome)
        .drop("closed_by")
    )


def window_close_time(rule: WindowRule) -> Column:
    """Return the stream time at which the window containing ``ts_ms`` closes."""
    return floor_to("ts_ms", rule.window_ms) + (rule.window_ms + rule.grace_ms)


def build_clock_history(events: DataFrame, rule: WindowRule) -> DataFrame:
    """Return the late events, plus a ``side, seq, ts_ms`` row for each event that advanced an initialized clock.

    All rows have ``clock_ms``, their side's clock on arrival, and ``is_late`` distinguishes the two kinds. Only the
    first arrival for each millisecond can advance a clock, so few rows are sorted even for a high-volume feed.
    """
    countable = events.where(is_countable_event())
    late = (
        classify_events(countable, rule)
        .where(has_outcome(LATE))
        .drop("fate")
        .withColumn("is_late", F.lit(True))
    )
    first_arrivals = countable.groupBy("side", "ts_ms").agg(
        F.min("seq").alias("seq"), F.lit(False).alias("is_late")
    )
    arrivals = OrderedGroups.of(
        materialize(union_all([late, first_arrivals])), ["side"], ["seq"]
    )
    return arrivals.scan(clock_ms=preceding_max("ts_ms")).rows.where(
        "is_late OR ts_ms > clock_ms"
    )


def aggregate_events(classified: DataFrame) -> DataFrame:
    """Aggregate classified events by side, outcome, city and window.

    ``messages`` is the event count and ``ts_ms`` the maximum event time; ``seq`` and ``country`` come from the last
    event to arrive. Rejected and filtered events each produce one row per side, with a null city.
    """
    keys = ["side", "fate", "window_start_ms"]
    has_window = F.isnotnull("window_start_ms")
    agg_exprs = [
        F.sum("messages").alias("messages"),
        F.max("ts_ms").alias("ts_ms"),
        F.max("seq").alias("seq"),
    ]
    # Grouping by country keeps the first aggregation's buffers numeric, which avoids sorting the events.
    by_country = classified.groupBy(
        *keys,
        *(F.when(has_window, F.col(name)).alias(name) for name in ("city", "country"))
    )
    last_country = F.max_by("country", F.struct("seq", "country")).alias("country")
    return (
        by_country.agg(*agg_exprs).groupBy(*keys, "city").agg(*agg_exprs, last_country)
    )


def outcome_totals() -> list[Column]:
    """Return metrics over aggregated events: total ``consumed``, events per outcome and final count rows (``results``)."""
    return [
        total("messages").alias("consumed"),
        *(
            sum_if(has_outcome(outcome), "messages").alias(outcome)
            for outcome in OUTCOMES
        ),
        F.count_if(has_outcome(COUNTED)).alias("results"),
    ]


def get_final_counts(aggregated: DataFrame, side: str) -> DataFrame:
    """Return the counts for one side's closed windows, using that side's output column names."""
    messages = F.col("messages")
    payload = (
        [messages.alias("fleet_size"), "country"]
        if side == SUPPLY
        else [messages.alias("required_fleet")]
    )
    return aggregated.where(is_side(side) & has_outcome(COUNTED)).select(
        "city", "window_start_ms", *payload, "ts_ms"
    )


def compute_balances(events: DataFrame, window_ms: int) -> DataFrame:
    """Count ``supply`` and ``demand`` per city and window, including late events and open windows."""
    return (
        events.where(is_countable_event())
        .groupBy("city", floor_to("ts_ms", window_ms).alias("window_start_ms"))
        .agg(
            F.count_if(is_side(SUPPLY)).alias("supply"),
            F.count_if(is_side(DEMAND)).alias("demand"),
        )
    )


def _with_closed_by(
    events: DataFrame, rule: WindowRule, clocks: Sequence[str]
) -> DataFrame:
    """Add ``closed_by``, the ``seq`` of the first event whose timestamp closes each event's window."""
    countable = events.where(is_countable_event())
    keys = [*clocks, "window_start_ms"]
    event_window = floor_to("ts_ms", rule.window_ms)
    last_closed = (
        floor_to(F.col("ts_ms") - rule.grace_ms, rule.window_ms) - rule.window_ms
    )
    # Emit a row for the event's own window too, since its closing event may be several windows later.
    close_markers, size = materialize_with_size(
        countable.select(
            *clocks,
            "seq",
            F.posexplode(F.array(event_window, last_closed)).alias(
                "closes", "window_start_ms"
            )
        )
        .groupBy(*keys)
        .agg(F.min(F.when(F.col("closes") == 1, F.col("seq"))).alias("seq"))
    )
    # Closing a window also closes all earlier ones, so take a running minimum from newest to oldest.
    if can_broadcast(size):
        closed_by = F.min("seq").over(
            Window.partitionBy(*clocks).orderBy(F.desc("window_start_ms"))
        )
        closing_events = close_markers.coalesce(1).select(
            *keys, closed_by.alias("closed_by")
        )
        return events.join(F.broadcast(closing_events), keys, "left")
    newest_first = OrderedGroups.regular(
        close_markers, clocks, -F.col("window_start_ms"), rule.window_ms
    )
    closing_events = newest_first.scan(closed_by=running_min("seq")).rows.select(
        *keys, "closed_by"
    )
    return salted_join(events, closing_events, keys, ["seq"], "left")
