"""The count-and-match pipeline with a user-defined filter, key, aggregate, joiner and reducer."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.operators.feeds import DEMAND, SUPPLY
from cargotide.operators.matching import bin_for_join
from cargotide.operators.windows import COUNTED, has_outcome, classify_events
from cargotide.rules import MatchRule, WindowRule
from cargotide.sources.tables import CITIES, LOGISTIC_TASKS, TRUCK_STATUSES


@dataclass(frozen=True)
class FeedRules:
    """Column expressions for one feed: a row filter (``keep``), a grouping ``key`` and a per-window ``aggregate``.

    Unset fields default to the standard pipeline, which counts available statuses and all tasks per city. Rows with a
    null timestamp or key are always dropped, and only retained rows advance the feed's stream time.
    """

    keep: Column | None = None
    key: Column | None = None
    aggregate: Column | None = None


def count_and_match(
    statuses: DataFrame,
    tasks: DataFrame,
    supply_rules: FeedRules = FeedRules(),
    demand_rules: FeedRules = FeedRules(),
    joiner: Callable[[Column, Column], Column] = F.least,
    reducer: Callable[[Column], Column] = F.sum,
    window: WindowRule = WindowRule(),
    match: MatchRule = MatchRule(),
) -> DataFrame:
    """Join supply and demand window aggregates within the time tolerance and return ``key, pair_count, value``.

    ``joiner(supply, demand)`` computes each pair's value, and ``reducer`` aggregates those values per key. Both feeds
    must have ``seq`` and ``ts`` columns; the rules may reference any additional columns.
    """
    window_aggregates = (
        _aggregate_windows(
            statuses,
            SUPPLY,
            supply_rules,
            F.col("available"),
            F.col("location.city"),
            window,
        ),
        _aggregate_windows(
            tasks, DEMAND, demand_rules, F.lit(True), F.col("city"), window
        ),
    )
    left, right = bin_for_join(*window_aggregates, match.tolerance_ms)
    return (
        left.join(right, ["city", "bin"])
        .where(
            F.abs(F.col("supply_ts_ms") - F.col("demand_ts_ms")) <= match.tolerance_ms
        )
        .groupBy(F.col("city").alias("key"))
        .agg(
            F.count("*").alias("pair_count"),
            reducer(joiner(F.col("supply_value"), F.col("demand_value"))).alias(
                "value"
            ),
        )
    )


def custom_rules_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's peak shortage: the maximum of distinct tasks minus distinct available trucks."""
    countries = CITIES.load(spark, data_dir).select(
        F.col("city").alias("listed"), "country"
    )
    statuses = TRUCK_STATUSES.load(spark, data_dir).join(
        countries, F.col("location.city") == F.col("listed")
    )
    tasks = LOGISTIC_TASKS.load(spark, data_dir).join(
        countries, F.col("city") == F.col("listed")
    )
    return count_and_match(
        statuses,
        tasks,
        FeedRules(
            F.col("available") & F.isnotnull("truck_id"),
            F.col("country"),
            F.count_distinct("truck_id"),
        ),
        FeedRules(
            F.isnotnull("task_id"), F.col("country"), F.count_distinct("task_id")
        ),
        joiner=lambda truck_count, task_count: task_count - truck_count,
        reducer=F.max,
    ).toDF("country", "pair_count", "peak_shortage")


def _aggregate_windows(
    feed: DataFrame,
    side: str,
    rules: FeedRules,
    default_filter: Column,
    default_key: Column,
    window: WindowRule,
) -> DataFrame:
    """Return ``city, ts_ms, value`` per closed window. The shared operators require the key to be named ``city``."""
    events = feed.select(
        F.struct("*").alias("row"),
        F.lit(side).alias("side"),
        "seq",
        F.unix_millis("ts").alias("ts_ms"),
        (default_key if rules.key is None else rules.key).alias("city"),
        (default_filter if rules.keep is None else rules.keep).alias("active"),
    )
    internal_cols = (
        F.col(name).alias(f"_{name}") for name in ("city", "window_start_ms", "ts_ms")
    )
    aggregate = F.count("*") if rules.aggregate is None else rules.aggregate
    return (
        classify_events(events, window)
        .where(has_outcome(COUNTED))
        .select("row.*", *internal_cols)
        .groupBy("_city", "_window_start_ms")
        .agg(F.max("_ts_ms").alias("ts_ms"), aggregate.alias("value"))
        .select(F.col("_city").alias("city"), "ts_ms", "value")
    )
