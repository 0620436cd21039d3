"""Supply and demand service-level reports. These are historical, so late-arriving messages are included."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotide.functions.columns import sum_if, total
from cargotide.functions.time import HOUR_MS, MINUTE_MS, floor_to
from cargotide.operators.feeds import (
    DEMAND,
    SUPPLY,
    is_countable_event,
    load_events,
    is_side,
)
from cargotide.operators.ordered import (
    OrderedGroups,
    as_of_join,
    running_count,
    running_min,
    running_sum,
)
from cargotide.operators.rows import explode_choices, pad_with_null_rows
from cargotide.operators.windows import compute_balances
from cargotide.rules import WindowRule
from cargotide.sources.tables import CITIES
from cargotide.sources.workspace import materialize

WINDOW_LENGTHS_MS = (5_000, 10_000, 30_000, 60_000, 300_000)


def service_rollup(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Roll up supply, demand, served tasks and idle trucks per city and hour, with city, country and grand totals."""
    grain = (
        F.when(F.grouping("hour_ms") == 0, "city_hour")
        .when(F.grouping("city") == 0, "city")
        .when(F.grouping("country") == 0, "country")
        .otherwise("all")
    )
    sum_columns = ["supply", "demand", "served"]
    return (
        compute_balances(load_events(spark, data_dir), window.window_ms)
        .withColumns(
            {
                "hour_ms": floor_to("window_start_ms", HOUR_MS),
                "served": F.least("supply", "demand"),
            }
        )
        .join(CITIES.load(spark, data_dir), "city", "left")
        .rollup("country", "city", "hour_ms")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in sum_columns))
        .select(
            "grain",
            "country",
            "city",
            "hour_ms",
            *sum_columns,
            (F.col("demand") - F.col("served")).alias("unmet"),
            (F.col("supply") - F.col("served")).alias("idle"),
            F.try_divide("served", "demand").alias("service_rate"),
        )
    )


def window_size_sweep(
    spark: SparkSession, data_dir: str, lengths_ms: Sequence[int] = WINDOW_LENGTHS_MS
) -> DataFrame:
    """Count served tasks and shortage windows for each candidate window length, in a single pass over the feeds."""
    base_balances = compute_balances(
        load_events(spark, data_dir), math.gcd(*lengths_ms)
    )
    resampled_balances = (
        explode_choices(base_balances, window_ms=lengths_ms)
        .groupBy(
            "window_ms",
            "city",
            floor_to("window_start_ms", F.col("window_ms")).alias("start_ms"),
        )
        .agg(F.sum("supply").alias("supply"), F.sum("demand").alias("demand"))
    )
    return (
        pad_with_null_rows(resampled_balances, window_ms=lengths_ms)
        .groupBy("window_ms")
        .agg(
            F.count("city").alias("city_windows"),
            F.count_if(_shortfall() > 0).alias("short_windows"),
            total(F.least("supply", "demand")).alias("served"),
        )
    )


def shortage_streaks(
    spark: SparkSession,
    data_dir: str,
    min_windows: int = 3,
    window: WindowRule = WindowRule(),
) -> DataFrame:
    """Find runs of at least ``min_windows`` consecutive windows in which a city's demand exceeds its supply."""
    shortages = compute_balances(load_events(spark, data_dir), window.window_ms).where(
        _shortfall() > 0
    )
    numbered = OrderedGroups.regular(
        shortages, ["city"], "window_start_ms", window.window_ms
    ).scan(nth=running_count())
    # Gaps and islands: window start and row number advance together within a streak, so this key stays constant.
    streak_key = F.col("window_start_ms") - F.col("nth") * window.window_ms
    return (
        numbered.rows.groupBy("city", streak_key.alias("streak"))
        .agg(
            F.min("window_start_ms").alias("start_ms"),
            (F.max("window_start_ms") + window.window_ms).alias("end_ms"),
            F.count("*").alias("window_count"),
            F.sum(_shortfall()).alias("unmet"),
            F.max(_shortfall()).alias("peak_unmet"),
        )
        .where(F.col("window_count") >= min_windows)
        .drop("streak")
    )


def top_shortage_cities(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 3,
    window: WindowRule = WindowRule(),
) -> DataFrame:
    """Return the ``top_n`` cities by unmet demand per country and hour, excluding those not in the cities table."""
    rank_window = Window.partitionBy("country", "hour_ms").orderBy(
        F.desc("unmet"), "city"
    )
    return (
        compute_balances(load_events(spark, data_dir), window.window_ms)
        .groupBy("city", floor_to("window_start_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            F.sum("demand").alias("demand"),
            sum_if(_shortfall() > 0, _shortfall()).alias("unmet"),
        )
        .where(F.col("unmet") > 0)
        .join(CITIES.load(spark, data_dir), "city")
        .select(
            "country",
            "hour_ms",
            F.row_number().over(rank_window).alias("place"),
            "city",
            "demand",
            "unmet",
        )
        .where(F.col("place") <= top_n)
    )


def task_truck_assignment(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Assign trucks to tasks in FIFO order within each city and window. Unmatched tasks get a null ``truck_id``."""
    queue_keys = ["city", "window_start_ms"]
    arrivals = materialize(
        load_events(spark, data_dir)
        .where(is_countable_event() & F.isnotnull("message_id"))
        .groupBy(
            "side",
            "city",
            floor_to("ts_ms", window.window_ms).alias("window_start_ms"),
            "message_id",
        )
        .agg(F.min("ts_ms").alias("ts_ms"))
    )
    numbered = OrderedGroups.of(
        arrivals, queue_keys, ["ts_ms", "message_id", "side"]
    ).scan(
        trucks=running_sum(is_side(SUPPLY).cast("int")),
        tasks=running_sum(is_side(DEMAND).cast("int")),
    )
    queue_no = F.when(is_side(SUPPLY), F.col("trucks")).otherwise(F.col("tasks"))
    task_id, truck_id = (
        F.max(F.when(is_side(side), F.col("message_id"))) for side in (DEMAND, SUPPLY)
    )
    return (
        numbered.rows.groupBy(queue_no.alias("queue_no"), *queue_keys)
        .agg(task_id.alias("task_id"), truck_id.alias("truck_id"))
        .where(F.isnotnull("task_id"))
        .select(*queue_keys, "task_id", "queue_no", "truck_id")
    )


def task_wait_times(
    spark: SparkSession, data_dir: str, max_wait_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Join each task to the next available-truck status in its city, or to nulls if none is within ``max_wait_ms``."""
    events = load_events(spark, data_dir).where(is_countable_event())
    tasks = events.where(is_side(DEMAND)).select("seq", "city", "ts_ms")
    offers = events.where(is_side(SUPPLY)).select("seq", "city", "ts_ms", "message_id")
    wait_ms = F.col("offer.ts_ms") - F.col("ts_ms")
    match_columns = {
        "status_seq": F.col("offer.seq"),
        "truck_id": F.col("offer.message_id"),
        "wait_ms": wait_ms,
    }
    return as_of_join(tasks, offers, ["city"], "offer", forward=True).select(
        *tasks.columns,
        *(
            F.when(wait_ms <= max_wait_ms, value).alias(name)
            for name, value in match_columns.items()
        ),
    )


def task_backlog(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Compute the backlog per city and window. Unserved tasks carry over indefinitely; unused supply expires.

    Uses the closed form of Lindley's recursion to avoid iteration: the backlog is the cumulative shortfall minus
    its running minimum.
    """
    balances = compute_balances(load_events(spark, data_dir), window.window_ms)
    previous_shortfall_sum = F.col("shortfall_sum") - _shortfall()
    windows = (
        OrderedGroups.regular(balances, ["city"], "window_start_ms", window.window_ms)
        .scan(shortfall_sum=running_sum(_shortfall()))
        .scan(lowest_before=running_min(previous_shortfall_sum))
    )
    pending_tasks = previous_shortfall_sum - F.col("lowest_before") + F.col("demand")
    served = F.least("supply", pending_tasks)
    return windows.rows.select(
        *balances.columns,
        served.alias("served"),
        (pending_tasks - served).alias("backlog"),
    )


def demand_surges(
    spark: SparkSession,
    data_dir: str,
    baseline_minutes: int = 5,
    factor: int = 2,
    min_tasks: int = 10,
) -> DataFrame:
    """Find minutes in which a city's demand is at least ``factor`` times its trailing mean over minutes with tasks."""
    minutes = materialize(
        compute_balances(load_events(spark, data_dir, [DEMAND]), MINUTE_MS)
    )
    numbered = OrderedGroups.regular(
        minutes, ["city"], "window_start_ms", MINUTE_MS
    ).scan(nth=running_count())
    is_current_minute = F.col("ahead") == 0
    tasks = F.col("tasks")
    baseline_tasks = F.col("tasks_before")
    # Explode each minute so that it contributes to its own count and to the baselines of the following minutes.
    return (
        explode_choices(numbered.rows, ahead=range(baseline_minutes + 1))
        .groupBy("city", F.col("nth") + F.col("ahead"))
        .agg(
            F.count("*").alias("minutes"),
            F.max("window_start_ms").alias("minute_ms"),
            sum_if(is_current_minute, "demand").alias("tasks"),
            sum_if(~is_current_minute, "demand").alias("tasks_before"),
        )
        .where((F.col("minutes") > baseline_minutes) & (tasks >= min_tasks))
        .where(tasks * baseline_minutes >= baseline_tasks * factor)
        .select(
            "city",
            "minute_ms",
            "tasks",
            (baseline_tasks / baseline_minutes).alias("baseline"),
        )
        .withColumn("ratio", tasks / F.col("baseline"))
    )


def fleet_sizing(
    spark: SparkSession,
    data_dir: str,
    service_percent: int = 95,
    window: WindowRule = WindowRule(),
) -> DataFrame:
    """For each city in the cities table, compute the minimum fixed fleet that serves ``service_percent`` of tasks."""
    demand_levels = (
        compute_balances(load_events(spark, data_dir, [DEMAND]), window.window_ms)
        .groupBy("city", "demand")
        .agg(F.count("*").alias("windows"), F.sum("demand").alias("tasks"))
    )
    # A city with t tasks has fewer than sqrt(2t) distinct demand levels, so these window partitions stay small.
    city_window = Window.partitionBy("city")
    cumulative_window = city_window.orderBy(F.desc("demand"))
    # Even if all lower-demand windows are fully served, the windows at or above this level must cover the remaining
    # target. Each level therefore gives a lower bound on the fleet size, and the largest bound is sufficient.
    remaining = 100 * F.sum("tasks").over(cumulative_window) - (
        100 - service_percent
    ) * F.sum("tasks").over(city_window)
    capacity_per_truck = 100 * F.sum("windows").over(cumulative_window)
    fleet_sizes = (
        demand_levels.withColumn(
            "least_fleet",
            F.call_function(
                "div", remaining + capacity_per_truck - 1, capacity_per_truck
            ),
        )
        .groupBy("city")
        .agg(
            F.sum("tasks").alias("tasks"),
            F.max("demand").alias("peak_demand"),
            F.max("least_fleet").alias("fleet_needed"),
        )
    )
    metric_columns = fleet_sizes.columns[1:]
    population = F.col("number_of_citizens")
    tasks_per_1000 = F.when(population > 0, 1000 * F.col("tasks") / population).alias(
        "tasks_per_1000"
    )
    cities = (
        CITIES.load(spark, data_dir)
        .join(fleet_sizes, "city", "left")
        .fillna(0, metric_columns)
    )
    return cities.select(
        "city", "country", "special_laws", *metric_columns, tasks_per_1000
    )


def _shortfall() -> Column:
    return F.col("demand") - F.col("supply")
