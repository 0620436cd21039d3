"""Tests for the pipeline with user-defined rules."""

from pyspark.sql import functions as F

from cargotide.plans.backfill import dispatch_end_to_end_backfill
from cargotide.plans.custom import FeedRules, count_and_match, custom_rules_chain
from cargotide.sources.tables import LOGISTIC_TASKS, TRUCK_STATUSES
from tests.comparison import rows
from tests.tables import city, status, task


def feeds(spark, tables):
    return TRUCK_STATUSES.load(spark, tables.dir), LOGISTIC_TASKS.load(
        spark, tables.dir
    )


def test_default_rules_match_standard_pipeline(spark, awkward):
    expected = rows(dispatch_end_to_end_backfill(spark, awkward.dir))
    assert rows(count_and_match(*feeds(spark, awkward)), "key", "value") == expected


def test_all_five_rules_can_be_overridden(spark, tables):
    busy_statuses = [
        status(ts, "AB", False, mileage=km)
        for ts, km in ((1_000, 10.0), (2_000, 30.0), (11_000, 5.0), (50_000, 0.0))
    ]
    tables.add("truck_statuses", [status(90_000, "AB"), *busy_statuses])
    tables.add("logistic_tasks", [task(6_000, "XY"), task(6_500, "YZ"), task(50_000)])
    supply = FeedRules(~F.col("available"), F.length("location.city"), F.avg("mileage"))
    demand = FeedRules(key=F.length("city"), aggregate=F.count_distinct("city"))
    assert rows(
        count_and_match(
            *feeds(spark, tables), supply, demand, lambda km, n: km / n, F.min
        )
    ) == [(2, 2, 2.5)]


def test_max_shortage_counts_distinct_ids_per_country(spark, tables):
    tables.add("cities", [city("A"), city("B"), city("C", country="Y")])
    ignored_statuses = [status(99_000, "unlisted"), status(99_000, truck_id=None)]
    valid_statuses = [
        status(1, "A"),
        status(2, "B"),
        status(3, "C", truck_id="c"),
        status(4, "C", truck_id="d"),
    ]
    tables.add("truck_statuses", [*ignored_statuses, *valid_statuses, status(10_010)])
    tasks = [
        task(5_002, city_name, task_id) for city_name, task_id in zip("AABBC", "ppqrs")
    ]
    tables.add("logistic_tasks", [*tasks, task(10_010), task(1, "A", "late")])
    assert rows(custom_rules_chain(spark, tables.dir)) == [("X", 1, 2), ("Y", 1, -1)]
