"""Tests for matching supply and demand counts into totals in batch, streaming and incremental modes."""

import random

import pytest
from pyspark.sql import functions as F
from cargotide.plans import matching
from cargotide.plans.incremental import compute_possible_tasks_incremental
from cargotide.rules import MatchRule
from cargotide.streaming.alerts import run_unserved_alerts
from cargotide.streaming.matching import changelog_table, run_matching
from tests.comparison import rows
from tests.tables import demand, supply

FEEDS = "supply_counts", "demand_counts"

# Four input batches. The last is out of order, and one of its counts is exactly five seconds from its match.
DELIVERIES = [
    (
        "supply_counts",
        [
            supply(500, "GDANSK", 7),
            supply(1300, "KRAKOW", 6),
            supply(2400, "WARSAW", 3),
            supply(4000, "BERLIN", 5, "GERMANY"),
        ],
    ),
    (
        "demand_counts",
        [
            demand(1000, "WARSAW", 2),
            demand(2000, "KRAKOW", 4),
            demand(3000, "GDANSK", 3),
            demand(4100, "BERLIN", 5),
        ],
    ),
    (
        "demand_counts",
        [
            demand(10500, "BERLIN", 2),
            demand(11200, "GDANSK", 4),
            demand(15000, "KRAKOW", 2),
            demand(18000, "WARSAW", 2),
        ],
    ),
    (
        "supply_counts",
        [
            supply(17100, "WARSAW", 1),
            supply(16100, "GDANSK", 2),
            supply(15500, "BERLIN", 5, "POLAND"),
            supply(15100, "KRAKOW", 2),
        ],
    ),
]
TOTALS = [("BERLIN", 7), ("GDANSK", 5), ("KRAKOW", 6), ("WARSAW", 3)]


def test_totals_sum_the_smaller_count_of_each_pair(spark, tables):
    for table, messages in DELIVERIES:
        tables.add(table, messages)
    assert (
        rows(matching.possible_tasks(spark, tables.dir), "city", "number_of_tasks")
        == TOTALS
    )
    changelog = matching.possible_tasks_changelog(spark, tables.dir)
    assert (
        rows(changelog.groupBy("city").agg(F.max_by("number_of_tasks", "update_no")))
        == TOTALS
    )


def test_streaming_totals_survive_restarts_and_publish_each_change(
    spark, tables, output_dir, run
):
    for table, messages in DELIVERIES:
        tables.add(table, messages)
        result = run_matching(spark, *tables.paths(*FEEDS), output_dir, run)
    assert rows(result.table, "city", "number_of_tasks") == TOTALS
    changelog = changelog_table(spark, output_dir).read()
    assert changelog.count() == 8
    assert (
        rows(changelog.groupBy("city").agg(F.max_by("number_of_tasks", "seq")))
        == TOTALS
    )


@pytest.mark.parametrize("tolerance_ms", [0, 1, 5_000])
def test_match_tolerance_bounds_are_inclusive(spark, tables, tolerance_ms):
    gaps_ms = sorted(
        {-tolerance_ms - 1, -tolerance_ms, 0, tolerance_ms, tolerance_ms + 1}
    )
    timestamps = [-10_000, -1, 0, 4_999, 5_000, 9_999]
    tables.add("supply_counts", [supply(ts, str(ts), 1) for ts in timestamps])
    tables.add(
        "demand_counts",
        [demand(ts + gap, str(ts), 1) for ts in timestamps for gap in gaps_ms],
    )
    pairs = matching.matched_pairs(spark, tables.dir, MatchRule(tolerance_ms))
    expected = [
        (ts, ts + gap)
        for ts in timestamps
        for gap in gaps_ms
        if abs(gap) <= tolerance_ms
    ]
    assert rows(pairs, "supply_ts_ms", "demand_ts_ms") == expected


def test_supply_count_can_match_two_demand_windows(spark, tables):
    tables.add("supply_counts", [supply(9000, "A", 3), supply(9000, "A", None)])
    tables.add("demand_counts", [demand(8000, "A", 2), demand(12_000, "A", 2)])
    assert rows(matching.possible_tasks(spark, tables.dir)) == [("A", 2, 4, 12_000)]
    assert rows(matching.double_counted_supply(spark, tables.dir)) == [
        (0, "A", 9000, 3, 2, 4, 1)
    ]


@pytest.mark.parametrize("restart", [False, True])
def test_allowed_lateness_per_feed_is_eleven_seconds_inclusive(
    spark, tables, output_dir, run, restart
):
    tables.add(
        "demand_counts",
        [
            demand(4_000, "KEPT", 9),
            demand(9_000, "LATE", 9),
            demand(20_000, "OTHER", 9),
        ],
    )
    tables.add(
        "supply_counts", [supply(20_000, "AHEAD", 1), supply(90_000, "EMPTY", None)]
    )
    if restart:
        run_matching(spark, *tables.paths(*FEEDS), output_dir, run)
    tables.add("supply_counts", [supply(9_000, "KEPT", 2), supply(8_999, "LATE", 3)])
    result = run_matching(spark, *tables.paths(*FEEDS), output_dir, run)
    assert rows(result.table, "city", "number_of_tasks") == [("KEPT", 2)]
    assert (result.figures["totals"]["late"], result.figures["totals"]["pairs"]) == (
        1,
        1,
    )
    assert result.figures["totals"]["rejected"] == (0 if restart else 1)


def test_records_from_lagging_feed_still_match(spark, tables, output_dir, run):
    for ts in (1_000, 500_000, 900_000):
        tables.add("supply_counts", [supply(ts, "A", 2)])
        run_matching(spark, *tables.paths(*FEEDS), output_dir, run)
    tables.add("demand_counts", [demand(2_000, "A", 5)])
    result = run_matching(spark, *tables.paths(*FEEDS), output_dir, run)
    assert rows(result.table, "city", "number_of_tasks") == [("A", 2)]


def test_unserved_demand_is_reported_once_after_watermark_passes(
    spark, tables, output_dir, run
):
    def run_alerts_at(event_time_ms: int) -> list[tuple]:
        tables.add("supply_counts", [supply(event_time_ms, "CLOCK", 1)])
        tables.add("demand_counts", [demand(event_time_ms, "CLOCK", 1)])
        return rows(
            run_unserved_alerts(spark, *tables.paths(*FEEDS), output_dir, run).table,
            "city",
            "ts_ms",
        )

    tables.add(
        "supply_counts", [supply(15_000, "SERVED", 0), supply(15_001, "MISSED", 9)]
    )
    tables.add(
        "demand_counts", [demand(10_000, "SERVED", 1), demand(10_000, "MISSED", 1)]
    )
    assert run_alerts_at(26_000) == []
    assert run_alerts_at(26_001) == [("MISSED", 10_000)]
    assert run_alerts_at(99_000) == [("MISSED", 10_000)]

    tables.add("demand_counts", [demand(10_000, "SERVED", 1)])
    result = run_unserved_alerts(spark, *tables.paths(*FEEDS), output_dir, run)
    assert (result.table.count(), result.figures["unserved_demand"]["late"]) == (1, 1)
