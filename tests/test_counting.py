"""Tests for windowed counts in the backfill and streaming jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cargotide.operators.feeds import DEMAND, SUPPLY
from cargotide.plans import backfill
from cargotide.plans.lateness import run_measured_counts
from cargotide.rules import WindowRule
from cargotide.streaming import counting
from tests.comparison import assert_matches_sql_definition, rows
from tests.tables import status, task

# Event time, city, country and availability, in arrival order.
ARRIVALS = [
    (0, "KRAKOW", "POLAND", True),
    (1000, "KRAKOW", "POLAND", False),
    (2000, "WARSAW", "POLAND", True),
    (3000, "WARSAW", "POLAND", False),
    (4000, "WARSAW", "POLAND", True),
    (5000, "GDANSK", "POLAND", True),
    (6000, "GDANSK", "POLAND", True),
    (7000, "BERLIN", "GERMANY", True),
    (8000, "BERLIN", "GERMANY", True),
    (10001, "WARSAW", "POLAND", True),
    (9991, "BERLIN", "GERMANY", True),  # within the grace period
    (10010, "KRAKOW", "POLAND", True),  # closes the first window
    (9000, "BERLIN", "GERMANY", True),  # late
]
FEEDS = {
    SUPPLY: (
        "truck_statuses",
        [
            status(ts, city, available, country=country)
            for ts, city, country, available in ARRIVALS
        ],
    ),
    DEMAND: ("logistic_tasks", [task(ts, city) for ts, city, _, _ in ARRIVALS]),
}
COUNTS = {
    SUPPLY: (
        ["city", "fleet_size", "country"],
        [
            ("BERLIN", 3, "GERMANY"),
            ("GDANSK", 2, "POLAND"),
            ("KRAKOW", 1, "POLAND"),
            ("WARSAW", 2, "POLAND"),
        ],
    ),
    DEMAND: (
        ["city", "required_fleet"],
        [("BERLIN", 3), ("GDANSK", 2), ("KRAKOW", 2), ("WARSAW", 3)],
    ),
}


@pytest.mark.parametrize("side", FEEDS)
def test_backfill_drops_events_only_after_grace_period(spark, tables, output_dir, side):
    (table, messages), (columns, expected) = FEEDS[side], COUNTS[side]
    tables.add(table, messages)
    result = backfill.run_count_backfill(spark, side, tables.path(table), output_dir)
    assert rows(result.table, *columns) == expected
    assert (
        result.figures["consumed"],
        result.figures["late"],
        result.figures["still_open"],
    ) == (13, 1, 2)


@pytest.mark.parametrize("side", FEEDS)
@pytest.mark.parametrize(
    "cuts", [[13], [8, 10, 11, 12, 13]], ids=["one batch", "restarts at each edge"]
)
def test_streaming_counts_are_independent_of_batch_boundaries(
    spark, tables, output_dir, run, side, cuts
):
    (table, messages), (columns, expected) = FEEDS[side], COUNTS[side]
    for start, end in zip([0, *cuts], cuts):
        tables.add(table, messages[start:end])
        result = counting.run_counts(spark, side, tables.path(table), output_dir, run)
        assert rows(result.table, *columns) == (expected if end >= 12 else [])
        assert result.figures[f"{side}_counts"]["consumed"] == end - start


def test_supply_and_demand_counts_join_into_totals(spark, tables):
    for table, messages in FEEDS.values():
        tables.add(table, messages)
    totals_df = backfill.dispatch_end_to_end_backfill(spark, tables.dir)
    assert rows(totals_df) == [
        ("BERLIN", 3),
        ("GDANSK", 2),
        ("KRAKOW", 1),
        ("WARSAW", 2),
    ]


WINDOW_CLOSING_STATUS = status(90_000, "ELSEWHERE")
EDGE_CASES = {
    "messages count, not trucks": (
        [status(1), status(2), status(3, available=False), WINDOW_CLOSING_STATUS],
        [(0, 2, "X", 2)],
    ),
    "the last arrival gives the country": (
        [status(5000), status(1000, country="Y"), WINDOW_CLOSING_STATUS],
        [(0, 2, "Y", 5000)],
    ),
    "even if it has none": (
        [status(5000), status(1000, country=None), WINDOW_CLOSING_STATUS],
        [(0, 2, None, 5000)],
    ),
    "the end is exclusive": (
        [status(9999), status(10_000), WINDOW_CLOSING_STATUS],
        [(0, 1, "X", 9999), (10_000, 1, "X", 10_000)],
    ),
    "a busy truck moves no clock": ([status(0), status(50_000, available=False)], []),
    "a rejected status moves no clock": ([status(0), status(50_000, city=None)], []),
    "age is no matter in an open window": (
        [status(10_009, "B"), status(0), status(10_010)],
        [(0, 1, "X", 0)],
    ),
    "a window can close before its first message": (
        [WINDOW_CLOSING_STATUS, status(0)],
        [],
    ),
}


@pytest.mark.parametrize("case", EDGE_CASES)
def test_supply_count_edge_cases(spark, tables, case):
    messages, expected = EDGE_CASES[case]
    tables.add("truck_statuses", messages)
    counts_df = backfill.available_trucks_backfill(spark, tables.dir)
    assert (
        rows(counts_df, "window_start_ms", "fleet_size", "country", "ts_ms") == expected
    )


def test_streaming_job_reports_record_metrics(spark, tables, output_dir, run):
    tables.add(
        "truck_statuses",
        [
            status(None),
            status(5, city=None),
            status(5, available=None),
            *FEEDS[SUPPLY][1],
        ],
    )
    result = counting.run_counts(
        spark, SUPPLY, tables.path("truck_statuses"), output_dir, run
    )
    assert result.figures == {
        "supply_counts": {
            "consumed": 16,
            "rejected": 3,
            "filtered": 2,
            "late": 1,
            "emitted": 4,
        }
    }


def test_streaming_matches_backfill_with_custom_window(
    spark, awkward, tables, output_dir, run
):
    window = WindowRule(window_ms=7_000, grace_ms=16_000)
    for _ in tables.deliveries(awkward, ["truck_statuses"], 3):
        streaming_df = counting.run_counts(
            spark, SUPPLY, tables.path("truck_statuses"), output_dir, run, window
        ).table
    backfill_df = backfill.run_count_backfill(
        spark, SUPPLY, awkward.path("truck_statuses"), output_dir, window
    ).table
    assert rows(
        streaming_df.withColumn("ts_ms", F.unix_millis("ts")), *backfill_df.columns
    ) == rows(backfill_df)

    stream_time, counts = float("-inf"), {}
    for row in sorted(awkward.rows["truck_statuses"], key=lambda row: row["seq"]):
        if (
            row["available"]
            and row["ts"] is not None
            and (row["location"] or {}).get("city") is not None
        ):
            stream_time, start = max(stream_time, row["ts"]), row["ts"] // 7_000 * 7_000
            if stream_time < start + 23_000:
                counts[row["location"]["city"], start] = (
                    counts.get((row["location"]["city"], start), 0) + 1
                )
    closed_windows = sorted(
        (*key, count) for key, count in counts.items() if stream_time >= key[1] + 23_000
    )
    assert rows(backfill_df, "city", "window_start_ms", "fleet_size") == closed_windows


def test_backfill_is_partitioned_by_date_and_overwritten_on_rerun(
    spark, awkward, output_dir
):
    for _ in range(2):
        backfill.run_count_backfill(
            spark, DEMAND, awkward.path("logistic_tasks"), output_dir
        )
    partitions = sorted(path.name for path in Path(output_dir, "counts").glob("date=*"))
    assert partitions == ["date=1969-12-31", "date=1970-01-01"]
    assert_matches_sql_definition(
        spark.read.parquet(f"{output_dir}/counts"),
        backfill.aggregated_tasks_backfill,
        awkward.dir,
    )


def test_measuring_lateness_does_not_change_counts(spark, awkward, output_dir):
    run_measured_counts(spark, awkward.dir, output_dir)
    assert_matches_sql_definition(
        spark.read.parquet(f"{output_dir}/supply_counts"),
        backfill.available_trucks_backfill,
        awkward.dir,
    )
    assert_matches_sql_definition(
        spark.read.parquet(f"{output_dir}/demand_counts"),
        backfill.aggregated_tasks_backfill,
        awkward.dir,
    )


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="window must be positive"):
        WindowRule(window_ms=0)
