"""Test each report against small, hand-computed examples covering boundaries, ties and nulls."""

import pytest

from cargotide.catalog import discover_queries
from tests.comparison import assert_same_rows, rows
from tests.tables import (
    city,
    demand,
    frame,
    great_circle_km,
    position,
    status,
    supply,
    task,
)

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
# One hundredth of a degree along the equator.
STEP_KM = great_circle_km((0, 0), (0, 0.01))


@pytest.fixture
def check(spark, tables):
    def assert_query_result(
        query_name: str, columns: str, expected: list[tuple], **inputs: list[dict]
    ) -> None:
        for table, records in inputs.items():
            tables.add(table, records)
        assert_same_rows(
            rows(discover_queries()[query_name](spark, tables.dir), *columns.split()),
            expected,
        )

    return assert_query_result


def receipt(send_id, partition, offset, error=None, topic="t") -> dict:
    log_position = {"topic": topic, "log_partition": partition, "log_offset": offset}
    return {
        "send_id": send_id,
        "producer": f"p{send_id}",
        "error_text": error,
        **log_position,
    }


def log_record(offset, ts=None, value=None, partition=0, stamps=None) -> dict:
    headers = stamps and [
        {"key": "Timestamp", "value": timestamp} for timestamp in stamps
    ]
    return {
        "topic": "t",
        "log_partition": partition,
        "log_offset": offset,
        "ts": ts,
        "msg_value": value,
        "headers": headers,
    }


def test_delivery_report(check):
    receipts = [
        receipt(1, 0, 7),
        receipt(1, 0, 7),
        receipt(2, 0, 5),
        receipt(3, 0, 9, ""),
        receipt(4, 1, None),
    ]
    receipts += [receipt(5, None, None, "timed out"), receipt(6, 0, 1, "refused", "u")]
    expected = [
        ("t", 0, 2, 1, 5, 7, 2 / 3),
        ("t", 1, 1, 0, None, None, 1 / 3),
        ("t", None, 0, 1, None, None, 0.0),
    ]
    columns = (
        "topic log_partition delivered failed first_offset last_offset topic_share"
    )
    check(
        "delivery_report",
        columns,
        [*expected, ("u", 0, 0, 1, None, None, None)],
        send_receipts=receipts,
    )


def test_latest_per_city(check):
    changes = [
        supply(9, "A", 1),
        supply(2, "A", 0, None),
        supply(1, "GONE", 4),
        supply(2, "GONE", None),
    ]
    changes += [
        supply(1, "BACK", None),
        supply(None, "BACK", -3),
        supply(1, None, 5),
        supply(1, "a", 6),
    ]
    expected = [
        ("A", 1, 0, None, 2, 2),
        ("BACK", 5, -3, "X", None, 2),
        ("a", 7, 6, "X", 1, 1),
    ]
    check(
        "latest_per_city",
        "city seq fleet_size country ts_ms updates",
        expected,
        supply_counts=changes,
    )


def test_frame_audit(check):
    values = [
        None,
        b"",
        frame(1)[:4],
        frame(2**32 - 1),
        frame(2**32 - 1, "ab"),
        b"\x01abcd",
    ]
    log = [log_record(offset, value=value) for offset, value in enumerate(values)]
    expected = [
        ("no_value", None, 1, 0, 0),
        ("too_short", None, 2, 4, 4),
        ("unframed", None, 1, 5, 5),
    ]
    expected.append(("framed", 2**32 - 1, 2, 13, 8))
    check(
        "frame_audit",
        "frame_kind schema_id records total_bytes max_bytes",
        expected,
        topic_log=log * 2,
    )


def test_delivery_reconciliation(check):
    receipts = [
        receipt(1, 0, 1),
        receipt(1, 0, 1),
        receipt(3, 0, 2),
        receipt(2, 0, 2),
        receipt(4, 0, 3, "failed"),
    ]
    receipts += [receipt(5, 0, 4), receipt(6, None, 5)]
    expected = [
        (2, "claimed_twice", 2, 2, "p2"),
        (3, "no_receipt", 0, None, None),
        (4, "missing_record", 1, 5, "p5"),
    ]
    columns = "log_offset problem receipts send_id producer"
    log = [log_record(offset) for offset in (1, 1, 2, 3)]
    check(
        "delivery_reconciliation",
        columns,
        expected,
        send_receipts=receipts,
        topic_log=log,
    )


def test_offset_gaps(check):
    log = [
        log_record(5, 50),
        log_record(6, 60),
        log_record(6, 60),
        log_record(8),
        log_record(200_000, 1),
        log_record(7, partition=1),
    ]
    expected = [(7, 7, 1, 60, None), (9, 199_999, 199_991, None, 1)]
    check(
        "offset_gaps",
        "first_missing last_missing missing before_ts_ms after_ts_ms",
        expected,
        topic_log=log,
    )


def test_header_clock_skew(check):
    valid_ts = b"1970-01-01T00:00:02.0009Z"
    cases = [
        (1_000, [valid_ts]),
        (3_001, [b"junk", valid_ts]),
        (None, [valid_ts]),
        (0, [valid_ts, None]),
        (0, []),
        (0, None),
    ]
    log = [
        log_record(offset, ts, stamps=header_values)
        for offset, (ts, header_values) in enumerate(cases)
    ]
    columns = "records no_header bad_header compared skewed min_skew_ms max_skew_ms"
    check(
        "header_clock_skew",
        columns,
        [(6, 2, 1, 2, 1, -1_001, 1_000)],
        topic_log=log * 2,
    )


def test_replay_offsets(check):
    log = [
        log_record(1),
        log_record(2, MINUTE - 1),
        log_record(3, MINUTE),
        log_record(4, 0),
        log_record(5),
        log_record(9, 0, partition=1),
    ]
    expected = [
        (0, 0, 2, 4, 0),
        (0, MINUTE, 3, 3, 1),
        (1, 0, 9, 1, 0),
        (1, MINUTE, None, 0, 0),
    ]
    columns = "log_partition minute_ms start_offset records_to_read older_records"
    check("replay_offsets", columns, expected, topic_log=log)


def test_resend_inflation(check):
    tasks = [
        task(1),
        task(1.9),
        task(2),
        *[task(10_000), task(20_000, task_id=None)] * 2,
    ]
    statuses = [status(1), status(1, available=False), status(1, "B")]
    expected = [
        ("demand", "A", 7, 2, 2, 2 / 7),
        ("supply", "A", 1, 0, 0, 0.0),
        ("supply", "B", 1, 0, 0, 0.0),
    ]
    columns = "side city messages resends inflated_windows resend_share"
    check(
        "resend_inflation",
        columns,
        expected,
        logistic_tasks=tasks,
        truck_statuses=statuses,
    )


def test_distinct_fleet_size(check):
    statuses = [
        status(1, truck_id="stays"),
        status(2, truck_id="stays"),
        status(1, truck_id=None),
    ]
    statuses += [status(5, truck_id="tie"), status(5, available=False, truck_id="tie")]
    statuses += [
        status(9_999, "B", truck_id="moves"),
        status(3, truck_id="moves"),
        status(10_000, available=False),
    ]
    expected = [("A", 0, 5, 3, 1), ("B", 0, 1, 1, 1)]
    columns = "city window_start_ms messages trucks still_available"
    check("distinct_fleet_size", columns, expected, truck_statuses=statuses)


def test_location_conflicts(check):
    reports = [
        ("Ö", "X"),
        ("Ö", "x"),
        ("Ö", None),
        ("Ö", None),
        (" ö", "X"),
        ("else", None),
        (None, "X"),
    ]
    expected = [
        ("Ö", "x", "wrong_country", 1, "Ö", "X"),
        ("Ö", None, "no_country", 2, "Ö", "X"),
    ]
    expected += [
        (" ö", "X", "unknown_city", 1, "Ö", "X"),
        ("else", None, "unknown_city", 1, None, None),
    ]
    check(
        "location_conflicts",
        "city reported_country problem messages likely_city likely_country",
        expected,
        cities=[city("Ö"), city("ö", country="Y")],
        truck_statuses=[
            status(None, name, country=country) for name, country in reports
        ],
    )


def test_availability_spells(check):
    statuses = [
        status(DAY),
        status(0),
        status(DAY, available=False),
        status(DAY, "B"),
        status(5, available=None),
    ]
    expected = [
        (1, "A", True, 0, DAY, 2),
        (2, "A", False, DAY, DAY, 1),
        (3, "B", True, DAY, None, 1),
    ]
    columns = "spell_no city available valid_from_ms valid_to_ms reports"
    check("availability_spells", columns, expected, truck_statuses=statuses)


def test_fleet_snapshots(check):
    statuses = [
        status(1),
        status(2 * MINUTE, "C"),
        status(2 * MINUTE, "B", False),
        status(0, truck_id=None),
    ]
    expected = [
        (MINUTE, "A", 1, 1),
        *((minute * MINUTE, "B", 1, 0) for minute in range(2, 7)),
    ]
    check(
        "fleet_snapshots",
        "snapshot_ms city trucks available_trucks",
        expected,
        truck_statuses=statuses,
    )


def test_truck_utilization(check):
    statuses = [
        status(0),
        status(MINUTE),
        status(MINUTE, available=False),
        status(80_000),
        status(140_001),
    ]
    expected = [("truck", 5, 20_000, MINUTE, 60_001, 0.25), ("once", 1, 0, 0, 0, None)]
    columns = "truck_id reports busy_ms available_ms unobserved_ms utilization"
    check(
        "truck_utilization",
        columns,
        expected,
        truck_statuses=[*statuses, status(0, truck_id="once")],
    )


def test_truck_daily_mileage(check):
    readings = [
        (DAY - 1, 10.0, True),
        (DAY, 110.0, None),
        (DAY, 0.0, True),
        (DAY + 1, float("nan"), True),
    ]
    readings += [(DAY + 2, 115.0, True), (DAY + 3, 215.5, True), (DAY + 3, 1.0, True)]
    statuses = [
        status(ts, available=available, mileage=km) for ts, km, available in readings
    ]
    expected = [(0, 1, 0.0, 0.0, 0, 0), (DAY, 4, 105.0, 100.0, 1, 1)]
    columns = "day_ms readings distance empty_distance falls spikes"
    check("truck_daily_mileage", columns, expected, truck_statuses=statuses)


def test_city_flows(check):
    route = [
        ("A", True),
        ("unlisted", True),
        ("B", True),
        ("A", None),
        ("B", True),
        ("C", True),
    ]
    statuses = [status(0, name, available) for name, available in route]
    expected = [
        ("A", "B", 2, 1, 1, False),
        ("B", "A", 1, 1, 0, False),
        ("B", "C", 1, 1, 1, True),
    ]
    columns = "from_city to_city moves trucks empty_moves cross_border"
    cities = [city("A"), city("B"), city("C", country="Y")]
    check("city_flows", columns, expected, truck_statuses=statuses, cities=cities)


def test_service_rollup(check):
    city_a_metrics = (2, 3, 1, 2, 1, 1 / 3)
    idle_metrics = (1, 0, 0, 0, 1, None)
    expected = [
        ("city_hour", "X", "A", 0, 1, 3, 1, 2, 0, 1 / 3),
        ("city_hour", "X", "A", HOUR, *idle_metrics),
    ]
    expected += [
        ("city_hour", None, "?", 0, *idle_metrics),
        ("city", "X", "A", None, *city_a_metrics),
        ("city", None, "?", None, *idle_metrics),
    ]
    expected += [
        ("country", "X", None, None, *city_a_metrics),
        ("country", None, None, None, *idle_metrics),
    ]
    check(
        "service_rollup",
        "grain country city hour_ms supply demand served unmet idle service_rate",
        [*expected, ("all", None, None, None, 3, 3, 1, 2, 2, 1 / 3)],
        cities=[city("A")],
        truck_statuses=[
            status(HOUR),
            status(9_999),
            status(0, "?"),
            status(0, available=False),
        ],
        logistic_tasks=[task(0), task(0), task(HOUR - 1)],
    )


def test_window_size_sweep(check):
    expected = [
        (5_000, 4, 2, 0),
        (10_000, 3, 1, 1),
        (30_000, 3, 1, 1),
        (MINUTE, 2, 1, 1),
        (5 * MINUTE, 1, 0, 2),
    ]
    feeds = {
        "truck_statuses": [status(4_999), status(MINUTE)],
        "logistic_tasks": [task(5_000), task(MINUTE - 1)],
    }
    check(
        "window_size_sweep",
        "window_ms city_windows short_windows served",
        expected,
        **feeds,
    )


def test_shortage_streaks(check):
    tasks = [task(10_000 * window) for window in (-1, 0, 0, 0, 1, 3, 4, 5, 6, 7)]
    feeds = {"logistic_tasks": tasks, "truck_statuses": [status(0), status(50_000)]}
    check(
        "shortage_streaks",
        "start_ms end_ms window_count unmet peak_unmet",
        [(-10_000, 20_000, 3, 4, 2)],
        **feeds,
    )


def test_top_shortage_cities(check):
    check(
        "top_shortage_cities",
        "hour_ms place city demand unmet",
        [(0, 1, "D", 2, 2), (0, 2, "B", 2, 1), (0, 3, "C", 1, 1), (HOUR, 1, "a", 1, 1)],
        cities=[city(name) for name in "aBCDE"],
        logistic_tasks=[*(task(0, name) for name in "aBBCDDE???"), task(HOUR, "a")],
        truck_statuses=[status(0, "B"), status(0, "E"), status(10_000, "D")],
    )


def test_task_truck_assignment(check):
    statuses = [
        status(5, truck_id="a"),
        status(5, truck_id="B"),
        status(1, truck_id="z"),
        status(9, truck_id="z"),
    ]
    requests = [
        (7, "q"),
        (7, "p"),
        (8, "r"),
        (2, "r"),
        (9, "s"),
        (1, None),
        (10_000, "p"),
    ]
    tasks = [task(ts, task_id=task_id) for ts, task_id in requests]
    expected = [
        (0, "r", 1, "z"),
        (0, "p", 2, "B"),
        (0, "q", 3, "a"),
        (0, "s", 4, None),
        (10_000, "p", 1, None),
    ]
    columns = "window_start_ms task_id queue_no truck_id"
    check(
        "task_truck_assignment",
        columns,
        expected,
        truck_statuses=statuses,
        logistic_tasks=tasks,
    )


def test_task_wait_times(check):
    statuses = [
        status(1, available=False),
        status(5 * MINUTE, truck_id=None),
        status(5 * MINUTE),
        status(2, "B"),
    ]
    tasks = [task(-1), task(0), task(5 * MINUTE), task(5 * MINUTE + 1), task(None)]
    expected = [
        (0, None, None, None),
        (1, 1, None, 5 * MINUTE),
        (2, 1, None, 0),
        (3, None, None, None),
    ]
    check(
        "task_wait_times",
        "seq status_seq truck_id wait_ms",
        expected,
        truck_statuses=statuses,
        logistic_tasks=tasks,
    )


def test_task_backlog(check):
    feeds = {
        "truck_statuses": [status(ts) for ts in (0, 0, 10_000, DAY, DAY, DAY)],
        "logistic_tasks": [task(10_000)] * 3,
    }
    expected = [(0, 2, 0, 0, 0), (10_000, 1, 3, 1, 2), (DAY, 3, 0, 2, 0)]
    check(
        "task_backlog",
        "window_start_ms supply demand served backlog",
        expected,
        **feeds,
    )


def test_demand_surges(check):
    counts_by_city = {
        "A": [99, 5, 5, 5, 5, 5, 10],
        "short": [5, 5, 5, 5, 6, 10],
        "few": [1, 1, 1, 1, 1, 9],
        "new": [1, 1, 1, 1, 50],
    }
    tasks = [
        task(hour * HOUR, name)
        for name, counts in counts_by_city.items()
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]
    check(
        "demand_surges",
        "city minute_ms tasks baseline ratio",
        [("A", 6 * HOUR, 10, 5.0, 2.0)],
        logistic_tasks=tasks,
    )


def test_fleet_sizing(check):
    tasks = [
        task(10_000 * window, name)
        for name, windows in (("A", 19), ("B", 18))
        for window in (0, *range(windows))
    ]
    cities = [
        {**city(name), "number_of_citizens": population}
        for name, population in zip("ABC", (500, 0, 10))
    ]
    expected = [("A", 20, 2, 1, 40.0), ("B", 19, 2, 2, None), ("C", 0, 0, 0, 0.0)]
    columns = "city tasks peak_demand fleet_needed tasks_per_1000"
    check("fleet_sizing", columns, expected, logistic_tasks=tasks, cities=cities)


def test_truck_tracks(check):
    # Two steps are 2.224 km, which is not a position jump if it takes at least 4.478 seconds.
    positions = [
        position(0, "t", "0,179.99"),
        position(4_478, "t", "0,-179.99"),
        position(8_955, "t", "0,-179.97"),
    ]
    positions += [position(5, "once", "0,0"), position(6, "t", "91,0")]
    expected = [("t", 3, 0, 8_955, 1, 2 * STEP_KM), ("once", 1, 5, 5, 0, 0.0)]
    check(
        "truck_tracks",
        "truck_id positions first_ms last_ms jumps distance_km",
        expected,
        location_messages=positions,
    )


def test_truck_stops(check):
    times = {
        "stops": (0, MINUTE, 2 * MINUTE),
        "brief": (1, MINUTE, 2 * MINUTE),
        "silent": (-1, MINUTE, 2 * MINUTE),
    }
    positions = [
        position(ts, truck, coords)
        for truck in times
        for ts, coords in zip(times[truck], ("0,1", "-0,1.0", "0.00,1"))
    ]
    columns = "truck_id start_ms end_ms longitude positions"
    check(
        "truck_stops",
        columns,
        [("stops", 0, 2 * MINUTE, 1.0, 3)],
        location_messages=positions,
    )


def test_city_visits(check):
    cities = [
        city("B", 0.0, 0.0),
        city("A", 0.0, 0.0),
        city("C", 0.0, 0.07),
        city("0", None, 0.0),
    ]
    track = [(0, 0), (DAY, -0.04), (DAY + 1, -0.05), (DAY + 2, 0), (DAY + 2, 0.04)]
    positions = [position(ts, "t", f"0,{longitude}") for ts, longitude in track]
    expected = [
        (1, "A", 0, DAY, 2),
        (2, "A", DAY + 2, DAY + 2, 1),
        (3, "C", DAY + 2, DAY + 2, 1),
    ]
    check(
        "city_visits",
        "visit_no city first_ms last_ms positions",
        expected,
        cities=cities,
        location_messages=positions,
    )


def test_status_position_check(check):
    check(
        "status_position_check",
        "seq position_seq age_ms distance_km mismatch",
        [(1, 1, 0, 14 * STEP_KM, True), (2, 2, 30_000, 13 * STEP_KM, False)],
        cities=[city("A", 0.0, 0.0), city("B")],
        location_messages=[
            position(0, "truck", "0,0"),
            position(0, "truck", "0,0.14"),
            position(5, "truck", "0,0.13"),
        ],
        truck_statuses=[
            status(-1),
            status(0),
            status(30_005, available=None),
            status(30_006),
            status(0, "B"),
        ],
    )


def test_nearest_available_trucks(check):
    reports = [
        ("gone", 1, 0.0, True),
        ("gone", 1, 0.0, False),
        ("a", 2, -0.01, True),
        ("B", 3, 0.01, True),
    ]
    reports += [
        ("c", 4, 0.02, True),
        ("d", 5, 0.03, True),
        ("near", MINUTE, 0.26, True),
        ("far", MINUTE, 0.27, True),
    ]
    readings = [
        {
            "reading_id": i,
            "truck_id": truck,
            "read_at": ts,
            "latitude": 0.0,
            "longitude": lon,
            "available": available,
        }
        for i, (truck, ts, lon, available) in enumerate(reports)
    ]
    expected = [
        (0, 1, "B", STEP_KM),
        (0, 2, "a", STEP_KM),
        (0, 3, "c", 2 * STEP_KM),
        (MINUTE, 1, "near", 26 * STEP_KM),
    ]
    inputs = {"cities": [city("A", 0.0, 0.0)], "truck_readings": readings * 2}
    check(
        "nearest_available_trucks",
        "minute_ms place truck_id distance_km",
        expected,
        **inputs,
    )


def test_position_hotspots(check):
    visits = {"0.29,-0.001": 3, "0.3,0": 2, "0.31,0.01": 1, "0.32,0.02": 2}
    positions = [
        position(minute * MINUTE, "t", coords)
        for coords, minutes in visits.items()
        for minute in range(minutes)
    ]
    expected = [(29, -1, 3, 29, -1, 2), (30, 0, 2, 29, -1, 2), (32, 2, 2, 32, 2, 1)]
    columns = "lat_cell lon_cell truck_minutes zone_lat_cell zone_lon_cell zone_cells"
    check("position_hotspots", columns, expected, location_messages=positions * 2)


def test_demand_with_latest_supply(check):
    check(
        "demand_with_latest_supply",
        "seq supply_seq fleet_size age_ms servable",
        [(0, None, None, None, None), (1, 1, -2, 0, -2), (2, 1, -2, DAY - 5, -3)],
        supply_counts=[supply(5, "A", 9), supply(5, "A", -2), supply(6, "A", None)],
        demand_counts=[
            demand(4, "A", 1),
            demand(5, "A", 1),
            demand(DAY, "A", -3),
            demand(7, "A", None),
        ],
    )


def test_match_tolerance_sweep(check):
    expected = [
        (0, 0, 0, 0, 0),
        (1_000, 2, 4, 2, 1),
        (2_000, 2, 4, 2, 1),
        (5_000, 2, 4, 2, 1),
        (10_000, 4, 2, 2, 2),
    ]
    check(
        "match_tolerance_sweep",
        "tolerance_ms pair_count number_of_tasks supply_matched demand_matched",
        [*expected, (30_000, 6, 8, 2, 3)],
        supply_counts=[supply(0, "A", 3), supply(0, "A", 3), supply(0, "B", 1)],
        demand_counts=[
            demand(1_000, "A", 2),
            demand(-5_001, "A", -1),
            demand(30_000, "A", 7),
            demand(0, "A", None),
        ],
    )


def test_window_match_comparison(check):
    check(
        "window_match_comparison",
        "city near_pairs near_total window_pairs window_total cross_window_pairs missed_pairs",
        [("A", 2, 6, 2, 3, 1, 1)],
        supply_counts=[supply(9_999, "A", 9), supply(0, "B", 1)],
        demand_counts=[
            demand(4_998, "A", 1),
            demand(4_999, "A", 2),
            demand(10_000, "A", 4),
            demand(15_000, "A", 8),
        ],
    )


LATE_FEED = [
    status(1),
    status(5_001),
    status(10_009),
    status(2),
    status(10_010, "B"),
    status(3, truck_id=None),
]
LATE_FEED += [
    status(99_000, available=False),
    status(4, "C"),
    status(20_005),
    status(20_005),
    status(5),
]


def test_late_records(check):
    expected = [
        (5, None, 0, 10_010, 0),
        (7, "truck", 0, 10_010, 0),
        (10, "truck", 0, 20_005, 9_995),
    ]
    check(
        "late_records",
        "seq message_id window_start_ms clock_ms missed_by_ms",
        expected,
        truck_statuses=LATE_FEED,
    )


def test_grace_sweep(check):
    late = {
        0: (4, 2),
        10: (3, 2),
        100: (1, 1),
        1_000: (1, 1),
        10_000: (1, 1),
        60_000: (0, 0),
    }
    expected = [("supply", grace, 10, *late[grace]) for grace in late] + [
        ("demand", grace, 0, 0, 0) for grace in late
    ]
    check(
        "grace_sweep",
        "side grace_ms messages late_messages windows_hit",
        expected,
        truck_statuses=LATE_FEED,
    )


def test_clock_jumps(check):
    columns = "seq ts_ms jump_ms late_rows"
    check(
        "clock_jumps",
        columns,
        [(2, 10_009, 5_008, 0), (8, 20_005, 9_995, 1)],
        truck_statuses=LATE_FEED,
    )


def test_clock_scope_comparison(check):
    expected = [("A", 8, 2, 1), ("B", 1, 0, 0), ("C", 1, 1, 0)]
    check(
        "clock_scope_comparison",
        "city messages late_shared late_own",
        expected,
        truck_statuses=LATE_FEED,
    )


def test_open_windows(check):
    expected = [
        ("A", 10_000, 1, 10_009, 5),
        ("B", 10_000, 1, 10_010, 5),
        ("A", 20_000, 2, 20_005, 10_005),
    ]
    check(
        "open_windows",
        "city window_start_ms pending ts_ms closes_in_ms",
        expected,
        truck_statuses=LATE_FEED,
    )


def test_window_count_updates(check):
    expected = [
        (0, 1, 1, False),
        (1, 2, 5_001, False),
        (2, 1, 10_009, False),
        (3, 3, 5_001, True),
        (4, 1, 10_010, False),
    ]
    expected += [(8, 1, 20_005, False), (9, 2, 20_005, False)]
    check(
        "window_count_updates",
        "seq fleet_size ts_ms is_final",
        expected,
        truck_statuses=LATE_FEED,
    )


def test_stage_metrics(check):
    expected = [("supply", 12, 1, 1, 3, 4, 3, 1), ("demand", 0, 0, 0, 0, 0, 0, 0)]
    columns = "side consumed rejected filtered late still_open counted results"
    check(
        "stage_metrics",
        columns,
        expected,
        truck_statuses=[*LATE_FEED, status(0, available=None)],
    )


def test_feed_validation(check):
    counts = [
        supply(None, None, None),
        supply(1, None, None),
        supply(1, "", None),
        supply(1, "", -1, None),
        supply(1, "A", 0),
    ]
    expected = [
        ("no_time", 1, 0, 0),
        ("no_city", 1, 1, 1),
        ("no_measure", 1, 2, 2),
        ("ok", 2, 3, 4),
    ]
    check(
        "feed_validation",
        "verdict row_count first_seq last_seq",
        expected,
        supply_counts=counts,
    )


def test_feed_stalls(spark, tables):
    seq_limits = {"status_seq": 0, "position_seq": 0}
    deliveries = [
        {"delivery_no": n, "delivered_at": n * 100, "task_seq": seq, **seq_limits}
        for n, seq in enumerate((-1, 1, 0, 2))
    ]
    tables.add("feed_deliveries", deliveries)
    tables.add("logistic_tasks", [task(90), task(None), task(20), task(290)])
    stalls_df = discover_queries()["feed_stalls"](spark, tables.dir).where(
        "feed = 'logistic_tasks'"
    )
    expected = [(0, 0, None, None), (1, 2, 0, 10), (2, 0, 100, 110), (3, 2, 0, 10)]
    assert rows(stalls_df, "delivery_no", "messages", "silent_ms", "lag_ms") == expected
