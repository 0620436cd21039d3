"""Test the streaming dispatcher rule by rule and against a brute-force Python reference implementation."""

import json
import random

import pytest

from cargotide.streaming.dispatcher import DispatchRule, run_dispatcher
from tests.comparison import rows
from tests.tables import Tables, city, great_circle_km, position, status, task

FEEDS = "truck_statuses", "logistic_tasks", "location_messages"
MINUTE = 60_000
CENTRES = {
    "A": (0.0, 179.95),
    "NEAR": (0.0, -179.95),
    "BEYOND": (0.0, -179.75),
    "FAR": (0.0, 170.0),
}
SHORT_TIMEOUT_RULE = DispatchRule(
    tick_ms=5_000,
    grace_ms=4_000,
    report_life_ms=42_000,
    patience_ms=30_000,
    reservation_ms=60_000,
)


@pytest.fixture
def dispatch(spark, tables, output_dir, run):
    tables.add(
        "cities",
        [*(city(name, *centre) for name, centre in CENTRES.items()), city("UNMAPPED")],
    )

    def append_and_dispatch(statuses=(), tasks=(), positions=(), rule=DispatchRule()):
        for name, messages in zip(FEEDS, (statuses, tasks, positions)):
            tables.add(name, messages)
        return run_dispatcher(
            spark, *tables.paths(*FEEDS, "cities"), output_dir, run, rule
        ).table

    return append_and_dispatch


def make_heartbeats(ts_ms: int) -> tuple[list[dict], ...]:
    """Return one heartbeat message per feed, used only to advance its stream time."""
    return (
        [status(ts_ms, None, False, "clock")],
        [task(ts_ms, "", "clock")],
        [position(ts_ms, "clock", "0,0")],
    )


def outcomes(
    dispatch, statuses: list, tasks: list, positions: list = ()
) -> list[tuple]:
    feeds = (
        [*events, *heartbeats]
        for events, heartbeats in zip(
            (statuses, tasks, positions), make_heartbeats(60 * MINUTE)
        )
    )
    return rows(
        dispatch(*feeds).where("task_id <> 'clock'"),
        "task_id",
        "outcome",
        "decided_ms",
        "truck_id",
        "from_city",
    )


def test_truck_stays_reserved_until_busy_then_available(dispatch):
    statuses = [
        status(0, "NEAR"),
        status(0, "FAR", truck_id="too far"),
        status(MINUTE, "NEAR"),
    ]
    statuses += [status(2 * MINUTE, "A", available=False), status(3 * MINUTE, "A")]
    assert outcomes(
        dispatch,
        statuses,
        [task(2, "A", "second"), task(1, "A", "first"), task(1, "A", "first")],
    ) == [
        ("first", "assigned", 10_000, "truck", "NEAR"),
        ("second", "assigned", 3 * MINUTE, "truck", "A"),
    ]


def test_nearest_truck_is_assigned_and_position_overrides_reported_city(dispatch):
    statuses = [
        status(0, "NEAR", truck_id="honest"),
        status(0, "FAR", truck_id="mistaken"),
    ]
    actual = outcomes(
        dispatch, statuses, [task(0)], [position(0, "mistaken", "0,179.95")]
    )
    assert actual == [("task", "assigned", 0, "mistaken", "A")]


def test_skips_stale_trucks_and_expires_tasks_and_reservations(dispatch):
    statuses = [
        status(0, truck_id="silent"),
        status(6 * MINUTE, truck_id="idle"),
        status(34 * MINUTE, truck_id="idle"),
    ]
    tasks = [
        task(6 * MINUTE, "A", "served"),
        task(6 * MINUTE, "A", "unlucky"),
        task(35 * MINUTE, "A", "later"),
    ]
    assert outcomes(dispatch, statuses, tasks) == [
        ("later", "assigned", 36 * MINUTE, "idle", "A"),
        ("served", "assigned", 6 * MINUTE, "idle", "A"),
        ("unlucky", "lapsed", 21 * MINUTE, None, None),
    ]


def test_clock_skew_does_not_expire_state_and_late_task_joins_next_tick(dispatch):
    statuses = [status(0), status(10**12, "FAR", truck_id="fast clock")]
    first_run_df = dispatch(statuses, [task(MINUTE, "FAR", "patient")])
    assert rows(first_run_df, "task_id", "outcome") == [("patient", "waiting")]
    second_run_df = dispatch(
        [], [task(0, "A", "late"), task(2 * MINUTE, "nowhere", "lost")]
    )
    assert rows(second_run_df, "task_id", "outcome", "decided_ms") == [
        ("late", "assigned", 30_000),
        ("lost", "unknown_city", None),
        ("patient", "waiting", None),
    ]


def simulate_dispatch(feeds: Tables, rule: DispatchRule) -> list[tuple]:
    statuses, tasks, messages = (feeds.rows[name] for name in FEEDS)
    gps_fixes = [{**row, **json.loads(row["payload"])} for row in messages]
    unique_tasks = {
        (row["task_id"] or row["seq"], row["ts"], row["city"]): row
        for row in reversed(tasks)
    }.values()
    known_cities = {*CENTRES, "UNMAPPED"}
    result = {
        row["seq"]: (
            "waiting" if row["city"] in known_cities else "unknown_city",
            None,
            None,
        )
        for row in unique_tasks
    }
    task_queue = sorted(
        unique_tasks,
        key=lambda row: (
            -(-row["ts"] // rule.tick_ms),
            row["city"],
            row["ts"],
            row["seq"],
        ),
    )
    reserved_until = {}

    def city_distance_km(src: str, dst: str) -> float:
        return (
            0
            if src == dst
            else great_circle_km(CENTRES.get(src, (90, 0)), CENTRES.get(dst, (-90, 0)))
        )

    def get_latest_report(reports: list[dict], now: int) -> dict | None:
        unexpired_reports = [
            row for row in reports if now - rule.report_life_ms < row["ts"] <= now
        ]
        return max(
            unexpired_reports, key=lambda row: (row["ts"], row["seq"]), default=None
        )

    watermark = (
        min(max(row["ts"] for row in feed) for feed in (statuses, tasks, messages))
        - rule.grace_ms
    )
    for now in range(-400_000, watermark, rule.tick_ms):
        available_trucks = {}
        for truck in {row["truck_id"] for row in statuses}:
            history = [row for row in statuses if row["truck_id"] == truck]
            last_busy_ms = max(
                (
                    row["ts"]
                    for row in history
                    if not row["available"] and row["ts"] <= now
                ),
                default=None,
            )
            report = get_latest_report(history, now)
            gps_fix = get_latest_report(
                [row for row in gps_fixes if row["truckId"] == truck], now
            )
            if (
                report
                and report["available"]
                and reserved_until.get((truck, last_busy_ms), now) <= now
            ):
                coords = (
                    tuple(map(float, gps_fix["location"].split(",")))
                    if gps_fix
                    else (90, 0)
                )
                distance, nearest = min(
                    (great_circle_km(coords, centre), name)
                    for name, centre in CENTRES.items()
                )
                available_trucks[truck, last_busy_ms] = (
                    nearest
                    if distance <= rule.radius_km
                    else report["location"]["city"]
                )
        for row in task_queue:
            if result[row["seq"]][0] == "waiting" and row["ts"] <= now:
                candidates = (
                    (city_distance_km(origin, row["city"]), origin, key)
                    for key, origin in available_trucks.items()
                )
                distance, _, truck_key = min(candidates, default=(1e9, None, None))
                if distance <= rule.radius_km:
                    result[row["seq"]], reserved_until[truck_key] = (
                        "assigned",
                        now,
                        truck_key[0],
                    ), now + rule.reservation_ms
                    del available_trucks[truck_key]
                elif now >= row["ts"] + rule.patience_ms:
                    result[row["seq"]] = "lapsed", now, None
    return sorted((seq, *outcome) for seq, outcome in result.items())


@pytest.mark.parametrize("deliveries", [1, 3, 10])
def test_on_time_feeds_match_python_reference_for_any_batching(
    dispatch, tables, tmp_path, deliveries
):
    rng = random.Random(1)
    feeds = Tables(tmp_path / "feeds")
    cities = [*CENTRES, "A", "UNMAPPED", "misspelt"]

    def make_timestamps(count: int) -> list[int]:
        """Generate event times whose out-of-order jitter is less than the grace period."""
        return [
            -300_000
            + 600_000 * n // count // 1_000 * 1_000
            - rng.choice([0, 0, 1, 3_999])
            for n in range(count)
        ]

    locations = [
        f"{latitude},{longitude}"
        for latitude, longitude in [*CENTRES.values(), (45.0, 0.0)]
    ]
    feeds.add(
        FEEDS[0],
        [
            status(ts, rng.choice(cities), rng.random() < 0.8, rng.choice("abcdefgh"))
            for ts in make_timestamps(220)
        ],
    )
    requests = [
        task(ts, rng.choice(cities), rng.choice([None, "x", "y"]))
        for ts in make_timestamps(110)
    ]
    feeds.add(
        FEEDS[1],
        [request for request in requests for _ in range(rng.choice([1, 1, 3]))],
    )
    feeds.add(
        FEEDS[2],
        [
            position(ts, rng.choice("abcd"), rng.choice(locations))
            for ts in make_timestamps(60)
        ],
    )
    for _ in tables.deliveries(feeds, FEEDS, deliveries):
        result_df = dispatch(rule=SHORT_TIMEOUT_RULE)
    expected = simulate_dispatch(feeds, SHORT_TIMEOUT_RULE)
    assert {outcome for _, outcome, *_ in expected} == {
        "assigned",
        "lapsed",
        "waiting",
        "unknown_city",
    }
    assert rows(result_df, "task_seq", "outcome", "decided_ms", "truck_id") == expected


def test_emits_one_row_per_task_without_double_booking_trucks(
    spark, awkward, tables, output_dir, run
):
    tables.add("cities", awkward.rows["cities"])
    for _ in tables.deliveries(awkward, FEEDS, 2):
        decisions = run_dispatcher(
            spark, *tables.paths(*FEEDS, "cities"), output_dir, run
        ).table.collect()
    tasks = [
        row
        for row in awkward.rows["logistic_tasks"]
        if row["ts"] is not None and row["city"] is not None
    ]
    task_keys = {
        (
            row["seq"] if row["task_id"] is None else row["task_id"],
            row["ts"] // 1,
            row["city"],
        )
        for row in tasks
    }
    assigned = [row for row in decisions if row.truck_id is not None]
    assert len({row.task_seq for row in decisions}) == len(decisions) == len(task_keys)
    assert (
        len({(row.decided_ms, row.truck_id) for row in assigned}) == len(assigned) > 5
    )
    assert all(
        row.distance_km <= 30 and row.task_ms <= row.decided_ms for row in assigned
    )
