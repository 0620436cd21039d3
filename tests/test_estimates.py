"""Validate sketch estimates, depot sites and rebalancing plans against exact results."""

import math
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from cargotide.plans import network, sketches
from tests.comparison import rows, run_sql
from tests.tables import Tables, city, great_circle_km, status, task


@pytest.fixture(scope="module")
def large_fleet(tmp_path_factory):
    """Build tables with far more trucks and sends than any sketch can store exactly, forcing it to approximate."""
    tables = Tables(tmp_path_factory.mktemp("large"))
    tables.add("cities", [city(name) for name in "ABC"])
    for name, start, end in (
        ("A", 0, 90_000),
        ("B", 60_000, 130_000),
        ("C", 200_000, 200_100),
    ):
        tables.add(
            "truck_statuses",
            [status(n * 40, name, truck_id=f"t{n}") for n in range(start, end)],
        )
    hot_keys = {"loud": 9_000, "": 1_750, "quiet": 850}
    tables.add(
        "truck_statuses",
        [
            status(0, truck_id=truck)
            for truck, count in hot_keys.items()
            for _ in range(count)
        ],
    )
    receipts = [
        {"send_id": n, "topic": "t", "sent_at": 0, "answered_at": n * n % 99_991}
        for n in range(120_000)
    ]
    tables.add("send_receipts", receipts[::2])
    tables.add("send_receipts", receipts[1::2])
    return tables


@pytest.fixture(params=["sample", "awkward", "large_fleet"])
def data_dir(request, data_root):
    return (
        str(data_root / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param).dir
    )


def test_active_truck_estimates_are_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        """SELECT location.city AS city, floor(epoch_us(ts) / 3.6e9)::BIGINT * 3600000 AS hour_ms,
                  count(*), count(DISTINCT truck_id)
           FROM truck_statuses WHERE available AND truck_id IS NOT NULL AND ts IS NOT NULL AND city IS NOT NULL
           GROUP BY ROLLUP (city, hour_ms)""",
        data_dir,
    )
    approx = rows(
        sketches.approx_active_trucks(spark, data_dir),
        "city",
        "hour_ms",
        "messages",
        "trucks",
        "grain",
    )
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    for (name, hour_ms, _, estimate, grain), (*_, exact_count) in zip(approx, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
        assert grain == (
            "all" if name is None else "city" if hour_ms is None else "city_hour"
        )


def test_ack_latency_quantiles_are_within_rank_error(spark, data_dir):
    _, exact = run_sql(
        """SELECT topic, producer, list(ms) FROM (
               SELECT DISTINCT *, floor(epoch_us(answered_at) / 1000) - floor(epoch_us(sent_at) / 1000) AS ms
               FROM send_receipts
           ) WHERE error_text IS NULL AND ms >= 0 GROUP BY ALL""",
        data_dir,
    )
    approx = rows(sketches.approx_ack_latency(spark, data_dir))
    assert [(*row[:3], row[6]) for row in approx] == [
        (topic, producer, len(latencies), max(latencies))
        for topic, producer, latencies in exact
    ]
    for row, (*_, latencies) in zip(approx, exact):
        for quantile, value in zip((0.5, 0.95, 0.99), row[3:6]):
            assert value in latencies
            assert sum(ms <= value for ms in latencies) >= (quantile - 0.005) * len(
                latencies
            )
            assert sum(ms < value for ms in latencies) <= (quantile + 0.005) * len(
                latencies
            )


def test_detects_heavy_hitter_trucks(spark, data_dir):
    sql = "SELECT truck_id, count(*) FROM truck_statuses WHERE truck_id IS NOT NULL GROUP BY ALL"
    exact = dict(run_sql(sql, data_dir)[1])
    total = sum(exact.values())
    approx = rows(sketches.approx_chatty_trucks(spark, data_dir))
    assert {truck for truck in exact if exact[truck] >= 0.01 * total} <= {
        truck for truck, _, _ in approx
    }
    for truck, estimate, total_messages in approx:
        assert total_messages == total and exact[truck] >= 0.005 * total
        assert abs(estimate - exact[truck]) <= max(1, 0.001 * total)


def test_fleet_union_and_intersection_are_within_tolerance(spark, data_dir):
    sql = """SELECT city, list(DISTINCT truck_id) FROM truck_statuses JOIN cities ON city = location.city
             WHERE truck_id IS NOT NULL GROUP BY ALL"""
    fleets = {name: set(trucks) for name, trucks in run_sql(sql, data_dir)[1]}
    approx = rows(sketches.approx_shared_fleet(spark, data_dir))
    assert [row[:2] for row in approx] == list(combinations(sorted(fleets), 2))
    for a, b, approx_union, approx_intersection in approx:
        union = len(fleets[a] | fleets[b])
        assert max(
            abs(approx_union - union),
            abs(approx_intersection - len(fleets[a] & fleets[b])),
        ) <= max(2, 0.05 * union)
        assert 0 <= approx_intersection <= approx_union


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_depot_sites_are_closer_to_trucks_than_city_centres(spark, data_dir):
    coords_filter = "isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    _, centres = run_sql(
        f"SELECT latitude, longitude FROM cities WHERE {coords_filter}", data_dir
    )
    readings_sql = "SELECT DISTINCT * FROM truck_readings WHERE available"
    _, locations = run_sql(
        f"SELECT latitude, longitude FROM ({readings_sql}) WHERE {coords_filter}",
        data_dir,
    )
    centre_distances = [
        (coords, min(great_circle_km(coords, centre) for centre in centres))
        for coords in locations
    ]
    points = [(coords, km) for coords, km in centre_distances if km <= 25]

    sites = rows(network.depot_sites(spark, data_dir))
    distances_by_site = defaultdict(list)
    for coords, _ in points:
        km, site_id = min(
            (great_circle_km(coords, site[1:3]), site[0]) for site in sites
        )
        distances_by_site[site_id].append(km)
    assert [site[0] for site in sites] == list(range(1, len(sites) + 1)) and len(
        sites
    ) <= 60
    for site_id, _, _, count, mean_km in sites:
        assert count == len(distances_by_site[site_id])
        assert mean_km == pytest.approx(
            sum(distances_by_site[site_id]) / count, abs=1e-6
        )
    assert sum(
        km**2 for kms in distances_by_site.values() for km in kms
    ) <= 0.8 * sum(km**2 for _, km in points)


def test_rebalancing_prefers_task_coverage_over_shorter_distance(
    spark, tables, output_dir
):
    longitudes = {
        "FAR_SPARE": 0.0,
        "NEEDS": 0.2,
        "NEAR_SPARE": 0.25,
        "ALSO_NEEDS": 0.5,
        "ISLAND": 9.0,
    }
    tables.add(
        "cities",
        [city(name, 0.0, longitude) for name, longitude in longitudes.items()]
        + [city("LOST")],
    )
    tables.add(
        "truck_statuses",
        [status(0, name) for name in ("FAR_SPARE", "NEAR_SPARE", "LOST")],
    )
    tables.add("truck_statuses", [status(300_000, "NEEDS")])
    tables.add(
        "logistic_tasks",
        [task(299_999, name) for name in ("NEEDS", "ALSO_NEEDS", "ISLAND", None)],
    )
    summary_df = network.run_rebalancing(spark, tables.dir, output_dir).table
    assert rows(summary_df) == [
        (0, 2, 3, 2, pytest.approx(math.radians(0.45) * 6371)),
        (300_000, 1, 0, 0, 0.0),
    ]
    moves = rows(
        spark.read.parquet(f"{output_dir}/moves"),
        "period_ms",
        "from_city",
        "to_city",
        "trucks",
    )
    assert moves == [(0, "FAR_SPARE", "NEEDS", 1), (0, "NEAR_SPARE", "ALSO_NEEDS", 1)]


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_rebalancing_plan_is_min_cost_max_flow(spark, data_dir, output_dir):
    """A plan is optimal if its residual graph has no augmenting path and no negative-cost cycle."""
    _, balances = run_sql(
        """SELECT floor(epoch_us(ts) / 3e8)::BIGINT * 300000, city, latitude, longitude, sum(trucks)
           FROM (SELECT ts, location.city AS city, 1 AS trucks FROM truck_statuses WHERE available
                 UNION ALL SELECT ts, city, -1 FROM logistic_tasks)
           JOIN cities USING (city) WHERE ts IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
           GROUP BY ALL""",
        data_dir,
    )
    summary = rows(network.run_rebalancing(spark, data_dir, output_dir).table)
    moves = {
        tuple(move[:3]): move.trucks
        for move in spark.read.parquet(f"{output_dir}/moves").collect()
    }
    assert [row[0] for row in summary] == sorted({row[0] for row in balances})

    for period, *metrics in summary:
        _, cities, latitudes, longitudes, excess = zip(
            *(row for row in balances if row[0] == period)
        )
        source, sink, remaining, truck_km = (
            len(cities),
            len(cities) + 1,
            list(excess),
            0.0,
        )
        residual_cost = np.full((sink + 1, sink + 1), np.inf)
        for a, b in permutations(range(len(cities)), 2):
            km = great_circle_km(
                (latitudes[a], longitudes[a]), (latitudes[b], longitudes[b])
            )
            if excess[a] > 0 > excess[b] and km <= 30:
                flow = moves.pop((period, cities[a], cities[b]), 0)
                remaining[a], remaining[b], truck_km = (
                    remaining[a] - flow,
                    remaining[b] + flow,
                    truck_km + flow * km,
                )
                residual_cost[a, b], residual_cost[b, a] = km, -km if flow else np.inf
        for a, (before, after) in enumerate(zip(excess, remaining)):
            assert min(before, 0) <= after <= max(before, 0)
            edge = (source, a) if before > 0 else (a, sink)
            residual_cost[edge], residual_cost[edge[::-1]] = 0 if after else np.inf, (
                0 if after != before else np.inf
            )
        residual_cost += 1e-7
        for via in range(sink + 1):
            residual_cost = np.minimum(
                residual_cost, residual_cost[:, [via]] + residual_cost[via]
            )
        assert (
            residual_cost[source, sink] == np.inf
            and residual_cost.diagonal().min() >= 0
        )

        surplus, remaining_surplus = (
            sum(trucks for trucks in counts if trucks > 0)
            for counts in (excess, remaining)
        )
        assert metrics == [
            surplus,
            surplus - sum(excess),
            surplus - remaining_surplus,
            pytest.approx(truck_km),
        ]
    assert moves == {}
