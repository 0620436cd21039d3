"""Tests that compare the skew-aware operators with simple reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from cargotide.operators import directory, joins, ordered
from cargotide.operators.city_graph import find_shortest_routes
from cargotide.operators.companions import find_convoys
from cargotide.operators.components import connected_components
from cargotide.operators.ordered import OrderedGroups
from cargotide.operators.proximity import join_cities_within_radius, with_nearest_city
from cargotide.operators.transport import plan_optimal_moves
from tests.comparison import sort_rows, rows
from tests.tables import great_circle_km


@pytest.fixture
def unmerged(spark):
    """Return a session with many uncoalesced shuffle partitions to simulate a large workload on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def max_partition_share(df) -> float:
    sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), *df.columns).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    "keys", [["hot"] * 9 + ["warm"], []], ids=["large groups", "only small groups"]
)
@pytest.mark.parametrize(
    ("cut", "order"), [(OrderedGroups.of, ["at"]), (OrderedGroups.regular, "at")]
)
def test_scans_match_native_window_functions(unmerged, keys, cut, order):
    rng = random.Random(3)
    nulls = [None] * 9
    data = [
        (
            rng.choice([*keys, f"cold-{i % 400}"]),
            i * 2_000,
            rng.choice([*nulls, rng.randint(-9, 9)]),
        )
        for i in range(-1500, 1500)
    ]
    df = unmerged.createDataFrame(data, "key string, at bigint, value bigint")
    groups = cut(df, ["key"], order)
    window = Window.partitionBy("key").orderBy("at")
    cases = {
        "count": (ordered.running_count(), F.row_number().over(window)),
        "sum": (
            ordered.running_sum("value"),
            F.zeroifnull(F.sum("value").over(window)),
        ),
        "max": (ordered.running_max("value"), F.max("value").over(window)),
        "min": (ordered.running_min("value"), F.min("value").over(window)),
        "max_before": (
            ordered.preceding_max("value"),
            F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "latest": (
            ordered.latest("value"),
            F.last("value", ignorenulls=True).over(window),
        ),
        "before": (ordered.lag_row("value"), F.lag(F.struct("value")).over(window)),
        "after": (ordered.lead_row("value"), F.lead(F.struct("value")).over(window)),
    }
    scanned = groups.scan(**{name: measure for name, (measure, _) in cases.items()})
    expected = df.withColumns({name: column for name, (_, column) in cases.items()})
    assert Counter(scanned.rows.collect()) == Counter(expected.collect())

    predicate = F.col("value") > 5
    rescanned = scanned.where(predicate).scan(rare_before=ordered.lag_row("count")).rows
    expected = expected.where(predicate).select(
        "*", F.lag(F.struct("count")).over(window)
    )
    assert Counter(rescanned.collect()) == Counter(expected.collect())


def test_hot_key_with_tied_timestamps_is_split_across_partitions(unmerged):
    is_hot = F.col("id") % 3 == 0
    df = unmerged.range(30_000).withColumns(
        {name: F.when(is_hot, 0).otherwise(F.col("id")) for name in ("key", "ts")}
    )
    numbered = (
        OrderedGroups.of(df, ["key"], ["ts", "id"])
        .scan(nth=ordered.running_count())
        .rows
    )
    assert max_partition_share(numbered) < 0.1
    assert numbered.where(is_hot & (F.col("nth") != F.col("id") / 3 + 1)).isEmpty()


def test_small_input_is_scanned_without_splitting_groups(unmerged, monkeypatch):
    monkeypatch.setattr(ordered, "UNCUT_ROWS", 1_000)
    df = unmerged.range(1_000).withColumn("key", F.col("id") % 1)
    numbered = (
        OrderedGroups.of(df, ["key"], ["id"]).scan(nth=ordered.running_count()).rows
    )
    assert (
        max_partition_share(numbered) == 1 and numbered.where("nth <> id + 1").isEmpty()
    )


def test_scan_is_deterministic_when_task_retries_reorder_rows(spark):
    def reorder_and_fail_first_attempt(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch.sample(frac=1)
            if is_first_attempt:
                raise OSError("planned crash")

    df = spark.range(0, 2_000, 1, 4).withColumn("key", F.col("id") % 2)
    groups = OrderedGroups.of(
        df.mapInPandas(reorder_and_fail_first_attempt, df.schema), ["key"], ["id"]
    )
    numbered = groups.scan(nth=ordered.running_count()).materialized().rows
    assert rows(numbered, "id", "nth") == [
        (row_id, row_id // 2 + 1) for row_id in range(2_000)
    ]


def test_lookup_uses_salted_join_when_too_large_to_broadcast(unmerged, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    facts = unmerged.range(3_000).withColumn("key", F.least(F.col("id"), F.lit(2)))
    lookup = unmerged.createDataFrame(
        [(1, "one"), (2, "two")], "key bigint, name string"
    )
    joined = joins.look_up(facts, lookup, ["key"], salt_by="id")
    assert rows(joined.groupBy("name").count()) == [
        (None, 1),
        ("one", 1),
        ("two", 2_998),
    ]
    assert max_partition_share(joined) < 0.25


def test_fanout_join_matches_inner_join_and_splits_hot_keys(unmerged, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 100)
    left = unmerged.createDataFrame(
        list(enumerate("a" * 200 + "b" * 5 + "cd")), "left_id int, key string"
    )
    right = unmerged.createDataFrame(
        list(enumerate("a" * 50 + "b" * 90 + "ce")), "right_id int, key string"
    )
    joined = joins.fanout_join(left, right, ["key"])
    assert rows(joined) == rows(left.join(right, "key"))
    assert max_partition_share(joined) < 0.25


def test_fanout_join_splits_every_hot_key_without_broadcast(unmerged, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    left, right = (
        unmerged.range(size).select((F.col("id") % 100).alias("key"), "id")
        for size in (800, 200)
    )
    joined = joins.fanout_join(left, right.withColumnRenamed("id", "other"), ["key"])
    pairs = rows(
        joined.withColumn("task", F.spark_partition_id()), "key", "id", "other", "task"
    )
    assert [pair[:3] for pair in pairs] == rows(
        left.join(right.withColumnRenamed("id", "other"), "key")
    )
    assert (
        min(
            Counter(
                key
                for key, _ in {(key, partition_id) for key, *_, partition_id in pairs}
            ).values()
        )
        > 1
    )


def test_cross_join_cities_handles_large_directory(spark):
    cities = spark.range(2_000).select(F.col("id").cast("string").alias("city"))
    joined = directory.cross_join_cities(spark.range(2), cities)
    assert rows(joined, "id", "city") == sorted(product((0, 1), map(str, range(2_000))))


def test_proximity_joins_handle_antimeridian_and_pole(spark):
    rng = random.Random(5)

    def generate_coords(count: int) -> list[tuple[float, float]]:
        near_antimeridian = [
            (rng.uniform(-0.4, 0.4), (rng.uniform(-0.4, 0.4) % 360) - 180)
            for _ in range(count)
        ]
        return near_antimeridian + [
            (rng.uniform(89.6, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]

    centres = dict(zip("abcdefghij", generate_coords(5)))
    coords = generate_coords(200)
    cities = spark.createDataFrame(
        [(name, *pos) for name, pos in centres.items()],
        "city string, latitude double, longitude double",
    )
    points = spark.createDataFrame(
        [(n, *pos) for n, pos in enumerate(coords)],
        "n int, latitude double, longitude double",
    )
    nearby = [
        sorted(
            (km, name)
            for name in centres
            if (km := great_circle_km(pos, centres[name])) <= 20
        )
        for pos in coords
    ]
    within_radius = join_cities_within_radius(points, cities, 20)
    nearest = with_nearest_city(points, cities, 20)
    assert rows(within_radius, "n", "city") == sorted(
        (n, name) for n in range(400) for _, name in nearby[n]
    )
    assert rows(nearest, "n", "city") == [
        (n, nearby[n][0][1] if nearby[n] else None) for n in range(400)
    ]


@pytest.mark.parametrize(
    "edges_per_chunk", [1, 1_000_000], ids=["joins alone", "with merging in tasks"]
)
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, edges_per_chunk
):
    nodes = random.Random(9).sample(range(-500, 500), 130)
    chain = nodes[:80]
    star = nodes[80:120]
    cycle = nodes[120:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    actual = connected_components(
        spark.createDataFrame(edges + edges[:5], "a bigint, b bigint"), edges_per_chunk
    )
    assert rows(actual) == sorted(
        (node, min(comp), len(comp)) for comp in (chain, star, cycle) for node in comp
    )


@pytest.mark.parametrize(
    "crowd_size", [1, 4, 1_000], ids=["all crowded", "some crowded", "none crowded"]
)
def test_find_convoys_hotspot_handling_preserves_all_edges(spark, crowd_size):
    rng = random.Random(11)
    latitudes = [0.0] * 6 + [1.0] * 4 + [2.0, 2.0, 3.0, 4.0, 5.0]
    arrivals = [
        (
            f"t{rng.randrange(20)}",
            rng.choice(latitudes),
            0.0,
            10_000 * rng.randrange(-20, 20),
        )
        for _ in range(400)
    ]
    arrivals += [
        (f"twin {n} of {truck}", *rest)
        for truck, *rest in arrivals
        if truck in ("t1", "t2")
        for n in (1, 2)
    ]
    arrivals += [
        (truck, 50.0 + n, 0.0, n) for truck in ("pair a", "pair b") for n in range(3)
    ]
    arrivals += [
        (truck, 60.0 + n % 2, 0.0, n * 10**6)
        for truck in ("short a", "short b")
        for n in range(5)
    ]
    arrivals += [("alone", 70.0 + n % 3, 0.0, n * 10_000) for n in range(9)]
    shared_locations = defaultdict(set)
    neighbours = defaultdict(set)
    for left, right in combinations(sorted(arrivals), 2):
        if (
            left[0] != right[0]
            and left[1] == right[1]
            and abs(left[3] - right[3]) <= 30_000
        ):
            shared_locations[left[0], right[0]].add(left[1])
    edges = [
        pair for pair, locations in shared_locations.items() if len(locations) >= 3
    ]
    assert 0 < len(edges) < len(shared_locations)
    convoys = {truck: {truck} for pair in edges for truck in pair}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
        convoys |= dict.fromkeys(merged := convoys[left] | convoys[right], merged)
    df = spark.createDataFrame(
        arrivals, "truck_id string, latitude double, longitude double, ts_ms bigint"
    )
    expected = sorted(
        (truck, min(convoy), len(convoy), len(neighbours[truck]))
        for truck, convoy in convoys.items()
    )
    assert rows(find_convoys(df, 30_000, 3, crowd_size)) == expected


def test_shortest_distance_and_fewest_hops_can_use_different_routes(spark):
    chain = [(f"c{n:02}", f"c{n + 1:02}", 1.0) for n in range(12)]
    edges = spark.createDataFrame(
        [*chain, ("c00", "c11", 50.0)],
        "from_city string, to_city string, distance_km double",
    )
    routes = rows(find_shortest_routes(edges))
    assert ("c00", "c12", 12.0, 2) in routes
    assert len(routes) == 13 * 12 // 2


def test_optimal_moves_match_brute_force_search(spark):
    rng = random.Random(13)
    edges = [
        ("a", "x", 1.0),
        ("a", "y", 2.5),
        ("b", "x", 1.25),
        ("b", "z", 9.0),
        ("c", "y", 1.0),
        ("c", "z", 1.5),
    ]
    plans = [{name: rng.randrange(4) for name in "abcxyz"} for _ in range(60)]
    balances = [
        (n, name, size * (name in "abc"), size * (name in "xyz"))
        for n, plan in enumerate(plans)
        for name, size in plan.items()
    ]
    moves = plan_optimal_moves(
        spark.createDataFrame(
            balances, "plan int, city string, spare bigint, unmet bigint"
        ),
        spark.createDataFrame(
            edges, "from_city string, to_city string, distance_km double"
        ),
        "plan",
    ).collect()

    def is_feasible(plan: dict, flows: tuple) -> bool:
        return all(
            sum(n for n, edge in zip(flows, edges) if name in edge[:2]) <= size
            for name, size in plan.items()
        )

    def score_flows(flows: tuple) -> tuple:
        return sum(flows), -sum(n * edge[2] for n, edge in zip(flows, edges))

    for plan_id, plan in enumerate(plans):
        flow_by_edge = {
            (move.from_city, move.to_city): move.trucks
            for move in moves
            if move.plan == plan_id
        }
        flows = tuple(flow_by_edge.get(edge[:2], 0) for edge in edges)
        options = product(
            *(range(min(plan[src], plan[dst]) + 1) for src, dst, _ in edges)
        )
        assert is_feasible(plan, flows)
        assert score_flows(flows) == max(
            score_flows(option) for option in options if is_feasible(plan, option)
        )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, forward):
    rng = random.Random(17)
    probes, facts = (
        [
            (rng.choice("aaab" + extra_key), rng.randrange(-9, 9), seq)
            for seq in range(150)
        ]
        for extra_key in "cd"
    )
    schema = "key string, ts_ms bigint, seq bigint"
    joined = ordered.as_of_join(
        spark.createDataFrame(probes, schema),
        spark.createDataFrame(facts, schema),
        ["key"],
        "fact",
        forward,
    )
    expected = []
    for key, ts, seq in probes:
        candidates = [
            fact
            for fact in facts
            if fact[0] == key and (fact[1] >= ts if forward else fact[1] <= ts)
        ]
        expected.append(
            (seq, (min if forward else max)(candidates, default=[None])[-1])
        )
    assert rows(joined, "seq", "fact.seq") == sort_rows(expected)
