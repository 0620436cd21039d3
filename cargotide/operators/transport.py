"""Rebalance spare trucks to cities with unmet demand: maximize trucks moved, then minimize total distance."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Compare distances as integer micrometres so that rounding errors cannot make the path search loop forever.
_UNITS_PER_KM = 1e9
_INFINITE_COST = 1 << 61

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def plan_optimal_moves(
    balances: DataFrame, routes: DataFrame, group_key: str
) -> DataFrame:
    """Return one optimal plan per ``group_key`` value, as rows of ``from_city, to_city, trucks, distance_km``.

    ``balances`` has one ``city, spare, unmet`` row per plan and city, and ``routes`` lists the allowed moves. Each
    plan is solved in a single task from at most one row per route, regardless of the number of trucks.
    """
    sources = balances.where(F.col("spare") > 0).select(
        group_key, F.col("city").alias("from_city"), "spare"
    )
    sinks = balances.where(F.col("unmet") > 0).select(
        group_key, F.col("city").alias("to_city"), "unmet"
    )
    options = sources.join(routes, "from_city").join(sinks, [group_key, "to_city"])
    output_template = options.withColumn("trucks", F.lit(0).cast("long"))
    moves = (
        options.groupBy(group_key)
        .applyInPandas(_solve_min_cost_flow, output_template.schema)
        .where(F.col("trucks") > 0)
    )
    return moves.select(group_key, "from_city", "to_city", "trucks", "distance_km")


def _solve_min_cost_flow(options: pd.DataFrame) -> pd.DataFrame:
    """Solve minimum-cost maximum flow by successive shortest paths, which may cancel previously assigned flow."""
    options = options.sort_values(["from_city", "to_city"])
    source_ids, sink_ids = (
        pd.factorize(options[name])[0] for name in ("from_city", "to_city")
    )
    supply = options.groupby(source_ids)["spare"].first().to_numpy(copy=True)
    demand = options.groupby(sink_ids)["unmet"].first().to_numpy(copy=True)
    cost = np.rint(options["distance_km"].to_numpy() * _UNITS_PER_KM).astype(np.int64)
    flow = np.zeros(len(options), dtype=np.int64)
    while path := _find_augmenting_path(
        source_ids, sink_ids, cost, flow, supply, demand
    ):
        forward_edges = path[0::2]
        reverse_edges = path[1::2]
        bottleneck = min(
            supply[source_ids[path[-1]]],
            demand[sink_ids[path[0]]],
            *flow[reverse_edges],
        )
        flow[forward_edges] += bottleneck
        flow[reverse_edges] -= bottleneck
        supply[source_ids[path[-1]]] -= bottleneck
        demand[sink_ids[path[0]]] -= bottleneck
    return options.assign(trucks=flow)


def _find_augmenting_path(
    source_ids: np.ndarray,
    sink_ids: np.ndarray,
    cost: np.ndarray,
    flow: np.ndarray,
    supply: np.ndarray,
    demand: np.ndarray,
) -> list[int]:
    """Return the shortest augmenting path from sink back to source, alternating forward and reverse edges, or ``[]``."""
    active_routes = np.flatnonzero(flow)
    route_ids = np.concatenate([np.arange(len(cost)), active_routes])
    edge_src = np.concatenate([source_ids, len(supply) + sink_ids[active_routes]])
    edge_dst = np.concatenate([len(supply) + sink_ids, source_ids[active_routes]])
    edge_cost = np.concatenate([cost, -cost[active_routes]])

    distance = np.concatenate(
        [np.where(supply > 0, 0, _INFINITE_COST), np.full(len(demand), _INFINITE_COST)]
    )
    parent_edge = np.full(len(distance), -1)
    while True:
        new_distance = np.where(
            distance[edge_src] < _INFINITE_COST,
            distance[edge_src] + edge_cost,
            _INFINITE_COST,
        )
        relaxed_edges = np.flatnonzero(new_distance < distance[edge_dst])
        if not len(relaxed_edges):
            break
        np.minimum.at(distance, edge_dst[relaxed_edges], new_distance[relaxed_edges])
        best_edges = relaxed_edges[
            new_distance[relaxed_edges] == distance[edge_dst[relaxed_edges]]
        ]
        parent_edge[edge_dst[best_edges]] = best_edges

    sink_distance = np.where(demand > 0, distance[len(supply) :], _INFINITE_COST)
    if sink_distance.min() == _INFINITE_COST:
        return []
    path = []
    edge = parent_edge[len(supply) + sink_distance.argmin()]
    while edge >= 0:
        path.append(route_ids[edge])
        edge = parent_edge[edge_src[edge]]
    return path
