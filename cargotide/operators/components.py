"""Connected components of a graph of any size and diameter.

Edges are iteratively rewritten, preserving connectivity, until each component is a star rooted at its minimum
node. The large-star and small-star steps follow Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). They converge in a logarithmic number of iterations and never collect a node's full adjacency list. Between
iterations, each task also contracts its own partition to stars in bounded chunks, which saves most iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotide.operators.joins import salted_join
from cargotide.sources.workspace import materialize

EDGES_PER_CHUNK = 1_000_000

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node, component, size`` for each node in the two-column ``edges``, ignoring self-loops.

    ``component`` is the minimum node in the component and ``size`` is its node count.
    """
    leaves = compute_star_forest(edges, edges_per_chunk)
    sizes = leaves.groupBy("component").agg((F.count("*") + 1).alias("size"))
    members = salted_join(leaves, sizes, ["component"], ["node"]).select(
        "node", "component", "size"
    )
    return members.union(sizes.select("component", "component", "size"))


def compute_star_forest(
    input_edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node, component`` for each non-root node, where ``component`` is its root (minimum) node."""
    src, dst = input_edges.columns
    edges = input_edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        edges = materialize(
            edges.mapInPandas(
                lambda batches: _merge_chunks(batches, edges_per_chunk), edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = salted_join(
        edges,
        min_neighbours.withColumnRenamed("node", "low"),
        ["low"],
        ["high"],
        "left",
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    rewired = (
        edges.join(min_neighbours, "high")
        .where(F.col("low") != F.col("smallest"))
        .select("low", "smallest")
    )
    return min_neighbours.union(rewired).toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that is the larger endpoint of an edge must have degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        (F.max("is_high") * F.count("*")).alias("edges_if_high")
    )
    return degrees.where(F.col("edges_if_high") > 1).isEmpty()


def _merge_chunks(
    batches: Iterator[pd.DataFrame], edges_per_chunk: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        for start in range(0, len(batch), edges_per_chunk):
            buffer.append(batch.iloc[start : start + edges_per_chunk])
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield _contract_to_stars(pd.concat(buffer))
                buffer = []
    if buffer:
        yield _contract_to_stars(pd.concat(buffer))


def _contract_to_stars(edges: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on a chunk of edges and return one edge from each non-root node to its root (minimum) node."""
    codes, nodes = pd.factorize(
        np.concatenate([edges["high"], edges["low"]]), sort=True
    )
    high, low = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[high] != root[low]).any():
        np.minimum.at(
            root, np.maximum(root[high], root[low]), np.minimum(root[high], root[low])
        )
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return pd.DataFrame({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})
