"""Algorithms on the directed city graph, implemented as iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotide.operators.rows import union_all
from cargotide.sources.workspace import materialize

# Several iterations run in one Spark job. Lineage is truncated between jobs to keep query plans small.
RANK_STEPS_PER_JOB = 6
ROUTE_STEPS_PER_JOB = 4


def page_rank(
    cities: DataFrame, flows: DataFrame, n_iterations: int, damping: float
) -> DataFrame:
    """Return PageRank as ``city, score`` over ``flows`` (``from_city, to_city, moves``), starting from uniform scores.

    The score that all cities receive equally is stored on a virtual node with a null city, and a city's score is that
    plus its incoming contributions. Each iteration is then one join and one sum, with no global total to collect.
    """
    n_cities = cities.count()
    out_weights = flows.groupBy("from_city").agg(F.sum("moves").alias("leaving"))
    edge_shares = flows.join(out_weights, "from_city").select(
        "from_city",
        "to_city",
        (damping * F.col("moves") / F.col("leaving")).alias("share"),
    )
    teleport_share = F.when(F.isnull("leaving"), 1.0).otherwise(1 - damping) / n_cities
    source_cities = cities.select(F.col("city").alias("from_city")).join(
        out_weights, "from_city", "left"
    )
    # Every city also propagates the part of its score that is stored on the virtual node.
    transitions = materialize(
        union_all(
            [
                edge_shares,
                source_cities.select("from_city", teleport_share.alias("share")),
            ]
        )
        .withColumn("from_city", F.explode(F.array("from_city", F.lit(None))))
        .groupBy("from_city", "to_city")
        .agg(F.sum("share").alias("share"))
    )
    ranks = transitions.where(F.isnull("from_city")).select(
        F.col("to_city").alias("city"), (F.col("share") / n_cities).alias("held")
    )
    for iteration in range(2, n_iterations + 1):
        contribs = ranks.join(transitions, F.col("city").eqNullSafe(F.col("from_city")))
        ranks = contribs.groupBy(F.col("to_city").alias("city")).agg(
            F.sum(F.col("held") * F.col("share")).alias("held")
        )
        if iteration % RANK_STEPS_PER_JOB == 0 or iteration == n_iterations:
            ranks = materialize(ranks)
    base_score = ranks.where(F.isnull("city")).select("held").scalar()
    return cities.join(ranks, "city", "left").select(
        "city", (F.zeroifnull("held") + base_score).alias("score")
    )


def find_shortest_routes(links: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over ``links``, minimizing ``distance_km`` and ``fewest_links`` independently.

    Each iteration extends routes by one link, and each job extends only the routes improved by the previous job.
    """
    route_keys = ["from_city", "to_city"]
    direct_routes = materialize(
        links.select(*route_keys, "distance_km", F.lit(1).alias("fewest_links"))
    )
    # Zero-cost self-loops let an iteration retain the routes that it does not improve.
    self_loops = direct_routes.select(
        "to_city", "to_city", F.lit(0.0), F.lit(0)
    ).distinct()
    next_hops = materialize(
        direct_routes.union(self_loops).toDF(
            "to_city", "next_city", "link_km", "link_count"
        )
    )
    routes = frontier = direct_routes
    while not frontier.isEmpty():
        for _ in range(ROUTE_STEPS_PER_JOB):
            frontier = (
                frontier.join(next_hops, "to_city")
                .groupBy("from_city", F.col("next_city").alias("to_city"))
                .agg(
                    F.min(F.col("distance_km") + F.col("link_km")).alias("distance_km"),
                    F.min(F.col("fewest_links") + F.col("link_count")).alias(
                        "fewest_links"
                    ),
                )
            )
        known_routes = routes.withColumns(
            {"known_km": F.col("distance_km"), "known_links": F.col("fewest_links")}
        )
        unchanged = F.min("distance_km").eqNullSafe(F.min("known_km")) & (
            F.min("fewest_links") == F.min("known_links")
        )
        merged = materialize(
            union_all([known_routes, frontier])
            .groupBy(*route_keys)
            .agg(
                *(F.min(name).alias(name) for name in ("distance_km", "fewest_links")),
                unchanged.alias("unchanged")
            )
        )
        routes = merged.drop("unchanged")
        frontier = merged.where(~F.col("unchanged")).drop("unchanged")
    return routes.where(F.col("from_city") != F.col("to_city"))
