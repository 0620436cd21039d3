"""Network planning across cities: hub ranking, routing, fleet rebalancing and depot placement."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotide.functions.columns import total
from cargotide.functions.geo import distance_km, has_valid_coordinates
from cargotide.functions.time import MINUTE_MS
from cargotide.operators.city_graph import page_rank, find_shortest_routes
from cargotide.operators.feeds import load_events
from cargotide.operators.histories import find_city_moves
from cargotide.operators.proximity import (
    get_city_centres,
    distance_to_centre,
    find_neighbouring_cities,
    with_nearest_city,
)
from cargotide.operators.rows import union_all
from cargotide.operators.sites import fit_sites, with_nearest_site
from cargotide.operators.transport import plan_optimal_moves
from cargotide.operators.windows import compute_balances
from cargotide.results import JobResult
from cargotide.sources.tables import CITIES, TRUCK_READINGS, TRUCK_STATUSES, write_table
from cargotide.sources.workspace import materialize, scratch_dir


def city_hub_rank(
    spark: SparkSession, data_dir: str, iterations: int = 30, damping: float = 0.85
) -> DataFrame:
    """Return each city's inbound and outbound move counts and its PageRank in the move graph. Scores sum to 1."""
    cities = CITIES.load(spark, data_dir)
    move_counts = materialize(_count_city_moves(spark, data_dir))
    ranked = page_rank(cities, move_counts, iterations, damping)
    for city_column, count_column in (
        ("to_city", "moves_in"),
        ("from_city", "moves_out"),
    ):
        ranked = ranked.join(
            move_counts.groupBy(F.col(city_column).alias("city")).agg(
                F.sum("moves").alias(count_column)
            ),
            "city",
            "left",
        )
    return ranked.fillna(0, ["moves_in", "moves_out"]).select(
        "city", "moves_in", "moves_out", "score"
    )


def relocation_routes(
    spark: SparkSession, data_dir: str, min_percent: int = 5
) -> DataFrame:
    """Find shortest paths between cities over edges that carry at least ``min_percent`` of a city's departures."""
    centres = get_city_centres(CITIES.load(spark, data_dir))
    edges = (
        _count_city_moves(spark, data_dir)
        .withColumn("departures", F.sum("moves").over(Window.partitionBy("from_city")))
        .where(100 * F.col("moves") >= min_percent * F.col("departures"))
        .join(centres.toDF("from_city", "latitude", "longitude"), "from_city")
        .join(centres.withColumnRenamed("city", "to_city"), "to_city")
    )
    return find_shortest_routes(edges.withColumn("distance_km", distance_to_centre()))


def run_rebalancing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    period_ms: int = 5 * MINUTE_MS,
    radius_km: float = 30.0,
) -> JobResult:
    """Assign spare trucks to nearby cities with unmet demand, write the plan to ``moves`` and summarize each period."""
    cities = CITIES.load(spark, data_dir)
    balances = materialize(
        compute_balances(load_events(spark, data_dir), period_ms)
        .join(get_city_centres(cities), "city", "left_semi")
        .select(
            F.col("window_start_ms").alias("period_ms"),
            "city",
            (F.col("supply") - F.least("supply", "demand")).alias("spare"),
            (F.col("demand") - F.least("supply", "demand")).alias("unmet"),
        )
    )
    moves = write_table(
        plan_optimal_moves(
            balances, find_neighbouring_cities(cities, radius_km), "period_ms"
        ),
        output_dir,
        "moves",
    )
    by_period = union_all([balances, moves]).groupBy("period_ms")
    summary = by_period.agg(
        F.sum("spare").alias("spare"),
        F.sum("unmet").alias("unmet"),
        total("trucks").alias("moved"),
        total(F.col("trucks") * F.col("distance_km")).alias("truck_km"),
    )
    return JobResult("rebalancing", summary)


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spare trucks, unmet tasks, and the optimal plan's moved trucks and truck-kilometres per period."""
    return run_rebalancing(spark, data_dir, scratch_dir(spark, "rebalancing")).table


def depot_sites(
    spark: SparkSession, data_dir: str, max_sites: int = 60, radius_km: float = 25.0
) -> DataFrame:
    """Cluster available truck positions near cities into depot sites with k-means, and count each site's readings."""
    readings = TRUCK_READINGS.load(spark, data_dir).where(
        F.col("available") & has_valid_coordinates()
    )
    positions = readings.select("reading_id", "latitude", "longitude").distinct()
    positions_with_city = with_nearest_city(
        positions, CITIES.load(spark, data_dir), radius_km
    )
    weighted_points = materialize(
        positions_with_city.where(F.isnotnull("city"))
        .groupBy("latitude", "longitude")
        .count()
    )
    site_stats = (
        with_nearest_site(weighted_points, fit_sites(weighted_points, max_sites))
        .withColumn(
            "km",
            distance_km("latitude", "longitude", "site_latitude", "site_longitude"),
        )
        .groupBy(
            F.col("site_latitude").alias("latitude"),
            F.col("site_longitude").alias("longitude"),
        )
        .agg(
            F.sum("count").alias("points"),
            (F.sum(F.col("km") * F.col("count")) / F.sum("count")).alias("mean_km"),
        )
    )
    # At most max_sites rows remain, so it is safe to collect them into one array for numbering.
    sorted_sites = site_stats.agg(
        F.sort_array(F.collect_list(F.struct(*site_stats.columns))).alias("sites")
    )
    return sorted_sites.select(F.posexplode("sites")).select(
        (F.col("pos") + 1).alias("site"), "col.*"
    )


def _count_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    moves = find_city_moves(
        TRUCK_STATUSES.load(spark, data_dir), CITIES.load(spark, data_dir)
    )
    return moves.groupBy("from_city", "to_city").agg(F.count("*").alias("moves"))
