"""Truck location and movement reports, built from positions ordered by event time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotide.functions.columns import all_not_null, sum_if
from cargotide.functions.geo import distance_km, has_valid_coordinates
from cargotide.functions.time import MINUTE_MS, SECOND_MS, floor_to
from cargotide.operators.companions import find_convoys
from cargotide.operators.components import connected_components
from cargotide.operators.feeds import flatten_statuses
from cargotide.operators.histories import (
    matches_neighbour,
    build_truck_histories,
    find_truck_runs,
)
from cargotide.operators.ordered import as_of_join, lag_row
from cargotide.operators.positions import to_grid_cell, parse_valid_positions
from cargotide.operators.proximity import (
    join_cities_within_radius,
    get_city_centres,
    distance_to_centre,
    with_nearest_city,
)
from cargotide.operators.rows import explode_choices
from cargotide.sources.tables import (
    CITIES,
    LOCATION_MESSAGES,
    TRUCK_READINGS,
    TRUCK_STATUSES,
)
from cargotide.sources.workspace import materialize

_COORDINATE_COLUMNS = ["latitude", "longitude"]

# The 0.01-degree grid cells have row-major ids. Rows are wider than the map, so adjacency never wraps around.
_CELLS_PER_ROW = 40_000


def truck_tracks(
    spark: SparkSession,
    data_dir: str,
    tolerance_km: float = 2.0,
    max_km_per_second: float = 0.05,
) -> DataFrame:
    """Compute the distance driven per truck. Segments with an impossible speed are excluded and counted as jumps."""
    histories = build_truck_histories(_load_valid_positions(spark, data_dir)).scan(
        before=lag_row("ts_ms", *_COORDINATE_COLUMNS)
    )
    segments = histories.rows.withColumn(
        "hop_km",
        distance_km("before.latitude", "before.longitude", *_COORDINATE_COLUMNS),
    )
    elapsed_seconds = (F.col("ts_ms") - F.col("before.ts_ms")) / SECOND_MS
    is_jump = F.col("hop_km") > tolerance_km + max_km_per_second * elapsed_seconds
    return segments.groupBy("truck_id").agg(
        F.count("*").alias("positions"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.count_if(is_jump).alias("jumps"),
        sum_if(~is_jump, "hop_km").alias("distance_km"),
    )


def truck_stops(
    spark: SparkSession,
    data_dir: str,
    min_duration_ms: int = 2 * MINUTE_MS,
    max_gap_ms: int = MINUTE_MS,
) -> DataFrame:
    """Find periods in which a truck kept reporting the same coordinates for at least ``min_duration_ms``."""
    runs = find_truck_runs(
        _load_valid_positions(spark, data_dir),
        _COORDINATE_COLUMNS,
        max_gap_ms,
        singles=min_duration_ms <= 0,
    )
    return runs.where(F.col("last_ms") - F.col("first_ms") >= min_duration_ms).select(
        "truck_id",
        F.col("first_ms").alias("start_ms"),
        F.col("last_ms").alias("end_ms"),
        *_COORDINATE_COLUMNS,
        F.col("messages").alias("positions"),
    )


def city_visits(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0
) -> DataFrame:
    """Find each truck's visits to city-centre geofences. A position outside ends a visit; a reporting gap does not."""
    positions = parse_valid_positions(LOCATION_MESSAGES.load(spark, data_dir))
    positions_with_city = with_nearest_city(
        positions, CITIES.load(spark, data_dir), radius_km
    )
    visits = find_truck_runs(
        materialize(positions_with_city.select("truck_id", "ts_ms", "seq", "city")),
        ["city"],
    )
    renamed = visits.withColumnsRenamed({"run_no": "visit_no", "messages": "positions"})
    return renamed.select(
        "truck_id", "visit_no", "city", "first_ms", "last_ms", "positions"
    )


def status_position_check(
    spark: SparkSession,
    data_dir: str,
    max_age_ms: int = 30 * SECOND_MS,
    max_km: float = 15.0,
) -> DataFrame:
    """For each status with a recent truck position, compute the distance to the reported city and flag mismatches."""
    statuses = flatten_statuses(
        TRUCK_STATUSES.load(spark, data_dir), "truck_id", "ts_ms", "city"
    )
    joined = as_of_join(
        statuses.select("seq", "ts_ms", "truck_id", "city"),
        _load_valid_positions(spark, data_dir),
        ["truck_id"],
        "fix",
    )
    return (
        joined.withColumns(
            {
                "age_ms": F.col("ts_ms") - F.col("fix.ts_ms"),
                **{c: F.col("fix")[c] for c in _COORDINATE_COLUMNS},
            }
        )
        .where(F.col("age_ms") <= max_age_ms)
        .join(get_city_centres(CITIES.load(spark, data_dir)), "city")
        .select(
            "seq",
            "truck_id",
            "city",
            F.col("fix.seq").alias("position_seq"),
            "age_ms",
            distance_to_centre().alias("distance_km"),
        )
        .withColumn("mismatch", F.col("distance_km") > max_km)
    )


def nearest_available_trucks(
    spark: SparkSession, data_dir: str, top_n: int = 3, radius_km: float = 30.0
) -> DataFrame:
    """Return the ``top_n`` nearest available trucks per city and minute, using each truck's last reading that minute."""
    latest_readings = (
        TRUCK_READINGS.load(spark, data_dir)
        .where(
            all_not_null("read_at", "truck_id", "available") & has_valid_coordinates()
        )
        .groupBy(
            "truck_id", floor_to(F.unix_millis("read_at"), MINUTE_MS).alias("minute_ms")
        )
        .agg(
            F.max(
                F.struct("read_at", "reading_id", "available", *_COORDINATE_COLUMNS)
            ).alias("last")
        )
        .select("truck_id", "minute_ms", "last.*")
    )
    # Spark applies the rank limit in each task before the shuffle, so high-volume cities do not cause skew.
    rank_window = Window.partitionBy("city", "minute_ms").orderBy(
        F.round(F.col("distance_km") * 1000), "truck_id"
    )
    return (
        join_cities_within_radius(
            latest_readings.where("available"), CITIES.load(spark, data_dir), radius_km
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("city", "minute_ms", "place", "truck_id", "reading_id", "distance_km")
    )


def convoy_groups(
    spark: SparkSession,
    data_dir: str,
    tolerance_ms: int = 30 * SECOND_MS,
    min_locations: int = 3,
) -> DataFrame:
    """Link trucks that arrive together at ``min_locations`` or more locations, and group them transitively."""
    histories = build_truck_histories(_load_valid_positions(spark, data_dir)).scan(
        before=lag_row(*_COORDINATE_COLUMNS)
    )
    return find_convoys(
        histories.rows.where(~matches_neighbour("before", *_COORDINATE_COLUMNS)),
        tolerance_ms,
        min_locations,
    )


def position_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 0.01-degree grid cells with at least the mean traffic, and cluster adjacent cells into zones."""
    cells = materialize(
        parse_valid_positions(LOCATION_MESSAGES.load(spark, data_dir))
        .groupBy(*to_grid_cell(decimals=2))
        .agg(
            F.count_distinct("truck_id", floor_to("ts_ms", MINUTE_MS)).alias(
                "truck_minutes"
            )
        )
    )
    cell_count, traffic = cells.agg(F.count("*"), F.sum("truck_minutes")).first()
    cell_id = (
        F.col("lat_cell") * _CELLS_PER_ROW + F.col("lon_cell") + _CELLS_PER_ROW // 2
    )
    hotspots = cells.where(
        F.col("truck_minutes") >= -(-(traffic or 0) // max(1, cell_count))
    ).withColumn("node", cell_id)
    neighbour_offsets = explode_choices(
        hotspots, step=(1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)
    )
    edges = neighbour_offsets.select(
        F.col("node").alias("from_node"), (F.col("node") + F.col("step")).alias("node")
    )
    zones = connected_components(edges.join(hotspots, "node", "left_semi"))
    zone_id = F.coalesce("component", "node")
    return hotspots.join(zones, "node", "left").select(
        *cells.columns,
        F.floor(zone_id / _CELLS_PER_ROW).cast("int").alias("zone_lat_cell"),
        (F.pmod(zone_id, F.lit(_CELLS_PER_ROW)) - _CELLS_PER_ROW // 2)
        .cast("int")
        .alias("zone_lon_cell"),
        F.coalesce("size", F.lit(1)).alias("zone_cells"),
    )


def _load_valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid positions and materialize them so that the JSON is parsed only once."""
    return materialize(
        parse_valid_positions(LOCATION_MESSAGES.load(spark, data_dir)).drop("location")
    )
