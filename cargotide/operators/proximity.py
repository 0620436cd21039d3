"""Find the city centres near a point with an equi-join on a spatial grid index.

3D space is divided into cubes twice as wide as the search radius. A centre's search sphere overlaps at most
eight cubes, so the centre is indexed under those and each point joins only on its own cube ID.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.geo import to_cartesian_km, distance_km, has_valid_coordinates

_AXIS_BITS = 21
_MIN_CUBE_KM = 0.01


def get_city_centres(cities: DataFrame) -> DataFrame:
    """Return ``city, centre_latitude, centre_longitude`` for cities with valid coordinates."""
    centre_columns = (
        F.col(name).alias(f"centre_{name}") for name in ("latitude", "longitude")
    )
    return cities.where(has_valid_coordinates()).select("city", *centre_columns)


def distance_to_centre() -> Column:
    return distance_km("latitude", "longitude", "centre_latitude", "centre_longitude")


def join_cities_within_radius(
    points: DataFrame, cities: DataFrame, radius_km: float
) -> DataFrame:
    """Join each point to every ``city`` whose centre is at most ``radius_km`` away, adding ``distance_km``."""
    return (
        points.withColumn("_cube", _point_cube_id(radius_km))
        .join(_index_centres_by_cube(cities, radius_km), "_cube")
        .select(*points.columns, "city", distance_to_centre().alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )


def with_nearest_city(
    points: DataFrame, cities: DataFrame, radius_km: float, output_column: str = "city"
) -> DataFrame:
    """Add the nearest city within ``radius_km``, or null, without grouping the points. Break ties by smallest name."""
    centre = F.struct("city", "centre_latitude", "centre_longitude")
    cube_index = (
        _index_centres_by_cube(cities, radius_km)
        .groupBy("_cube")
        .agg(F.collect_list(centre).alias("_centres"))
    )

    def to_city_distance(entry: Column) -> Column:
        km = distance_km(
            "latitude", "longitude", entry["centre_latitude"], entry["centre_longitude"]
        )
        return F.struct(km.alias("km"), entry["city"].alias("city"))

    nearest = F.array_min(
        F.filter(
            F.transform("_centres", to_city_distance),
            lambda entry: entry["km"] <= radius_km,
        )
    )
    joined = points.withColumn("_cube", _point_cube_id(radius_km)).join(
        cube_index, "_cube", "left"
    )
    return joined.select(*points.columns, nearest["city"].alias(output_column))


def find_neighbouring_cities(cities: DataFrame, radius_km: float) -> DataFrame:
    """Return ``from_city, to_city, distance_km`` for centres at most ``radius_km`` apart, including self-pairs."""
    origins = get_city_centres(cities).toDF("from_city", "latitude", "longitude")
    return join_cities_within_radius(origins, cities, radius_km).select(
        "from_city", F.col("city").alias("to_city"), "distance_km"
    )


def _cube(point: list[Column], radius_km: float) -> Column:
    x, y, z = (F.floor(coord / max(2 * radius_km, _MIN_CUBE_KM)) for coord in point)
    return F.shiftleft(x, 2 * _AXIS_BITS) + F.shiftleft(y, _AXIS_BITS) + z


def _point_cube_id(radius_km: float) -> Column:
    return _cube(to_cartesian_km("latitude", "longitude"), radius_km)


def _index_centres_by_cube(cities: DataFrame, radius_km: float) -> DataFrame:
    base_id = _cube(
        [
            coord - radius_km
            for coord in to_cartesian_km("centre_latitude", "centre_longitude")
        ],
        radius_km,
    )
    offsets = [
        (x << 2 * _AXIS_BITS) + (y << _AXIS_BITS) + z
        for x, y, z in product((0, 1), repeat=3)
    ]
    exploded = get_city_centres(cities).withColumn("_step", F.explode(F.lit(offsets)))
    return exploded.withColumn("_cube", base_id + F.col("_step")).drop("_step")
