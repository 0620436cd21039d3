"""Select site locations by clustering weighted points with k-means.

Clustering uses 3D Cartesian coordinates, so points on either side of the antimeridian are neighbours.
"""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.geo import EARTH_RADIUS_KM, to_cartesian_km

# Points are pre-aggregated into cubes of this width, so iteration cost scales with area rather than point count.
GRID_KM = 0.1
# K-means initialization ignores weights, so a cube above this share of the total weight is split into several rows.
MAX_CUBE_SHARE = 1e-4
# Initialization samples the farthest points first. Spark's default of two steps finds continents but misses towns.
SEEDING_STEPS = 8


def fit_sites(points: DataFrame, max_sites: int) -> list[list[float]]:
    """Cluster ``latitude, longitude, count`` rows and return up to ``max_sites`` x, y, z sites on the Earth's surface."""
    coords = to_cartesian_km("latitude", "longitude")
    weight = F.sum("count")
    total_weight = points.agg(weight).first()[0]
    if not total_weight:
        return []
    centroid = F.array(*(F.sum(coord * F.col("count")) / weight for coord in coords))
    num_splits = F.ceil(weight / max(1.0, total_weight * MAX_CUBE_SHARE)).cast("int")
    cubes = (
        points.groupBy(*(F.floor(coord / GRID_KM) for coord in coords))
        .agg(
            array_to_vector(centroid).alias("features"),
            F.array_repeat(weight / num_splits, num_splits).alias("weights"),
        )
        .select("features", F.explode("weights").alias("weight"))
    )
    model = KMeans(
        k=max_sites,
        initSteps=SEEDING_STEPS,
        weightCol="weight",
        tol=GRID_KM / 10,
        seed=1,
    ).fit(cubes)
    return [
        (centre * EARTH_RADIUS_KM / math.hypot(*centre)).tolist()
        for centre in model.clusterCenters()
    ]


def with_nearest_site(points: DataFrame, sites: list[list[float]]) -> DataFrame:
    """Add ``site_latitude`` and ``site_longitude``. Euclidean and great-circle distance give the same nearest site."""
    site_array = F.from_json(F.lit(json.dumps(sites)), "array<array<double>>")

    def squared_distance(site: Column) -> Column:
        x, y, z = (site[axis] - F.col("_point")[axis] for axis in range(3))
        return x * x + y * y + z * z

    x, y, z = (F.col("_site")[axis] for axis in range(3))
    return (
        points.withColumn("_point", F.array(*to_cartesian_km("latitude", "longitude")))
        .withColumn("_gaps", F.transform(site_array, squared_distance))
        .withColumn(
            "_site",
            F.element_at(
                site_array, F.array_position("_gaps", F.array_min("_gaps")).cast("int")
            ),
        )
        .select(
            *points.columns,
            F.degrees(F.atan2(z, F.hypot(x, y))).alias("site_latitude"),
            F.degrees(F.atan2(y, x)).alias("site_longitude"),
        )
    )
