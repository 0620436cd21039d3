"""Cross joins with the city directory, for reports that must include cities or city pairs with no data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of hash buckets for the directory, so that no single task joins a row with every city.
PARTS = 16


def cross_join_cities(
    df: DataFrame, cities: DataFrame, city_col: str = "city"
) -> DataFrame:
    """Cross join a small ``df``, such as the minutes of a report, with every city, output as ``city_col``."""
    bucketed_cities = cities.select(
        F.col("city").alias(city_col),
        F.pmod(F.hash("city"), F.lit(PARTS)).alias("_part"),
    )
    bucket_ids = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    return (
        df.withColumn("_part", bucket_ids).join(bucketed_cities, "_part").drop("_part")
    )
