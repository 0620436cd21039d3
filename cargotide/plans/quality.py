"""Reports on data quality issues in the feeds that distort the counts."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargotide.functions.time import floor_to
from cargotide.operators.feeds import flatten_statuses, is_countable_event, load_events
from cargotide.rules import WindowRule
from cargotide.sources.tables import CITIES, TRUCK_STATUSES


def resend_inflation(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Count duplicate messages (same id and timestamp) and the windows they inflate, per side and city."""
    resends = F.when(F.isnotnull("message_id"), F.col("count") - 1).otherwise(0)
    window_counts = (
        load_events(spark, data_dir)
        .where(is_countable_event())
        .groupBy("side", "city", "ts_ms", "message_id")
        .count()
        .groupBy("side", "city", floor_to("ts_ms", window.window_ms))
        .agg(F.sum("count").alias("messages"), F.sum(resends).alias("resends"))
    )
    return window_counts.groupBy("side", "city").agg(
        F.sum("messages").alias("messages"),
        F.sum("resends").alias("resends"),
        F.count_if(F.col("resends") > 0).alias("inflated_windows"),
        (F.sum("resends") / F.sum("messages")).alias("resend_share"),
    )


def distinct_fleet_size(
    spark: SparkSession, data_dir: str, window: WindowRule = WindowRule()
) -> DataFrame:
    """Count available statuses, distinct trucks and trucks still available at window end, per city and window."""
    truck_city_stats = (
        flatten_statuses(
            TRUCK_STATUSES.load(spark, data_dir), "ts_ms", "available", "city"
        )
        .groupBy(
            "truck_id",
            floor_to("ts_ms", window.window_ms).alias("window_start_ms"),
            "city",
        )
        .agg(
            F.count_if("available").alias("messages"),
            F.max(F.struct("ts_ms", "seq", "available")).alias("last"),
        )
    )
    # Pre-aggregation leaves one row per truck, window and city, regardless of how many messages a truck sends.
    is_latest = F.col("last") == F.max("last").over(
        Window.partitionBy("truck_id", "window_start_ms")
    )
    return (
        truck_city_stats.withColumn(
            "stayed", is_latest & F.col("last.available") & F.isnotnull("truck_id")
        )
        .where(F.col("messages") > 0)
        .groupBy("city", "window_start_ms")
        .agg(
            F.sum("messages").alias("messages"),
            F.count("truck_id").alias("trucks"),
            F.count_if("stayed").alias("still_available"),
        )
    )


def location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported cities and countries that conflict with the city lookup table, and suggest a likely match."""
    cities = CITIES.load(spark, data_dir).select("city", "country")
    reported_locations = (
        flatten_statuses(TRUCK_STATUSES.load(spark, data_dir), "city")
        .groupBy("city", F.col("country").alias("reported_country"))
        .agg(F.count("*").alias("messages"))
    )
    problem = (
        F.when(F.isnull("country"), "unknown_city")
        .when(F.isnull("reported_country"), "no_country")
        .when(F.col("reported_country") != F.col("country"), "wrong_country")
    )
    likely_match = F.struct(
        F.col("city").alias("likely_city"), F.col("country").alias("likely_country")
    )
    by_normalized_name = cities.withColumn("spelling", _normalize_name("city")).groupBy(
        "spelling"
    )
    return (
        reported_locations.join(cities, "city", "left")
        .withColumn("problem", problem)
        .where(F.isnotnull("problem"))
        .withColumn("spelling", _normalize_name("city"))
        .join(
            by_normalized_name.agg(F.min(likely_match).alias("likely")),
            "spelling",
            "left",
        )
        .select("city", "reported_country", "problem", "messages", "likely.*")
    )


def _normalize_name(column: str) -> Column:
    """Trim surrounding spaces from a name, convert it to upper case and normalize it to Unicode NFC.

    Spark has no built-in NFC function, so this uses a pandas UDF. It runs only on distinct names, never per message.
    """

    def normalize(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name.strip(" ").upper()),
            na_action="ignore",
        )

    return F.pandas_udf(normalize, "string")(column)
