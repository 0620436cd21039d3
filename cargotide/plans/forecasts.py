"""Forecasting models with a one-minute horizon.

Each job trains on the first 80% of the minutes and writes the ``model``, its ``predictions`` for the remaining 20%,
and an ``evaluation`` comparing its error against simple baselines.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import sum_if
from cargotide.functions.time import MINUTE_MS, floor_to
from cargotide.operators.directory import cross_join_cities
from cargotide.operators.feeds import (
    DEMAND,
    SIDES,
    SUPPLY,
    flatten_statuses,
    is_countable_event,
    load_events,
    is_side,
)
from cargotide.operators.learning import (
    fit_probability_model,
    fit_count_model,
    is_held_out,
    compute_mean_errors,
    explode_to_horizon,
    trailing_mean,
    with_prediction,
)
from cargotide.operators.ordered import OrderedGroups, lead_row, lag_row
from cargotide.operators.rows import union_all
from cargotide.results import JobResult
from cargotide.sources.folders import Folder
from cargotide.sources.tables import CITIES, TRUCK_STATUSES, write_table
from cargotide.sources.workspace import materialize, scratch_dir

# Per-city features: mean counts over these lag ranges (in minutes), plus the count in the last 15 seconds.
LAG_RANGES = ((1, 1), (2, 2), (3, 5), (6, 10))
LAST_QUARTER_MS = 45_000


def run_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str
) -> JobResult:
    """Forecast each city's task count with ridge regression on its lagged and long-run average counts.

    The baseline is the city's mean over the training set.
    """
    counts = _build_city_minute_features(spark, data_dir, [DEMAND]).withColumn(
        "label", F.col(DEMAND).cast("double")
    )
    is_test = is_held_out(counts)
    typical_count = F.expm1(F.avg(F.log1p("label"))).alias("usual")
    city_means = (
        counts.where(~is_test)
        .groupBy("city")
        .agg(F.avg("label").alias("baseline"), typical_count)
    )
    examples = counts.join(city_means, "city", "left").fillna(
        0.0, ["baseline", "usual"]
    )
    features = [f"log1p({name})" for name in (*_build_lag_features(DEMAND), "usual")]
    model = fit_count_model(examples.where(~is_test), features, fallback="demand_1_1")
    return _store(
        "demand forecast",
        model,
        examples.where(is_test),
        output_dir,
        {"baseline": "baseline"},
        power=1,
    )


def run_shortage_risk(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Predict shortages with logistic regression on log-transformed lagged counts.

    The baseline is the positive rate in the training set.
    """
    features = [
        f"log1p({name})" for side in SIDES for name in _build_lag_features(side)
    ]
    has_shortage = F.col(DEMAND) > F.col(SUPPLY)
    examples = _build_city_minute_features(spark, data_dir, SIDES).withColumn(
        "label", has_shortage.cast("double")
    )
    return _run_classification(
        "shortage risk", examples, features, "demand_1_1 > supply_1_1", output_dir, {}
    )


def run_availability_prediction(
    spark: SparkSession, data_dir: str, output_dir: str
) -> JobResult:
    """Predict a truck's next state with logistic regression on its current state and recent availability rates.

    The baselines are the positive rate in the training set and the current state (persistence).
    """
    truck_minutes = (
        flatten_statuses(
            TRUCK_STATUSES.load(spark, data_dir), "truck_id", "ts_ms", "available"
        )
        .groupBy("truck_id", floor_to("ts_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            F.max_by("available", F.struct("ts_ms", "seq")).cast("double").alias("now"),
            F.avg(F.col("available").cast("int")).alias("share"),
        )
    )
    with_lag_lead = OrderedGroups.regular(
        truck_minutes, ["truck_id"], "minute_ms", MINUTE_MS
    ).scan(before=lag_row("share"), after=lead_row("minute_ms", "now"))
    examples = materialize(
        with_lag_lead.rows.where(
            F.col("after.minute_ms") == F.col("minute_ms") + MINUTE_MS
        ).select(
            *truck_minutes.columns,
            F.coalesce("before.share", "share").alias("share_before"),
            F.col("after.now").alias("label"),
        )
    )
    # Interaction terms give the availability rates separate coefficients for currently available and busy trucks.
    features = [
        "now",
        *(
            f"{state} * {rate}"
            for state in ("now", "(1 - now)")
            for rate in ("share", "share_before")
        ),
    ]
    return _run_classification(
        "availability prediction",
        examples,
        features,
        "now",
        output_dir,
        {"unchanged": "now"},
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted task counts per city and minute in the test set."""
    return run_demand_forecast(
        spark, data_dir, scratch_dir(spark, "demand-forecast")
    ).table.select(
        "city",
        "minute_ms",
        F.col(DEMAND).alias("actual"),
        F.col("estimate").alias("predicted"),
    )


def shortage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truck shortage label and its predicted probability per city and minute in the test set."""
    return run_shortage_risk(
        spark, data_dir, scratch_dir(spark, "shortage-risk")
    ).table.select(
        "city",
        "minute_ms",
        (F.col("label") > 0).alias("is_short"),
        F.col("estimate").alias("risk"),
    )


def availability_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each truck's current and next-minute availability in the test set, with the predicted probability."""
    return run_availability_prediction(
        spark, data_dir, scratch_dir(spark, "availability")
    ).table.select(
        "truck_id",
        "minute_ms",
        (F.col("now") > 0).alias("available_now"),
        (F.col("label") > 0).alias("available_next"),
        F.col("estimate").alias("probability"),
    )


def _build_lag_features(side: str) -> dict[str, Column]:
    means = {
        f"{side}_{min_lag}_{max_lag}": trailing_mean(side, min_lag, max_lag)
        for min_lag, max_lag in LAG_RANGES
    }
    return {f"{side}_just_now": trailing_mean(f"{side}_at_end", 1, 1), **means}


def _build_city_minute_features(
    spark: SparkSession, data_dir: str, sides: Sequence[str]
) -> DataFrame:
    """Build counts and lag features for all cities in the lookup table, for each minute in which any has a task."""
    cities = CITIES.load(spark, data_dir)
    in_last_quarter = F.pmod("ts_ms", F.lit(MINUTE_MS)) >= LAST_QUARTER_MS
    counts = materialize(
        load_events(spark, data_dir, sides)
        .where(is_countable_event())
        .groupBy("city", floor_to("ts_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            *(F.count_if(is_side(side)).alias(side) for side in sides),
            *(
                F.count_if(is_side(side) & in_last_quarter).alias(f"{side}_at_end")
                for side in sides
            ),
        )
        .join(cities, "city", "left_semi")
    )
    timeline = (
        counts.where(F.col(DEMAND) > 0)
        .select("minute_ms", F.lit(True).alias("wanted"))
        .distinct()
    )
    return materialize(
        union_all(
            [
                cross_join_cities(timeline, cities),
                explode_to_horizon(counts, LAG_RANGES[-1][1]),
            ]
        )
        .groupBy("city", "minute_ms")
        .agg(
            F.bool_or("wanted").alias("wanted"),
            *(sum_if(F.col("ago") == 0, side).alias(side) for side in sides),
            *(
                feature.alias(name)
                for side in sides
                for name, feature in _build_lag_features(side).items()
            ),
        )
        .where("wanted")
        .drop("wanted")
    )


def _run_classification(
    job: str,
    examples: DataFrame,
    features: Sequence[str],
    fallback: str,
    output_dir: str,
    baselines: Mapping[str, str],
) -> JobResult:
    is_test = is_held_out(examples)
    train_df = examples.where(~is_test)
    model = fit_probability_model(train_df, features, fallback)
    test_df = examples.where(is_test).withColumn(
        "baseline", train_df.agg(F.avg("label")).scalar()
    )
    return _store(
        job, model, test_df, output_dir, {"baseline": "baseline", **baselines}, power=2
    )


def _store(
    job: str,
    model: PipelineModel,
    test_df: DataFrame,
    output_dir: str,
    baselines: Mapping[str, str],
    power: int,
) -> JobResult:
    with Folder(test_df.sparkSession, output_dir).replacing("model") as staging_path:
        model.save(staging_path)
    saved_model = PipelineModel.load(f"{output_dir}/model")
    predictions = write_table(
        with_prediction(test_df, saved_model), output_dir, "predictions"
    )
    prediction_cols = {
        f"{name}_error": column
        for name, column in {"model": "estimate", **baselines}.items()
    }
    evaluation = write_table(
        compute_mean_errors(predictions, prediction_cols, power),
        output_dir,
        "evaluation",
    )
    return JobResult(job, predictions, evaluation.first().asDict())
