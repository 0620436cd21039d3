"""Train and evaluate time series models with a chronological train/test split."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargotide.functions.columns import sum_if
from cargotide.functions.time import MINUTE_MS
from cargotide.operators.ordered import OrderedGroups, running_count
from cargotide.operators.rows import explode_choices

HELD_OUT_PARTS = 5
REGULARIZATION = 0.001


def explode_to_horizon(df: DataFrame, horizon: int) -> DataFrame:
    """Replicate each row to its own ``minute_ms`` and the next ``horizon`` minutes, with the lag in ``ago``.

    Aggregating the result gives trailing features without look-ahead leakage or a window over an entire series.
    """
    exploded = explode_choices(df, ago=range(horizon + 1))
    return exploded.withColumn(
        "minute_ms", F.col("minute_ms") + F.col("ago") * MINUTE_MS
    )


def trailing_mean(value_col: str, min_lag: int, max_lag: int) -> Column:
    """Average ``value_col`` over exploded rows in the inclusive lag range, treating missing minutes as 0."""
    return sum_if(F.col("ago").between(min_lag, max_lag), value_col) / (
        max_lag - min_lag + 1
    )


def is_held_out(examples: DataFrame) -> Column:
    """Return a predicate for the test set: the latest fifth, rounded up, of the distinct minutes in ``examples``."""
    minutes = examples.select(F.lit(0).alias("series"), "minute_ms").distinct()
    num_test_minutes = math.ceil(minutes.count() / HELD_OUT_PARTS)
    minutes_desc = OrderedGroups.regular(
        minutes, ["series"], -F.col("minute_ms"), MINUTE_MS
    )
    cutoff_row = (
        minutes_desc.scan(nth=running_count())
        .rows.where(F.col("nth") == num_test_minutes)
        .first()
    )
    return F.col("minute_ms") >= (cutoff_row["minute_ms"] if cutoff_row else 0)


def fit_count_model(
    train_df: DataFrame, features: Sequence[str], fallback: str
) -> PipelineModel:
    """Fit a linear regression on the count in ``label``, log-transformed to limit the influence of outliers."""
    regressor = LinearRegression(
        labelCol="log_label", predictionCol="log_count", regParam=REGULARIZATION
    )
    inverse_log = _build_sql_transformer("greatest(expm1(log_count), 0) AS prediction")
    return _fit_pipeline(
        train_df.withColumn("log_label", F.log1p("label")),
        features,
        [regressor, inverse_log],
        fallback,
    )


def fit_probability_model(
    train_df: DataFrame, features: Sequence[str], fallback: str
) -> PipelineModel:
    """Fit a logistic regression for the probability that ``label`` is 1."""
    return _fit_pipeline(
        train_df,
        features,
        [LogisticRegression(regParam=REGULARIZATION, tol=1e-4)],
        fallback,
    )


def with_prediction(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add an ``estimate`` column with the model's predicted count or probability."""
    scored = model.transform(examples)
    estimate = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.col("prediction")
    )
    return scored.select(*examples.columns, estimate.alias("estimate"))


def compute_mean_errors(
    scored: DataFrame, pred_cols: Mapping[str, str], power: int
) -> DataFrame:
    """Return one row with the ``examples`` count and each prediction's MAE (``power=1``) or MSE (``power=2``)."""
    errors = (
        F.avg(F.abs(F.col(column) - F.col("label")) ** power).alias(name)
        for name, column in pred_cols.items()
    )
    return scored.agg(F.count("*").alias("examples"), *errors)


def _fit_pipeline(
    train_df: DataFrame, features: Sequence[str], stages: list, fallback: str
) -> PipelineModel:
    """Fit a pipeline whose ``features`` are SQL expressions saved with the model.

    If the training set is empty or its label is constant, the model predicts the ``fallback`` expression.
    """
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return PipelineModel(
            [_build_sql_transformer(f"double({fallback}) AS prediction")]
        )
    feature_exprs = {
        f"input_{index}": feature for index, feature in enumerate(features)
    }
    feature_transformer = _build_sql_transformer(
        *(f"{feature} AS {name}" for name, feature in feature_exprs.items())
    )
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    return Pipeline(stages=[feature_transformer, assembler, *stages]).fit(train_df)


def _build_sql_transformer(*exprs: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
