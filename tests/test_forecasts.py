"""Tests for the forecasting models: labelled examples, holdout error and absence of data leakage."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from cargotide.plans import forecasts
from tests.comparison import assert_same_rows, rows, run_sql
from tests.tables import city, status, task

MINUTE_BUCKET_SQL = "floor(epoch_us(ts) / 6e7)::BIGINT * 60000"


@pytest.fixture(params=["sample", "awkward"])
def dataset(request, data_root, awkward):
    """Return a data directory and whether its data contains a learnable pattern."""
    return (
        (str(data_root / "sf0.01"), True)
        if request.param == "sample"
        else (awkward.dir, False)
    )


def split(minutes: set[int]) -> tuple[list[int], list[int]]:
    sorted_minutes = sorted(minutes)
    holdout_size = math.ceil(len(minutes) / 5)
    return sorted_minutes[:-holdout_size], sorted_minutes[-holdout_size:]


def count_by_city_and_minute(data_dir: str) -> tuple[list[str], Counter, Counter]:
    def count_events(join_clause: str) -> Counter:
        sql = f"SELECT c.city, {MINUTE_BUCKET_SQL} FROM cities c JOIN {join_clause} WHERE ts IS NOT NULL"
        return Counter(run_sql(sql, data_dir)[1])

    cities = [name for (name,) in run_sql("SELECT city FROM cities", data_dir)[1]]
    supply = count_events("truck_statuses ON available AND c.city = location.city")
    return cities, supply, count_events("logistic_tasks USING (city)")


def test_demand_forecast(spark, dataset, output_dir):
    data_dir, learnable = dataset
    cities, _, demand = count_by_city_and_minute(data_dir)
    training, holdout = split({minute for _, minute in demand})
    result = forecasts.run_demand_forecast(spark, data_dir, output_dir)
    predictions = rows(result.table, "city", "minute_ms", "demand", "estimate")
    assert [row[:3] for row in predictions] == [
        (name, minute, demand[name, minute]) for name in cities for minute in holdout
    ]
    assert all(0 <= estimate < math.inf for *_, estimate in predictions)

    mae = fmean(abs(actual - estimate) for _, _, actual, estimate in predictions)
    baseline_mae = fmean(
        abs(actual - fmean(demand[name, minute] for minute in training))
        for name, _, actual, _ in predictions
    )
    assert result.figures == pytest.approx(
        {
            "examples": len(predictions),
            "model_error": mae,
            "baseline_error": baseline_mae,
        }
    )
    assert mae <= 0.9 * baseline_mae or not learnable
    assert len(PipelineModel.load(f"{output_dir}/model").stages[-2].coefficients) > 0


def test_shortage_risk(spark, dataset):
    data_dir, learnable = dataset
    cities, supply, demand = count_by_city_and_minute(data_dir)
    training, holdout = (
        [
            (name, minute, demand[name, minute] > supply[name, minute])
            for name in cities
            for minute in minutes
        ]
        for minutes in split({minute for _, minute in demand})
    )
    predictions = rows(forecasts.shortage_risk(spark, data_dir))
    assert [row[:3] for row in predictions] == holdout
    assert all(0 <= risk <= 1 for *_, risk in predictions)
    base_rate = fmean(label for *_, label in training)
    brier_score = fmean((risk - label) ** 2 for *_, label, risk in predictions)
    assert (
        brier_score <= 0.9 * fmean((base_rate - label) ** 2 for *_, label in holdout)
        or not learnable
    )


def test_availability_prediction(spark, dataset):
    data_dir, learnable = dataset
    _, examples = run_sql(
        f"""WITH states AS (
                SELECT truck_id, {MINUTE_BUCKET_SQL} AS minute_ms, arg_max(available, (floor(epoch_us(ts) / 1000), seq)) AS state
                FROM truck_statuses WHERE available IS NOT NULL GROUP BY ALL
            ) SELECT a.*, b.state FROM states a JOIN states b
              ON a.truck_id = b.truck_id AND b.minute_ms = a.minute_ms + 60000""",
        data_dir,
    )
    _, holdout = split({example[1] for example in examples})
    predictions = rows(forecasts.availability_prediction(spark, data_dir))
    assert [row[:4] for row in predictions] == [
        example for example in examples if example[1] in holdout
    ]
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    if learnable:
        base_rate = fmean(
            example[3] for example in examples if example[1] not in holdout
        )
        brier_score = fmean(
            (probability - label) ** 2 for *_, label, probability in predictions
        )
        assert brier_score <= 0.75 * fmean(
            (base_rate - label) ** 2 for *_, label, _ in predictions
        )
        assert brier_score <= fmean(
            current_state != label for *_, current_state, label, _ in predictions
        )


@pytest.mark.parametrize(
    "query",
    [
        forecasts.demand_forecast,
        forecasts.shortage_risk,
        forecasts.availability_prediction,
    ],
)
def test_target_minute_does_not_leak_into_predictions(spark, tables, query):
    tables.add("cities", [city("A"), city("B")])
    tables.add(
        "logistic_tasks",
        [
            task(minute * 60_000, "A")
            for minute in range(20)
            for _ in range(1 + minute % 3)
        ],
    )
    tables.add(
        "truck_statuses",
        [status(minute * 60_000, "A", minute % 6 < 3) for minute in range(20)],
    )
    before = rows(query(spark, tables.dir))
    tables.add("logistic_tasks", [task(19 * 60_000, "B")] * 50)
    tables.add("truck_statuses", [status(19 * 60_000 + 1, "B", False)])
    after = rows(query(spark, tables.dir))
    assert [row[:-1] for row in before] != [row[:-1] for row in after]
    assert_same_rows(
        [(*row[:2], row[-1]) for row in after], [(*row[:2], row[-1]) for row in before]
    )


def test_single_minute_is_forecast_despite_empty_training_set(spark, tables):
    tables.add("cities", [city("A")])
    tables.add("logistic_tasks", [task(0, "A")])
    assert rows(forecasts.demand_forecast(spark, tables.dir)) == [("A", 0, 1, 0.0)]
    assert rows(forecasts.shortage_risk(spark, tables.dir)) == [("A", 0, True, 0.0)]


def test_forecast_is_robust_to_duplicate_spike_in_training_data(spark, tables):
    tasks_per_minute = {"A": 2, "B": 10, "C": 30}
    tables.add("cities", [city(name) for name in tasks_per_minute])
    for name, rate in tasks_per_minute.items():
        tables.add(
            "logistic_tasks",
            [task(minute * 60_000, name) for minute in range(100) for _ in range(rate)],
        )
    tables.add("logistic_tasks", [task(20 * 60_000, "A")] * 5_000)
    forecast = rows(forecasts.demand_forecast(spark, tables.dir), "actual", "predicted")
    assert all(
        predicted == pytest.approx(actual, rel=0.25) for actual, predicted in forecast
    )
