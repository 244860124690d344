"""Error metrics and the time-ordered split."""

import pytest
from pyspark.sql import functions as F

from cabflow.operators import evaluate


@pytest.fixture
def scored(spark):
    return spark.createDataFrame(
        [(1, 100.0, 110.0), (2, 200.0, 150.0), (3, 0.0, 10.0)], "ID int, actual double, prediction double"
    )


def test_row_errors_are_fractions_and_null_on_zero(scored):
    ape = {r.ID: r.ape for r in scored.select("ID", evaluate.percentage_error(F.col("actual"), F.col("prediction")).alias("ape")).collect()}
    assert ape[1] == pytest.approx(0.1) and ape[2] == pytest.approx(0.25) and ape[3] is None


def test_mape_and_rmse(scored):
    m = evaluate.mape(scored, "actual", "prediction").first()
    assert m.mape == pytest.approx(0.175) and m.n_scored == 2 and m.n_horizon == 3
    r = evaluate.rmse(scored, "actual", "prediction").first()
    assert r.rmse == pytest.approx(30.0) and r.n == 3


def test_split_is_by_day_number_and_drops_null_ids(spark):
    df = spark.createDataFrame([(1, "a"), (450, "b"), (451, "c"), (None, "d")], "ID int, date string")
    got = {r.date: r.split for r in evaluate.split_by_id(df, 450).collect()}
    assert got == {"a": "train", "b": "train", "c": "test"}


def test_weekday_mean_forecast(spark):
    rows = [(i, f"d{i}", 1 + i % 2, float(i % 2) * 10 + 1) for i in range(1, 11)]
    rows.append((11, "d11", 5, 3.0))
    df = spark.createDataFrame(rows, "ID int, date string, day_of_week int, no_of_trips double")
    got = {r.ID: r.prediction for r in evaluate.weekday_mean_forecast(df, 8).collect()}
    assert got == {9: 11.0, 10: 1.0, 11: None}
