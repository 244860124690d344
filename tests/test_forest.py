"""The regression forest on a planted daily signal: it learns and it repeats."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.operators import evaluate, regression
from cabflow.schemas import MODEL_FEATURES


@pytest.fixture(scope="module")
def days(spark):
    rng = np.random.default_rng(42)
    rows = []
    for i in range(1, 560):
        dow = (i % 7) + 1
        rain = int(rng.random() < 0.3)
        snw = int(rng.random() < 0.05)
        temp = 50 + 25 * np.sin(i / 58.0) + rng.normal()
        trips = 1000 + 300 * (dow in (6, 7)) - 250 * rain - 400 * snw + rng.normal(0, 30)
        rows.append((i, f"day{i}", float(rain), float(snw), float(temp), dow, 1 + (i // 31) % 12, float(1 + i % 30), float(i % 365 + 1), float(trips)))
    schema = "ID int, date string, rain double, snw double, temprature double, day_of_week int, mon_num int, day_of_mon double, day_of_year double, no_of_trips double"
    return spark.createDataFrame(rows, schema)


def _fit_predict(days):
    train, test = evaluate.train_rows(days, 450), evaluate.test_rows(days, 450)
    model = regression.fit_forest(train, regression.forest_pipeline(seed=7))
    return model.transform(test).select("ID", "no_of_trips", "prediction")


def test_forest_beats_training_mean_and_stays_in_label_range(days):
    scored = _fit_predict(days)
    train = evaluate.train_rows(days, 450)
    lo, hi, mean = train.agg(F.min("no_of_trips"), F.max("no_of_trips"), F.avg("no_of_trips")).first()
    forest_rmse = evaluate.rmse(scored, "no_of_trips", "prediction").first().rmse
    mean_rmse = evaluate.rmse(scored.withColumn("m", F.lit(mean)), "no_of_trips", "m").first().rmse
    assert forest_rmse < mean_rmse
    preds = [r.prediction for r in scored.collect()]
    assert min(preds) >= lo and max(preds) <= hi


def test_rerun_repeats_exactly(days):
    a = sorted((r.ID, r.prediction) for r in _fit_predict(days).collect())
    b = sorted((r.ID, r.prediction) for r in _fit_predict(days.repartition(3)).collect())
    assert a == b


def test_null_feature_fails_the_job(spark, days):
    broken = days.withColumn("rain", F.when(F.col("ID") == 5, F.lit(None)).otherwise(F.col("rain")))
    with pytest.raises(Exception):
        regression.feature_vectors(broken, MODEL_FEATURES).collect()
