"""ARIMA on planted series: order choice, recovered coefficients, forecasts."""

import numpy as np
import pytest

from cabflow.operators import arima
from cabflow.operators.arima_model import auto_arima, fit_fixed


def _arma(phi, theta, n, seed, mu=0.0):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 200)
    y = np.zeros(n + 200)
    for t in range(1, n + 200):
        y[t] = phi * y[t - 1] + e[t] + theta * e[t - 1]
    return y[200:] + mu


def test_constant_series_forecasts_its_value():
    fit = auto_arima(np.full(40, 7.0), horizon=5)
    assert fit["forecast"] == [7.0] * 5 and fit["status"] == "constant"


def test_linear_trend_is_differenced_and_continued():
    y = 3 + 2 * np.arange(60.0)
    fit = auto_arima(y, horizon=3)
    assert fit["d"] == 1
    assert fit["forecast"] == pytest.approx([123.0, 125.0, 127.0])


def test_ar1_coefficient_is_recovered_and_forecast_decays():
    y = _arma(0.7, 0.0, 2000, seed=3, mu=10.0)
    fit = fit_fixed(y, 1, 0, 0, True, horizon=4)
    mu, phi = fit["coefficients"]
    assert phi == pytest.approx(0.7, abs=0.05)
    expected = [mu + phi**h * (y[-1] - mu) for h in range(1, 5)]
    assert fit["forecast"] == pytest.approx(expected, rel=1e-9)


def test_arma11_coefficients_are_recovered():
    y = _arma(0.5, 0.3, 2000, seed=5)
    fit = fit_fixed(y, 1, 0, 1, False)
    phi, theta = fit["coefficients"]
    assert phi == pytest.approx(0.5, abs=0.08) and theta == pytest.approx(0.3, abs=0.08)


def test_random_walk_with_drift_is_differenced():
    rng = np.random.default_rng(11)
    y = np.cumsum(0.5 + rng.normal(size=500))
    assert auto_arima(y)["d"] == 1


def test_short_series_falls_back_beside_healthy_ones(spark):
    healthy = _arma(0.6, 0.0, 300, seed=2, mu=50.0)
    rows = [("short", [1.0, 2.0]), ("healthy", [float(v) for v in healthy]), ("flat", [4.0] * 30)]
    series = spark.createDataFrame(rows, "key string, values array<double>")
    models = {r.key: r for r in arima.fit_series(series, ["key"], horizon=3, partitions=2).collect()}
    assert models["short"].status == "too_short" and models["short"].forecast == [1.5, 1.5, 1.5]
    assert models["flat"].status == "constant"
    assert models["healthy"].status == "ok" and len(models["healthy"].forecast) == 3
    assert models["healthy"].p <= 2 and models["healthy"].d <= 1 and models["healthy"].q <= 2
    coef = arima.coefficient_rows(arima.fit_series(series, ["key"], horizon=3), ["key"]).where("key = 'healthy'")
    assert coef.count() == len(models["healthy"].terms)
