"""Zone forecasts on made-up series whose answers are known."""

import datetime as dt

import numpy as np
import pytest

from cabflow.operators import arima, enrich, hierarchy
from cabflow.plans import zone_forecasts
from cabflow.schemas import MODEL_FEATURES

ZONES = "startlocation string, values array<double>"


def days_of(n, seed=3):
    rng = np.random.default_rng(seed)
    rain = rng.random(n) < 0.3
    features = {"rain": rain, "snw": ~rain & (rng.random(n) < 0.1), "temprature": 50 + 20 * np.sin(np.arange(n) / 58), "day_of_week": np.arange(n) % 7 + 1, "mon_num": np.arange(n) // 30 % 12 + 1, "day_of_mon": np.arange(n) % 30 + 1, "day_of_year": np.arange(n) % 365 + 1}
    return rain, [tuple(float(features[c][k]) for c in MODEL_FEATURES) for k in range(n)]


def test_each_zone_learns_its_own_answer_to_rain(spark):
    rain, days = days_of(400)
    rng = np.random.default_rng(8)
    zones = {"wet": rng.poisson(np.where(rain, 160, 80)), "dry": rng.poisson(np.where(rain, 40, 80)), "flat": np.full(400, 7.3)}
    rows = [(zone, values.astype(float).tolist()) for zone, values in zones.items()]
    found = {r.startlocation: r for r in zone_forecasts.weather_response(spark.createDataFrame(rows, ZONES), days).collect()}
    assert found["wet"].rain_trips > 1.5 * found["wet"].dry_trips
    assert found["dry"].rain_trips < 0.7 * found["dry"].dry_trips
    assert tuple(found["flat"])[2:] == (7.3, 7.3, 7.3)
    for zone, values in zones.items():
        assert all(values.min() <= x <= values.max() for x in tuple(found[zone])[2:])
    alone = zone_forecasts.weather_response(spark.createDataFrame(rows[:1], ZONES), days).collect()
    assert alone == [found["wet"]]


def test_days_without_weather_take_the_latest_of_the_week_before(spark):
    rng = np.random.default_rng(5)
    start = dt.date(2017, 1, 1)
    pick = lambda values: None if rng.random() < 0.5 else values
    reports = {k: (pick(float(k)), pick(k % 2), pick(0)) for k in range(-9, 60) if rng.random() < 0.3 and not 20 < k < 32}
    weather = spark.createDataFrame([(start + dt.timedelta(k), *v) for k, v in reports.items()], "obs_date date, temprature double, rain int, snw int")
    days = spark.createDataFrame([(start + dt.timedelta(k),) for k in range(50)], "day date")
    found = {(r.day - start).days: tuple(r)[1:] for r in enrich.carry_weather(days, weather).collect()}
    assert len(found) == 50 and found[31] == (None, None, None, False)
    for day, row in found.items():
        known = [[(day - k, reports[k][c]) for k in reports if 0 <= day - k <= 7 and reports[k][c] is not None] for c in range(3)]
        latest = [min(x) if x else (0, None) for x in known]
        assert row == (*(value for _, value in latest), any(age for age, _ in latest))


def test_reconciled_forecasts_are_the_nearest_that_add_up(spark):
    tree = {(): 900.0, ("a",): 4.0, (None,): 9.0, ("a", "1"): 1.0, ("a", "2"): 2.0, ("a", "3"): 0.5, (None, "4"): 3.0, (None, "5"): 0.0}
    rng = np.random.default_rng(1)
    base = {path: rng.normal(10, 3) for path in tree}
    leaves = [p for p in tree if len(p) == 2]
    agree = {p: float(sum(int(leaf[1]) for leaf in leaves if leaf[: len(p)] == p)) for p in tree}
    rows = [(list(p), step, values[p], tree[p]) for step, values in enumerate((base, agree)) for p in tree]
    table = spark.createDataFrame(rows, "path array<string>, step int, forecast double, variance double")
    found = {(tuple(r.path), r.step): r.reconciled for r in hierarchy.reconcile(table, 2).collect()}
    assert len(found) == 2 * len(tree)
    sums = np.array([[leaf[: len(p)] == p for leaf in leaves] for p in tree], float)
    weights = np.diag([1 / max(v, 1e-9) for v in tree.values()])
    best = sums @ np.linalg.solve(sums.T @ weights @ sums, sums.T @ weights @ np.array(list(base.values())))
    assert [found[p, 0] for p in tree] == pytest.approx(best, abs=1e-5)
    assert [found[p, 1] for p in tree] == pytest.approx([agree[p] for p in tree])


def test_true_values_lie_in_the_forecast_range(spark):
    rng = np.random.default_rng(6)
    shocks, walks = rng.normal(size=(200, 301)), np.zeros((200, 301))
    for k in range(1, 301):
        walks[:, k] = 0.6 * walks[:, k - 1] + shocks[:, k]
    rows = [(str(k), (walk[:-1] + 20).tolist()) for k, walk in enumerate(walks)] + [("flat", [4.0] * 300)]
    models = arima.fit_series(spark.createDataFrame(rows, ZONES), ["startlocation"], horizon=10)
    found = {}
    for r in arima.forecast_ranges(models, ["startlocation"]).orderBy("step").collect():
        found.setdefault(r.startlocation, []).append((r.lower, r.forecast, r.upper))
    assert found.pop("flat") == [(4.0, 4.0, 4.0)] * 10
    inside = [found[str(k)][0][0] <= walks[k, -1] + 20 <= found[str(k)][0][2] for k in range(200)]
    assert 0.9 <= np.mean(inside) <= 0.98
    for steps in found.values():
        widths = [high - low for low, _, high in steps]
        assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))


def test_backtests_never_see_later_days(spark, scratch):
    rng = np.random.default_rng(2)
    values = [float(x) for x in rng.poisson(30 + 10 * (np.arange(120) % 7 > 4))]
    table = lambda rows: spark.createDataFrame([("1", rows)], ZONES)
    run = lambda rows, cutoffs, name: {(r.cutoff, r.step): tuple(r)[3:] for r in zone_forecasts.backtest(table(rows), cutoffs, 10, f"{scratch}/{name}").collect()}
    both = run(values, [80, 115], "both")
    assert len(both) == 10 + 5
    assert {k: v for k, v in both.items() if k[0] == 80} == run(values, [80], "one")
    changed = run(values[:80] + [0.0] * 40, [80], "changed")
    assert {k: v[1:] for k, v in changed.items()} == {k: v[1:] for k, v in both.items() if k[0] == 80}
    for (cutoff, step), (actual, baseline, _) in both.items():
        day = cutoff + step - 1
        assert actual == values[day] and baseline == pytest.approx(np.mean(values[day % 7 : cutoff : 7]))
    assert spark.read.parquet(f"{scratch}/both/scores").count() == 15


def test_missing_days_keep_their_place(spark):
    """A straight line with days missing inside and at the end goes on at the right day."""
    rows = [("line", day, 3.0 + 2 * day if day % 9 else None) for day in range(1, 57) if not 20 < day < 25]
    series = arima.series_from_rows(spark.createDataFrame(rows, "series string, ID int, trips double"), ["series"], "ID", "trips", 60)
    assert len(series.first()["values"]) == 60
    steps = arima.forecast_rows(arima.fit_series(series, ["series"], horizon=3), ["series"], 60).collect()
    assert [(r.step, r.ID) for r in steps] == [(1, 61), (2, 62), (3, 63)]
    assert [r.forecast for r in steps] == pytest.approx([125.0, 127.0, 129.0])
