"""Forecasts built from trip lines, zone model terms and settled trips, against hand-worked rules."""

import pytest

from cabflow.plans import demand, jobs, models, text
from cabflow.schemas import TRIP_FIELDS


def squared_errors(values, d, terms):
    """Sum of squared one-step errors of the recursion that the terms describe."""
    y = [b - a for a, b in zip(values, values[1:])] if d else values
    ar = [terms[k] for k in ("ar1", "ar2") if k in terms]
    ma = [terms[k] for k in ("ma1", "ma2") if k in terms]
    errors = [0.0] * len(y)
    for t in range(len(ar), len(y)):
        past = sum(a * y[t - 1 - k] for k, a in enumerate(ar)) + sum(m * errors[t - 1 - k] for k, m in enumerate(ma) if t > k)
        errors[t] = y[t] - terms["c"] - past
    return sum(e * e for e in errors)


def stable(a, b):
    """Whether 1 - a z - b z^2 has its roots outside the unit circle."""
    return abs(b) < 1 and a + b < 1 and b - a < 1


def test_zone_terms_describe_a_best_fit(spark, small):
    series = {r.startlocation: r["values"][:450] for r in demand.zone_dense_series(spark, small).collect()}
    fits = {}
    for r in models.zone_arima_terms(spark, small).collect():
        fits.setdefault(r.startlocation, (r.d, {}))[1][r.term] = r.value
    assert fits.keys() == series.keys()
    for zone, (d, terms) in fits.items():
        best = squared_errors(series[zone], d, terms)
        for name in terms.keys() - {"c"}:
            for change in (-0.1, 0.1):
                other = terms | {name: terms[name] + change}
                if stable(other.get("ar1", 0), other.get("ar2", 0)) and stable(-other.get("ma1", 0), -other.get("ma2", 0)):
                    assert squared_errors(series[zone], d, other) >= 0.98 * best, (zone, terms, name)


def test_forecast_covers_every_test_day(spark, small):
    rows = models.trip_demand_forecast(spark, small).orderBy("ID").collect()
    built = {r.ID: r.no_of_trips for r in jobs.feature_build_run(spark, small).collect()}
    trained = [n for day, n in built.items() if day <= 450]
    assert [(r.ID, r.no_of_trips) for r in rows] == [(day, built[day]) for day in range(451, 550)]
    assert rows[0].date == "2017-09-24" and all(r.arima_forecast is not None for r in rows)
    assert all(min(trained) <= r.forest_prediction <= max(trained) for r in rows)


def test_cancellations_take_out_their_trips(spark, scratch):
    """Made-up lines: a repeat, a cancelled trip, and a cancellation without a trip."""

    def line(total, note=None, minute=10, vendor=" 1"):
        known = {"vendor_id": vendor, "pickup_ts": f"2017-01-01 10:{minute}:00", "dropoff_ts": "2017-01-01 11:00:00", "passenger_count": "2", "trip_distance": "1.50", "start_location": "7", "end_location": "8", "total_amount": total}
        return ("trips_2017-01.csv", *(known.get(f, note) for f in TRIP_FIELDS))

    lines = [line("9.5"), line("9.5"), line("9.50"), line("-9.5"), line("4", minute=20, vendor=None), line("-4.0", minute=20, vendor=None), line("-3", minute=30), line("5", "null"), line("5")]
    raw = spark.createDataFrame(lines, "source_file string, " + ", ".join(f"{f} string" for f in TRIP_FIELDS))
    trips = jobs.settle_trips(spark, raw, f"{scratch}/settled")
    assert sorted(r.total_amount for r in trips.collect()) == [5.0, 5.0, 9.5]
    assert [r.total_amount for r in spark.read.parquet(f"{scratch}/settled/unmatched_cancellations").collect()] == [-3.0]


def test_words_of_text_files(spark, scratch):
    for name, content in (("a", b"x  y \r\nx\r\n"), ("b", b"\n  \nx\ty\rx")):
        with open(f"{scratch}/{name}.txt", "wb") as f:
            f.write(content)
    found = {r.word: r["count"] for r in text.count_text_files(spark, f"{scratch}/*.txt", f"{scratch}/counts").collect()}
    assert found == {"x": 3, "": 2, "y": 1, "x\ty": 1}
    with pytest.raises(Exception, match="exist"):
        text.count_text_files(spark, f"{scratch}/*.txt", f"{scratch}/counts")
