"""Demand shifts against an exhaustive search, and route summaries against exact quantiles."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from cabflow.operators.shifts import cheapest_runs, level_runs
from cabflow.plans import route_fares


def exhaustive(y, shortest, penalty):
    n, best = len(y), None
    price = penalty * math.log(n) * np.mean((y[7:] - y[:-7]) ** 2) / 2
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            starts = [0, *cuts]
            ends = [*cuts, n]
            if min(b - a for a, b in zip(starts, ends)) >= shortest:
                cost = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends)) + price * count
                rank = (round(cost, 7), count, starts[::-1])
                best = min(best, rank) if best else rank
    return best[2][::-1]


def test_runs_are_the_cheapest_of_all():
    rng = np.random.default_rng(4)
    series = np.array([rng.poisson(np.repeat(rng.choice([2, 6, 12], 5), 5)) for _ in range(60)] + [np.full(25, 3), np.arange(25) % 2], float)
    found = cheapest_runs(series, 4, 0.7)
    assert found == [exhaustive(y, 4, 0.7) for y in series]
    assert len({len(x) for x in found}) > 2 and found[60] == [0]


def test_planted_shifts_are_found(spark):
    rng = np.random.default_rng(5)
    moved = rng.poisson(np.r_[np.full(200, 20), np.full(150, 35), np.full(199, 24)]).astype(float)
    rows = [("moved", moved.tolist()), ("double", (2 * moved).tolist()), ("flat", [5.0] * 549)]
    found = {}
    for r in level_runs(spark.createDataFrame(rows, "zone string, values array<double>"), "zone").orderBy("zone", "first").collect():
        found.setdefault(r.zone, []).append((r.first, r.last, r.mean))
    assert found["flat"] == [(1, 549, 5.0)]
    assert [x[:2] for x in found["double"]] == [x[:2] for x in found["moved"]]
    assert [round(first, -1) for first, _, _ in found["moved"]] == [0, 200, 350] and found["moved"][-1][1] == 549
    assert found["moved"][0][2] == pytest.approx(moved[: found["moved"][0][1]].mean())


def test_months_merge_within_the_rank_error(spark, scratch):
    rng = np.random.default_rng(7)
    start = dt.datetime(2017, 3, 20, 1, 30)
    trips = [("1", "2", start + dt.timedelta(hours=k / 20), float(np.round(rng.gamma(3, 5), 2)), float(rng.integers(1, 90))) for k in range(30_000)]
    trips += [("2", "1", start, 7.5, 3.0), ("2", "1", start, 9.5, -3.0)]
    rows = [(a, b, at, at + dt.timedelta(minutes=long), fare, fare / 3) for a, b, at, fare, long in trips]
    table = spark.createDataFrame(rows, "startlocation string, endlocation string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, total_amount double, trip_distance double")
    route_fares.summarize_routes(table.repartition(6), f"{scratch}/months")

    def check(found, known):
        assert {(r.startlocation, r.endlocation) for r in found} == {t[:2] for t in known}
        for r in found:
            own = [t for t in known if t[:2] == (r.startlocation, r.endlocation)]
            assert r.trips == len(own)
            for values, low, high in (([t[3] for t in own], r.fare_p50, r.fare_p90), ([t[4] for t in own], r.minutes_p50, r.minutes_p90)):
                values = np.sort(values)
                for q, value in ((0.5, low), (0.9, high)):
                    first, last = np.searchsorted(values, value) + 1, np.searchsorted(values, value, "right")
                    allowed = max(1, 0.02 * len(own))
                    assert last >= first and first - allowed <= q * len(own) <= last + allowed

    check(route_fares.usual_fares(spark, f"{scratch}/months").collect(), trips)
    check(route_fares.usual_fares(spark, f"{scratch}/months", "2017-04", "2017-04").collect(), [t for t in trips if t[2].month == 4])


def test_trips_far_from_1970_have_minutes(spark, scratch):
    rows = [("1", "2", dt.datetime(year, 12, 31, 23, 50), dt.datetime(year + 1, 1, 1, 0, 20, 30), 9.5, 3.0) for year in (1900, 2037, 2090, 9998)]
    table = spark.createDataFrame(rows, "startlocation string, endlocation string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, total_amount double, trip_distance double")
    route_fares.summarize_routes(table, f"{scratch}/months")
    (found,) = route_fares.usual_fares(spark, f"{scratch}/months").collect()
    assert (found.trips, found.minutes_p50, found.minutes_p90) == (4, 30.5, 30.5)
