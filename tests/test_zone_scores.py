"""Per-zone holdout scores against a direct computation in Python."""

import math

import pytest

from cabflow.plans.models import zone_scores


def test_zone_scores_match_direct_formulas(spark):
    # Made-up forecast steps for two zones, one with a zero actual.
    rows = [
        ("10", 1, 0, 1, "ok", 12.0, 10.0),
        ("10", 1, 0, 1, "ok", 8.0, 10.0),
        ("10", 1, 0, 1, "ok", 5.0, 0.0),
        ("20", 0, 1, 0, "ok", 3.0, 4.0),
    ]
    steps = spark.createDataFrame(rows, "startlocation string, p int, d int, q int, status string, forecast double, actual double")
    got = {r.startlocation: r for r in zone_scores(steps).collect()}
    assert got["10"].rmse == pytest.approx(math.sqrt((4 + 4 + 25) / 3))
    assert got["10"].mape == pytest.approx(0.2) and got["10"].n_steps == 3 and got["10"].n_scored == 2
    assert got["20"].rmse == pytest.approx(1.0) and got["20"].mape == pytest.approx(0.25)
