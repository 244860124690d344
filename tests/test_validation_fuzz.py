"""Spark's line validation against a plain-Python statement of the same rules.

The lines are generated: each field is drawn from valid values, padded
values, other spellings and junk, all made up for the test.
"""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabflow.operators import cleaning
from cabflow.schemas import RAW_TRIP_SCHEMA, TRIP_FIELDS

TIMES = ["2017-01-30 08:10:00", "2016-02-29 23:59:59", "2017-02-29 10:00:00", "2017-04-31 23:59:59",
         "2017-13-01 08:00:00", "2017-01-15T10:00:00Z", "31/01/2017 09:12", "2017-1-5 10:00:00",
         "2017-01-01 24:00:00", "2017-03-12 02:30:00", "", "tpep_pickup_datetime"]
INTEGERS = ["0", "1", "6", "+2", "-1", "", "1.5", "x", "007", "99999999999"]
DECIMALS = ["3.50", ".85", "0", "0.00", ".00", "-0.00", "-8.50", "5.", "1,5", "12.3.4", "--", "N/A", "", "+1.25", "."]
ZONES = ["10", "132", "", "264", "0"]
PADS = ["", " ", "\t", "  "]


def padded(values):
    return st.one_of(st.none(), st.builds(lambda p, v, q: p + v + q, st.sampled_from(PADS), st.sampled_from(values), st.sampled_from(PADS)))


line = st.fixed_dictionaries(
    {
        "pickup_ts": padded(TIMES),
        "dropoff_ts": padded(TIMES),
        "passenger_count": padded(INTEGERS),
        "trip_distance": padded(DECIMALS),
        "total_amount": padded(DECIMALS),
        "start_location": padded(ZONES),
        "end_location": padded(ZONES),
    }
)


def _strip(v):
    return None if v is None else v.strip(" \t")


def _time_ok(v):
    v = _strip(v)
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return False
    try:
        datetime.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _int_ok(v):
    v = _strip(v)
    return v is not None and re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2**31) <= int(v) < 2**31


def _dec_ok(v):
    v = _strip(v)
    return v is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) is not None


def expected_reason(f):
    if not _time_ok(f["pickup_ts"]):
        return "pickup_ts"
    if not _time_ok(f["dropoff_ts"]):
        return "dropoff_ts"
    if not _int_ok(f["passenger_count"]):
        return "passenger_count"
    if not _dec_ok(f["trip_distance"]):
        return "trip_distance"
    if not _dec_ok(f["total_amount"]):
        return "total_amount"
    if not _strip(f["start_location"]) or not _strip(f["end_location"]):
        return "location"
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=50, max_size=200))
def test_reasons_match_the_rules(spark, lines):
    rows = []
    for i, f in enumerate(lines):
        values = {**f, "vendor_id": str(i)}
        rows.append(tuple(["trips_2017-01.csv"] + [values.get(c) for c in TRIP_FIELDS]))
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    got = {int(r.vendor_id): r.reason for r in cleaning.classify_trip_lines(raw).select("vendor_id", "reason").collect()}
    assert got == {i: expected_reason(f) for i, f in enumerate(lines)}
