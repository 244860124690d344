"""Validation rules on hand-built lines, one broken rule at a time."""

from cabflow.operators import cleaning
from cabflow.schemas import RAW_TRIP_SCHEMA, TRIP_FIELDS


def _line(**fields):
    base = {
        "vendor_id": "1",
        "pickup_ts": "2017-01-30 08:10:00",
        "dropoff_ts": "2017-01-30 08:25:00",
        "passenger_count": "2",
        "trip_distance": "3.50",
        "start_location": "10",
        "end_location": "20",
        "total_amount": "15.25",
    }
    base.update(fields)
    return tuple(["trips_2017-01.csv"] + [base.get(f) for f in TRIP_FIELDS])


# Made-up lines for the test, each breaking the rule named beside it.
CASES = [
    (_line(), None),
    (_line(vendor_id=" VendorID\t"), "header"),
    (tuple(["trips_2017-01.csv"] + [None] * 17), "blank"),
    (_line(pickup_ts="2017-02-30 10:15:00"), "pickup_ts"),
    (_line(pickup_ts="2017-01-15T10:00:00Z"), "pickup_ts"),
    (_line(pickup_ts="31/01/2017 09:12"), "pickup_ts"),
    (_line(pickup_ts=None), "pickup_ts"),
    (_line(dropoff_ts="2017-13-01 08:00:00"), "dropoff_ts"),
    (_line(passenger_count=""), "passenger_count"),
    (_line(passenger_count="1.5"), "passenger_count"),
    (_line(trip_distance="1,5"), "trip_distance"),
    (_line(total_amount="N/A"), "total_amount"),
    (_line(total_amount="12.3.4"), "total_amount"),
    (_line(total_amount="--"), "total_amount"),
    (_line(total_amount=""), "total_amount"),
    (_line(start_location=" "), "location"),
    (_line(end_location=None), "location"),
    (_line(pickup_ts="bad", total_amount="bad"), "pickup_ts"),
    (_line(passenger_count="\t2 ", total_amount=" -0.00"), None),
    (_line(trip_distance=".85"), None),
    (_line(pickup_ts="2017-03-12 02:30:00"), None),
]


def _numbered():
    """The cases with the case number as vendor id (vendor is never validated)."""
    out = []
    for i, (line, reason) in enumerate(CASES):
        if reason not in ("header", "blank"):
            line = (line[0], str(i)) + line[2:]
        out.append(line)
    return out


def test_first_broken_rule_is_reported(spark):
    raw = spark.createDataFrame(_numbered(), RAW_TRIP_SCHEMA)
    rejects = {int(r.vendor_id): r.reason for r in cleaning.trip_rejects(raw).collect()}
    expected = {i: reason for i, (_, reason) in enumerate(CASES) if reason not in (None, "header", "blank")}
    assert rejects == expected


def test_valid_lines_are_typed_without_zone_shift(spark):
    raw = spark.createDataFrame([c[0] for c in CASES], RAW_TRIP_SCHEMA)
    trips = cleaning.valid_trips(raw).collect()
    assert len(trips) == sum(c[1] is None for c in CASES)
    dst = [t for t in trips if str(t.pickup_ts) == "2017-03-12 02:30:00"]
    assert dst and dst[0].pickup_ts.hour == 2
    padded = [t for t in trips if t.passenger_count == 2 and float(t.total_amount) == 0.0]
    assert padded
    assert {float(t.trip_distance) for t in trips} >= {0.85}
