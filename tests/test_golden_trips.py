"""Cleaning, netting and rollups on two small hand-written monthly files.

The January file holds a plain trip, a padded trip that crosses an hour, its
cancellation, three zero rows, a repeated header, a zero spelled ``0.00`` and
a trip with surplus fields that crosses the month. March is never delivered.
"""

import pytest

from cabflow.operators import cleaning, profiling, rollups
from cabflow.sources.trips import read_monthly_trip_csvs
from tests.conftest import rows_of

HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
    "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
    "tolls_amount,improvement_surcharge,total_amount"
)

JANUARY = [
    HEADER,
    "",
    "1,2017-01-30 08:10:00,2017-01-30 08:25:00,2,3.50,,,10,20,,,,,,,,15.25",
    "2,2017-01-30 08:50:00,2017-01-30 09:05:00, 1 ,1.25,,, 10 ,20,,,,,,,,8.50",
    "2,2017-01-30 08:50:00,2017-01-30 09:05:00,1,1.25,,,10,20,,,,,,,,-8.50",
    "1,2017-01-30 10:00:00,2017-01-30 10:05:00,1,.00,,,10,10,,,,,,,,5.00",
    "1,2017-01-30 10:10:00,2017-01-30 10:15:00,0,2.00,,,10,30,,,,,,,,7.00",
    "1,2017-01-30 10:20:00,2017-01-30 10:25:00,1,2.00,,,10,30,,,,,,,,0",
    HEADER,
    "1,2017-01-31 12:00:00,2017-01-31 12:05:00,1,0.00,,,10,10,,,,,,,,4.00",
    "1,2017-01-31 23:50:00,2017-02-01 00:10:00,3,6.00,,,20,30,,,,,,,,24.00,,",
]

FEBRUARY = [HEADER, "", "2,2017-02-01 00:05:00,2017-02-01 00:20:00,1,2.50,,,30,10,,,,,,,,11.75"]


@pytest.fixture
def raw(spark, scratch):
    for name, lines in [("trips_2017-01.csv", JANUARY), ("trips_2017-02.csv", FEBRUARY)]:
        with open(f"{scratch}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")
    return read_monthly_trip_csvs(spark, scratch, "2017-01", "2017-03")


def _signed(raw):
    return cleaning.sign_trips(cleaning.drop_zero_trips(cleaning.valid_trips(raw)))


def test_reader_keeps_header_rows_and_names_files(raw):
    rows = raw.collect()
    # Empty lines are skipped by the reader; header lines stay rows.
    assert len(rows) == 12
    assert {r.source_file for r in rows} == {"trips_2017-01.csv", "trips_2017-02.csv"}
    assert sum(r.vendor_id == "VendorID" for r in rows) == 3
    padded = [r for r in rows if r.passenger_count == " 1 "]
    assert padded and padded[0].start_location == " 10 "


def test_daily_rollup(raw):
    got = rows_of(rollups.daily_demand(_signed(raw)).collect())
    assert got == rows_of(
        [
            ("2017-01-30", "30012017", 15.25, 2, 3.5, 1),
            ("2017-01-31", "31012017", 24.0, 3, 6.0, 1),
            ("2017-02-01", "01022017", 11.75, 1, 2.5, 1),
        ]
    )


def test_route_rollup(raw):
    got = rows_of(rollups.route_demand(_signed(raw)).collect())
    assert got == rows_of(
        [
            ("2017-01-30", "30012017", 15.25, 2, 3.5, 1, "10", "20"),
            ("2017-01-31", "31012017", 24.0, 3, 6.0, 1, "20", "30"),
            ("2017-02-01", "01022017", 11.75, 1, 2.5, 1, "30", "10"),
        ]
    )


def test_hourly_rollup_keeps_cancelled_hour_as_zeros(raw):
    got = rows_of(rollups.hourly_demand(_signed(raw)).collect())
    assert got == rows_of(
        [
            ("2017-01-30 08", "30012017", 15.25, 2, 3.5, 1, "08"),
            ("2017-01-30 09", "30012017", 0.0, 0, 0.0, 0, "09"),
            ("2017-02-01 00", "01022017", 35.75, 4, 8.5, 2, "00"),
        ]
    )


def test_literal_zero_rule_keeps_other_spellings(raw):
    kept = cleaning.drop_literal_zero_trips(cleaning.classify_trip_lines(raw))
    daily = {r.realdate: r for r in rollups.daily_demand(cleaning.sign_trips(kept)).collect()}
    r = daily["2017-01-31"]
    assert (r.amount, r.passenger, r.distance, r.tripcount) == (28.0, 4, 6.0, 2)


def test_per_file_grain_splits_the_boundary_hour(raw):
    rows = rollups.hourly_demand(_signed(raw), by_file=True).where("realdate = '2017-02-01 00'").collect()
    assert sorted(r.amount for r in rows) == [11.75, 24.0]
    assert sorted(r.source_month for r in rows) == ["2017-01", "2017-02"]


def test_missing_month_is_reported(spark, raw):
    cov = {r.month: r for r in profiling.month_coverage(spark, raw, "2017-01", "2017-03").collect()}
    assert cov["2017-03"].file_present is False and cov["2017-03"].lines == 0
    assert cov["2017-01"].file_present and cov["2017-01"].lines == 10
    assert cov["2017-01"].valid_lines == 8
    assert cov["2017-02"].lines == 2 and cov["2017-02"].valid_lines == 1


def test_trip_and_its_cancellation_change_no_total(raw):
    signed = _signed(raw)
    pair = signed.where("pickup_ts = timestamp_ntz'2017-01-30 08:50:00'")
    totals = pair.agg({"amount": "sum", "passengers": "sum", "distance": "sum", "trips": "sum"}).first()
    assert float(totals["sum(amount)"]) == 0.0
    assert totals["sum(passengers)"] == 0 and float(totals["sum(distance)"]) == 0.0 and totals["sum(trips)"] == 0
