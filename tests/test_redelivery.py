"""Redelivered months replace their old rows, and unusual field values keep their meaning."""

import decimal

import pytest
from pyspark.sql import functions as F

from cabflow.operators import cleaning
from cabflow.operators.text import word_counts
from cabflow.plans import evaluation, jobs
from cabflow.schemas import RAW_TRIP_SCHEMA, TRIP_FIELDS
from cabflow.sources.trips import read_monthly_trip_csvs
from cabflow.streaming import hourly

GOOD = {
    "vendor_id": "1",
    "pickup_ts": "2017-02-03 10:00:00",
    "dropoff_ts": "2017-02-03 10:20:00",
    "passenger_count": "2",
    "trip_distance": "1.50",
    "start_location": "10",
    "end_location": "20",
    "total_amount": "8.00",
}


def lines(spark, *changes, file="trips_2017-02.csv"):
    """Made-up trip lines: a good one with some fields changed."""
    rows = [tuple([file, *((GOOD | change).get(name) for name in TRIP_FIELDS)]) for change in changes]
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def test_rollups_of_a_month_without_kept_lines_lose_its_old_rows(spark, scratch):
    out = f"{scratch}/rollups"
    both = lines(spark, {}, {"total_amount": "N/A"}).union(lines(spark, {"pickup_ts": "2017-01-05 10:00:00"}, file="trips_2017-01.csv"))
    assert jobs.monthly_rollups(spark, both, out, "2017-01", "2017-03").count() == 2
    only_zero = lines(spark, {"passenger_count": "0"})
    left = jobs.monthly_rollups(spark, only_zero, out, "2017-02", "2017-02").collect()
    assert [row.realdate for row in left] == ["2017-01-05"]
    assert spark.read.parquet(f"{out}/quarantine").count() == 0
    # A plain read of each table shows the January trip and nothing else.
    assert [spark.read.parquet(f"{out}/{name}").count() for name in ("daily", "route", "hourly")] == [1, 1, 1]
    assert spark.read.parquet(f"{out}/coverage").count() == 3


def test_ingest_of_a_month_of_rejects_loses_its_old_trips(spark, scratch):
    out = f"{scratch}/ingest"
    assert jobs.ingest(spark, lines(spark, {}, {}), out, "2017-02", "2017-02").count() == 2
    assert jobs.ingest(spark, lines(spark, {"pickup_ts": "later"}), out, "2017-02", "2017-02").count() == 0
    assert spark.read.parquet(f"{out}/trips").count() == 0 and spark.read.parquet(f"{out}/quarantine").count() == 1


def test_upsert_of_a_file_without_kept_lines_removes_its_part(spark, scratch):
    table = f"{scratch}/daily"
    assert jobs.upsert_daily(spark, lines(spark, {}), table).count() == 1
    assert jobs.upsert_daily(spark, lines(spark, {"total_amount": "0"}), table).count() == 0


def test_small_long_and_large_numbers_are_kept(spark):
    raw = lines(
        spark,
        {"trip_distance": "0.004"},
        {"trip_distance": "1.125"},
        {"total_amount": "12345678901.00"},
        {"passenger_count": "99999999999"},
        {"passenger_count": "2\n"},
    )
    trips = cleaning.drop_zero_trips(cleaning.valid_trips(raw))
    total = trips.agg(F.sum("trip_distance"), F.sum("total_amount"), F.max("passenger_count"), F.count(F.lit(1))).first()
    assert tuple(total) == (decimal.Decimal("4.129"), decimal.Decimal("12345678925"), 99999999999, 4)
    narrow = cleaning.published(trips).where("total_amount IS NULL OR passenger_count IS NULL")
    assert narrow.count() == 2


def test_a_stray_quote_stays_in_its_field(spark, scratch):
    fields = [GOOD.get(name, "x") for name in TRIP_FIELDS]
    fields[TRIP_FIELDS.index("store_fwd_flag")] = '"N'
    with open(f"{scratch}/trips_2017-02.csv", "w") as out:
        out.write(",".join(fields) + "\n")
    read = read_monthly_trip_csvs(spark, scratch, "2017-01", "2017-03")
    assert cleaning.valid_trips(read).count() == 1 and read.first().store_fwd_flag == '"N'
    assert read_monthly_trip_csvs(spark, scratch, "2018-01", "2018-02").count() == 0


def test_a_space_before_a_carriage_return_splits_a_word(spark):
    counts = word_counts(spark.createDataFrame([("hello \r",)], "line string"))
    assert sorted(tuple(row) for row in counts.collect()) == [("\r", 1), ("hello", 1)]


def test_each_broken_rule_of_the_feature_table_is_listed(spark, small, scratch):
    table = spark.read.parquet(f"{small}/daily_features.parquet").where("date < '2016-08-01' AND no_of_trips > 0")
    changed = {
        "date": F.when(F.col("ID") == 5, "2016-13-45").otherwise(F.col("date")),
        "rain": F.when(F.col("ID") != 7, F.col("rain")),
        "no_of_trips": F.when(F.col("ID") == 8, 0.0).when(F.col("ID") != 9, F.col("no_of_trips")),
        "ID": F.when(F.col("ID") == 11, 10).when(F.col("ID") != 12, F.col("ID")),
    }
    table.withColumns(changed).write.parquet(f"{scratch}/daily_features.parquet")
    found = {(row.rule, row.ID) for row in evaluation.feature_table_problems(spark, scratch).collect()}
    assert {("date_id", 5), ("null_feature", 7), ("zero_label", 8), ("null_label", 9), ("duplicate_id", 10), ("null_id", None)} <= found
    assert any(rule == "id_order" for rule, _ in found)


@pytest.mark.parametrize("parts", [1, 3])
def test_the_stream_reads_tables_of_one_or_many_files(spark, small, scratch, parts):
    raw = spark.read.parquet(f"{small}/trip_records.parquet").limit(500)
    raw.repartition(parts).write.parquet(f"{scratch}/trip_records.parquet")
    assert hourly.hourly_stream_run(spark, scratch).count() > 0
