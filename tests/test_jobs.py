"""Jobs that write tables: reruns replace, exports keep their layout."""

import os

from pyspark.sql import functions as F

from cabflow.plans import demand, jobs, settings
from cabflow.operators import rollups
from cabflow.plans.enrichment import station_weather
from cabflow.schemas import FEATURE_COLUMNS
from cabflow.sources.trips import read_trip_table
from tests.conftest import rows_of


def test_rerunning_a_month_replaces_its_rows(spark, small, scratch):
    raw = read_trip_table(spark, small)
    out = os.path.join(scratch, "rollups")
    first = rows_of(jobs.monthly_rollups(spark, raw, out, settings.FIRST_MONTH, settings.LAST_MONTH).collect())
    missing = [r.month for r in spark.read.parquet(f"{out}/coverage").where("NOT file_present").collect()]
    assert missing == ["2017-05"]
    one_month = raw.where(F.col("source_file") == "trips_2017-01.csv")
    again = rows_of(jobs.monthly_rollups(spark, one_month, out, "2017-01", "2017-01").collect())
    assert again == first
    assert rows_of(jobs.read_route_table(spark, f"{out}/route").collect()) == rows_of(
        demand.route_demand(spark, small).collect()
    )
    assert rows_of(jobs.read_hourly_table(spark, f"{out}/hourly").collect()) == rows_of(
        demand.hourly_demand(spark, small).collect()
    )


def test_upsert_is_idempotent_in_any_order(spark, small, scratch):
    raw = read_trip_table(spark, small)
    table = os.path.join(scratch, "daily")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    for name in reversed(files):
        jobs.upsert_daily(spark, raw.where(F.col("source_file") == name), table)
    once = rows_of(jobs.read_daily_table(spark, table).collect())
    jobs.upsert_daily(spark, raw.where(F.col("source_file").isin(files[:3])), table)
    assert rows_of(jobs.read_daily_table(spark, table).collect()) == once
    signed = demand.signed_trips_in_range(spark, small)
    assert once == rows_of(rollups.daily_demand(signed).collect())


def test_hourly_export_has_header_and_sorted_rows(spark, small, scratch):
    path = os.path.join(scratch, "hourly")
    jobs.export_hourly_csv(rollups.hourly_demand(demand.signed_trips_in_range(spark, small)), path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    keys = []
    for p in parts:
        with open(os.path.join(path, p)) as f:
            lines = f.read().splitlines()
        assert lines[0].startswith("realdate,date,amount,passenger,distance,tripcount,hour")
        keys += [line.split(",")[0] for line in lines[1:]]
    assert keys == sorted(keys) and len(keys) > 0


def test_csv_export_appends_or_overwrites(spark, small, scratch):
    signed = demand.signed_trips_in_range(spark, small)
    daily, route = rollups.daily_demand(signed), rollups.route_demand(signed)
    out = os.path.join(scratch, "csv")
    jobs.export_rollups_csv(daily, route, out, mode="append")
    jobs.export_rollups_csv(daily, route, out, mode="append")
    read = lambda: spark.read.schema(jobs.DAILY_CSV_SCHEMA).csv(f"{out}/daily")
    assert read().count() == 2 * daily.count()
    jobs.export_rollups_csv(daily, route, out, mode="overwrite")
    assert rows_of(read().collect()) == rows_of(daily.collect())


def test_feature_table_has_every_day_in_order(spark, small, scratch):
    path = os.path.join(scratch, "features")
    signed = demand.signed_trips_in_range(spark, small)
    table = jobs.build_feature_table(spark, signed, station_weather(spark, small), path, "2016-07-01", "2017-12-31")
    assert table.columns == FEATURE_COLUMNS
    rows = table.orderBy("ID").collect()
    assert len(rows) == 549 and rows[0].ID == 1 and rows[-1].date == "2017-12-31"
    assert rows[0].day_of_week == 6 and rows[0].day_long_name == "Friday" and rows[0].qtr_year == "Q3-2016"
