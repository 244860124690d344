"""The streamed hourly rollup survives stops and restarts and equals batch."""

import os

from pyspark.sql import functions as F

from cabflow.operators import cleaning, rollups
from cabflow.sources.trips import read_trip_lines
from cabflow.streaming import compact_hourly_table, read_hourly_stream_table, start_hourly_stream, stream_trip_lines
from tests.conftest import rows_of


def test_restart_neither_loses_nor_double_counts(spark, small, scratch):
    raw = read_trip_lines(spark, f"{small}/trip_records.parquet")
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    incoming = os.path.join(scratch, "incoming")
    table, checkpoint = os.path.join(scratch, "hourly"), os.path.join(scratch, "checkpoint")

    def deliver(names):
        for name in names:
            raw.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{incoming}/{name}.parquet")

    def run():
        lines = stream_trip_lines(spark, incoming, max_files_per_trigger=3)
        start_hourly_stream(lines, table, checkpoint).awaitTermination()

    snapshots = os.path.join(scratch, "snapshots")
    half = len(files) // 2
    deliver(files[:half])
    run()
    first = rows_of(read_hourly_stream_table(spark, table).collect())
    run()
    assert rows_of(read_hourly_stream_table(spark, table).collect()) == first
    compact_hourly_table(spark, table, snapshots)
    assert rows_of(read_hourly_stream_table(spark, table, snapshots).collect()) == first
    deliver(files[half:])
    run()
    streamed = rows_of(read_hourly_stream_table(spark, table).collect())
    batch = rollups.hourly_demand(cleaning.sign_trips(cleaning.drop_zero_trips(cleaning.valid_trips(raw))))
    assert streamed == rows_of(batch.collect())
    assert rows_of(read_hourly_stream_table(spark, table, snapshots).collect()) == streamed
    compact_hourly_table(spark, table, snapshots)
    assert rows_of(read_hourly_stream_table(spark, table, snapshots).collect()) == streamed
