"""Incremental rollups over trip lines that arrive as files in a folder."""

from cabflow.streaming.hourly import (
    compact_hourly_table,
    hourly_stream_run,
    read_hourly_stream_table,
    start_hourly_stream,
    stream_trip_lines,
)

__all__ = ["compact_hourly_table", "hourly_stream_run", "read_hourly_stream_table", "start_hourly_stream", "stream_trip_lines"]
