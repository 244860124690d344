"""Readers of trip lines, weather, zone census, the daily model input and text."""

from cabflow.sources.tables import read_table
from cabflow.sources.trips import (
    file_month,
    read_monthly_trip_csvs,
    read_trip_lines,
    within_months,
)
from cabflow.sources.features import read_feature_csv, read_feature_table
from cabflow.sources.text import read_text_lines

__all__ = [
    "file_month",
    "read_feature_csv",
    "read_feature_table",
    "read_monthly_trip_csvs",
    "read_table",
    "read_text_lines",
    "read_trip_lines",
    "within_months",
]
