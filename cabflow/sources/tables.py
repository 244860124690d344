"""Parquet tables kept side by side in one folder, one file or folder per table."""

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))
