"""Plain text files, one row per line."""

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, column ``value``."""
    return spark.read.text(path)
