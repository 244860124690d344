"""The daily model input: one row per day with demand, calendar and weather."""

from pyspark.sql import DataFrame, SparkSession

from cabflow.schemas import FEATURE_COLUMNS, FEATURE_TABLE_SCHEMA


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature CSV with a header; columns bind by position to the fixed schema."""
    return (
        spark.read.schema(FEATURE_TABLE_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table stored as Parquet, in the fixed column order."""
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)
