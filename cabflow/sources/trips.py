"""Raw trip lines: one row per line of a monthly trip file.

Two layouts deliver the same rows: a table with a ``source_file`` column and
the 17 fields as text, or the monthly CSV files themselves. Both readers keep
every field as text; validation and casting happen in
:mod:`cabflow.operators.cleaning`.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.schemas import RAW_TRIP_SCHEMA, TRIP_CSV_SCHEMA, TRIP_FIELDS
from cabflow.sources.tables import table_path

# Month a trip file covers, taken from its name: trips_yyyy-MM.csv.
FILE_MONTH_PATTERN = r"([0-9]{4}-[0-9]{2})\.csv$"


def file_month(source_file="source_file") -> Column:
    """``yyyy-MM`` from a file name such as ``trips_2017-01.csv``; null if absent."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    extracted = F.regexp_extract(c, FILE_MONTH_PATTERN, 1)
    return F.when(extracted != "", extracted)


def month_range(first: str, last: str) -> list:
    """The months from ``first`` to ``last`` inclusive, as ``yyyy-MM`` text."""
    y, m = int(first[:4]), int(first[5:7])
    end = (int(last[:4]), int(last[5:7]))
    months = []
    while (y, m) <= end:
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def within_months(lines: DataFrame, first: str, last: str, prefix: str = "trips") -> DataFrame:
    """Lines of the files ``<prefix>_yyyy-MM.csv`` of the months ``first..last``.

    The test on the file name itself reaches the scan, which then skips the
    row groups of other months.
    """
    name = F.col("source_file")
    return lines.where(name.between(f"{prefix}_{first}.csv", f"{prefix}_{last}.csv") & file_month().isNotNull())


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a trip-line table (``source_file`` plus the 17 text fields)."""
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(path)


def read_trip_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``trip_records`` table of ``folder``."""
    return read_trip_lines(spark, table_path(folder, "trip_records"))


def read_monthly_trip_csvs(
    spark: SparkSession, folder: str, first: str, last: str, prefix: str = "trips", quote: str = None
) -> DataFrame:
    """Read the monthly CSV files ``<prefix>_yyyy-MM.csv`` of a month range.

    A month may be one file or a folder of part files of that name. One brace
    glob covers the range, so a month that was never delivered is skipped
    rather than failing the job (the coverage report names it); without any
    file of the range there are no rows. Fields are
    kept untrimmed, surplus fields are ignored and short lines get nulls.
    Header lines stay rows and are removed by the cleaning step, as in the
    table layout; empty lines are skipped by the reader. Lines split at every
    comma, so a stray quote stays inside its field. For files with quoted
    fields pass ``quote='"'``; a quoted empty field (``""``) is then empty
    text, while a field with nothing between its commas is null.
    """
    months = month_range(first, last)
    pattern = f"{folder.rstrip('/')}/{prefix}_{{{','.join(months)}}}.csv"
    reader = (
        spark.read.schema(TRIP_CSV_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quote", quote if quote else "\u0000")
        .option("nullValue", "\u0001")
    )
    try:
        lines = reader.csv(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RAW_TRIP_SCHEMA)
    name_pattern = prefix + r"_[0-9]{4}-[0-9]{2}\.csv"
    name = F.regexp_extract(F.col("_metadata.file_path"), f"({name_pattern})(/[^/]*)?$", 1)
    return lines.select(name.alias("source_file"), *TRIP_FIELDS)
