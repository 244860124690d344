"""Data-quality reports over raw trip lines.

Each report is one aggregate over the raw lines. The field profile computes
all 17 x 5 counters in a single pass grouped by file and only then unpivots
the small result, instead of exploding every line into 17 rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.fields import (
    exact_timestamp,
    is_decimal_text,
    is_integer_text,
    strip_blanks,
)
from cabflow.operators.cleaning import (
    classify_trip_lines,
    drop_noise_lines,
    is_empty_line,
    is_header_line,
    is_valid_line,
    keep_where,
    parse_trip_fields,
)
from cabflow.schemas import RAW_TRIP_SCHEMA, TRIP_FIELDS
from cabflow.sources.trips import file_month, month_range

INTEGER_FIELDS = {"vendor_id", "passenger_count", "rate_code", "start_location", "end_location", "payment_type"}
TIME_FIELDS = {"pickup_ts", "dropoff_ts"}
FLAG_FIELDS = {"store_fwd_flag"}
# Every other field is a decimal: the distance and the money fields.

FLAG_VALUES = ["Y", "N"]

# Bits of the bitmap that marks the hashes of repeated lines (2 MB).
MARK_BITS = 24


def noise_line_counts(raw: DataFrame) -> DataFrame:
    """Per file, the header lines and blank lines a loader must drop."""
    return raw.groupBy("source_file").agg(
        F.count_if(is_header_line()).alias("header_lines"),
        F.count_if(is_empty_line()).alias("blank_lines"),
    )


def _type_ok(field: str, text) -> "F.Column":
    if field in TIME_FIELDS:
        return exact_timestamp(text).isNotNull()
    if field in INTEGER_FIELDS:
        return is_integer_text(text)
    if field in FLAG_FIELDS:
        return text.isin(*FLAG_VALUES)
    return is_decimal_text(text)


def field_profile(raw: DataFrame) -> DataFrame:
    """Per file and field: rows, nulls, empties, padded values, invalid values.

    Computed over lines that are neither headers nor all-null. ``padded`` means
    non-null and different from its trim of spaces and tabs; ``invalid`` means
    non-empty after trimming but not of the field's type.
    """
    lines = drop_noise_lines(raw)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for field in TRIP_FIELDS:
        value = F.col(field)
        trimmed = strip_blanks(field)
        aggs += [
            F.count_if(value.isNull()).alias(f"{field}__null"),
            F.count_if(trimmed == "").alias(f"{field}__empty"),
            F.count_if(value != trimmed).alias(f"{field}__padded"),
            F.count_if((trimmed != "") & ~_type_ok(field, trimmed)).alias(f"{field}__invalid"),
        ]
    per_file = lines.groupBy("source_file").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                F.col(f"{field}__null").alias("null_count"),
                F.col(f"{field}__empty").alias("empty_count"),
                F.col(f"{field}__padded").alias("padded_count"),
                F.col(f"{field}__invalid").alias("invalid_count"),
            )
            for field in TRIP_FIELDS
        ]
    )
    return per_file.select("source_file", "rows", F.inline(entries)).select(
        "source_file", "field", "rows", "null_count", "empty_count", "padded_count", "invalid_count"
    )


def late_lines(raw: DataFrame) -> DataFrame:
    """Valid lines filed under a month other than their pickup month.

    One row per file and pickup month, with the count and the earliest and
    latest pickup among those lines.
    """
    trips = keep_where(classify_trip_lines(raw), F.col("reason").isNull())
    pickup_month = F.substring(F.col("pickup_value").cast("string"), 1, 7)
    late = trips.where(pickup_month != F.coalesce(file_month("source_file"), F.lit("")))
    return late.groupBy("source_file", pickup_month.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("pickup_value").alias("earliest_pickup"),
        F.max("pickup_value").alias("latest_pickup"),
    )


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Lines delivered more than once, equal in all 18 columns as delivered.

    Nearly all lines are unique, so they are first counted by a short hash.
    The hashes that occur again are marked in a bitmap of ``2 ** MARK_BITS``
    bits, small enough for every task, and only lines with a marked hash are
    grouped by all columns, null equal to null. The counts are combinable, so
    even a line repeated millions of times is reduced on the map side.
    """
    columns = [f.name for f in RAW_TRIP_SCHEMA.fields]
    lines = drop_noise_lines(raw).select(*columns, F.xxhash64(*columns).alias("line_hash"))
    place = F.shiftrightunsigned("line_hash", 64 - MARK_BITS)
    word, bit = F.shiftright(place, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    again = lines.groupBy("line_hash").agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    marks = again.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    marked = lines.withColumn("word", word).join(F.broadcast(marks), "word")
    return (
        marked.where(F.col("bits").bitwiseAND(bit) != 0)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def file_line_counts(parsed: DataFrame) -> DataFrame:
    """Per file: all lines (noise included) and valid lines, from parsed lines."""
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_valid_line()).alias("valid_lines"),
    )


def coverage_from_counts(spark: SparkSession, per_file: DataFrame, first: str, last: str) -> DataFrame:
    """Join per-file line counts to the months of ``first..last``.

    A month's file is ``trips_yyyy-MM.csv``. Only files named for a month of
    the range are kept, so the per-file side is bounded by the parameters and
    safe to broadcast. Months without a file report ``false, 0, 0``.
    """
    months = month_range(first, last)
    names = [f"trips_{m}.csv" for m in months]
    month_rows = spark.createDataFrame(list(zip(months, names)), "month string, source_file string")
    per_file = per_file.where(F.col("source_file").isin(*names))
    return month_rows.join(F.broadcast(per_file), "source_file", "left").select(
        "month",
        F.col("lines").isNotNull().alias("file_present"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("valid_lines"), F.lit(0)).cast("bigint").alias("valid_lines"),
    )


def month_coverage(spark: SparkSession, raw: DataFrame, first: str, last: str) -> DataFrame:
    """For each month of ``first..last``: file present, its lines and valid lines.

    Lines, header and blank lines included, are counted per file in one
    aggregate over the raw lines of the range's files.
    """
    names = [f"trips_{m}.csv" for m in month_range(first, last)]
    parsed = parse_trip_fields(raw.where(F.col("source_file").isin(*names)))
    return coverage_from_counts(spark, file_line_counts(parsed), first, last)
