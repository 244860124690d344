"""Daily series per key: numbering, sparse and dense arrays.

Series are built from rollups that already hold one row per key and day, so
a group never holds more entries than the span has days, however many trip
lines fed it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.timekeys import iso_date


def span_days(first: str, last: str) -> int:
    """Number of days from ``first`` to ``last`` inclusive."""
    return (date.fromisoformat(last) - date.fromisoformat(first)).days + 1


def number_days(sums: DataFrame, key: str = "startlocation", day: str = "day") -> DataFrame:
    """Number each key's days with rows from 1 in date order, without gaps."""
    w = Window.partitionBy(key).orderBy(day)
    return sums.select(
        key,
        iso_date(day).alias("realdate"),
        F.col("tripcount").cast("bigint").alias("tripcount"),
        F.row_number().over(w).cast("int").alias("ID"),
    )


def sparse_series(sums: DataFrame, key: str = "startlocation", day: str = "day", value: str = "tripcount") -> DataFrame:
    """One row per key: its dates ascending and the matching values; gaps stay gaps."""
    points = F.array_sort(F.collect_list(F.struct(F.col(day).alias("d"), F.col(value).alias("v"))))
    return sums.groupBy(key).agg(points.alias("points")).select(
        key,
        F.transform("points", lambda p: iso_date(p["d"])).alias("dates"),
        F.transform("points", lambda p: p["v"].cast("double")).alias("values"),
    )


def without_gaps(entries: Column, n: int, fill: Column) -> Column:
    """Array of ``n`` values from sorted entries ``(k, v)`` with distinct ``k`` from 0: ``v`` at place ``k``, ``fill`` elsewhere.

    Each entry contributes the gap before it and its value, so the array is
    built in one linear pass.
    """
    previous = F.concat(F.array(F.lit(-1)), F.transform(F.slice(entries, F.lit(1), F.size(entries) - 1), lambda x: x["k"]))
    pieces = F.zip_with(entries, previous, lambda x, p: F.concat(F.array_repeat(fill, x["k"] - p - 1), F.array(x["v"])))
    return F.concat(F.flatten(pieces), F.array_repeat(fill, F.lit(n - 1) - F.element_at(entries, -1)["k"]))


def dense_series(
    sums: DataFrame, first: str, last: str, key: str = "startlocation", day: str = "day", value: str = "tripcount"
) -> DataFrame:
    """One row per key with a row in the span: one value per day, zero on missing days.

    Element ``i`` is the value of day ``first + i``; there is no cross join of
    keys and days and no lookup per day.
    """
    n = span_days(first, last)
    in_span = sums.where(F.col(day).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    offset = F.datediff(F.col(day), F.lit(first).cast("date"))
    entries = F.array_sort(F.collect_list(F.struct(offset.alias("k"), F.col(value).cast("double").alias("v"))))
    grouped = in_span.groupBy(key).agg(entries.alias("entries"))
    return grouped.select(key, without_gaps(F.col("entries"), n, F.lit(0.0)).alias("values"), F.lit(n).cast("int").alias("n"))


def long_series(dense: DataFrame, first: str, key: str = "startlocation") -> DataFrame:
    """Explode dense arrays back to ``(key, ID, day, value)`` rows, ID from 1."""
    return dense.select(key, F.posexplode("values").alias("pos", "value")).select(
        key,
        (F.col("pos") + 1).cast("int").alias("ID"),
        F.date_add(F.lit(first).cast("date"), F.col("pos")).alias("day"),
        "value",
    )
