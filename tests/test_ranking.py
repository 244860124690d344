"""Whole-table row numbers computed per bucket equal a plain sort."""

from pyspark.sql import functions as F

from cabflow.operators.ranking import global_row_number


def test_row_numbers_follow_the_sort_across_buckets(spark):
    dates = [f"2017-{m:02d}-{d:02d}" for m in (3, 1, 2, 12) for d in (28, 1, 15)] + [None]
    df = spark.createDataFrame([(d,) for d in dates], "date string").repartition(3)
    ranked = global_row_number(df, "date", F.substring("date", 1, 7), "rank")
    got = sorted((r.rank, r.date) for r in ranked.collect())
    expected = list(enumerate(sorted(dates, key=lambda d: (d is not None, d or "")), start=1))
    assert got == expected
