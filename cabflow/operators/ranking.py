"""Row numbers over a whole table without a single-partition window.

A window without ``partitionBy`` moves every row into one task. Instead, rows
are numbered within coarse, order-preserving buckets (for dates: their month),
and each bucket's offset is the running count of the buckets before it. The
bucket counts hold one row per bucket, which is what is broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def global_row_number(df: DataFrame, order: str, bucket: Column, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row when sorted by ``order``.

    ``bucket`` must be monotone in ``order`` (every row of a smaller bucket
    sorts before every row of a larger one). Ties within a bucket are numbered
    in an unspecified order.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order)
    offsets = offsets.withColumnRenamed("_bucket", "_offset_bucket")
    numbered = with_bucket.join(offsets, with_bucket["_bucket"].eqNullSafe(offsets["_offset_bucket"])).withColumn(
        name, (F.row_number().over(within) + F.col("_offset")).cast("int")
    )
    return numbered.drop("_bucket", "_offset_bucket", "_offset")
