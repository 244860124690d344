"""Forecasts of a hierarchy that add up at every level.

Separate forecasts of zones, boroughs and the city disagree. The reconciled
ones add up and lie as near to the separate ones as that allows, with squared
differences weighed by the inverse of each series' error variance. On a tree
this least-squares problem needs no matrix: sums travel up from the leaves and
meet each parent's own forecast, then the differences travel down again.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(forecasts: DataFrame, depth: int) -> DataFrame:
    """Add ``reconciled`` to forecasts of all nodes of a tree whose leaves lie at ``depth``.

    ``forecasts`` has one row for each node and ``step``: ``path`` (array of names from the top, empty for the whole),
    ``forecast`` and the ``variance`` of the node's errors. Forecasts that add up already stay as they are. Each
    level is one aggregate and two joins; read ``forecasts`` from a written table, as every level reads it.
    """
    parent = F.slice("path", F.lit(1), F.size("path") - 1)
    levels = [forecasts.where(F.size("path") == depth).withColumns({"met": F.col("forecast"), "left": F.col("variance"), "below": F.lit(None), "spread": F.lit(None)})]
    for level in range(depth - 1, -1, -1):
        below = levels[0].groupBy(parent.alias("path"), "step").agg(F.sum("met").alias("below"), F.sum("left").alias("spread"))
        own = forecasts.where(F.size("path") == level).join(below, ["path", "step"])
        total = F.col("variance") + F.col("spread")
        met = F.when(total > 0, F.col("below") + (F.col("forecast") - F.col("below")) * F.col("spread") / total).otherwise(F.col("below"))
        left = F.when(total > 0, F.col("variance") * F.col("spread") / total).otherwise(0.0)
        levels.insert(0, own.withColumns({"met": met, "left": left}))
    done = [levels[0].withColumn("reconciled", F.col("met"))]
    for nodes in levels[1:]:
        above = done[-1].select(F.col("path").alias("parent"), "step", (F.col("reconciled") - F.col("below")).alias("gap"), F.col("spread").alias("shared"))
        share = F.when(F.col("shared") > 0, F.col("gap") * F.col("left") / F.col("shared")).otherwise(0.0)
        done.append(nodes.withColumn("parent", parent).join(above, ["parent", "step"]).withColumn("reconciled", F.col("met") + share))
    return functools.reduce(DataFrame.unionByName, (level.select(*forecasts.columns, "reconciled") for level in done))
