"""Days on which a series moved to a lastingly higher or lower level.

A series is cut into runs that each keep near their own mean. Every further
run must save more squared deviation than a penalty, which grows with the
series' week-to-week noise. The cheapest cut is found by dynamic programming
over the days, for all series of a batch together.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers receive this module's functions with the task instead of importing them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cheapest_runs(values: np.ndarray, shortest: int, penalty: float, period: int = 7) -> list[list[int]]:
    """First day (from 0) of every run, for each row of ``values``.

    Among equally cheap cuts, the one with fewest runs counts, then the one whose last run starts earliest, and so on backwards.
    """
    count, n = values.shape
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (values, values**2))
    changes = values[:, period:] - values[:, :-period]
    price = penalty * np.log(n) * (changes**2).mean(1) / 2 if n > period else np.zeros(count)
    # Costs closer than rounding can tell are equal.
    slack = 1e-10 * (squares[:, -1] + 1.0)
    cost, runs, start = np.full((count, n + 1), np.inf), np.zeros((count, n + 1), int), np.zeros((count, n + 1), int)
    cost[:, 0] = -price
    row = np.arange(count)
    for end in range(min(shortest, n), n + 1):
        first = np.arange(max(end - shortest, 0) + 1)
        total = sums[:, end, None] - sums[:, first]
        tried = cost[:, first] + squares[:, end, None] - squares[:, first] - total**2 / (end - first) + price[:, None]
        equal = tried <= tried.min(1, keepdims=True) + slack[:, None]
        best = np.where(equal, runs[:, first] * (n + 1) + first, np.iinfo(int).max).argmin(1)
        cost[:, end], runs[:, end], start[:, end] = tried[row, best], runs[row, best] + 1, best
    found = []
    for k in range(count):
        own, end = [], n
        while end > 0:
            end = int(start[k, end])
            own.append(end)
        found.append(own[::-1])
    return found


def level_runs(series: DataFrame, key: str, shortest: int = 28, penalty: float = 5.0) -> DataFrame:
    """One row for every run of each series: ``key``, ``first`` and ``last`` day number from 1, and the run's ``mean``.

    ``series`` has one row for each ``key`` with an array ``values`` of one length and without nulls. A run has at least
    ``shortest`` days; a series shorter than that is one run.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k in range(0, len(rows), 64):
                part = rows.iloc[k : k + 64]
                yield part.assign(starts=cheapest_runs(np.stack(part["values"]).astype(float), shortest, penalty))

    schema = T.StructType([series.schema[key], series.schema["values"], T.StructField("starts", T.ArrayType(T.IntegerType()))])
    spread = series.select(key, "values").repartition(4 * series.sparkSession.sparkContext.defaultParallelism, F.xxhash64(key))
    runs = spread.mapInPandas(cut, schema).select(key, "values", "starts", F.posexplode("starts").alias("place", "first"))
    last = F.coalesce(F.get("starts", F.col("place") + 1), F.size("values"))
    part = F.slice("values", F.col("first") + 1, last - F.col("first"))
    mean = F.aggregate(part, F.lit(0.0), lambda total, x: total + x) / F.size(part)
    return runs.select(key, (F.col("first") + 1).alias("first"), last.alias("last"), mean.alias("mean"))
