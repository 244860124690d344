"""Automatic ARIMA for every series of a table, fitted in parallel.

A series is one row holding its values in time order (see
:mod:`cabflow.operators.series`), so a group never holds more points than the
series has periods, however many trip lines were summed into it. Rows are
spread over tasks by key and each task runs the NumPy kernel of
:mod:`cabflow.operators.arima_model` on its rows through ``mapInPandas``.
"""

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators import arima_model
from cabflow.operators.series import without_gaps

# Python workers receive the kernel with the task instead of importing it,
# so they need only NumPy and pandas, whatever their working directory.
cloudpickle.register_pickle_by_value(arima_model)

MODEL_FIELDS = [
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("with_constant", T.BooleanType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
    T.StructField("deviation", T.ArrayType(T.DoubleType())),
]


def series_from_rows(df: DataFrame, keys, order: str, value: str, last: int) -> DataFrame:
    """Collect long rows ``(keys, order, value)`` into one array per key, one element for each number from 1 to ``last``.

    Element ``i`` belongs to number ``i``; numbers without a row or value hold null, so later values keep their place.
    """
    rows = df.where(F.col(order).between(1, last)).groupBy(*keys, order).agg(F.max(F.col(value).cast("double")).alias("v"))
    entries = F.array_sort(F.collect_list(F.struct((F.col(order) - 1).cast("int").alias("k"), "v")))
    return rows.groupBy(*keys).agg(entries.alias("entries")).select(
        *keys, without_gaps(F.col("entries"), last, F.lit(None).cast("double")).alias("values")
    )


def fit_series(
    series: DataFrame,
    keys,
    values: str = "values",
    max_p: int = 2,
    max_d: int = 1,
    max_q: int = 2,
    horizon: int = 1,
    partitions: int = None,
    carry=(),
) -> DataFrame:
    """Fit an automatically ordered ARIMA to each row's series and forecast it.

    Returns the keys, the chosen order, term names and coefficients, the
    residual variance, AIC, the number of observations, a ``status``, the
    ``forecast`` array of ``horizon`` values and the standard ``deviation`` of each one's error. Rows are hash-partitioned by key
    over ``partitions`` tasks (default: four times the default parallelism); one
    series is one row, so a hot key cannot make a task larger than one series.
    Columns named in ``carry`` travel with their series to the output, so
    nothing needs to be joined back after the fit.
    """
    spark = series.sparkSession
    keys = list(keys)
    parts = partitions or max(1, 4 * spark.sparkContext.defaultParallelism)
    passed = keys + [c for c in carry if c not in keys]
    schema = T.StructType([series.schema[k] for k in passed] + MODEL_FIELDS)
    body = functools.partial(
        arima_model.fit_batches,
        key_columns=passed,
        values_column=values,
        max_p=max_p,
        max_d=max_d,
        max_q=max_q,
        horizon=horizon,
    )
    # Repartitioning on a hash of the keys (not the keys themselves) keeps this
    # exchange even when the input is already partitioned by key, and an
    # explicit partition count is never coalesced by adaptive execution, so
    # the series stay spread over ``parts`` tasks.
    spread = series.select(*passed, values).repartition(parts, F.xxhash64(*keys))
    return spread.mapInPandas(body, schema)


def model_summary(models: DataFrame, keys) -> DataFrame:
    return models.select(*keys, "p", "d", "q", "with_constant", "aic", "sigma2", "n_obs", "status")


def forecast_ranges(models: DataFrame, keys, width: float = 1.96) -> DataFrame:
    """One row per key and step: the forecast and the range of ``width`` standard deviations to both sides of it."""
    steps = models.select(*keys, F.posexplode(F.arrays_zip("forecast", "deviation")).alias("pos", "s"))
    reach = F.col("s.deviation") * width
    return steps.select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("step"),
        F.col("s.forecast").alias("forecast"),
        (F.col("s.forecast") - reach).alias("lower"),
        (F.col("s.forecast") + reach).alias("upper"),
    )


def forecast_rows(models: DataFrame, keys, cutoff: int = 0) -> DataFrame:
    """One row per key and step: ``step`` from 1, the period ``ID = cutoff + step``."""
    return models.select(*keys, F.posexplode("forecast").alias("pos", "forecast")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("step"),
        (F.col("pos") + 1 + F.lit(cutoff)).cast("int").alias("ID"),
        "forecast",
    )


def recursion_rows(models: DataFrame, keys) -> DataFrame:
    """One row per key and term of the recursion on the differenced series ``y``.

    ``y_t = c + ar1 y_(t-1) + ... + e_t + ma1 e_(t-1) + ...``. The models hold
    the mean of ``y``; ``c`` is that mean times one less the sum of the ``ar``
    terms, and 0 for a model without a constant.
    """
    value = F.col("coefficients")
    first = F.when(F.col("with_constant"), 1).otherwise(0)
    lagged = F.slice(value, first + 1, F.col("p") + F.col("q"))
    level = F.aggregate(F.slice(lagged, F.lit(1), F.col("p")), F.lit(1.0), lambda rest, ar: rest - ar)
    constant = F.when(F.col("with_constant"), value[0] * level).otherwise(0.0)
    names = F.concat(F.array(F.lit("c")), F.slice("terms", first + 1, F.col("p") + F.col("q")))
    pairs = F.arrays_zip(names.alias("term"), F.concat(F.array(constant), lagged).alias("value"))
    return models.select(*keys, "p", "d", "q", F.inline(pairs).alias("term", "value"))


def coefficient_rows(models: DataFrame, keys) -> DataFrame:
    """One row per key and model term: the chosen order, the term and its value."""
    pairs = F.arrays_zip(F.col("terms").alias("term"), F.col("coefficients").alias("value"))
    return models.select(*keys, "p", "d", "q", F.inline(pairs))
