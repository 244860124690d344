"""Time-ordered holdout: split, horizon, baseline forecast and error metrics.

Rows carry a day number ``ID`` counted from 1 in date order. Days up to the
cutoff train a model; the rest are test days, and the first ``horizon`` of
them are scored by percentage error. Metrics are aggregates, so scoring many
series at once is one grouped pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F




def split_by_id(df: DataFrame, cutoff: int) -> DataFrame:
    """Label each row with a day number ``train`` (ID <= cutoff) or ``test``; null IDs drop."""
    return df.where(F.col("ID").isNotNull()).select(
        "ID", "date", F.when(F.col("ID") <= cutoff, F.lit("train")).otherwise(F.lit("test")).alias("split")
    )


def train_rows(df: DataFrame, cutoff: int) -> DataFrame:
    return df.where(F.col("ID") <= cutoff)


def test_rows(df: DataFrame, cutoff: int) -> DataFrame:
    return df.where(F.col("ID") > cutoff)


def in_horizon(cutoff: int, horizon: int, id_col: str = "ID") -> Column:
    return F.col(id_col).between(cutoff + 1, cutoff + horizon)


def horizon_rows(df: DataFrame, cutoff: int, horizon: int) -> DataFrame:
    """The first ``horizon`` days after the cutoff (fewer if the table is shorter)."""
    return df.where(in_horizon(cutoff, horizon))


def weekday_mean_forecast(df: DataFrame, cutoff: int, label: str = "no_of_trips") -> DataFrame:
    """Predict each test day as the training mean of its weekday.

    The training means hold one row per weekday value and are broadcast after
    a size check. A weekday absent from training gets a null prediction.
    """
    means = (
        train_rows(df, cutoff)
        .groupBy("day_of_week")
        .agg(F.avg(label).alias("prediction"))
        .where(F.col("day_of_week").isNotNull())
    )
    test = test_rows(df, cutoff)
    return test.join(means, "day_of_week", "left").select(
        "ID", "date", "day_of_week", label, "prediction"
    )


def percentage_error(actual: Column, prediction: Column) -> Column:
    """``|prediction - actual| / actual``, a fraction, divided by the signed actual.

    Null when the actual is zero or either value is null.
    """
    return F.when((actual != 0) & prediction.isNotNull(), F.abs(prediction - actual) / actual)


def rmse(scored: DataFrame, actual: str, prediction: str, keys=()) -> DataFrame:
    """Root mean squared error over rows where both values are present, with ``n``."""
    both = scored.where(F.col(actual).isNotNull() & F.col(prediction).isNotNull())
    sq = F.pow(F.col(prediction) - F.col(actual), 2)
    return both.groupBy(*keys).agg(
        F.sqrt(F.avg(sq)).alias("rmse"), F.count(F.lit(1)).alias("n")
    )


def mape(scored: DataFrame, actual: str, prediction: str, keys=()) -> DataFrame:
    """Mean absolute percentage error as a fraction, over rows with a defined error.

    ``n_scored`` counts those rows and ``n_horizon`` all rows given.
    """
    ape = percentage_error(F.col(actual), F.col(prediction))
    return scored.groupBy(*keys).agg(
        F.avg(ape).alias("mape"),
        F.count(ape).alias("n_scored"),
        F.count(F.lit(1)).alias("n_horizon"),
    )
