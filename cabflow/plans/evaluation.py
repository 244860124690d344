"""Holdout evaluation of daily forecasts: split, horizon, baseline and metrics.

The weekday-mean baseline is the forecast every model must beat; its scores
also check the metric code against plain SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timekeys import date_id
from cabflow.operators import evaluate, ranking, rollups, series
from cabflow.plans import settings, trip_sql
from cabflow.plans.demand import signed_trips_in_range
from cabflow.schemas import MODEL_FEATURES
from cabflow.sources.features import read_feature_table
from cabflow.sources.tables import table_path


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_feature_table(spark, table_path(folder, "daily_features"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.split_by_id(feature_table(spark, folder), settings.TRAIN_CUTOFF)


TRAIN_TEST_SPLIT_SQL = """
SELECT ID, date, CASE WHEN ID <= 450 THEN 'train' ELSE 'test' END AS split
FROM daily_features WHERE ID IS NOT NULL"""


def holdout_horizon(spark: SparkSession, folder: str) -> DataFrame:
    rows = evaluate.horizon_rows(feature_table(spark, folder), settings.TRAIN_CUTOFF, settings.HORIZON)
    return rows.select("ID", "date", "no_of_trips")


HOLDOUT_HORIZON_SQL = "SELECT ID, date, no_of_trips FROM daily_features WHERE ID BETWEEN 451 AND 559"


def weekday_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.weekday_mean_forecast(feature_table(spark, folder), settings.TRAIN_CUTOFF)


_BASELINE_CTE = """
means AS (
  SELECT day_of_week, avg(no_of_trips) AS prediction FROM daily_features
  WHERE ID <= 450 AND day_of_week IS NOT NULL GROUP BY day_of_week
),
baseline AS (
  SELECT f.ID, f.date, f.day_of_week, f.no_of_trips, m.prediction
  FROM daily_features f LEFT JOIN means m ON m.day_of_week = f.day_of_week
  WHERE f.ID > 450
)"""

WEEKDAY_BASELINE_SQL = "WITH " + _BASELINE_CTE + "\nSELECT * FROM baseline"


def baseline_row_errors(spark: SparkSession, folder: str) -> DataFrame:
    scored = weekday_baseline(spark, folder).where(evaluate.in_horizon(settings.TRAIN_CUTOFF, settings.HORIZON))
    actual, prediction = F.col("no_of_trips"), F.col("prediction")
    return scored.select(
        "ID",
        actual.alias("actual"),
        prediction.alias("prediction"),
        evaluate.percentage_error(actual, prediction).alias("ape"),
    )


BASELINE_ROW_ERRORS_SQL = "WITH " + _BASELINE_CTE + """
SELECT ID, no_of_trips AS actual, prediction,
       round(CASE WHEN no_of_trips <> 0 AND prediction IS NOT NULL
                  THEN abs(prediction - no_of_trips) / no_of_trips END, 9) AS ape
FROM baseline WHERE ID BETWEEN 451 AND 559"""


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate.rmse(weekday_baseline(spark, folder), "no_of_trips", "prediction")


BASELINE_RMSE_SQL = "WITH " + _BASELINE_CTE + """
SELECT round(sqrt(avg(power(prediction - no_of_trips, 2))), 9) AS rmse, count(*) AS n
FROM baseline WHERE prediction IS NOT NULL AND no_of_trips IS NOT NULL"""


def baseline_mape(spark: SparkSession, folder: str) -> DataFrame:
    scored = weekday_baseline(spark, folder).where(evaluate.in_horizon(settings.TRAIN_CUTOFF, settings.HORIZON))
    return evaluate.mape(scored, "no_of_trips", "prediction")


BASELINE_MAPE_SQL = "WITH " + _BASELINE_CTE + """,
scored AS (
  SELECT CASE WHEN no_of_trips <> 0 AND prediction IS NOT NULL
              THEN abs(prediction - no_of_trips) / no_of_trips END AS ape
  FROM baseline WHERE ID BETWEEN 451 AND 559
)
SELECT round(avg(ape), 9) AS mape, count(ape) AS n_scored, count(*) AS n_horizon FROM scored"""


def zone_mean_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Score a per-zone mean forecast against the days each step predicts.

    Each zone's dense daily series over the span is one array; the forecast
    of every step is the mean of the first ``cutoff`` days, and step ``h``
    aligns with day ``cutoff + h`` while that day lies in the span. All of it
    is array arithmetic on one row per zone, with no join of steps to days.
    """
    sums = rollups.zone_daily_sums(signed_trips_in_range(spark, folder))
    dense = series.dense_series(sums, settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY)
    cutoff, horizon = settings.TRAIN_CUTOFF, settings.HORIZON
    train = F.slice("values", 1, cutoff)
    forecast = F.aggregate(train, F.lit(0.0), lambda acc, v: acc + v) / F.size(train)
    n_steps = F.least(F.lit(horizon), F.col("n") - cutoff)
    actuals = F.slice("values", cutoff + 1, horizon)
    sq = F.aggregate(actuals, F.lit(0.0), lambda acc, a: acc + (F.col("forecast") - a) * (F.col("forecast") - a))
    nonzero = F.filter(actuals, lambda a: a != 0)
    ape_sum = F.aggregate(nonzero, F.lit(0.0), lambda acc, a: acc + F.abs(F.col("forecast") - a) / a)
    per_zone = dense.select("startlocation", "values", "n", forecast.alias("forecast"))
    return per_zone.select(
        "startlocation",
        F.sqrt(sq / n_steps).alias("rmse"),
        F.when(F.size(nonzero) > 0, ape_sum / F.size(nonzero)).alias("mape"),
        n_steps.cast("bigint").alias("n_steps"),
        F.size(nonzero).cast("bigint").alias("n_scored"),
    )


ZONE_MEAN_ALIGNMENT_SQL = "WITH " + trip_sql.SIGNED_TRIPS + """,
per_day AS (
  SELECT startlocation, CAST(pickup_ts AS DATE) AS day, sum(trips) AS tripcount
  FROM range_trips
  WHERE CAST(pickup_ts AS DATE) BETWEEN DATE '2016-07-01' AND DATE '2017-12-31'
  GROUP BY startlocation, CAST(pickup_ts AS DATE)
),
zones AS (SELECT DISTINCT startlocation FROM per_day),
days AS (
  SELECT CAST(d AS DATE) AS day, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS id
  FROM range(DATE '2016-07-01', DATE '2018-01-01', INTERVAL 1 DAY) r(d)
),
dense AS (
  SELECT z.startlocation, days.id, CAST(coalesce(p.tripcount, 0) AS DOUBLE) AS v
  FROM zones z CROSS JOIN days LEFT JOIN per_day p ON p.startlocation = z.startlocation AND p.day = days.day
),
fc AS (SELECT startlocation, avg(v) AS forecast FROM dense WHERE id <= 450 GROUP BY startlocation),
steps AS (
  SELECT d.startlocation, d.v AS actual, fc.forecast FROM dense d JOIN fc USING (startlocation)
  WHERE d.id BETWEEN 451 AND 559
)
SELECT startlocation, round(sqrt(avg(power(forecast - actual, 2))), 9) AS rmse,
       round(avg(CASE WHEN actual <> 0 THEN abs(forecast - actual) / actual END), 9) AS mape,
       count(*) AS n_steps, count(*) FILTER (WHERE actual <> 0) AS n_scored
FROM steps GROUP BY startlocation"""


def feature_table_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the daily model input that breaks a rule, once per rule.

    Rules: ``null_id``, ``duplicate_id``, ``id_order`` (ID differs from the
    rank by date), ``date_id`` (either id column differs from the date as
    ``ddMMyyyy``), ``null_feature``, ``null_label`` and ``zero_label``.
    """
    df = feature_table(spark, folder)
    ranked = ranking.global_row_number(df, "date", F.substring("date", 1, 7), "date_rank")
    dup_ids = df.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("copies"))
    dup_ids = dup_ids.where(F.col("copies") > 1).select("ID", F.lit(True).alias("duplicate"))
    checked = ranked.join(dup_ids, "ID", "left")
    expected_id = date_id(F.try_to_date("date"))
    null_feature = F.lit(False)
    for c in MODEL_FEATURES:
        null_feature = null_feature | F.col(c).isNull()
    rules = [
        ("null_id", F.col("ID").isNull()),
        ("duplicate_id", F.coalesce(F.col("duplicate"), F.lit(False))),
        ("id_order", ~F.col("ID").eqNullSafe(F.col("date_rank"))),
        ("date_id", ~F.col("date_id").eqNullSafe(expected_id) | ~F.col("date_id2").eqNullSafe(expected_id)),
        ("null_feature", null_feature),
        ("null_label", F.col("no_of_trips").isNull()),
        ("zero_label", F.coalesce(F.col("no_of_trips") == 0, F.lit(False))),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return checked.select("date", "ID", F.explode(broken).alias("rule"))


FEATURE_TABLE_PROBLEMS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY date) AS date_rank,
         count(*) OVER (PARTITION BY ID) AS copies,
         strftime(try_strptime(date, '%Y-%m-%d'), '%d%m%Y') AS expected_id
  FROM daily_features
),
rules AS (
  SELECT date, ID, 'null_id' AS rule FROM ranked WHERE ID IS NULL
  UNION ALL SELECT date, ID, 'duplicate_id' FROM ranked WHERE ID IS NOT NULL AND copies > 1
  UNION ALL SELECT date, ID, 'id_order' FROM ranked WHERE ID IS DISTINCT FROM date_rank
  UNION ALL SELECT date, ID, 'date_id' FROM ranked
    WHERE date_id IS DISTINCT FROM expected_id OR date_id2 IS DISTINCT FROM expected_id
  UNION ALL SELECT date, ID, 'null_feature' FROM ranked
    WHERE rain IS NULL OR snw IS NULL OR temprature IS NULL OR day_of_week IS NULL
       OR mon_num IS NULL OR day_of_mon IS NULL OR day_of_year IS NULL
  UNION ALL SELECT date, ID, 'null_label' FROM ranked WHERE no_of_trips IS NULL
  UNION ALL SELECT date, ID, 'zero_label' FROM ranked WHERE no_of_trips = 0
)
SELECT date, CAST(ID AS INTEGER) AS ID, rule FROM rules"""
