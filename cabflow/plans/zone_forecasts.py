"""Forecasts for every start zone at once: forests, ranges, sums that agree, backtests, and weather without gaps.

A zone's demand is one row with one value for each day of the span, however
many trips it had. Models are fitted row by row over many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.calendar import calendar_columns
from cabflow.functions.timekeys import iso_date
from cabflow.operators import arima, enrich, evaluate, hierarchy, rollups, series, series_forest, shifts
from cabflow.plans import settings, trip_sql
from cabflow.plans.demand import signed_trips_in_range, zone_dense_series
from cabflow.plans.enrichment import _WEATHER_CTE, station_weather, zones
from cabflow.schemas import MODEL_FEATURES
from cabflow.session import run_folder

ORDERS = {"max_p": settings.MAX_P, "max_d": settings.MAX_D, "max_q": settings.MAX_Q}


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that what follows doesn't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _date(number: Column) -> Column:
    """Date text of a day number counted from 1 at the start of the span."""
    return F.date_add(F.lit(settings.SPAN_FIRST_DAY).cast("date"), number - 1).cast("string")


def _span(spark: SparkSession) -> DataFrame:
    first, last = (F.lit(x).cast("date") for x in (settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY))
    return spark.range(1).select(F.explode(F.sequence(first, last)).alias("day"))


def weather_without_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips with the day's weather, or the latest of the week before where the day has none."""
    days = enrich.carry_weather(_span(spark), station_weather(spark, folder))
    daily = rollups.daily_sums(signed_trips_in_range(spark, folder)).select("day", F.col("tripcount").cast("double").alias("trips"))
    return days.join(daily, "day", "left").select(
        (F.datediff("day", F.lit(settings.SPAN_FIRST_DAY).cast("date")) + 1).alias("ID"),
        iso_date("day").alias("date"),
        F.coalesce("trips", F.lit(0.0)).alias("no_of_trips"),
        "temprature",
        "rain",
        "snw",
        "carried",
    )


WEATHER_WITHOUT_GAPS_SQL = "WITH " + trip_sql.SIGNED_TRIPS + "," + _WEATHER_CTE + """,
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2016-07-01', DATE '2018-01-01', INTERVAL 1 DAY) r(d)),
daily AS (SELECT CAST(pickup_ts AS DATE) AS d, sum(trips) AS n FROM range_trips GROUP BY ALL),
filled AS (
  SELECT d,
    (SELECT arg_max(temprature, obs_date) FROM weather WHERE temprature IS NOT NULL AND obs_date BETWEEN d - 7 AND d) AS temprature,
    (SELECT arg_max(rain, obs_date) FROM weather WHERE rain IS NOT NULL AND obs_date BETWEEN d - 7 AND d) AS rain,
    (SELECT arg_max(snw, obs_date) FROM weather WHERE snw IS NOT NULL AND obs_date BETWEEN d - 7 AND d) AS snw
  FROM days
)
SELECT CAST(datediff('day', DATE '2016-07-01', f.d) + 1 AS INTEGER) AS ID, strftime(f.d, '%Y-%m-%d') AS date,
       CAST(coalesce(n, 0) AS DOUBLE) AS no_of_trips, f.temprature, f.rain, f.snw,
       (f.temprature IS NOT NULL AND w.temprature IS NULL) OR (f.rain IS NOT NULL AND w.rain IS NULL)
         OR (f.snw IS NOT NULL AND w.snw IS NULL) AS carried
FROM filled f LEFT JOIN weather w ON w.obs_date = f.d LEFT JOIN daily ON daily.d = f.d"""


def _day_features(spark: SparkSession, folder: str) -> list[tuple]:
    """Model features of every day of the span, in order; weather that no day of the week before has is the span's mean."""
    weather = enrich.carry_weather(_span(spark), station_weather(spark, folder))
    rows = weather.select("*", *calendar_columns("day")).orderBy("day").select(*(F.col(c).cast("double") for c in MODEL_FEATURES)).toPandas()
    return list(rows.fillna(rows.mean()).fillna(0.0).itertuples(index=False, name=None))


def _grow(values: DataFrame, known: list[tuple], asked: list[tuple]) -> DataFrame:
    return series_forest.predict_series(
        values, ["startlocation"], known, asked, settings.FOREST_TREES, settings.FOREST_DEPTH, settings.FOREST_BINS, settings.FOREST_SEED
    )


def zone_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A forest for every start zone, trained on its days up to the cutoff, and its predictions for the days after."""
    cutoff, days = settings.TRAIN_CUTOFF, _day_features(spark, folder)
    split = zone_dense_series(spark, folder).select(
        "startlocation", F.slice("values", 1, cutoff).alias("values"), F.slice("values", cutoff + 1, len(days)).alias("actuals")
    )
    predicted = _grow(split, days[:cutoff], days[cutoff:])
    steps = predicted.select("startlocation", F.posexplode(F.arrays_zip("actuals", "predictions")).alias("pos", "s"))
    number = F.col("pos") + 1 + cutoff
    return steps.select("startlocation", number.alias("ID"), _date(number).alias("date"), F.col("s.actuals").alias("actual"), F.col("s.predictions").alias("prediction"))


def zone_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAPE of every start zone's forest on the test days in the span."""
    diff = F.col("prediction") - F.col("actual")
    ape = evaluate.percentage_error(F.col("actual"), F.col("prediction"))
    return zone_forest(spark, folder).groupBy("startlocation").agg(
        F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(ape).alias("mape"), F.count(F.lit(1)).alias("n_steps"), F.count(ape).alias("n_scored")
    )


def weather_response(values: DataFrame, days: list[tuple]) -> DataFrame:
    """Trips that every zone's own forest expects on dry, rainy and snowy days, all else as it was.

    ``values`` has one row for each ``startlocation``; ``days`` the features of each of its days.
    """
    rain, snow = MODEL_FEATURES.index("rain"), MODEL_FEATURES.index("snw")
    kinds = {"dry_trips": (0.0, 0.0), "rain_trips": (1.0, 0.0), "snow_trips": (0.0, 1.0)}
    asked = [tuple(wet if k == rain else white if k == snow else x for k, x in enumerate(day)) for wet, white in kinds.values() for day in days]
    low, high = F.array_min("values"), F.array_max("values")
    mean = lambda part: F.aggregate(part, F.lit(0.0), lambda total, x: total + x) / len(days)
    # Rounding must not carry a mean out of the range of the values.
    expected = lambda k: F.greatest(low, F.least(high, mean(F.slice("predictions", k * len(days) + 1, len(days)))))
    return _grow(values, days, asked).select("startlocation", mean(F.col("values")).alias("avg_trips"), *(expected(k).alias(name) for k, name in enumerate(kinds)))


def zone_weather_response(spark: SparkSession, folder: str) -> DataFrame:
    """How each start zone's demand answers to rain and snow."""
    return weather_response(zone_dense_series(spark, folder).select("startlocation", "values"), _day_features(spark, folder))


def zone_forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Every start zone's trips on the days after the span, with the range that 95 of 100 days should fall in."""
    models = arima.fit_series(zone_dense_series(spark, folder), ["startlocation"], horizon=settings.HORIZON, **ORDERS)
    days = series.span_days(settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY)
    ranges = arima.forecast_ranges(models, ["startlocation"])
    return ranges.select("startlocation", "step", _date(F.col("step") + days).alias("date"), "forecast", "lower", "upper")


def demand_hierarchy(sums: DataFrame, census: DataFrame, out: str) -> DataFrame:
    """Forecast zones, boroughs and the city so that the forecasts add up on every day.

    ``sums`` has trips by ``startlocation`` and ``day``, ``census`` the borough of each zone; zones without one form a
    borough of their own. Each series gets its own model of the training days. Writes the forecasts and
    ``scores`` (RMSE of separate and reconciled forecasts by level) under ``out``.
    """
    cutoff, n = settings.TRAIN_CUTOFF, series.span_days(settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY)
    boroughs = census.select(enrich.zone_key().alias("startlocation"), "borough")
    path = F.array("borough", "startlocation")
    paths = F.explode(F.array(path, F.slice(path, 1, 1), F.slice(path, 1, 0))).alias("path")
    totals = sums.join(boroughs, "startlocation", "left").select(paths, "day", "tripcount").groupBy("path", "day").agg(F.sum("tripcount").alias("tripcount"))
    dense = series.dense_series(totals, settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY, key="path")
    split = dense.select("path", F.slice("values", 1, cutoff).alias("values"), F.slice("values", cutoff + 1, n).alias("actuals"))
    models = arima.fit_series(split, ["path"], horizon=n - cutoff, carry=["actuals"], **ORDERS)
    steps = models.select("path", F.col("sigma2").alias("variance"), F.posexplode(F.arrays_zip("forecast", "actuals")).alias("step", "s"))
    base = _written(steps.select("path", "variance", "step", "s.forecast", F.col("s.actuals").alias("no_of_trips")), f"{out}/base")
    depth, number = F.size("path"), F.col("step") + 1 + cutoff
    named = hierarchy.reconcile(base, 2).select(
        F.when(depth == 2, "zone").when(depth == 1, "borough").otherwise("city").alias("level"),
        F.when(depth == 0, "city").otherwise(F.get("path", depth - 1)).alias("name"),
        number.alias("ID"),
        _date(number).alias("date"),
        "no_of_trips",
        F.col("forecast").alias("base_forecast"),
        F.col("reconciled").alias("forecast"),
    )
    found = _written(named, f"{out}/forecasts")
    rmse = lambda c: F.sqrt(F.avg((F.col(c) - F.col("no_of_trips")) ** 2))
    found.groupBy("level").agg(rmse("base_forecast").alias("base_rmse"), rmse("forecast").alias("rmse")).write.parquet(f"{out}/scores")
    return found


def demand_forecast_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of every zone, borough and the city that add up."""
    sums = rollups.zone_daily_sums(signed_trips_in_range(spark, folder))
    return demand_hierarchy(sums, zones(spark, folder), run_folder(spark, "demand-hierarchy"))


def backtest(values: DataFrame, cutoffs: list[int], horizon: int, out: str) -> DataFrame:
    """Repeat every zone's forecasts from many past days, each learning only from the days before.

    ``values`` has one row for each ``startlocation``, from day 1 on. Every zone and cutoff is a series of its own, so all fits run at once.
    The baseline is the mean of the same weekday so far. Writes ``forecasts`` and ``scores`` (RMSE and MAPE by cutoff and step) under ``out``.
    """
    cutoff = F.col("cutoff")
    starts = values.select("startlocation", "values", F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
    split = starts.select("startlocation", "cutoff", F.slice("values", F.lit(1), cutoff).alias("values"), F.slice("values", cutoff + 1, F.lit(horizon)).alias("actuals"))
    same_day = lambda k: F.filter("values", lambda _, place: place % 7 == k)
    mean = lambda part: F.aggregate(part, F.lit(0.0), lambda total, x: total + x) / F.size(part)
    split = split.withColumn("weekdays", F.transform(F.sequence(F.lit(0), F.lit(6)), lambda k: mean(same_day(k))))
    models = arima.fit_series(split, ["startlocation", "cutoff"], horizon=horizon, carry=["actuals", "weekdays"], **ORDERS)
    forecasts = F.slice("forecast", F.lit(1), F.size("actuals")).alias("forecast")
    steps = models.select("startlocation", "cutoff", "weekdays", "actuals", forecasts).select(
        "startlocation", "cutoff", "weekdays", F.posexplode(F.arrays_zip("actuals", "forecast")).alias("pos", "s")
    )
    found = _written(
        steps.select(
            "startlocation",
            "cutoff",
            (F.col("pos") + 1).alias("step"),
            F.col("s.actuals").alias("actual"),
            F.get("weekdays", (cutoff + F.col("pos")) % 7).alias("baseline_forecast"),
            F.col("s.forecast").alias("arima_forecast"),
        ),
        f"{out}/forecasts",
    )
    scores = []
    for model in ("baseline", "arima"):
        forecast = F.col(f"{model}_forecast")
        scores += [F.sqrt(F.avg((forecast - F.col("actual")) ** 2)).alias(f"{model}_rmse"), F.avg(evaluate.percentage_error(F.col("actual"), forecast)).alias(f"{model}_mape")]
    found.groupBy("cutoff", "step").agg(*scores).write.parquet(f"{out}/scores")
    return found


def zone_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Zone forecasts from seven past days, beside what came and a weekday baseline."""
    return backtest(zone_dense_series(spark, folder), settings.BACKTEST_CUTOFFS, settings.HORIZON, run_folder(spark, "zone-backtest"))


def zone_demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days between which a start zone's demand moved to another level for at least four weeks."""
    runs = shifts.level_runs(zone_dense_series(spark, folder), "startlocation")
    return runs.select("startlocation", _date(F.col("first")).alias("first_date"), _date(F.col("last")).alias("last_date"), F.col("mean").alias("avg_trips"))
