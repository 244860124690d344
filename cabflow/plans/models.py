"""Demand forecasts: the regression forest and automatic ARIMA, with holdout scores.

City-wide models read the daily model input; zone models read the trip lines
and forecast every start zone at once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import arima, evaluate, regression, rollups, series
from cabflow.plans import settings
from cabflow.plans.demand import signed_trips_in_range
from cabflow.plans.enrichment import station_weather
from cabflow.plans.evaluation import feature_table
from cabflow.plans.jobs import build_feature_table
from cabflow.schemas import FEATURE_TABLE_SCHEMA, MODEL_FEATURES, MODEL_LABEL
from cabflow.session import checkpoint_root, run_folder


def _typed_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table bound to its explicit schema, column by column."""
    df = feature_table(spark, folder)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_TABLE_SCHEMA.fields])


def _forest():
    return regression.forest_pipeline(
        MODEL_FEATURES,
        MODEL_LABEL,
        settings.FOREST_TREES,
        settings.FOREST_DEPTH,
        settings.FOREST_BINS,
        settings.FOREST_SEED,
    )


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return regression.feature_vectors(feature_table(spark, folder))


FEATURE_VECTORS_SQL = """
SELECT ID, [CAST(rain AS DOUBLE), CAST(snw AS DOUBLE), temprature, CAST(day_of_week AS DOUBLE),
            CAST(mon_num AS DOUBLE), day_of_mon, day_of_year] AS features, no_of_trips AS label
FROM daily_features"""


def _forest_scores(spark: SparkSession, folder: str):
    features = _typed_features(spark, folder)
    train = evaluate.train_rows(features, settings.TRAIN_CUTOFF)
    test = evaluate.test_rows(features, settings.TRAIN_CUTOFF)
    model = regression.fit_forest(train, _forest())
    return model, model.transform(test).select("ID", "date", MODEL_LABEL, "prediction")


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the forest on the training days, save it, and report its feature importances."""
    model, _ = _forest_scores(spark, folder)
    path = run_folder(spark, "forest-model")
    model.write().save(path)
    forest = model.stages[-1]
    rows = [
        (name, importance, forest.getNumTrees, settings.FOREST_DEPTH, path)
        for name, importance in regression.importances(model)
    ]
    return spark.createDataFrame(rows, "feature string, importance double, trees int, max_depth int, model_path string")


def forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    _, scored = _forest_scores(spark, folder)
    return scored


def _forest_summary(scored: DataFrame) -> DataFrame:
    """RMSE over every test day and MAPE over the horizon, in one aggregate."""
    actual, prediction = F.col(MODEL_LABEL), F.col("prediction")
    both = actual.isNotNull() & prediction.isNotNull()
    sq = F.when(both, F.pow(prediction - actual, 2))
    ape = F.when(
        evaluate.in_horizon(settings.TRAIN_CUTOFF, settings.HORIZON), evaluate.percentage_error(actual, prediction)
    )
    return scored.agg(
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.avg(ape).alias("mape"),
        F.count(ape).alias("n_scored"),
        F.count(F.lit(1)).alias("n_test"),
    )


def forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE over all test days and MAPE over the horizon, in one row."""
    _, scored = _forest_scores(spark, folder)
    return _forest_summary(scored).select("rmse", "mape", "n_scored")


def forest_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train, predict, keep predictions beside actuals, and score the holdout."""
    _, scored = _forest_scores(spark, folder)
    path = run_folder(spark, "forest-predictions")
    scored.write.mode("overwrite").parquet(path)
    kept = spark.read.parquet(path)
    return _forest_summary(kept)


CITY = "city"


def _city_series(spark: SparkSession, folder: str) -> DataFrame:
    """The city-wide daily trip series of the training days, as one array row."""
    train = evaluate.train_rows(feature_table(spark, folder), settings.TRAIN_CUTOFF)
    rows = train.select(F.lit(CITY).alias("series"), "ID", MODEL_LABEL)
    return arima.series_from_rows(rows, ["series"], "ID", MODEL_LABEL, settings.TRAIN_CUTOFF)


def _city_models(spark: SparkSession, folder: str) -> DataFrame:
    return arima.fit_series(
        _city_series(spark, folder),
        ["series"],
        max_p=settings.MAX_P,
        max_d=settings.MAX_D,
        max_q=settings.MAX_Q,
        horizon=settings.HORIZON,
        partitions=1,
    )


def arima_models(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen order and fit statistics of each series' ARIMA model."""
    return arima.model_summary(_city_models(spark, folder), ["series"])


def arima_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The next ``HORIZON`` daily values after the training days, one row per step."""
    return arima.forecast_rows(_city_models(spark, folder), ["series"], settings.TRAIN_CUTOFF)


def arima_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each fitted series' order and coefficient values, one row per term."""
    return arima.coefficient_rows(_city_models(spark, folder), ["series"])


def _arima_scored(spark: SparkSession, folder: str) -> DataFrame:
    models = _city_models(spark, folder)
    fc = arima.forecast_rows(models, ["series"], settings.TRAIN_CUTOFF)
    actual = feature_table(spark, folder).select("ID", F.col(MODEL_LABEL).alias("actual"))
    actual = actual.where(evaluate.in_horizon(settings.TRAIN_CUTOFF, settings.HORIZON))
    return fc.join(actual, "ID", "inner"), models


def arima_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """MAPE of each series' forecasts against the held-out days they predict."""
    scored, _ = _arima_scored(spark, folder)
    return evaluate.mape(scored, "actual", "forecast", keys=["series"])


def arima_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, forecast the horizon and score it: order, MAPE and counts in one row.

    The model table (one row per series) feeds both the report and the
    score, so it is checkpointed once in the shared folder instead of being
    fitted twice.
    """
    checkpoint_root(spark)
    models = _city_models(spark, folder).checkpoint(eager=True)
    fc = arima.forecast_rows(models, ["series"], settings.TRAIN_CUTOFF)
    actual = feature_table(spark, folder).select("ID", F.col(MODEL_LABEL).alias("actual"))
    actual = actual.where(evaluate.in_horizon(settings.TRAIN_CUTOFF, settings.HORIZON))
    scored = fc.join(actual, "ID", "inner")
    score = evaluate.mape(scored, "actual", "forecast", keys=["series"])
    return arima.model_summary(models, ["series"]).join(score, "series").select(
        "series", "p", "d", "q", "with_constant", "aic", "status", "mape", "n_scored", "n_horizon"
    )


def zone_arima(spark: SparkSession, folder: str) -> DataFrame:
    """One automatic ARIMA per start zone, forecasting the days after the cutoff.

    Zones' dense daily series over the span are fitted on their first
    ``TRAIN_CUTOFF`` days in parallel; each forecast step is paired with the
    actual day it predicts while that day lies in the span.
    """
    sums = rollups.zone_daily_sums(signed_trips_in_range(spark, folder))
    dense = series.dense_series(sums, settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY)
    cutoff, horizon = settings.TRAIN_CUTOFF, settings.HORIZON
    train = dense.select(
        "startlocation", F.slice("values", 1, cutoff).alias("train_values"), F.slice("values", cutoff + 1, horizon).alias("actuals")
    )
    paired = arima.fit_series(
        train.select("startlocation", "actuals", F.col("train_values").alias("values")),
        ["startlocation"],
        max_p=settings.MAX_P,
        max_d=settings.MAX_D,
        max_q=settings.MAX_Q,
        horizon=horizon,
        carry=["actuals"],
    )
    steps = paired.select(
        "startlocation", "p", "d", "q", "status", F.posexplode("forecast").alias("pos", "forecast"), "actuals"
    )
    first = F.lit(settings.SPAN_FIRST_DAY).cast("date")
    return steps.select(
        "startlocation",
        (F.col("pos") + 1).cast("int").alias("step"),
        F.date_add(first, F.col("pos") + cutoff).cast("string").alias("date"),
        "forecast",
        F.get(F.col("actuals"), F.col("pos")).alias("actual"),
        "p",
        "d",
        "q",
        "status",
    )


def zone_arima_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per start zone: the chosen ARIMA order and its holdout RMSE and MAPE.

    Scores the forecast steps of :func:`zone_arima` that align with a day of
    the span, exactly as the zone-mean baseline is scored, so the two can be
    compared zone by zone.
    """
    steps = zone_arima(spark, folder).where(F.col("actual").isNotNull())
    return zone_scores(steps)


def zone_scores(steps: DataFrame) -> DataFrame:
    """RMSE over aligned steps and MAPE over steps with a nonzero actual, per zone."""
    diff = F.col("forecast") - F.col("actual")
    ape = evaluate.percentage_error(F.col("actual"), F.col("forecast"))
    return steps.groupBy("startlocation", "p", "d", "q", "status").agg(
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(ape).alias("mape"),
        F.count(F.lit(1)).alias("n_steps"),
        F.count(ape).alias("n_scored"),
    )


def zone_arima_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Order and coefficients of the ARIMA model of every start zone's training days."""
    sums = rollups.zone_daily_sums(signed_trips_in_range(spark, folder))
    dense = series.dense_series(sums, settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY)
    train = dense.select("startlocation", F.slice("values", 1, settings.TRAIN_CUTOFF).alias("values"))
    bounds = {"max_p": settings.MAX_P, "max_d": settings.MAX_D, "max_q": settings.MAX_Q}
    checkpoint_root(spark)
    models = arima.fit_series(train, ["startlocation"], **bounds).checkpoint(eager=True)
    return arima.recursion_rows(models, ["startlocation"])


def forecast_demand(spark: SparkSession, features: DataFrame, out: str, cutoff: int, last: int) -> DataFrame:
    """Predict the days ``cutoff + 1`` to ``last`` of a daily feature table with both models.

    The forest and the ARIMA model learn from the days up to ``cutoff`` only.
    Missing weather is replaced by its mean over these days, or by 0 without
    any. Writes ``predictions``, ``scores`` (RMSE and MAPE per model) and
    ``arima_terms`` under ``out`` and returns the predictions.
    """
    weather = ["temprature", "rain", "snw"]
    means = features.where(F.col("ID") <= cutoff).agg(*(F.avg(c).alias(c) for c in weather)).first()
    filled = features.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c] or 0.0)) for c in weather})
    train = filled.where(F.col("ID") <= cutoff)
    forest = regression.fit_forest(train, _forest()).transform(filled.where(F.col("ID") > cutoff))
    bounds = {"max_p": settings.MAX_P, "max_d": settings.MAX_D, "max_q": settings.MAX_Q}
    days = arima.series_from_rows(train.select(F.lit(CITY).alias("series"), "ID", MODEL_LABEL), ["series"], "ID", MODEL_LABEL, cutoff)
    fitted = arima.fit_series(days, ["series"], horizon=last - cutoff, partitions=1, **bounds)
    fitted.write.parquet(f"{out}/arima_model")
    fitted = spark.read.parquet(f"{out}/arima_model")
    arima.recursion_rows(fitted, ["series"]).write.parquet(f"{out}/arima_terms")
    steps = arima.forecast_rows(fitted, ["series"], cutoff).select("ID", F.col("forecast").alias("arima_forecast"))
    forest.join(steps, "ID").select(
        "ID", "date", MODEL_LABEL, F.col("prediction").alias("forest_prediction"), "arima_forecast"
    ).write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    scores = []
    for model in ("forest_prediction", "arima_forecast"):
        error = F.col(model) - F.col(MODEL_LABEL)
        scores += [F.sqrt(F.avg(error * error)).alias(f"{model}_rmse")]
        scores += [F.avg(evaluate.percentage_error(F.col(MODEL_LABEL), F.col(model))).alias(f"{model}_mape")]
    predictions.agg(*scores).write.parquet(f"{out}/scores")
    return predictions


def trip_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """From trip lines to a forecast: build the daily feature table, train both models, predict the test days."""
    out = run_folder(spark, "trip-demand-forecast")
    first, last = settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY
    signed, weather = signed_trips_in_range(spark, folder), station_weather(spark, folder)
    features = build_feature_table(spark, signed, weather, f"{out}/features", first, last)
    return forecast_demand(spark, features, out, settings.TRAIN_CUTOFF, series.span_days(first, last))
