"""Enrichment of demand rollups with weather, zone census and calendar data.

Weather and census tables are dimensions: one row per day of one station
and one row per zone. They are reduced to those grains first, then joined
to the rollups with a size-checked broadcast, so the large side is never
shuffled for them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.calendar import calendar_columns
from cabflow.functions.timekeys import iso_date


def trim_space(c) -> Column:
    """Text without leading and trailing white space of any kind."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def latest_weather(weather_obs: DataFrame, station: str) -> DataFrame:
    """One report per day of ``station``: the one issued last.

    The station id matches after trimming, case ignored. A later report for the
    same day corrects an earlier one; repeated copies are identical. The
    latest report is found by an aggregate (maximum over a struct led by
    ``reported_at``), which combines on the map side and breaks ties the same
    way on every run.
    """
    mine = weather_obs.where(F.upper(trim_space("station_id")) == F.lit(station.strip().upper()))
    latest = F.max(F.struct("reported_at", "temp_avg_f", "precip_in", "snow_in")).alias("r")
    return mine.groupBy("obs_date").agg(latest).select(
        "obs_date", "r.temp_avg_f", "r.precip_in", "r.snow_in", "r.reported_at"
    )


def weather_features(latest: DataFrame) -> DataFrame:
    """The model's weather columns of each day.

    ``temprature`` is the average temperature; ``rain`` is 1 on a day with
    precipitation and no snow (null when precipitation is unknown); ``snw``
    is 1 on a day with snow.
    """
    rain = (
        F.when(F.col("precip_in").isNull(), F.lit(None))
        .when((F.col("precip_in") > 0) & (F.col("snow_in") == 0), F.lit(1))
        .otherwise(F.lit(0))
    )
    snw = F.when(F.col("snow_in") > 0, F.lit(1)).otherwise(F.lit(0))
    return latest.select(
        "obs_date",
        "temp_avg_f",
        "precip_in",
        "snow_in",
        F.col("temp_avg_f").alias("temprature"),
        iso_date("obs_date").alias("day"),
        rain.cast("int").alias("rain"),
        snw.cast("int").alias("snw"),
    )


def daily_weather(weather_obs: DataFrame, station: str) -> DataFrame:
    return weather_features(latest_weather(weather_obs, station))


def weather_condition() -> Column:
    """``snow`` on a snowy day, else ``rain`` with precipitation, else ``dry``.

    Null when precipitation is unknown on a day without snow.
    """
    return (
        F.when(F.col("snow_in") > 0, F.lit("snow"))
        .when(F.col("precip_in") > 0, F.lit("rain"))
        .when(F.col("precip_in") == 0, F.lit("dry"))
    )


def carry_weather(days: DataFrame, weather: DataFrame, within: int = 7) -> DataFrame:
    """Give every ``day`` its weather, and the latest earlier value where it has none.

    ``weather`` holds one row for each ``obs_date`` of one station. A missing report or value is taken from the latest
    of the ``within`` days before that has one, or stays null; later reports never count. ``carried`` tells whether a day took
    any value from an earlier one. Both tables are sorted into one line of days, so the window holds a calendar, not trips.
    """
    columns = ["temprature", "rain", "snw"]
    reports = weather.select(F.col("obs_date").alias("day"), *columns)
    line = days.select("day", F.lit(True).alias("asked")).join(reports, "day", "full")
    recent = Window.orderBy(F.unix_date("day")).rangeBetween(-within, 0)
    carried = [F.col(c).isNull() & F.last(c, ignorenulls=True).over(recent).isNotNull() for c in columns]
    filled = line.select("day", "asked", *(F.last(c, ignorenulls=True).over(recent).alias(c) for c in columns), F.greatest(*carried).alias("carried"))
    return filled.where("asked").drop("asked")


def zone_dimension(census: DataFrame) -> DataFrame:
    """One row per zone with normalized names.

    The borough is trimmed and lower-cased, so ``EASTMERE `` and ``Eastmere``
    agree; the zone name is trimmed with its Unicode letters kept. Other
    attributes pass through; nulls stay null.
    """
    return census.select(
        "location_id",
        F.lower(trim_space("borough")).alias("borough"),
        trim_space("zone_name").alias("zone_name"),
        "service_zone",
        "population",
        "households",
        "median_income",
        "land_area_sqmi",
    )


def zone_key() -> Column:
    """The zone id written in decimal, the form trip lines use for locations."""
    return F.col("location_id").cast("string")


def with_calendar(df: DataFrame, day: str = "day") -> DataFrame:
    """Add the 16 calendar columns of a date column; no join is needed."""
    return df.select("*", *calendar_columns(day))
