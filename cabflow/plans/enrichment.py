"""Rollups enriched with calendar, weather and zone census data.

Dimensions (weather per day, zones) are reduced to their grain, checked for
size and broadcast; calendar attributes are computed from the date itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timekeys import date_id, iso_date
from cabflow.operators import enrich, rollups
from cabflow.plans import settings, trip_sql
from cabflow.plans.demand import signed_trips_in_range
from cabflow.sources.tables import read_table


def station_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The valid (latest) report of each day at the default station."""
    return enrich.daily_weather(read_table(spark, folder, "weather_obs"), settings.WEATHER_STATION)


def weather_daily(spark: SparkSession, folder: str) -> DataFrame:
    return station_weather(spark, folder).select(
        "obs_date", "temp_avg_f", "precip_in", "snow_in", "temprature", "day", "rain", "snw"
    )


# The latest report per day of station WX01, with the model's weather columns.
_WEATHER_CTE = """
wx AS (
  SELECT * FROM weather_obs
  WHERE upper(regexp_replace(station_id, '^\\s+|\\s+$', '', 'g')) = 'WX01'
),
latest AS (
  SELECT obs_date, temp_avg_f, precip_in, snow_in FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_date ORDER BY reported_at DESC) AS rn FROM wx
  ) WHERE rn = 1
),
weather AS (
  SELECT obs_date, temp_avg_f, precip_in, snow_in, temp_avg_f AS temprature,
         strftime(obs_date, '%Y-%m-%d') AS day,
         CAST(CASE WHEN precip_in IS NULL THEN NULL WHEN precip_in > 0 AND snow_in = 0 THEN 1 ELSE 0 END AS INTEGER) AS rain,
         CAST(CASE WHEN snow_in > 0 THEN 1 ELSE 0 END AS INTEGER) AS snw
  FROM latest
)"""

WEATHER_DAILY_SQL = "WITH " + _WEATHER_CTE + """
SELECT obs_date, temp_avg_f, precip_in, snow_in, temprature, day, rain, snw FROM weather"""


def zones(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.zone_dimension(read_table(spark, folder, "zone_census"))


_ZONES_CTE = """
zones AS (
  SELECT location_id, lower(regexp_replace(borough, '^\\s+|\\s+$', '', 'g')) AS borough,
         regexp_replace(zone_name, '^\\s+|\\s+$', '', 'g') AS zone_name, service_zone, population,
         households, median_income, land_area_sqmi
  FROM zone_census
)"""

ZONE_DIMENSION_SQL = "WITH " + _ZONES_CTE + "\nSELECT * FROM zones"


def daily_with_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand with the calendar attributes of each date."""
    daily = rollups.as_doubles(rollups.daily_sums(signed_trips_in_range(spark, folder)))
    out = enrich.with_calendar(daily, "day")
    return out.select(
        iso_date("day").alias("realdate"),
        date_id("day").alias("date"),
        *rollups.SUM_COLUMNS,
        "date_id2",
        "transaction_date",
        "year",
        "mon_year",
        "year_mon_num",
        "qtr_num",
        "qtr_year",
        "mon_num",
        "mon_long_name",
        "mon_short_name",
        "wk_num",
        "day_of_year",
        "day_of_mon",
        "day_of_week",
        "day_long_name",
        "day_short_name",
    )


# Calendar columns of a date column d, in table order.
_CALENDAR_SQL = """strftime(d, '%d%m%Y') AS date_id2, strftime(d, '%Y-%m-%d') AS transaction_date,
  CAST(year(d) AS INTEGER) AS year, strftime(d, '%b-%Y') AS mon_year, strftime(d, '%Y%m') AS year_mon_num,
  CAST(quarter(d) AS INTEGER) AS qtr_num, 'Q' || quarter(d) || '-' || year(d) AS qtr_year,
  CAST(month(d) AS INTEGER) AS mon_num, strftime(d, '%B') AS mon_long_name, strftime(d, '%b') AS mon_short_name,
  CAST(weekofyear(d) AS DOUBLE) AS wk_num, CAST(dayofyear(d) AS DOUBLE) AS day_of_year,
  CAST(dayofmonth(d) AS DOUBLE) AS day_of_mon, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
  strftime(d, '%A') AS day_long_name, strftime(d, '%a') AS day_short_name"""

_DAILY_SUMS_CTE = """,
daily AS (
  SELECT CAST(pickup_ts AS DATE) AS d, sum(amount) AS amount, sum(passengers) AS passenger,
         sum(distance) AS distance, sum(trips) AS tripcount
  FROM range_trips GROUP BY CAST(pickup_ts AS DATE)
)"""

_DAILY_OUT = """strftime(d, '%Y-%m-%d') AS realdate, strftime(d, '%d%m%Y') AS date,
  CAST(amount AS DOUBLE) AS amount, CAST(passenger AS BIGINT) AS passenger,
  CAST(distance AS DOUBLE) AS distance, CAST(tripcount AS BIGINT) AS tripcount"""

JOIN_CALENDAR_SQL = "WITH " + trip_sql.SIGNED_TRIPS + _DAILY_SUMS_CTE + f"""
SELECT {_DAILY_OUT}, {_CALENDAR_SQL} FROM daily"""


def daily_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand with the day's weather; a day without a report gets nulls."""
    daily = rollups.as_doubles(rollups.daily_sums(signed_trips_in_range(spark, folder)))
    weather = station_weather(spark, folder).select("obs_date", "temprature", "day", "rain", "snw")
    joined = daily.join(weather, daily["day"] == weather["obs_date"], "left")
    return joined.select(
        iso_date(daily["day"]).alias("realdate"),
        date_id(daily["day"]).alias("date"),
        *rollups.SUM_COLUMNS,
        "temprature",
        weather["day"].alias("day"),
        "rain",
        "snw",
    )


JOIN_WEATHER_SQL = "WITH " + trip_sql.SIGNED_TRIPS + _DAILY_SUMS_CTE + "," + _WEATHER_CTE + f"""
SELECT {_DAILY_OUT}, w.temprature, w.day, w.rain, w.snw
FROM daily LEFT JOIN weather w ON w.obs_date = daily.d"""


def route_with_census(spark: SparkSession, folder: str) -> DataFrame:
    """Route demand with the start zone's borough, name, population and income."""
    route = rollups.route_demand(signed_trips_in_range(spark, folder))
    z = (
        zones(spark, folder).select(
            enrich.zone_key().alias("zone_key"), "borough", "zone_name", "population", "median_income"
        )
    )
    joined = route.join(z, route["startlocation"] == z["zone_key"], "left")
    return joined.select(
        *[route[c] for c in route.columns], "borough", "zone_name", "population", "median_income"
    )


JOIN_CENSUS_SQL = "WITH " + trip_sql.SIGNED_TRIPS + "," + _ZONES_CTE + f""",
route AS (
  SELECT CAST(pickup_ts AS DATE) AS d, startlocation, endlocation, sum(amount) AS amount,
         sum(passengers) AS passenger, sum(distance) AS distance, sum(trips) AS tripcount
  FROM range_trips GROUP BY CAST(pickup_ts AS DATE), startlocation, endlocation
)
SELECT {_DAILY_OUT}, startlocation, endlocation, z.borough, z.zone_name, z.population, z.median_income
FROM route LEFT JOIN zones z ON CAST(z.location_id AS VARCHAR) = route.startlocation"""


def _borough_lookup(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    return (
        zones(spark, folder).select(
            enrich.zone_key().alias(f"{prefix}_key"), F.col("borough").alias(f"{prefix}_borough")
        )
    )


def borough_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Net daily demand per pickup borough; unknown zones form a null borough.

    Trips meet the zone dimension in a broadcast join on the map side, so the
    single aggregate afterwards is the only shuffle.
    """
    signed = signed_trips_in_range(spark, folder)
    start = _borough_lookup(spark, folder, "start")
    joined = signed.join(start, signed["startlocation"] == start["start_key"], "left")
    sums = joined.groupBy(rollups.pickup_date().alias("day"), F.col("start_borough").alias("borough")).agg(
        *rollups.net_sums()
    )
    return rollups.as_doubles(sums).select(iso_date("day").alias("realdate"), "borough", *rollups.SUM_COLUMNS)


BOROUGH_DAILY_SQL = "WITH " + trip_sql.SIGNED_TRIPS + "," + _ZONES_CTE + f"""
SELECT strftime(CAST(pickup_ts AS DATE), '%Y-%m-%d') AS realdate, z.borough, {trip_sql.NET_MEASURES}
FROM range_trips t LEFT JOIN zones z ON CAST(z.location_id AS VARCHAR) = t.startlocation
GROUP BY CAST(pickup_ts AS DATE), z.borough"""


def borough_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Net demand per directed borough pair over the whole period.

    ``trip_days`` counts distinct pickup dates. Rather than a distinct
    aggregate next to the sums (which expands every row), the trips are first
    summed per pair and day, and the pair totals then add those rows up and
    count them.
    """
    signed = signed_trips_in_range(spark, folder)
    start = _borough_lookup(spark, folder, "start")
    end = _borough_lookup(spark, folder, "end")
    joined = signed.join(start, signed["startlocation"] == start["start_key"], "left").join(
        end, signed["endlocation"] == end["end_key"], "left"
    )
    per_day = joined.groupBy("start_borough", "end_borough", rollups.pickup_date().alias("day")).agg(
        *rollups.net_sums()
    )
    totals = per_day.groupBy("start_borough", "end_borough").agg(
        F.sum("amount").alias("amount"),
        F.sum("passenger").cast("bigint").alias("passenger"),
        F.sum("distance").alias("distance"),
        F.sum("tripcount").cast("bigint").alias("tripcount"),
        F.count(F.lit(1)).alias("trip_days"),
    )
    return rollups.as_doubles(totals)


BOROUGH_ROUTES_SQL = "WITH " + trip_sql.SIGNED_TRIPS + "," + _ZONES_CTE + f"""
SELECT zs.borough AS start_borough, ze.borough AS end_borough, {trip_sql.NET_MEASURES},
       count(DISTINCT CAST(pickup_ts AS DATE)) AS trip_days
FROM range_trips t
LEFT JOIN zones zs ON CAST(zs.location_id AS VARCHAR) = t.startlocation
LEFT JOIN zones ze ON CAST(ze.location_id AS VARCHAR) = t.endlocation
GROUP BY zs.borough, ze.borough"""


def hourly_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly demand with the weather of its drop-off day."""
    hourly = rollups.hourly_demand(signed_trips_in_range(spark, folder))
    weather = station_weather(spark, folder).select("obs_date", "temprature", "day", "rain", "snw")
    day = F.substring(hourly["realdate"], 1, 10).cast("date")
    joined = hourly.join(weather, day == weather["obs_date"], "left")
    return joined.select(
        *[hourly[c] for c in hourly.columns], "temprature", weather["day"].alias("day"), "rain", "snw"
    )


HOURLY_WEATHER_SQL = "WITH " + trip_sql.SIGNED_TRIPS + "," + _WEATHER_CTE + f""",
hourly AS (
  SELECT date_trunc('hour', dropoff_ts) AS h, sum(amount) AS amount, sum(passengers) AS passenger,
         sum(distance) AS distance, sum(trips) AS tripcount
  FROM range_trips GROUP BY date_trunc('hour', dropoff_ts)
)
SELECT strftime(h, '%Y-%m-%d %H') AS realdate, strftime(h, '%d%m%Y') AS date,
       CAST(amount AS DOUBLE) AS amount, CAST(passenger AS BIGINT) AS passenger,
       CAST(distance AS DOUBLE) AS distance, CAST(tripcount AS BIGINT) AS tripcount,
       strftime(h, '%H') AS hour, w.temprature, w.day, w.rain, w.snw
FROM hourly LEFT JOIN weather w ON w.obs_date = CAST(h AS DATE)"""


def weather_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily net trips on dry, rainy and snowy days, per weekday."""
    signed = signed_trips_in_range(spark, folder)
    daily = rollups.daily_sums(signed).where(
        F.col("day").between(F.lit(settings.SPAN_FIRST_DAY).cast("date"), F.lit(settings.SPAN_LAST_DAY).cast("date"))
    )
    weather = station_weather(spark, folder).select(
        "obs_date", enrich.weather_condition().alias("condition")
    ).where(F.col("condition").isNotNull())
    joined = daily.join(weather, daily["day"] == weather["obs_date"], "inner")
    return joined.groupBy(F.dayofweek("day").cast("int").alias("day_of_week"), "condition").agg(
        F.count(F.lit(1)).alias("days"), F.avg("tripcount").alias("avg_trips")
    )


WEATHER_EFFECT_SQL = "WITH " + trip_sql.SIGNED_TRIPS + _DAILY_SUMS_CTE + "," + _WEATHER_CTE + """,
cond AS (
  SELECT obs_date, CASE WHEN snow_in > 0 THEN 'snow' WHEN precip_in > 0 THEN 'rain'
                        WHEN precip_in = 0 THEN 'dry' END AS condition
  FROM weather
)
SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, c.condition, count(*) AS days,
       avg(tripcount) AS avg_trips
FROM daily JOIN cond c ON c.obs_date = daily.d
WHERE d BETWEEN DATE '2016-07-01' AND DATE '2017-12-31' AND c.condition IS NOT NULL
GROUP BY 1, 2"""


def borough_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Net demand per pickup borough and drop-off hour, the grain for peak planning.

    The borough comes from the start zone (trimmed, lower-cased; null when
    unknown, as its own group); hours are wall-clock drop-off hours as in the
    hourly rollup. Trips meet the zone dimension in a broadcast join, so the
    aggregate is the only shuffle.
    """
    signed = signed_trips_in_range(spark, folder)
    start = _borough_lookup(spark, folder, "start")
    joined = signed.join(start, signed["startlocation"] == start["start_key"], "left")
    sums = joined.groupBy(
        rollups.dropoff_date().alias("day"), F.hour("dropoff_ts").alias("hour_of_day"), F.col("start_borough").alias("borough")
    ).agg(*rollups.net_sums())
    label = F.lpad(F.col("hour_of_day").cast("string"), 2, "0")
    return rollups.as_doubles(sums).select(
        F.concat(iso_date("day"), F.lit(" "), label).alias("realdate"),
        label.alias("hour"),
        "borough",
        *rollups.SUM_COLUMNS,
    )


BOROUGH_HOURLY_SQL = "WITH " + trip_sql.SIGNED_TRIPS + "," + _ZONES_CTE + f"""
SELECT strftime(date_trunc('hour', dropoff_ts), '%Y-%m-%d %H') AS realdate,
       strftime(date_trunc('hour', dropoff_ts), '%H') AS hour, z.borough, {trip_sql.NET_MEASURES}
FROM range_trips t LEFT JOIN zones z ON CAST(z.location_id AS VARCHAR) = t.startlocation
GROUP BY date_trunc('hour', dropoff_ts), z.borough"""
