"""Net demand rollups of the trip files: daily, route, hourly, per zone.

Every query reads the raw trip lines of the default month range, keeps the
valid, numerically nonzero lines, signs cancellations and aggregates once.
"""

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import cleaning, rollups, series
from cabflow.plans import settings, trip_sql
from cabflow.sources.trips import read_trip_table


def signed_trips_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Signed contributions of the kept lines of the default month range."""
    trips = cleaning.valid_trips(read_trip_table(spark, folder), settings.FIRST_MONTH, settings.LAST_MONTH)
    return cleaning.sign_trips(cleaning.drop_zero_trips(trips))


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue, passengers, distance and trips per pickup date."""
    return rollups.daily_demand(signed_trips_in_range(spark, folder))


_DAY_KEYS = "strftime(CAST(pickup_ts AS DATE), '%Y-%m-%d') AS realdate, strftime(CAST(pickup_ts AS DATE), '%d%m%Y') AS date"

DAILY_DEMAND_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT {_DAY_KEYS}, {trip_sql.NET_MEASURES}
FROM range_trips GROUP BY CAST(pickup_ts AS DATE)"""


def daily_demand_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand kept apart per source month, as monthly outputs were appended."""
    return rollups.daily_demand(signed_trips_in_range(spark, folder), by_file=True)


DAILY_DEMAND_BY_FILE_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT {_DAY_KEYS}, {trip_sql.NET_MEASURES}, source_month
FROM range_trips GROUP BY source_month, CAST(pickup_ts AS DATE)"""


def route_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Net demand per pickup date and directed route between zones."""
    return rollups.route_demand(signed_trips_in_range(spark, folder))


ROUTE_DEMAND_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT {_DAY_KEYS}, {trip_sql.NET_MEASURES}, startlocation, endlocation
FROM range_trips GROUP BY CAST(pickup_ts AS DATE), startlocation, endlocation"""


def route_demand_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.route_demand(signed_trips_in_range(spark, folder), by_file=True)


ROUTE_DEMAND_BY_FILE_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT {_DAY_KEYS}, {trip_sql.NET_MEASURES}, startlocation, endlocation, source_month
FROM range_trips GROUP BY source_month, CAST(pickup_ts AS DATE), startlocation, endlocation"""


def hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Net demand per drop-off date and wall-clock hour."""
    return rollups.hourly_demand(signed_trips_in_range(spark, folder))


_HOUR_KEYS = """strftime(date_trunc('hour', dropoff_ts), '%Y-%m-%d %H') AS realdate,
  strftime(date_trunc('hour', dropoff_ts), '%d%m%Y') AS date"""

HOURLY_DEMAND_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT {_HOUR_KEYS}, {trip_sql.NET_MEASURES}, strftime(date_trunc('hour', dropoff_ts), '%H') AS hour
FROM range_trips GROUP BY date_trunc('hour', dropoff_ts)"""


def hourly_demand_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.hourly_demand(signed_trips_in_range(spark, folder), by_file=True)


HOURLY_DEMAND_BY_FILE_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT {_HOUR_KEYS}, {trip_sql.NET_MEASURES}, strftime(date_trunc('hour', dropoff_ts), '%H') AS hour,
       source_month
FROM range_trips GROUP BY source_month, date_trunc('hour', dropoff_ts)"""


def zone_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Net daily demand per pickup zone: the series grouped forecasts run on."""
    return rollups.zone_daily_demand(signed_trips_in_range(spark, folder))


ZONE_DAILY_DEMAND_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT {_DAY_KEYS}, {trip_sql.NET_MEASURES}, startlocation
FROM range_trips GROUP BY startlocation, CAST(pickup_ts AS DATE)"""


def reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Grand totals of the three rollups, which must agree in every measure."""
    return rollups.reconcile_rollups(signed_trips_in_range(spark, folder))


ROLLUP_RECONCILIATION_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT r.rollup, {trip_sql.NET_MEASURES}
FROM range_trips, (VALUES ('daily'), ('route'), ('hourly')) r(rollup)
GROUP BY r.rollup"""


def first_days(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` days of the daily rollup in time order (a top-n report)."""
    return daily_demand(spark, folder).orderBy("realdate").limit(n)


FIRST_DAYS_SQL = DAILY_DEMAND_SQL + "\nORDER BY realdate LIMIT 20"


def zone_series_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's days with kept lines, numbered from 1 in date order."""
    sums = rollups.zone_daily_sums(signed_trips_in_range(spark, folder))
    return series.number_days(sums)


ZONE_SERIES_INDEX_SQL = "WITH " + trip_sql.SIGNED_TRIPS + """
SELECT startlocation, strftime(CAST(pickup_ts AS DATE), '%Y-%m-%d') AS realdate,
       CAST(sum(trips) AS BIGINT) AS tripcount,
       CAST(row_number() OVER (PARTITION BY startlocation ORDER BY CAST(pickup_ts AS DATE)) AS INTEGER) AS ID
FROM range_trips GROUP BY startlocation, CAST(pickup_ts AS DATE)"""


def zone_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's daily net trips as one time-ordered series; gaps stay gaps."""
    sums = rollups.zone_daily_sums(signed_trips_in_range(spark, folder))
    return series.sparse_series(sums)


ZONE_SERIES_SQL = "WITH " + trip_sql.SIGNED_TRIPS + """,
per_day AS (
  SELECT startlocation, CAST(pickup_ts AS DATE) AS day, sum(trips) AS tripcount
  FROM range_trips GROUP BY startlocation, CAST(pickup_ts AS DATE)
)
SELECT startlocation, list(strftime(day, '%Y-%m-%d') ORDER BY day) AS dates,
       list(CAST(tripcount AS DOUBLE) ORDER BY day) AS "values"
FROM per_day GROUP BY startlocation"""


def zone_dense_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's series over the whole span, zero on days without trips."""
    sums = rollups.zone_daily_sums(signed_trips_in_range(spark, folder))
    return series.dense_series(sums, settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY)


ZONE_DENSE_SERIES_SQL = "WITH " + trip_sql.SIGNED_TRIPS + """,
per_day AS (
  SELECT startlocation, CAST(pickup_ts AS DATE) AS day, sum(trips) AS tripcount
  FROM range_trips
  WHERE CAST(pickup_ts AS DATE) BETWEEN DATE '2016-07-01' AND DATE '2017-12-31'
  GROUP BY startlocation, CAST(pickup_ts AS DATE)
),
zones AS (SELECT DISTINCT startlocation FROM per_day),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-07-01', DATE '2018-01-01', INTERVAL 1 DAY) r(d))
SELECT z.startlocation, list(CAST(coalesce(p.tripcount, 0) AS DOUBLE) ORDER BY days.day) AS "values",
       CAST(count(*) AS INTEGER) AS n
FROM zones z CROSS JOIN days LEFT JOIN per_day p ON p.startlocation = z.startlocation AND p.day = days.day
GROUP BY z.startlocation"""


def zone_hour_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Net trips that leave and arrive per zone and hour, to see where cabs run short."""
    return rollups.zone_hour_balance(signed_trips_in_range(spark, folder))


ZONE_HOUR_BALANCE_SQL = "WITH " + trip_sql.SIGNED_TRIPS + """,
ends AS (
  SELECT startlocation AS location, date_trunc('hour', pickup_ts) AS h, trips AS departures, 0 AS arrivals FROM range_trips
  UNION ALL
  SELECT endlocation, date_trunc('hour', dropoff_ts), 0, trips FROM range_trips
)
SELECT location, strftime(h, '%Y-%m-%d %H') AS hour_start, CAST(sum(departures) AS BIGINT) AS departures,
       CAST(sum(arrivals) AS BIGINT) AS arrivals, CAST(sum(arrivals) - sum(departures) AS BIGINT) AS balance
FROM ends GROUP BY location, h"""
