"""Jobs that write tables: monthly rollups, ingest, CSV exports, upsert, features.

Tables that grow by month are partitioned by their source month or file and
written with dynamic partition overwrite: rerunning a month replaces exactly
its partitions, so a rerun never appends the same rows twice. Rollup tables
keep exact decimal sums per file; readers add the files up per key and only
then cast to double.
"""

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.calendar import calendar_columns
from cabflow.functions.timekeys import date_id, iso_date
from cabflow.operators import cleaning, enrich, profiling, rollups, series
from cabflow.plans import settings, trip_sql
from cabflow.plans.demand import signed_trips_in_range
from cabflow.plans.enrichment import _CALENDAR_SQL, _WEATHER_CTE, _ZONES_CTE, station_weather
from cabflow.schemas import FEATURE_COLUMNS
from cabflow.session import run_folder
from cabflow.sources.features import read_feature_csv
from cabflow.sources.tables import read_table
from cabflow.sources.trips import file_month, month_range, read_trip_table


def _partition_files(spark: SparkSession, path: str, partition: str, values) -> dict[str, str]:
    """A file of each partition in ``values`` that holds rows; file names differ between writes."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return {}
    held = table.where(F.col(partition).isin(*values)).groupBy(partition).agg(F.min("_metadata.file_name"))
    return {str(value): name for value, name in held.collect()}


def _replace_partitions(df: DataFrame, path: str, partition: str, values, compact: bool = False) -> None:
    """Write ``df`` partitioned by ``partition``, replacing all partitions in ``values``.

    Spark replaces only partitions that get rows. One that kept its old file
    got none, as when a month is redelivered without a valid line; an
    empty table then takes its place. ``compact`` gathers each
    partition value into one task first, so an aggregated table gets one file
    per value; tables that grow with the lines keep their parallel layout.
    """
    spark = df.sparkSession
    before = _partition_files(spark, path, partition, values)
    if compact:
        df = df.repartition(partition)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    after = _partition_files(spark, path, partition, values) if before else {}
    for value in before.keys() & after.keys():
        if before[value] == after[value]:
            spark.createDataFrame([], df.drop(partition).schema).write.mode("overwrite").parquet(f"{path}/{partition}={value}")


def _write_coverage(coverage: DataFrame, path: str) -> None:
    """Write the month coverage by month; other months of the table stay."""
    coverage.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def _merged(sums: DataFrame, keys) -> DataFrame:
    """Add per-file exact sums up per key, then cast to the published types."""
    return rollups.as_doubles(
        sums.groupBy(*keys).agg(
            F.sum("amount").alias("amount"),
            F.sum("passenger").cast("bigint").alias("passenger"),
            F.sum("distance").alias("distance"),
            F.sum("tripcount").cast("bigint").alias("tripcount"),
        )
    )


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """The daily rollup table, one row per pickup date across all files."""
    merged = _merged(spark.read.parquet(path), ["day"])
    return merged.select(iso_date("day").alias("realdate"), date_id("day").alias("date"), *rollups.SUM_COLUMNS)


def read_route_table(spark: SparkSession, path: str) -> DataFrame:
    merged = _merged(spark.read.parquet(path), ["day", "startlocation", "endlocation"])
    return merged.select(
        iso_date("day").alias("realdate"), date_id("day").alias("date"), *rollups.SUM_COLUMNS, "startlocation", "endlocation"
    )


def read_hourly_table(spark: SparkSession, path: str) -> DataFrame:
    merged = _merged(spark.read.parquet(path), ["day", "hour_of_day"])
    label = F.lpad(F.col("hour_of_day").cast("string"), 2, "0")
    return merged.select(
        F.concat(iso_date("day"), F.lit(" "), label).alias("realdate"),
        date_id("day").alias("date"),
        *rollups.SUM_COLUMNS,
        label.alias("hour"),
    )


def monthly_rollups(spark: SparkSession, raw: DataFrame, out: str, first: str, last: str) -> DataFrame:
    """Clean the trip lines of ``first..last`` and write every demand table under ``out``.

    Writes ``quarantine`` (rejected lines with their reason, by file),
    ``coverage`` (months of the range and whether their file came), and the
    ``daily``, ``route`` and ``hourly`` tables of exact per-file sums, each
    partitioned by source month, so rerunning a month replaces its rows.

    Two passes over the lines, and nothing the size of the input is kept:
    one grouping-sets aggregate yields the three rollups and the per-file
    line counts (that small result is persisted for its four writes), and
    one filter writes the rejected lines. Returns the daily table, one row
    per pickup date even when late lines put a date in two files.
    """
    months = month_range(first, last)
    names = [f"trips_{m}.csv" for m in months]
    noise = cleaning.is_header_line() | cleaning.is_null_line()
    lines = raw.where(F.col("source_file").isin(*names)).select(*cleaning.PARSED_FIELDS, noise.alias("noise"))
    by_file = {name: ["source_month"] + keys for name, keys in rollups.ROLLUP_KEYS.items()}
    parsed = cleaning.parse_trip_fields(lines)
    sums = rollups.rollups_with_line_counts(parsed, by_file, F.col("noise"))
    sums = sums.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = sums.where(F.col("rollup") == "files").select("source_file", "lines", "valid_lines")
        _write_coverage(profiling.coverage_from_counts(spark, counts, first, last), f"{out}/coverage")
        for rollup, keys in by_file.items():
            table = rollups.rollup_table(sums, rollup, keys).withColumnRenamed("dropoff_day", "day")
            _replace_partitions(table, f"{out}/{rollup}", "source_month", months, compact=True)
    finally:
        sums.unpersist()
    rejects = cleaning.keep_where(
        cleaning.parse_trip_fields(lines.where(~F.col("noise"))), F.col("reason").isNotNull()
    ).select("source_file", "reason", "vendor_id", "pickup_ts", "passenger_count", "total_amount")
    _replace_partitions(rejects, f"{out}/quarantine", "source_file", names)
    return read_daily_table(spark, f"{out}/daily")


def monthly_rollup_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly rollup job over the trip table into a fresh shared folder."""
    out = run_folder(spark, "monthly-rollups")
    raw = read_trip_table(spark, folder)
    return monthly_rollups(spark, raw, out, settings.FIRST_MONTH, settings.LAST_MONTH)


def ingest(spark: SparkSession, raw: DataFrame, out: str, first: str, last: str) -> DataFrame:
    """Validate the trip lines of ``first..last`` into typed trips and a quarantine.

    Writes ``trips`` (typed, by source month, replacing only the months
    written), ``quarantine`` (rejected lines and reasons, by file) and
    ``coverage`` (months of the range, and whether each had a file). Nothing the
    size of the input is kept between steps: the trips and the rejects each
    take one pass, and the month coverage needs only a count of lines per
    file plus the valid lines counted in the trips just written. Returns the
    typed trips as written.
    """
    months = month_range(first, last)
    names = [f"trips_{m}.csv" for m in months]
    lines = raw.where(F.col("source_file").isin(*names))
    _replace_partitions(cleaning.published(cleaning.valid_trips(lines)), f"{out}/trips", "source_month", months)
    rejects = cleaning.trip_rejects(lines)
    _replace_partitions(rejects, f"{out}/quarantine", "source_file", names)
    trips = spark.read.parquet(f"{out}/trips")
    valid = trips.groupBy("source_month").agg(F.count(F.lit(1)).alias("valid_lines"))
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    counts = per_file.join(valid, file_month("source_file") == valid["source_month"], "left").select(
        "source_file", "lines", F.coalesce(F.col("valid_lines"), F.lit(0)).alias("valid_lines")
    )
    coverage = profiling.coverage_from_counts(spark, counts, first, last)
    _write_coverage(coverage, f"{out}/coverage")
    return trips.select(*cleaning.TYPED_TRIP_COLUMNS)


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "trip-ingest")
    return ingest(spark, read_trip_table(spark, folder), out, settings.FIRST_MONTH, settings.LAST_MONTH)


INGEST_SQL = "WITH " + trip_sql.VALID_TRIPS + """
SELECT source_month, vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, total_amount,
       startlocation, endlocation
FROM valid_trips WHERE source_month BETWEEN '2016-07' AND '2017-12'"""

DAILY_CSV_SCHEMA = T.StructType(
    [
        T.StructField("realdate", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("passenger", T.LongType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("tripcount", T.LongType()),
    ]
)
ROUTE_CSV_SCHEMA = T.StructType(
    DAILY_CSV_SCHEMA.fields
    + [T.StructField("startlocation", T.StringType()), T.StructField("endlocation", T.StringType())]
)
HOURLY_CSV_SCHEMA = T.StructType(DAILY_CSV_SCHEMA.fields + [T.StructField("hour", T.StringType())])


def export_demand_csv(signed: DataFrame, out: str, mode: str = "append") -> None:
    """Write the daily and route rollups of ``signed`` as headerless CSV, computed in one pass.

    Both rollups come from one grouping-sets aggregate, persisted for the two
    writes; see :func:`export_rollups_csv` for the layout.
    """
    sums = rollups.grouped_rollups(signed.drop("source_month"), {k: rollups.ROLLUP_KEYS[k] for k in ("daily", "route")})
    sums = sums.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        daily = rollups.as_doubles(rollups.rollup_table(sums, "daily", ["day"]))
        route = rollups.as_doubles(rollups.rollup_table(sums, "route", ["day", "startlocation", "endlocation"]))
        daily = daily.select(iso_date("day").alias("realdate"), date_id("day").alias("date"), *rollups.SUM_COLUMNS)
        route = route.select(
            iso_date("day").alias("realdate"), date_id("day").alias("date"), *rollups.SUM_COLUMNS, "startlocation", "endlocation"
        )
        export_rollups_csv(daily, route, out, mode)
    finally:
        sums.unpersist()


def export_rollups_csv(daily: DataFrame, route: DataFrame, out: str, mode: str = "append") -> None:
    """Write the daily and route rollups as headerless CSV in their fixed column order.

    ``mode="append"`` adds part files on every run, as monthly runs did;
    ``mode="overwrite"`` replaces the folders. The daily file is sorted by date.
    """
    daily.orderBy("realdate").write.mode(mode).option("header", "false").csv(f"{out}/daily")
    route.write.mode(mode).option("header", "false").csv(f"{out}/route")


def rollup_csv_run(spark: SparkSession, folder: str) -> DataFrame:
    out = run_folder(spark, "rollup-csv")
    export_demand_csv(signed_trips_in_range(spark, folder), out, mode="append")
    return spark.read.schema(DAILY_CSV_SCHEMA).option("header", "false").csv(f"{out}/daily")


def export_hourly_csv(hourly: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the hourly rollup as CSV with a header line, rows sorted by hour key.

    The sort is a range shuffle: part files follow one another in key order.
    """
    hourly.orderBy("realdate").write.mode(mode).option("header", "true").csv(path)


def hourly_csv_run(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'hourly-csv')}/hourly"
    export_hourly_csv(rollups.hourly_demand(signed_trips_in_range(spark, folder)), path)
    return (
        spark.read.schema(HOURLY_CSV_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )


def upsert_daily(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Merge the daily demand of the files in ``raw`` into a persistent table.

    The table holds exact sums per source file and pickup date, partitioned by
    file. Processing a file replaces its partition, so reprocessing any file,
    in any order and any number of times, leaves the table unchanged. Returns
    the table's daily view, which adds all files up per date.
    """
    classified = cleaning.classify_trip_lines(raw)
    kept = cleaning.drop_zero_trips(cleaning.keep_where(classified, F.col("reason").isNull()).select(
        "source_file",
        F.col("pickup_value").alias("pickup_ts"),
        F.col("dropoff_value").alias("dropoff_ts"),
        F.col("passenger_value").alias("passenger_count"),
        F.col("distance_value").alias("trip_distance"),
        F.col("total_value").alias("total_amount"),
        "startlocation",
        "endlocation",
    ))
    per_file = cleaning.sign_trips(kept, keep=("source_file",))
    sums = per_file.groupBy("source_file", rollups.pickup_date().alias("day")).agg(*rollups.net_sums())
    files = [name for (name,) in raw.select("source_file").distinct().collect()]
    _replace_partitions(sums, table, "source_file", files, compact=True)
    return read_daily_table(spark, table)


def upsert_run(spark: SparkSession, folder: str) -> DataFrame:
    table = f"{run_folder(spark, 'daily-upsert')}/daily"
    return upsert_daily(spark, read_trip_table(spark, folder), table)


UPSERT_SQL = "WITH " + trip_sql.SIGNED_TRIPS + f"""
SELECT strftime(CAST(pickup_ts AS DATE), '%Y-%m-%d') AS realdate,
       strftime(CAST(pickup_ts AS DATE), '%d%m%Y') AS date, {trip_sql.NET_MEASURES}
FROM signed_trips GROUP BY CAST(pickup_ts AS DATE)"""


def feature_table(spark: SparkSession, signed: DataFrame, weather: DataFrame, first: str, last: str) -> DataFrame:
    """The 27-column daily model input for every day of ``first..last``.

    Days come from the parameters (the broadcast side of a right join against
    the daily sums), so a day without kept trips still gets a row with zero
    demand. Calendar columns are computed from the date; weather joins by
    date; ``ID`` is the day number from 1, computed from the date itself.
    """
    n_days = F.datediff(F.lit(last).cast("date"), F.lit(first).cast("date"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(0), n_days)).alias("offset")).select(
        F.date_add(F.lit(first).cast("date"), F.col("offset")).alias("day")
    )
    # Restricted to the span, the daily sums hold at most one row per day of
    # the parameters, a proven bound for the broadcast.
    in_span = F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    daily = rollups.daily_sums(signed).where(in_span)
    joined = days.join(F.broadcast(daily), "day", "left")
    w = weather.select(F.col("obs_date").alias("day"), "temprature", F.col("day").alias("wday"), "rain", "snw")
    joined = joined.join(w, "day", "left")
    zero = F.lit(0.0)
    out = joined.select(
        iso_date("day").alias("date"),
        date_id("day").alias("date_id"),
        F.coalesce(F.col("amount").cast("double"), zero).alias("amount"),
        F.coalesce(F.col("passenger").cast("double"), zero).alias("passenger_count"),
        F.coalesce(F.col("distance").cast("double"), zero).alias("distance_travelled"),
        F.coalesce(F.col("tripcount").cast("double"), zero).alias("no_of_trips"),
        *calendar_columns("day"),
        "temprature",
        F.col("wday").alias("day"),
        "rain",
        "snw",
        (F.datediff("day", F.lit(first).cast("date")) + 1).cast("int").alias("ID"),
    )
    return out.select(*FEATURE_COLUMNS)


def build_feature_table(spark: SparkSession, signed: DataFrame, weather: DataFrame, path: str, first: str, last: str) -> DataFrame:
    """Write the feature table as CSV with a header and read it back by its schema."""
    feature_table(spark, signed, weather, first, last).orderBy("ID").write.mode("overwrite").option(
        "header", "true"
    ).csv(path)
    return read_feature_csv(spark, path)


def feature_build_run(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'daily-features')}/features"
    return build_feature_table(
        spark,
        signed_trips_in_range(spark, folder),
        station_weather(spark, folder),
        path,
        settings.SPAN_FIRST_DAY,
        settings.SPAN_LAST_DAY,
    )


FEATURE_BUILD_SQL = "WITH " + trip_sql.SIGNED_TRIPS + "," + _WEATHER_CTE + f""",
days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2016-07-01', DATE '2018-01-01', INTERVAL 1 DAY) r(d)
),
daily AS (
  SELECT CAST(pickup_ts AS DATE) AS dd, sum(amount) AS amount, sum(passengers) AS passenger,
         sum(distance) AS distance, sum(trips) AS tripcount
  FROM range_trips GROUP BY CAST(pickup_ts AS DATE)
)
SELECT strftime(d, '%Y-%m-%d') AS date, strftime(d, '%d%m%Y') AS date_id,
       CAST(coalesce(amount, 0) AS DOUBLE) AS amount, CAST(coalesce(passenger, 0) AS DOUBLE) AS passenger_count,
       CAST(coalesce(distance, 0) AS DOUBLE) AS distance_travelled,
       CAST(coalesce(tripcount, 0) AS DOUBLE) AS no_of_trips,
       {_CALENDAR_SQL},
       w.temprature, w.day, w.rain, w.snw,
       CAST(datediff('day', DATE '2016-07-01', d) + 1 AS INTEGER) AS ID
FROM days LEFT JOIN daily ON daily.dd = days.d LEFT JOIN weather w ON w.obs_date = days.d"""


def settle_identified(spark: SparkSession, identified: DataFrame, out: str) -> DataFrame:
    """Settle the rows of :func:`cleaning.identified_trips`; see :func:`settle_trips` for what is written."""
    cleaning.trip_balances(identified).where("surplus <> 0").write.parquet(f"{out}/balances")
    balances = spark.read.parquet(f"{out}/balances")
    for table, sign in (("trips", 1), ("unmatched_cancellations", -1)):
        cleaning.settled_rows(balances, sign).write.parquet(f"{out}/{table}")
    return spark.read.parquet(f"{out}/trips")


def settle_trips(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the trips that took place, and the cancellations that match none.

    Writes ``trips`` and ``unmatched_cancellations`` under ``out``; equal rows
    stay as often as they occur. Returns the trips as written.
    """
    return settle_identified(spark, cleaning.identified_trips(raw), out)


def settled_trips_run(spark: SparkSession, folder: str) -> DataFrame:
    return settle_trips(spark, read_trip_table(spark, folder), run_folder(spark, "settled-trips"))


SETTLED_TRIPS_SQL = "WITH " + trip_sql.VALID_TRIPS.replace("FROM trip_records t", "FROM (SELECT DISTINCT * FROM trip_records) t") + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance,
                               startlocation, endlocation, total_amount) AS n
  FROM valid_trips WHERE passenger_count <> 0 AND trip_distance <> 0 AND total_amount <> 0
)
SELECT t.vendor_id, t.pickup_ts, t.dropoff_ts, t.passenger_count, CAST(t.trip_distance AS DOUBLE) AS trip_distance,
       t.startlocation, t.endlocation, CAST(t.total_amount AS DOUBLE) AS total_amount
FROM numbered t
WHERE t.total_amount > 0 AND NOT EXISTS (
  SELECT 1 FROM numbered c
  WHERE c.n = t.n AND c.total_amount = -t.total_amount AND c.vendor_id IS NOT DISTINCT FROM t.vendor_id
    AND c.pickup_ts = t.pickup_ts AND c.dropoff_ts = t.dropoff_ts AND c.passenger_count = t.passenger_count
    AND c.trip_distance = t.trip_distance AND c.startlocation = t.startlocation AND c.endlocation = t.endlocation)"""


def zone_feature_table(signed: DataFrame, weather: DataFrame, zones: DataFrame, first: str, last: str) -> DataFrame:
    """Every start zone's net trips on every day of the span, with calendar, weather and census.

    The census joins the zones' series, one row each, before they become
    days. A zone or day without census or weather keeps its rows, with nulls.
    """
    dense = series.dense_series(rollups.zone_daily_sums(signed), first, last)
    census = ["borough", "service_zone", "population", "households", "median_income", "land_area_sqmi"]
    known = zones.select(enrich.zone_key().alias("startlocation"), *census)
    days = dense.join(known, "startlocation", "left").select(
        "startlocation", *census, F.posexplode("values").alias("offset", "no_of_trips")
    )
    days = days.withColumn("obs_date", F.date_add(F.lit(first).cast("date"), F.col("offset")))
    reports = weather.select("obs_date", "temprature", "rain", "snw")
    calendar = days.join(reports, "obs_date", "left").select("*", *calendar_columns("obs_date"))
    return calendar.select(
        "startlocation",
        (F.col("offset") + 1).alias("ID"),
        iso_date("obs_date").alias("date"),
        "no_of_trips",
        "day_of_week",
        "mon_num",
        "day_of_mon",
        "day_of_year",
        "temprature",
        "rain",
        "snw",
        *census,
    )


def zone_feature_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the zone feature table of the default span and read it back."""
    path = run_folder(spark, "zone-features")
    zones = enrich.zone_dimension(read_table(spark, folder, "zone_census"))
    signed, weather = signed_trips_in_range(spark, folder), station_weather(spark, folder)
    zone_feature_table(signed, weather, zones, settings.SPAN_FIRST_DAY, settings.SPAN_LAST_DAY).write.parquet(path)
    return spark.read.parquet(path)


ZONE_FEATURES_SQL = "WITH " + trip_sql.SIGNED_TRIPS + "," + _WEATHER_CTE + "," + _ZONES_CTE + f""",
per_day AS (
  SELECT startlocation, CAST(pickup_ts AS DATE) AS d, sum(trips) AS n FROM range_trips
  WHERE CAST(pickup_ts AS DATE) BETWEEN DATE '2016-07-01' AND DATE '2017-12-31' GROUP BY ALL
),
days AS (SELECT CAST(r.d AS DATE) AS d FROM range(DATE '2016-07-01', DATE '2018-01-01', INTERVAL 1 DAY) r(d)),
grid AS (SELECT startlocation, d, {_CALENDAR_SQL} FROM (SELECT DISTINCT startlocation FROM per_day) CROSS JOIN days)
SELECT g.startlocation, CAST(datediff('day', DATE '2016-07-01', g.d) + 1 AS INTEGER) AS ID,
       strftime(g.d, '%Y-%m-%d') AS date, CAST(coalesce(p.n, 0) AS DOUBLE) AS no_of_trips,
       g.day_of_week, g.mon_num, g.day_of_mon, g.day_of_year, w.temprature, w.rain, w.snw,
       z.borough, z.service_zone, z.population, z.households, z.median_income, z.land_area_sqmi
FROM grid g LEFT JOIN per_day p ON p.startlocation = g.startlocation AND p.d = g.d
LEFT JOIN weather w ON w.obs_date = g.d LEFT JOIN zones z ON CAST(z.location_id AS VARCHAR) = g.startlocation"""
