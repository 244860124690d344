"""What a trip between two zones usually costs, how far it goes and how long it takes.

Trips become one small summary for each route and pickup month. Summaries
merge, so any range of months is answered from them, without the trips.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.plans.jobs import settled_trips_run
from cabflow.session import run_folder

ROUTE = ["startlocation", "endlocation"]
MEASURES = ["fare", "distance", "minutes"]
RANKS = {"p50": 0.5, "p90": 0.9}
# Size of a sketch: its quantiles stand within about 0.4 % of their rank, well below the 2 % that reports allow.
SKETCH_SIZE = 800


def _wall_seconds(c: str) -> Column:
    """Seconds of a wall-clock time, without time zone or daylight saving."""
    return F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def summarize_routes(trips: DataFrame, table: str) -> None:
    """Write one row for each route and pickup ``month``: the number of trips and a quantile sketch of every measure."""
    minutes = (_wall_seconds("dropoff_ts") - _wall_seconds("pickup_ts")) / 60
    rows = trips.select(*ROUTE, F.date_format("pickup_ts", "yyyy-MM").alias("month"), F.col("total_amount").alias("fare"), F.col("trip_distance").alias("distance"), minutes.alias("minutes"))
    sketches = [F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(c) for c in MEASURES]
    rows.groupBy(*ROUTE, "month").agg(F.count(F.lit(1)).alias("trips"), *sketches).write.parquet(table)


def usual_fares(spark: SparkSession, table: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Median and 90th percentile of fare, distance and minutes of every route, for pickups from month ``first`` to ``last``."""
    months = spark.read.parquet(table)
    months = months.where(F.col("month") >= first) if first else months
    months = months.where(F.col("month") <= last) if last else months
    merged = months.groupBy(*ROUTE).agg(F.sum("trips").alias("trips"), *(F.kll_merge_agg_double(c).alias(c) for c in MEASURES))
    return merged.select(*ROUTE, "trips", *(F.kll_sketch_get_quantile_double(c, F.lit(rank)).alias(f"{c}_{name}") for c in MEASURES for name, rank in RANKS.items()))


def route_usual_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Usual fares of every directed route over all months."""
    table = f"{run_folder(spark, 'route-fares')}/months"
    summarize_routes(settled_trips_run(spark, folder), table)
    return usual_fares(spark, table)
