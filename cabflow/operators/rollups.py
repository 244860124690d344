"""Net demand rollups of signed trips.

Each rollup is one ``groupBy().agg()`` with four sums, so Spark plans a
partial aggregate before the shuffle and a final one after it: a hot key,
such as an airport zone holding a large share of all trips, is reduced on
the map side and never lands in one task as raw rows.

Sums run over exact decimals and become doubles only at the end, so totals do
not depend on row order. Groups that net to zero or below are kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.timekeys import date_id, hour_key, iso_date
from cabflow.schemas import MEASURE

SUM_COLUMNS = ["amount", "passenger", "distance", "tripcount"]


def net_sums() -> list:
    """Exact net sums of signed trips: decimal money and distance, integer counts."""
    return [
        F.sum("amount").alias("amount"),
        F.sum("passengers").cast("bigint").alias("passenger"),
        F.sum("distance").alias("distance"),
        F.sum("trips").cast("bigint").alias("tripcount"),
    ]


def as_doubles(sums: DataFrame) -> DataFrame:
    """Cast the exact money and distance sums to double, the published type."""
    return sums.withColumns(
        {"amount": F.col("amount").cast("double"), "distance": F.col("distance").cast("double")}
    )


def pickup_date() -> Column:
    return F.col("pickup_ts").cast("date")


def dropoff_date() -> Column:
    return F.col("dropoff_ts").cast("date")


def _file_key(by_file: bool) -> list:
    return ["source_month"] if by_file else []


def daily_sums(signed: DataFrame, by_file: bool = False) -> DataFrame:
    """Exact sums per pickup date (and per source month when ``by_file``)."""
    return signed.groupBy(*_file_key(by_file), pickup_date().alias("day")).agg(*net_sums())


def daily_demand(signed: DataFrame, by_file: bool = False) -> DataFrame:
    """One row per pickup date: ``realdate, date, amount, passenger, distance, tripcount``.

    With ``by_file`` the rows stay apart per source month (``source_month``
    last), the grain at which monthly outputs were appended.
    """
    sums = as_doubles(daily_sums(signed, by_file))
    return sums.select(
        iso_date("day").alias("realdate"),
        date_id("day").alias("date"),
        *SUM_COLUMNS,
        *_file_key(by_file),
    )


def route_sums(signed: DataFrame, by_file: bool = False) -> DataFrame:
    return signed.groupBy(
        *_file_key(by_file), pickup_date().alias("day"), "startlocation", "endlocation"
    ).agg(*net_sums())


def route_demand(signed: DataFrame, by_file: bool = False) -> DataFrame:
    """One row per pickup date and directed route (A to B differs from B to A)."""
    sums = as_doubles(route_sums(signed, by_file))
    return sums.select(
        iso_date("day").alias("realdate"),
        date_id("day").alias("date"),
        *SUM_COLUMNS,
        "startlocation",
        "endlocation",
        *_file_key(by_file),
    )


def hourly_sums(signed: DataFrame, by_file: bool = False) -> DataFrame:
    return signed.groupBy(
        *_file_key(by_file), dropoff_date().alias("day"), F.hour("dropoff_ts").alias("hour_of_day")
    ).agg(*net_sums())


def hourly_demand(signed: DataFrame, by_file: bool = False) -> DataFrame:
    """One row per drop-off date and wall-clock hour.

    ``realdate`` is ``yyyy-MM-dd HH`` and ``hour`` is ``HH`` with its leading
    zero. Keys come from the drop-off time, so a day's hours need not add up
    to the pickup-date rollup of that day.
    """
    sums = as_doubles(hourly_sums(signed, by_file))
    label = F.lpad(F.col("hour_of_day").cast("string"), 2, "0")
    return sums.select(
        F.concat(iso_date("day"), F.lit(" "), label).alias("realdate"),
        date_id("day").alias("date"),
        *SUM_COLUMNS,
        label.alias("hour"),
        *_file_key(by_file),
    )


def zone_hour_balance(signed: DataFrame) -> DataFrame:
    """Net trips that leave and arrive per location and wall-clock hour.

    A trip leaves its start location in its pickup hour and arrives at its
    end location in its drop-off hour. ``balance`` is arrivals less
    departures: where it stays below zero, cabs run short. Both ends come from
    one pass over the trips, and sums combine before the shuffle.
    """
    none = F.lit(0)
    leaves = F.struct(F.col("startlocation").alias("location"), F.date_trunc("hour", "pickup_ts").alias("hour"), F.col("trips").alias("departures"), none.alias("arrivals"))
    arrives = F.struct(F.col("endlocation").alias("location"), F.date_trunc("hour", "dropoff_ts").alias("hour"), none.alias("departures"), F.col("trips").alias("arrivals"))
    sums = signed.select(F.inline(F.array(leaves, arrives))).groupBy("location", "hour").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    return sums.select(
        "location",
        hour_key("hour").alias("hour_start"),
        "departures",
        "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("balance"),
    )


def zone_daily_sums(signed: DataFrame) -> DataFrame:
    return signed.groupBy("startlocation", pickup_date().alias("day")).agg(*net_sums())


def zone_daily_demand(signed: DataFrame) -> DataFrame:
    """One row per start zone and pickup date with at least one kept line."""
    sums = as_doubles(zone_daily_sums(signed))
    return sums.select(
        iso_date("day").alias("realdate"),
        date_id("day").alias("date"),
        *SUM_COLUMNS,
        "startlocation",
    )


def grand_totals(sums: DataFrame, name: str) -> DataFrame:
    """Sum a rollup's exact rows into one row of grand totals named ``name``."""
    return sums.agg(
        F.lit(name).alias("rollup"),
        F.sum("amount").alias("amount"),
        F.sum("passenger").cast("bigint").alias("passenger"),
        F.sum("distance").alias("distance"),
        F.sum("tripcount").cast("bigint").alias("tripcount"),
    )


# Keys of the daily, route and hourly rollups.
ROLLUP_KEYS = {
    "daily": ["day"],
    "route": ["day", "startlocation", "endlocation"],
    "hourly": ["dropoff_day", "hour_of_day"],
}


def grouped_rollups(signed: DataFrame, sets: dict) -> DataFrame:
    """Exact sums of several rollups of the same trips in one pass.

    ``sets`` maps a rollup name to its key columns, chosen from ``source_month``,
    ``day`` (pickup date), ``startlocation``, ``endlocation``, ``dropoff_day``
    and ``hour_of_day``. Grouping sets expand each trip once per rollup before
    a single shuffle; ``rollup`` names the set of each row, and keys outside
    a row's set are null.
    """
    keyed = signed.select(
        *[c for c in ["source_month"] if c in signed.columns],
        pickup_date().alias("day"),
        "startlocation",
        "endlocation",
        dropoff_date().alias("dropoff_day"),
        F.hour("dropoff_ts").alias("hour_of_day"),
        "amount",
        "passengers",
        "distance",
        "trips",
    )
    all_keys = []
    for keys in sets.values():
        all_keys += [k for k in keys if k not in all_keys]
    rows = keyed.groupingSets([[F.col(k) for k in keys] for keys in sets.values()], *all_keys).agg(
        F.grouping_id(*all_keys).alias("set_id"), *net_sums()
    )
    # grouping_id sets one bit per key left out of the set, first key highest.
    name = F.lit(None).cast("string")
    for rollup, keys in sets.items():
        set_id = sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in keys)
        name = F.when(F.col("set_id") == set_id, F.lit(rollup)).otherwise(name)
    return rows.withColumn("rollup", name).drop("set_id")


def rollups_with_line_counts(parsed: DataFrame, sets: dict, noise: Column) -> DataFrame:
    """Rollups of the kept lines and per-file line counts, from parsed lines in one pass.

    ``parsed`` holds every line with its parsed fields (see
    :func:`cabflow.operators.cleaning.parse_trip_fields`); ``noise`` marks
    header and blank lines. Measures are summed only over kept lines (valid
    and nonzero, signed), so no filtered copy of the lines is needed: the
    rollup sets of ``sets`` keep the groups with at least one kept line, and a
    ``files`` set counts every line and every valid line of each file.
    Grouping sets expand each line once per set before one partial
    aggregate, so the shuffle carries only group rows.
    """
    valid = ~noise & F.col("reason").isNull()
    kept = (
        valid
        & (F.col("passenger_value") != 0)
        & (F.col("distance_value") != 0)
        & (F.col("total_value") != 0)
    )
    s = F.when(F.col("total_value") < 0, F.lit(-1)).otherwise(F.lit(1))
    keyed = parsed.select(
        "source_file",
        "source_month",
        F.col("pickup_value").cast("date").alias("day"),
        "startlocation",
        "endlocation",
        F.col("dropoff_value").cast("date").alias("dropoff_day"),
        F.hour("dropoff_value").alias("hour_of_day"),
        F.when(kept, F.col("total_value")).alias("amount"),
        F.when(kept, s * F.col("passenger_value")).alias("passengers"),
        F.when(kept, (F.col("distance_value") * s).cast(MEASURE)).alias("distance"),
        F.when(kept, s).cast("int").alias("trips"),
        valid.alias("is_valid"),
        kept.alias("is_kept"),
    )
    all_sets = {"files": ["source_file"], **sets}
    all_keys = []
    for keys in all_sets.values():
        all_keys += [k for k in keys if k not in all_keys]
    rows = keyed.groupingSets([[F.col(k) for k in keys] for keys in all_sets.values()], *all_keys).agg(
        F.grouping_id(*all_keys).alias("set_id"),
        *net_sums(),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_valid").alias("valid_lines"),
        F.count_if("is_kept").alias("kept_lines"),
    )
    name = F.lit(None).cast("string")
    for rollup, keys in all_sets.items():
        set_id = sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in keys)
        name = F.when(F.col("set_id") == set_id, F.lit(rollup)).otherwise(name)
    rows = rows.withColumn("rollup", name).drop("set_id")
    return rows.where((F.col("rollup") == "files") | (F.col("kept_lines") > 0))


def rollup_table(grouped: DataFrame, rollup: str, keys) -> DataFrame:
    """The rows of one rollup of :func:`grouped_rollups`, with its keys and sums."""
    return grouped.where(F.col("rollup") == rollup).select(*keys, *SUM_COLUMNS)


def reconcile_rollups(signed: DataFrame) -> DataFrame:
    """Grand totals of the daily, route and hourly rollups, one row each.

    The three rows must be equal in every measure: each rollup partitions the
    same kept lines, only by different keys. All three rollups come from one
    grouping-sets pass, and each rollup's rows are then added up.
    """
    rows = grouped_rollups(signed.drop("source_month"), ROLLUP_KEYS)
    totals = rows.groupBy("rollup").agg(
        F.sum("amount").alias("amount"),
        F.sum("passenger").cast("bigint").alias("passenger"),
        F.sum("distance").alias("distance"),
        F.sum("tripcount").cast("bigint").alias("tripcount"),
    )
    return as_doubles(totals)
