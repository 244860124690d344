"""Calendar attributes of a date, as the daily model input names them.

They are pure functions of the date, so enrichment adds them as expressions
on the rows that need them instead of joining a calendar table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.functions.timekeys import date_id, iso_date

# English month names, January first, and weekday names, Sunday first.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _name(names, index: Column) -> Column:
    """The name at a 1-based index; a literal array keeps names locale-free."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def calendar_columns(d) -> list:
    """The 16 calendar columns of a date column, named and in table order."""
    d = F.col(d) if isinstance(d, str) else d
    year = F.year(d)
    month = F.month(d)
    quarter = F.quarter(d)
    weekday = F.dayofweek(d)
    month_long = _name(MONTH_NAMES, month)
    month_short = F.substring(month_long, 1, 3)
    day_long = _name(WEEKDAY_NAMES, weekday)
    return [
        date_id(d).alias("date_id2"),
        iso_date(d).alias("transaction_date"),
        year.cast("int").alias("year"),
        F.concat(month_short, F.lit("-"), year.cast("string")).alias("mon_year"),
        F.concat(year.cast("string"), F.lpad(month.cast("string"), 2, "0")).alias("year_mon_num"),
        quarter.cast("int").alias("qtr_num"),
        F.concat(F.lit("Q"), quarter.cast("string"), F.lit("-"), year.cast("string")).alias("qtr_year"),
        month.cast("int").alias("mon_num"),
        month_long.alias("mon_long_name"),
        month_short.alias("mon_short_name"),
        F.weekofyear(d).cast("double").alias("wk_num"),
        F.dayofyear(d).cast("double").alias("day_of_year"),
        F.dayofmonth(d).cast("double").alias("day_of_mon"),
        weekday.cast("int").alias("day_of_week"),
        day_long.alias("day_long_name"),
        F.substring(day_long, 1, 3).alias("day_short_name"),
    ]
