"""Text keys of dates and hours, as the rollup tables write them.

Keys are cut from the ISO text of a date or a ``timestamp_ntz``. That text
never depends on the session time zone, unlike ``date_format`` on a
timestamp, which moves a time inside a daylight-saving gap to the next hour.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(d) -> Column:
    """``yyyy-MM-dd`` of a date."""
    return _col(d).cast("string")


def date_id(d) -> Column:
    """``ddMMyyyy`` of a date; note that this text does not sort by time."""
    s = iso_date(d)
    return F.concat(F.substring(s, 9, 2), F.substring(s, 6, 2), F.substring(s, 1, 4))


def date_key(d) -> Column:
    """``yyyyMMdd`` of a date."""
    return F.regexp_replace(iso_date(d), "-", "")


def hour_label(ts) -> Column:
    """The wall-clock hour of a timestamp as two digits, ``00`` to ``23``."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def hour_key(ts) -> Column:
    """``yyyy-MM-dd HH`` of a wall-clock timestamp."""
    ts = _col(ts)
    return F.concat(iso_date(ts.cast("date")), F.lit(" "), hour_label(ts))


def month_text(d) -> Column:
    """``yyyy-MM`` of a date."""
    return F.substring(iso_date(d), 1, 7)
