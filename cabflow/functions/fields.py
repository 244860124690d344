"""Parsing of raw trip fields.

Trip files deliver every field as text. A field is trimmed of spaces and
tabs, then checked against its type by pattern before it is cast, so that
a malformed value becomes a rejected line instead of a failed job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.schemas import MEASURE

# Characters stripped from both ends of a raw field: space and tab.
FIELD_BLANKS = " \t"

# Patterns of the field types, matched against the trimmed text. ``\z`` is the very
# end, where ``$`` would also allow a line break behind the value.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """The field without leading and trailing spaces and tabs."""
    return F.trim(_col(c), F.lit(FIELD_BLANKS))


def exact_timestamp(text) -> Column:
    """A wall-clock time written exactly as ``yyyy-MM-dd HH:mm:ss``.

    The pattern rejects other layouts (ISO ``T``/``Z``, day-first dates,
    missing seconds); the cast rejects impossible calendar values such as
    February 30 or month 13. The result is ``timestamp_ntz``: no time zone
    is applied, so a time inside a daylight-saving gap keeps its hour.
    """
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_integer_text(text) -> Column:
    """True when the trimmed text is an optional sign and digits."""
    return F.coalesce(_col(text).rlike(INTEGER_PATTERN), F.lit(False))


def integer_value(text) -> Column:
    """The integer written in the text, or null when it is not an integer."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_decimal_text(text) -> Column:
    """True when the text is an optional sign, digits and an optional point.

    Digits may be missing on one side of the point (``.85``, ``5.``), but not
    on both; separators such as ``1,5`` and repeated points are rejected.
    """
    return F.coalesce(_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_value(text, dtype=MEASURE) -> Column:
    """The decimal written in the text, or null when it is not a decimal."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype))
