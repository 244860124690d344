"""Column expressions: field parsing, time keys and calendar attributes.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from cabflow.functions.calendar import calendar_columns
from cabflow.functions.fields import (
    decimal_value,
    exact_timestamp,
    integer_value,
    is_decimal_text,
    is_integer_text,
    strip_blanks,
)
from cabflow.functions.timekeys import date_id, date_key, hour_key, hour_label, iso_date

__all__ = [
    "calendar_columns",
    "date_id",
    "date_key",
    "decimal_value",
    "exact_timestamp",
    "hour_key",
    "hour_label",
    "integer_value",
    "is_decimal_text",
    "is_integer_text",
    "iso_date",
    "strip_blanks",
]
