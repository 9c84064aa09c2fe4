"""Column expressions shared by the operators: log fields, calendar and tokens."""

from loglens.functions.fields import (
    calendar_columns,
    clf_time_to_ts,
    digits_to_int,
    month_number,
    weekday_name,
)
from loglens.functions.text import has_long_word, tokens

__all__ = [
    "calendar_columns",
    "clf_time_to_ts",
    "digits_to_int",
    "has_long_word",
    "month_number",
    "tokens",
    "weekday_name",
]
