"""Column expressions for the fields of web-server log lines.

All rules are plain Spark SQL expressions (regular expressions, substrings,
``try_`` casts), so parsing runs inside whole-stage code generation and works
unchanged on batch and streaming DataFrames.  A field that is not found gives
``''`` for text and NULL for numbers; nothing here raises on dirty input, even
with ANSI mode on.

Line layout (Common Log Format, optionally followed by referrer and agent)::

    host - - [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD endpoint PROTOCOL" status size
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text before the first space of the line.
HOST_PATTERN = r"^([^ ]*) "
# The first double-quoted text of the line.
REQUEST_PATTERN = r'^[^"]*"([^"]*)"'
# Two or three tokens separated by single spaces: method, endpoint, protocol.
REQUEST_PARTS_PATTERN = r"^([^ ]+) ([^ ]+)(?: ([^ ]+))?$"
# Three digits right after the request's closing quote and one space.
STATUS_PATTERN = r'^[^"]*"[^"]*" ([0-9]{3})'
# Digits right after the status and one space.
SIZE_PATTERN = r'^[^"]*"[^"]*" [0-9]{3} ([0-9]+)'
# Quoted text after the size (digits or "-") and one space.
REFERRER_PATTERN = r'^[^"]*"[^"]*" [0-9]{3} (?:[0-9]+|-) "([^"]*)"'
# Quoted text after the referrer and one space.
AGENT_PATTERN = r'^[^"]*"[^"]*" [0-9]{3} (?:[0-9]+|-) "[^"]*" "([^"]*)"'
# Bracketed time with a signed four-digit offset; group 1 is the time text.
BRACKET_TIME_PATTERN = (
    r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}\]"
)
# A whole time value as JSON records carry it, offset required.
PLAIN_TIME_PATTERN = (
    r"^([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}\z"
)

# English month abbreviations, in calendar order; matching is case-sensitive.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday",
                 "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c: Column | str, type_name: str = "int") -> Column:
    """Integer written in ASCII digits only; NULL for '', NULL or anything else."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(type_name))


def month_number(c: Column | str) -> Column:
    """``Jan`` .. ``Dec`` to 1 .. 12, case-sensitive; NULL otherwise."""
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name of a date, independent of the session time zone.

    ``get`` (0-based) is used rather than ``element_at``: it gives NULL for a
    NULL position, so a NULL date has a NULL weekday.
    """
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_col(date)) - 1)


def host(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), HOST_PATTERN, 1)


def request(line: Column | str) -> Column:
    return F.regexp_extract(_col(line), REQUEST_PATTERN, 1)


def request_part(req: Column | str, idx: int) -> Column:
    """1 = method, 2 = endpoint, 3 = protocol ('' when the request has two tokens)."""
    return F.regexp_extract(_col(req), REQUEST_PARTS_PATTERN, idx)


def status_text(line: Column | str) -> Column:
    """The status digits, '' when the line has none."""
    return F.regexp_extract(_col(line), STATUS_PATTERN, 1)


def size_text(line: Column | str) -> Column:
    """The size digits, '' when absent or '-'."""
    return F.regexp_extract(_col(line), SIZE_PATTERN, 1)


def referrer(line: Column | str) -> Column:
    """The referring page, '' when absent or not closed."""
    return F.regexp_extract(_col(line), REFERRER_PATTERN, 1)


def agent(line: Column | str) -> Column:
    """The program that sent the request, '' when it or the referrer is absent or not closed."""
    return F.regexp_extract(_col(line), AGENT_PATTERN, 1)


def status(line: Column | str) -> Column:
    """Status as int, NULL when the line has none."""
    return status_text(line).try_cast("int")


def content_size(line: Column | str) -> Column:
    """Response size as bigint, NULL when absent or '-'."""
    return size_text(line).try_cast("bigint")


def bracket_time_text(line: Column | str) -> Column:
    """``dd/Mon/yyyy:HH:mm:ss`` of the bracketed time field, '' if there is none."""
    return F.regexp_extract(_col(line), BRACKET_TIME_PATTERN, 1)


def plain_time_text(text: Column | str) -> Column:
    """``dd/Mon/yyyy:HH:mm:ss`` of a whole ``dd/Mon/yyyy:HH:mm:ss ±zzzz`` value."""
    return F.regexp_extract(_col(text), PLAIN_TIME_PATTERN, 1)


def clf_time_to_ts(text: Column | str) -> Column:
    """``dd/Mon/yyyy:HH:mm:ss`` text (as the extractors above give it) to ``timestamp_ntz``.

    NULL when it is '', the month is not a case-sensitive English
    abbreviation, or the parts do not form a real date and time (``31/Feb``,
    hour 24, second 60).  The text is used once, so a filter on the result
    that Spark moves into the scan does not repeat the pattern behind it.
    """
    iso = F.regexp_replace(_col(text), r"^(..)/(...)/(....):", "$3-$2-$1 ")
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        iso = F.replace(iso, F.lit(f"-{name}-"), F.lit(f"-{number:02}-"))
    return iso.try_cast("timestamp_ntz")


def bracket_ts(line: Column | str) -> Column:
    """Timestamp of the bracketed time field of a log line, offset ignored."""
    return clf_time_to_ts(bracket_time_text(line))


def plain_ts(text: Column | str) -> Column:
    """Timestamp of a whole ``dd/Mon/yyyy:HH:mm:ss ±zzzz`` value, offset ignored."""
    return clf_time_to_ts(plain_time_text(text))


def calendar_columns(ts: Column | str = "ts") -> list[Column]:
    """date, year, month, day, hour, minute, second and day_of_week of a timestamp_ntz.

    All are NULL when the timestamp is NULL.  Nothing depends on the session
    time zone.
    """
    t = _col(ts)
    date = F.to_date(t)
    return [
        date.alias("date"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"),
        F.minute(t).alias("minute"),
        F.second(t).alias("second"),
        weekday_name(date).alias("day_of_week"),
    ]
