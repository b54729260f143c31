"""Ticket date and time expressions, independent of the session time zone, locale and ANSI mode."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    expr,
    lit,
    lpad,
    minute,
    month,
    overlay,
    quarter,
    unix_date,
    weekofyear,
    when,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Ticket dates must match MM/dd/yyyy exactly; times must start with HHmm.
_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9]"


def parse_event_time(date: Column, time: Column) -> Column:
    """Parse a ticket's date and time as ``timestamp_ntz``; null if either is malformed or the date does not exist.

    Only the first four characters of the time are parsed, in 24-hour format: ``0400P`` is 04:00.
    Use :func:`apply_am_pm` to apply the AM/PM suffix.
    """
    # Unlike the try_ timestamp functions, this cast throws no internal exception on dates such as 30 February.
    date_str = concat_ws("-", date.substr(7, 4), date.substr(1, 2), date.substr(4, 2))
    time_str = concat_ws(":", time.substr(1, 2), time.substr(3, 2))
    timestamp = concat_ws(" ", date_str, time_str).try_cast("timestamp_ntz")
    return when(date.rlike(_DATE_PATTERN) & time.rlike(_TIME_PATTERN), timestamp)


def is_valid_date(date: Column) -> Column:
    """Return whether the string is a valid MM/dd/yyyy calendar date. The result is never null."""
    return parse_event_time(date, lit("0000")).isNotNull()


def apply_am_pm(event_time: Column, time: Column) -> Column:
    """Adjust the event time for the AM/PM suffix of ``time``: ``0400P`` is 16:00, ``1215A`` is 00:15."""
    suffix = time.substr(5, 1)
    hour = F.hour(event_time)
    twelve_hours = expr("INTERVAL 12 HOURS")
    return (
        when(suffix.isin("P", "p") & (hour < 12), event_time + twelve_hours)
        .when(suffix.isin("A", "a") & (hour == 12), event_time - twelve_hours)
        .otherwise(event_time)
    )


def in_24_hour_form(time: Column) -> Column:
    """Convert a time string to 24-hour format: ``0400P`` becomes ``1600P``. Invalid input is left unchanged."""
    hour = F.hour(apply_am_pm(parse_event_time(lit("01/01/1970"), time), time))
    return coalesce(overlay(time, lpad(hour.cast("string"), 2, "0"), 1), time)


def to_calendar_date(time: str) -> Column:
    """Cast a ``timestamp_ntz`` column to a date."""
    return col(time).cast("date")


def start_of_day(day: datetime.date) -> Column:
    """Return midnight at the start of ``day`` as ``timestamp_ntz``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def epoch_minutes(time: str) -> Column:
    """Return wall-clock minutes since 1970-01-01, for arithmetic on timestamps without a time zone."""
    return (
        unix_date(to_calendar_date(time)).cast("bigint") * (24 * 60)
        + F.hour(time) * 60
        + minute(time)
    )


def month_index(time: str) -> Column:
    """Return a sequential month index. Subtracting two indexes counts the month boundaries between them."""
    return year(time) * 12 + month(time)


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday index (0 = Monday)."""
    return lit(list(WEEKDAYS))[weekday]


def year_and_month(time: str) -> dict[str, Column]:
    """Return the ``year`` and ``month`` partition columns for tickets."""
    return {"year": year(time), "month": month(time)}


def calendar_attributes(time: str) -> dict[str, Column]:
    """Return the time dimension attributes. ``weekofyear`` is the ISO week; ``year`` is the calendar year."""
    return {
        "weekday": weekday_name(F.weekday(time)),
        "weekofyear": weekofyear(time),
        "hour": F.hour(time),
        "day": dayofmonth(time),
        "quarter": quarter(time),
        "month": month(time),
        "year": year(time),
    }
