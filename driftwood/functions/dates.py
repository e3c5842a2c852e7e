"""Date and time parsing with the strict rules of the readings feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earliest and latest calendar dates a nanosecond timestamp can hold; dates
# outside are treated as invalid, as the feed's original tooling did.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_TIME_TEXT = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def parse_strict_date(text: Column) -> Column:
    """Date from ``yyyy-M-d`` text; NULL for any other shape, impossible dates
    and dates outside the representable range."""
    parsed = F.try_to_date(text, "yyyy-M-d")
    ok = text.rlike(_DATE_TEXT) & parsed.between(F.lit(MIN_DATE).cast("date"),
                                                  F.lit(MAX_DATE).cast("date"))
    return F.when(ok, parsed)


def date_parts(date: Column) -> list[Column]:
    """Year, month and day of a date as long columns."""
    return [F.year(date).cast("long").alias("year"),
            F.month(date).cast("long").alias("month"),
            F.dayofmonth(date).cast("long").alias("day")]


def seconds_of_day(time_text: Column) -> Column:
    """Seconds since midnight for ``H:mm``, ``HH:mm``, ``H:mm:ss`` or
    ``HH:mm:ss``; NULL when unreadable or out of range (hour 0-23, minute
    and second 0-59).

    One match decides and plain text functions take the parts: the expression is
    evaluated for every reading, often several times, and a timestamp parser
    would take most of a scan's time.
    """
    hour = F.substring_index(time_text, ":", 1)
    minute = F.substring_index(F.substring_index(time_text, ":", 2), ":", -1)
    second = F.when(F.length(time_text) > 5, F.substring(time_text, -2, 2)).otherwise("0")
    return F.when(time_text.rlike(_TIME_TEXT), hour.try_cast("int") * 3600 + minute.try_cast("int") * 60 + second.try_cast("int"))


def event_time(date: Column, time_text: Column) -> Column:
    """Reading time: a date plus an hour text, as a UTC timestamp."""
    secs = seconds_of_day(time_text)
    # Day number times 86400 keeps the result independent of the session zone.
    base = F.unix_date(date).cast("long") * 86400
    return F.when(date.isNotNull() & secs.isNotNull(),
                  F.timestamp_seconds(base + secs))
