"""Calendar expressions shared by every weekly job.

A week is named by its Monday: the Monday on or before the calendar day of a
time, as a DATE.  All expressions are built-in Spark functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c: str | Column) -> Column:
    """Calendar day of a timestamp (time of day dropped)."""
    return F.to_date(col_of(c))


def week_of(c: str | Column) -> Column:
    """Monday on or before the calendar day of ``c``, as a DATE."""
    return F.trunc(F.to_date(col_of(c)), "week")


def monday_on_or_after(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=(7 - day.weekday()) % 7)


def week_cutoff_filter(ts: str | Column, since: dt.date) -> Column:
    """Rows whose week (Monday) is on or after ``since``.

    Written on the raw time so the comparison reaches the Parquet scan: the week
    is >= ``since`` exactly when the day is on or after the first Monday >= ``since``.
    """
    first = monday_on_or_after(since)
    return col_of(ts) >= F.lit(dt.datetime(first.year, first.month, first.day)).cast("timestamp_ntz")


def is_monday_midnight(ts: str | Column) -> Column:
    """True for a timestamp that is a Monday at 00:00:00."""
    c = col_of(ts)
    return (F.dayofweek(c) == 2) & (c == F.to_date(c).cast("timestamp_ntz"))


def day_distance(later: str | Column, earlier: str | Column) -> Column:
    """Whole days between two dates."""
    return F.datediff(col_of(later), col_of(earlier))


def week_distance(later: str | Column, earlier: str | Column) -> Column:
    """Whole weeks between two times: whole days divided by 7, truncated toward zero."""
    micros = F.unix_micros(col_of(later).cast("timestamp")) - F.unix_micros(col_of(earlier).cast("timestamp"))
    days = F.floor(micros / F.lit(86_400_000_000))
    return (days / F.lit(7)).cast("int")


def month_of(c: str | Column) -> Column:
    return F.month(col_of(c))


def iso_week_of(c: str | Column) -> Column:
    """ISO-8601 week number, 1-53 (2024-12-30 is week 1)."""
    return F.weekofyear(col_of(c))


def quarter_of(c: str | Column) -> Column:
    return F.quarter(col_of(c))


def years_before(day: dt.date | str, years: int) -> dt.date:
    """Subtract calendar years; 29 February becomes 28 February in a common year."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    year = day.year - years
    last = calendar.monthrange(year, day.month)[1]
    return dt.date(year, day.month, min(day.day, last))


def as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def date_lit(day: dt.date | str) -> Column:
    return F.lit(as_date(day))


def timestamp_lit(day: dt.date | str) -> Column:
    d = as_date(day)
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")
