"""Reporting periods derived from an as-of date.

All bounds are inclusive dates and weeks start on Monday.  Each period is a
pair of functions from the as-of ``Column`` to the first and last day of the
period, so every period can be evaluated per row without driver-side dates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = Callable[[Column], Column]

TODAY = "today"
TRAILING_WEEK = "trailing_week"
TRAILING_YEAR = "trailing_year"
YEAR_TO_DATE = "year_to_date"
PREVIOUS_WEEK = "previous_week"
PREVIOUS_MONTH = "previous_month"
PREVIOUS_YEAR = "previous_year"


def _week_start(d: Column) -> Column:
    return F.trunc(d, "week")


def _month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def _year_start(d: Column) -> Column:
    return F.trunc(d, "year")


# name -> (first day, last day), both inclusive.
PERIODS: dict[str, tuple[Bound, Bound]] = {
    TODAY: (lambda d: d, lambda d: d),
    TRAILING_WEEK: (lambda d: F.date_sub(d, 6), lambda d: d),
    # add_months clamps to the month end, so 29 February minus 12 months is
    # 28 February; the trailing year starts the day after that.
    TRAILING_YEAR: (lambda d: F.date_add(F.add_months(d, -12), 1), lambda d: d),
    YEAR_TO_DATE: (_year_start, lambda d: d),
    PREVIOUS_WEEK: (
        lambda d: F.date_sub(_week_start(d), 7),
        lambda d: F.date_sub(_week_start(d), 1),
    ),
    PREVIOUS_MONTH: (
        lambda d: F.add_months(_month_start(d), -1),
        lambda d: F.date_sub(_month_start(d), 1),
    ),
    PREVIOUS_YEAR: (
        lambda d: F.add_months(_year_start(d), -12),
        lambda d: F.date_sub(_year_start(d), 1),
    ),
}


def period_bounds(name: str, as_of: Column) -> tuple[Column, Column]:
    """First and last day of the named period for the given as-of date."""
    start, end = PERIODS[name]
    return start(as_of), end(as_of)


def since_period(since: str | Column) -> tuple[Bound, Bound]:
    """A period from a fixed first day up to the as-of date (empty when the
    first day lies after it)."""
    first = F.lit(since).cast("date") if isinstance(since, str) else since
    return (lambda d: first, lambda d: d)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return _week_start(d)


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return _month_start(d)


def utc_hour_start(ts: Column) -> Column:
    """Start of the whole UTC hour containing a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
