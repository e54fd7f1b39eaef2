"""Calendar periods, month ranges and their labels.

Reports group by a calendar bucket (the first day of the year or month, or the
day itself) and label it afterwards without zero padding: ``2013``, ``2013-1``,
``2013-1-5``. Grouping by the date keeps the key compact and lets labels sort
by their real order where needed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("year", "month", "day")


def check_period(period: str) -> str:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, got {period!r}")
    return period


def bucket(date: Column, period: str) -> Column:
    """First day of the period that holds ``date``."""
    check_period(period)
    if period == "day":
        return date
    return F.trunc(date, period)


def label(bucket_date: Column, period: str) -> Column:
    """Unpadded label of a period bucket."""
    check_period(period)
    parts = [F.year(bucket_date)]
    if period in ("month", "day"):
        parts.append(F.month(bucket_date))
    if period == "day":
        parts.append(F.dayofmonth(bucket_date))
    return F.concat_ws("-", *[p.cast("string") for p in parts])


def month_ordinal(year: int, month: int) -> int:
    """Months since year 0; month numbers outside 1-12 roll over."""
    return year * 12 + (month - 1)


def month_start(ordinal: int) -> _dt.date:
    return _dt.date(ordinal // 12, ordinal % 12 + 1, 1)


def parse_month(text: str) -> _dt.date:
    """First day of a ``YYYY-MM`` month; parts after the second are ignored.

    Month numbers outside 1-12 roll over by ``year * 12 + month``, so
    ``2013-13`` is January 2014.
    """
    parts = text.split("-")
    if len(parts) < 2 or not parts[0].isdigit() or not parts[1].isdigit():
        raise ValueError(f"month must look like YYYY-MM, got {text!r}")
    return month_start(month_ordinal(int(parts[0]), int(parts[1])))


def add_months(day: _dt.date, months: int) -> _dt.date:
    return month_start(month_ordinal(day.year, day.month) + months)


def in_month_range(date: Column, first_month: _dt.date, last_month: _dt.date) -> Column:
    """True when the month of ``date`` lies in ``[first_month, last_month]``."""
    return (date >= F.lit(first_month)) & (date < F.lit(add_months(last_month, 1)))


def months_between_inclusive(first_month: _dt.date, last_month: _dt.date) -> int:
    return month_ordinal(last_month.year, last_month.month) - month_ordinal(first_month.year, first_month.month) + 1


def period_count_bound(first_month: _dt.date, last_month: _dt.date, period: str) -> int:
    """Upper bound on the number of periods a month range can hold."""
    months = max(months_between_inclusive(first_month, last_month), 0)
    return {"year": months // 12 + 2, "month": months, "day": months * 31}[check_period(period)]
