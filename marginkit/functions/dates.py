"""Calendar helpers: report months are 'yyyy-MM' strings of zone-less timestamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_of(ts) -> Column:
    """Report month of a timestamp, e.g. '2026-06'; null stays null.

    Every line needs its month several times, and putting it together from numbers takes a
    fraction of the time of a date format, which is left for years of other than four digits.
    """
    year, month = F.year(_col(ts)), F.month(_col(ts)).cast("string")
    return F.when(year.between(1000, 9999), F.concat(year.cast("string"), F.lit("-"), F.lpad(month, 2, "0"))).otherwise(
        F.date_format(_col(ts), "yyyy-MM"))


def month_start(period) -> Column:
    """First day of a 'yyyy-MM' month as a date; null when not a month."""
    return F.to_date(F.try_to_timestamp(F.concat(_col(period), F.lit("-01")), F.lit("yyyy-MM-dd")))


def month_index(period) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    d = month_start(period)
    return F.year(d) * 12 + F.month(d) - 1


def month_label(period) -> Column:
    """English three-letter month name of a 'yyyy-MM' month, e.g. 'Jun'."""
    return F.date_format(month_start(period), "MMM")


def day_start(day) -> Column:
    """Midnight at the start of a day given as a date, a string or a Python date."""
    if isinstance(day, (_dt.date, _dt.datetime)):
        day = day.strftime("%Y-%m-%d")
    if isinstance(day, str):
        return F.to_timestamp_ntz(F.lit(day[:10]))
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))


def parse_period(value: str) -> _dt.date:
    """'yyyy-MM' to the first day of that month (a Python date)."""
    year, month = value.split("-")[:2]
    return _dt.date(int(year), int(month), 1)


def next_month(day: _dt.date) -> _dt.date:
    return _dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
