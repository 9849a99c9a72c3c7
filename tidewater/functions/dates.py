"""Date rules: integer dates, future-date removal and month buckets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_date(c: Column | str) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    The value must spell exactly eight characters in decimal (a minus sign
    counts) and be a real calendar date; anything else, including NULL, gives
    NULL rather than an error.

    The date is assembled with integer arithmetic and checked against the
    length of its month, which avoids parsing text and the cost of failed
    parses on dirty values.
    """
    v = _col(c).cast("long")
    eight = (v >= 10_000_000) & (v <= 99_999_999)
    year = F.floor(v / 10_000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    first = F.when(eight & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    month_days = F.dayofmonth(F.last_day(first))
    return F.when((day >= 1) & (day <= month_days), F.date_add(first, day - 1))


def null_if_after(c: Column | str, as_of: _dt.date | str) -> Column:
    """NULL for dates later than ``as_of``; other values, however old, stay."""
    c = _col(c)
    limit = F.lit(as_of).cast("date")
    return F.when(c <= limit, c)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(_col(c), "month")
