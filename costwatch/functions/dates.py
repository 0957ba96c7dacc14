"""Date helpers: whole-day differences and month starts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(d: _dt.date) -> Column:
    return F.lit(d).cast("date")


def days_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole days, as an int; NULL if either is NULL."""
    return F.datediff(later, earlier)


def months_before(d: _dt.date, months: int) -> _dt.date:
    """The first day of the month ``months`` before that of ``d``."""
    n = d.year * 12 + d.month - 1 - months
    return _dt.date(n // 12, n % 12 + 1, 1)


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")
