"""Calendar expressions: week and month starts, weekday names and model calendar features."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | _dt.date) -> Column:
    """A date literal; literals fold into the scan's pushed filters."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def week_start(c: Column | str) -> Column:
    """The Monday of the week holding the date; weeks run Monday to Sunday."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "week")


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, 'Monday' … 'Sunday'."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "EEEE")


def calendar_columns(date_col: str = "date") -> list[Column]:
    """Five calendar features: weekday (Monday 0), month, quarter, month-end and quarter-end flags."""
    d = F.col(date_col)
    dom = F.dayofmonth(d)
    return [
        F.weekday(d).cast("int").alias("day_of_week"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.when(dom > 25, 1).otherwise(0).cast("int").alias("is_month_end"),
        F.when((dom > 25) & (F.month(d) % 3 == 0), 1).otherwise(0).cast("int").alias("is_quarter_end"),
    ]


CALENDAR_FEATURES = ("day_of_week", "month", "quarter", "is_month_end", "is_quarter_end")
