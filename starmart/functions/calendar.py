"""Calendar attributes of a sale date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(c: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(c))


def weekend_flag(c: Column | str) -> Column:
    """1 on Saturday or Sunday, 0 otherwise, NULL for NULL."""
    return day_of_week(c).isin(1, 7).cast("int")


def week_start(c: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_trunc("week", _col(c)).cast("date")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number, 1-53."""
    return F.weekofyear(_col(c))


def iso_year(c: Column | str) -> Column:
    """ISO week-numbering year: the year of the Thursday of the date's week."""
    return F.year(F.date_add(week_start(c), 3))


def calendar_columns(c: Column | str) -> dict[str, Column]:
    """weekend, year, month and quarter of a date, as 32-bit ints."""
    c = _col(c)
    return {
        "weekend": weekend_flag(c),
        "year": F.year(c).cast("int"),
        "month": F.month(c).cast("int"),
        "quarter": F.quarter(c).cast("int"),
    }
