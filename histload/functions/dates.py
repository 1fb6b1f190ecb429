"""Business-day predicates.

A row's *load day* is the date of its arrival timestamp. Filters are written
as half-open timestamp ranges on the raw column, not as ``to_date(col) = d``,
so that the Parquet reader and JDBC sources receive them as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Open-ended validity sentinel of the type-2 history.
END_OF_TIME = dt.date(9999, 12, 31)


def _ts(day: dt.date) -> Column:
    """A typed timestamp-without-zone literal at midnight of ``day``."""
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def day_bounds(day: dt.date) -> tuple[Column, Column]:
    return _ts(day), _ts(day + dt.timedelta(days=1))


def load_day(col: str = "load_timestamp") -> Column:
    return F.to_date(F.col(col))


def loaded_on(df: DataFrame, day: dt.date, col: str = "load_timestamp") -> DataFrame:
    """Rows whose ``col`` falls on ``day``: from midnight inclusive to the next
    midnight exclusive."""
    lo, hi = day_bounds(day)
    return df.where((F.col(col) >= lo) & (F.col(col) < hi))


def on_or_before_day(df: DataFrame, day: dt.date, col: str = "load_timestamp") -> DataFrame:
    """Rows whose ``col`` falls on ``day`` or earlier."""
    _, hi = day_bounds(day)
    return df.where(F.col(col) < hi)
