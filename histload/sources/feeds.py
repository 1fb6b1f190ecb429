"""Named scans of the raw feeds with their declared schemas.

Declaring the schema (rather than inferring it) pins the types the loads
rely on, in particular timestamps without zone, and fails fast on a feed
whose files drift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.schemas import FEEDS


def feed_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` (one of ``account_txns``, ``accounts``,
    ``account_extracts``, ``load_calendar``) below ``base_dir``."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(base_dir, name))


def business_dates(calendar: DataFrame, up_to: dt.date | None = None) -> list[dt.date]:
    """The calendar's business dates in order. The calendar is a control
    table with one row per run date, so its dates are a small bounded list."""
    cal = calendar.where(F.col("business_date").isNotNull())
    if up_to is not None:
        cal = cal.where(F.col("business_date") <= F.lit(up_to))
    return [r[0] for r in cal.select("business_date").distinct().orderBy("business_date").collect()]


def run_times(calendar: DataFrame) -> DataFrame:
    """(business_date, run_ts) of every calendar date."""
    return calendar.select("business_date", "run_ts").where(F.col("business_date").isNotNull())


def distinct_days(df: DataFrame, col: str = "load_timestamp") -> list[dt.date]:
    """Distinct dates of ``col``, in order. Used for extract days, which are
    bounded by the number of days in the feed's span."""
    rows = df.select(F.to_date(col).alias("d")).where(F.col("d").isNotNull()).distinct().orderBy("d").collect()
    return [r[0] for r in rows]
