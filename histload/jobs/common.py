"""Shared pieces of the jobs: feed readers and default parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from histload.session import unique_name
from histload.sources.feeds import business_dates, read_feed

# Default parameters of the jobs (business dates inside the feeds' span).
DAY = dt.date(2024, 2, 1)
RERUN_DAY = dt.date(2024, 2, 15)
AS_OF_DAY = dt.date(2024, 2, 20)
TABLE_AS_OF_DAY = dt.date(2024, 2, 10)
EXTRACT_DAY = dt.date(2024, 2, 5)
SNAPSHOT_RERUN_DAY = dt.date(2024, 2, 12)
FIRST_DAY = dt.date(2024, 1, 1)


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "account_txns")


def accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "accounts")


def extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "account_extracts")


def calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "load_calendar")


def calendar_dates(spark: SparkSession, base_dir: str, up_to: dt.date | None = None) -> list[dt.date]:
    return business_dates(calendar(spark, base_dir), up_to)


def fresh_table(purpose: str) -> str:
    return unique_name(f"histload_{purpose}")
