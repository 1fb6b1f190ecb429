"""The daily entry point: everything one business date runs.

1. the transaction load;
2. the type-2 account load of the versions by the date they take effect;
3. the account snapshot of the weekly extracts.

Each load has a log of the dates it has run. It first finishes what an earlier
run left half-done, then runs every date up to the given one that its log
lacks, in order. A retried date changes nothing, and no date is passed over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.operators import scd2
from histload.plans import incremental
from histload.plans.scd2_load import catch_up_scd2
from histload.plans.snapshot_load import catch_up_snapshot

LOADS = ("transactions", "account_history", "account_snapshot")


def run_business_date(
    spark: SparkSession,
    day: dt.date,
    transactions: DataFrame,
    accounts: DataFrame,
    extracts: DataFrame,
    calendar: DataFrame,
    fact_table: str,
    scd2_table: str,
    snapshot_table: str,
    loads: Sequence[str] = LOADS,
    fmt: str = "parquet",
    location: str | None = None,
) -> None:
    """Bring the tables of ``loads`` up to ``day``; the others stay as they are.
    New tables are created as ``fmt``, each in a folder of its name below ``location``."""
    place = lambda table: {"fmt": fmt, "location": location and f"{location.rstrip('/')}/{table}"}
    unknown = set(loads) - set(LOADS)
    if unknown:
        raise ValueError(f"no such load: {sorted(unknown)}; there are {LOADS}")
    known = calendar.where(F.col("business_date") <= F.lit(day)).select("business_date", "has_extract").collect()
    dates = sorted(r.business_date for r in known)
    if "transactions" in loads:
        incremental.load_transactions(spark, transactions, fact_table, dates, **place(fact_table))
    if "account_history" in loads:
        catch_up_scd2(spark, scd2_table, scd2.clean_versions(accounts), dates, **place(scd2_table))
    if "account_snapshot" in loads:
        extract_days = sorted(r.business_date for r in known if r.has_extract)
        catch_up_snapshot(spark, snapshot_table, extracts, extract_days, **place(snapshot_table))
