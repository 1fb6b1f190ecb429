"""Jobs of the weekly account snapshot: first run, full loads with and
without hard deletes, single runs, reruns, checks and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.functions.dates import loaded_on
from histload.jobs import common
from histload.jobs.accounts import scd2_history
from histload.operators import history as hist
from histload.operators import quality, snapshot
from histload.plans import snapshot_load
from histload.sources import tables
from histload.sources.feeds import distinct_days

SNAPSHOT_TABLE = snapshot_load.SNAPSHOT_TABLE


def extract_days(spark: SparkSession, base_dir: str) -> list[dt.date]:
    """The extract days: distinct dates of the extracts' arrival."""
    return distinct_days(common.extracts(spark, base_dir))


def snapshot_history(spark: SparkSession, base_dir: str, before: dt.date | None = None, hard_deletes: bool = True) -> DataFrame:
    """The snapshot after every extract day (before ``before``), as a
    DataFrame computed in one pass."""
    ex = common.extracts(spark, base_dir)
    days = [d for d in distinct_days(ex) if before is None or d < before]
    batches = snapshot.extract_batches(ex).where(F.col(snapshot.DAY).isin(days))
    return snapshot.replay(batches, days, hard_deletes=hard_deletes)


def snapshot_initial(spark: SparkSession, base_dir: str) -> DataFrame:
    """First run: the first extract stored with the four snapshot columns,
    as a new history table in schema ``dbt_snapshots``."""
    ex = common.extracts(spark, base_dir)
    table = f"dbt_snapshots.{common.fresh_table('snapshot_accounts')}"
    first = snapshot.extract_batch(ex, distinct_days(ex)[0])
    return snapshot_load.load_snapshot(spark, table, first, distinct_days(ex)[0])


def accounts_snapshot_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot over every weekly extract, each run dated by its extract
    day, written as ``dbt_snapshots.snapshot_accounts``."""
    ex = common.extracts(spark, base_dir)
    return snapshot_load.rebuild_snapshot(spark, SNAPSHOT_TABLE, ex, distinct_days(ex))


def accounts_snapshot_keep_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot with hard deletes off: missing accounts stay open."""
    ex = common.extracts(spark, base_dir)
    table = f"dbt_snapshots.{common.fresh_table('snapshot_keep_missing')}"
    return snapshot_load.rebuild_snapshot(spark, table, ex, distinct_days(ex), hard_deletes=False)


#: Which of a transaction's rows of one day counts: the greatest of these, in this order.
TRANSACTION_ORDER = ("start_time", "load_timestamp", "amount", "description")


def snapshot_run_ts_from_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly account snapshot with missing accounts closed on the date their
    run really started, taken from the run calendar. Extracts of days that are not
    in the calendar have no run."""
    started = {r["business_date"]: r["run_ts"] for r in common.calendar(spark, base_dir).collect()}  # a row for each day
    ex = common.extracts(spark, base_dir)
    days = [d for d in distinct_days(ex) if d in started]
    table = f"dbt_snapshots.{common.fresh_table('snapshot_by_run')}"
    return snapshot_load.rebuild_snapshot(spark, table, ex, days, run_dates=[started[d] for d in days])


def transactions_snapshot_history(spark: SparkSession, base_dir: str, fmt: str = "parquet", location: str | None = None) -> DataFrame:
    """Every transaction before and after its corrections: the snapshot of the raw
    deliveries, one run for each load day. A day is no full extract, so missing
    transactions stay open. Rows without an id or a start time are left out."""
    raw = common.transactions(spark, base_dir).where("transaction_id is not null and start_time is not null")
    table = f"dbt_snapshots.{common.fresh_table('snapshot_transactions')}"
    return snapshot_load.rebuild_snapshot(
        spark, table, raw, distinct_days(raw), hard_deletes=False, key="transaction_id", updated_at="start_time", order=TRANSACTION_ORDER, fmt=fmt, location=location
    )


def _table_through(spark: SparkSession, base_dir: str, before: dt.date | None) -> str:
    ex = common.extracts(spark, base_dir)
    days = [d for d in distinct_days(ex) if before is None or d < before]
    table = f"dbt_snapshots.{common.fresh_table('snapshot_accounts')}"
    snapshot_load.rebuild_snapshot(spark, table, ex, days)
    return table


def accounts_snapshot_rerun_day(spark: SparkSession, base_dir: str, day: dt.date = common.SNAPSHOT_RERUN_DAY) -> DataFrame:
    """Run extract ``day`` again against the finished snapshot."""
    table = _table_through(spark, base_dir, None)
    batch = snapshot.extract_batch(common.extracts(spark, base_dir), day)
    return snapshot_load.load_snapshot(spark, table, batch, day)


def snapshot_merge_day(spark: SparkSession, base_dir: str, day: dt.date = common.EXTRACT_DAY) -> DataFrame:
    """One snapshot run for extract ``day`` against the earlier extracts'
    history."""
    table = _table_through(spark, base_dir, day)
    batch = snapshot.extract_batch(common.extracts(spark, base_dir), day)
    return snapshot_load.load_snapshot(spark, table, batch, day)


def classify_changes(spark: SparkSession, base_dir: str, day: dt.date = common.EXTRACT_DAY) -> DataFrame:
    """Each account of extract ``day`` labelled new, changed, unchanged or
    missing against the snapshot's open rows."""
    target = snapshot_history(spark, base_dir, before=day)
    batch = snapshot.extract_batch(common.extracts(spark, base_dir), day)
    return snapshot.classify_changes(target, batch)


def snapshot_hard_delete_close(spark: SparkSession, base_dir: str, day: dt.date = common.EXTRACT_DAY) -> DataFrame:
    """Open rows extract ``day`` closes because their account is missing."""
    target = snapshot_history(spark, base_dir, before=day)
    batch = loaded_on(common.extracts(spark, base_dir), day).where(F.col("account_id").isNotNull())
    return snapshot.hard_delete_closes(target, batch, day)


def snapshot_batch_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL or repeated account keys within each extract."""
    return quality.batch_key_check(common.extracts(spark, base_dir))


def snapshot_as_of_time(spark: SparkSession, base_dir: str, day: dt.date = common.AS_OF_DAY) -> DataFrame:
    """Each account as the snapshot saw it on ``day`` (half-open intervals)."""
    return hist.snapshot_as_of(snapshot_history(spark, base_dir), day)


def accounts_closed_as_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with no open snapshot row after the last extract."""
    return snapshot.closed_keys(snapshot_history(spark, base_dir))


def accounts_returned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts closed as missing that came back in a later extract."""
    ex = common.extracts(spark, base_dir)
    return snapshot.returns(snapshot.extract_batches(ex), distinct_days(ex))


def snapshot_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract day: new or returning, changed, unchanged and closed
    accounts, and the table size after the run."""
    ex = common.extracts(spark, base_dir)
    return snapshot.run_counts(spark, snapshot.extract_batches(ex), distinct_days(ex))


def cached_account_table(spark: SparkSession, base_dir: str, name: str = "latest_account_extract") -> DataFrame:
    """The latest extract registered under ``name`` and held in memory."""
    ex = common.extracts(spark, base_dir)
    latest = loaded_on(ex, distinct_days(ex)[-1])
    tables.cache_table(spark, latest, name)
    return spark.table(name)


def current_state_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts open in the type-2 history or the snapshot: where each is
    open, and whether the two addresses agree."""
    s = scd2_history(spark, base_dir)
    s = s.where((F.col("dbt_valid_to") == F.lit(dt.date(9999, 12, 31))) & F.col("account_id").isNotNull())
    n = snapshot_history(spark, base_dir)
    n = n.where(F.col("dbt_valid_to").isNull() & F.col("account_id").isNotNull())
    a = s.select(F.col("account_id").alias("__a"), F.col("address").alias("__aa"), F.col("dbt_valid_from").alias("scd2_from"))
    b = n.select(F.col("account_id").alias("__b"), F.col("address").alias("__ba"), F.col("dbt_valid_from").alias("snapshot_from"))
    j = a.join(b, a["__a"] == b["__b"], "full_outer")
    both = F.col("__a").isNotNull() & F.col("__b").isNotNull()
    return j.select(
        F.coalesce("__a", "__b").alias("account_id"),
        F.col("__a").isNotNull().alias("in_scd2"),
        F.col("__b").isNotNull().alias("in_snapshot"),
        F.when(both, F.col("__aa").eqNullSafe(F.col("__ba"))).alias("same_address"),
        "scd2_from",
        "snapshot_from",
    )


# DuckDB statements of the same results over the raw tables; the tests
# compare the jobs with them.
_CLEAN_BATCH_ORDER = (
    "start_date DESC NULLS LAST, load_timestamp DESC NULLS LAST, address DESC NULLS LAST, "
    "first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, mobile DESC NULLS LAST, "
    "end_date DESC NULLS LAST"
)

RESULT_SQL = {
    "snapshot_initial": f"""
WITH e AS (SELECT * FROM account_extracts WHERE account_id IS NOT NULL
           AND CAST(load_timestamp AS DATE) = (SELECT min(CAST(load_timestamp AS DATE)) FROM account_extracts)),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY {_CLEAN_BATCH_ORDER}) AS rn
      FROM e) WHERE rn = 1)
SELECT *, md5(CAST(account_id AS VARCHAR) || '|' || strftime(start_date, '%Y-%m-%d')) AS dbt_scd_id,
       start_date AS dbt_updated_at, start_date AS dbt_valid_from, CAST(NULL AS DATE) AS dbt_valid_to FROM b""",
    "transactions_snapshot_history": """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, CAST(load_timestamp AS DATE)
    ORDER BY start_time DESC, load_timestamp DESC, amount DESC NULLS LAST, description DESC NULLS LAST, account_id DESC NULLS LAST,
             transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, end_time DESC NULLS LAST, delete_flag DESC) AS rn
  FROM account_txns WHERE transaction_id IS NOT NULL AND start_time IS NOT NULL),
earlier AS (
  SELECT * EXCLUDE (rn), max(start_time) OVER (PARTITION BY transaction_id ORDER BY CAST(load_timestamp AS DATE)
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM ranked WHERE rn = 1)
SELECT * EXCLUDE (newest), md5(CAST(transaction_id AS VARCHAR) || '|' || CAST(start_time AS VARCHAR)) AS dbt_scd_id,
       start_time AS dbt_updated_at, start_time AS dbt_valid_from,
       lead(start_time) OVER (PARTITION BY transaction_id ORDER BY start_time) AS dbt_valid_to
FROM earlier WHERE newest IS NULL OR start_time > newest""",
    "snapshot_batch_key_check": """
SELECT CAST(load_timestamp AS DATE) AS load_day, account_id, count(*) AS rows,
       count(DISTINCT (account_id, first_name, last_name, address, email, mobile, start_date, end_date, load_timestamp))
         AS distinct_rows
FROM account_extracts GROUP BY ALL HAVING account_id IS NULL OR count(*) > 1""",
    "cached_account_table": """
SELECT * FROM account_extracts
WHERE CAST(load_timestamp AS DATE) = (SELECT max(CAST(load_timestamp AS DATE)) FROM account_extracts)""",
}
