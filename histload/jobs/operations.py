"""Operational jobs: feed profiling, the daily entry point and the backfill
of versions that arrived after their date's run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.jobs import common
from histload.operators import quality, scd2
from histload.plans import daily
from histload.schemas import scd2_columns
from histload.sources.tables import broadcast_if_small, target_exists


def source_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the three raw feeds: rows, NULLs, distinct values and
    empty strings, and per table the repeated rows."""
    out = None
    for name, df in (
        ("account_txns", common.transactions(spark, base_dir)),
        ("accounts", common.accounts(spark, base_dir)),
        ("account_extracts", common.extracts(spark, base_dir)),
    ):
        p = quality.column_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


#: What the bank's systems declare of their raw feeds.
DECLARED = (
    quality.Check("account_txns", "transaction_id", "not_null"),
    quality.Check("account_txns", "transaction_id", "unique"),
    quality.Check("account_txns", "transaction_type", "accepted_values", values=("credit", "debit")),
    quality.Check("account_txns", "account_id", "relationships", refers_to=("accounts", "account_id")),
    quality.Check("accounts", "account_id", "not_null"),
    quality.Check("accounts", "account_id", "unique"),
)


def source_declaration_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rows of the raw feeds break each of their declarations."""
    return quality.failing_rows({"account_txns": common.transactions(spark, base_dir), "accounts": common.accounts(spark, base_dir)}, DECLARED)


def _run_on_fresh_tables(spark: SparkSession, base_dir: str, day: dt.date, loads: Sequence[str], fmt: str = "parquet", location: str | None = None) -> list[tuple]:
    """Bring fresh tables up to the date before ``day``, then run ``loads`` for
    ``day``. Returns per load its name, its table and the table's rows before and after."""
    feeds = [f(spark, base_dir) for f in (common.transactions, common.accounts, common.extracts, common.calendar)]
    names = [common.fresh_table("transactions"), common.fresh_table("accounts_scd2"), f"dbt_snapshots.{common.fresh_table('snapshot_accounts')}"]
    rows = lambda: [spark.table(t).count() if target_exists(spark, t) else 0 for t in names]
    daily.run_business_date(spark, day - dt.timedelta(days=1), *feeds, *names, fmt=fmt, location=location)
    before = rows()
    daily.run_business_date(spark, day, *feeds, *names, loads, fmt, location)
    return list(zip(daily.LOADS, names, before, rows(), strict=True))


def daily_history_run(spark: SparkSession, base_dir: str, day: dt.date = common.EXTRACT_DAY) -> DataFrame:
    """Run one business date through the daily entry point, on tables that hold
    all dates before it; returns the table sizes after it."""
    ran = _run_on_fresh_tables(spark, base_dir, day, daily.LOADS)
    return spark.createDataFrame([(day, load, table, after) for load, table, _, after in ran], "business_date date, job string, table_name string, table_rows long")


def run_one_load(
    spark: SparkSession, base_dir: str, load: str = "transactions", day: dt.date = common.EXTRACT_DAY, fmt: str = "parquet", location: str | None = None
) -> DataFrame:
    """Run one of the three daily loads by itself for ``day``: the rows of each
    load's table before and after. The tables of the other two do not change.
    All are created as ``fmt``, below ``location`` if given."""
    ran = _run_on_fresh_tables(spark, base_dir, day, [load], fmt, location)
    return spark.createDataFrame([(name, before, after) for name, _, before, after in ran], "load string, rows_before long, rows_after long")


def accounts_scd2_late_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the versions that arrived after their effective date's run into
    the history the daily runs built, by running those dates again in order
    with the plain merge (no stale-row guard, no cardinality guard). A rerun
    takes every version of its date, also those loaded before.

    Versions older than their account's open row are appended as second
    open rows: this shows the damage an unguarded backfill does, which
    ``scd2_history_integrity``-style checks then report."""
    accts = common.accounts(spark, base_dir)
    runs = common.calendar(spark, base_dir).select(F.col("business_date").alias("start_date"), "run_ts")
    tagged = accts.join(broadcast_if_small(runs), "start_date")
    on_time = tagged.where(F.col("load_timestamp") <= F.col("run_ts"))
    late_dates = tagged.where(F.col("load_timestamp") > F.col("run_ts")).select("start_date").distinct()
    history = scd2.history_from_versions(scd2.clean_versions(on_time)).select(*scd2_columns())
    batches = scd2.clean_versions(accts.join(late_dates, "start_date", "left_semi"))
    return scd2.merge_dates_in_order(history, scd2.stamp(batches))


SOURCE_DECLARATION_CHECKS_SQL = """
SELECT 'account_txns' AS table_name, 'transaction_id' AS column_name, 'not_null' AS rule, count(*) AS failing_rows FROM account_txns WHERE transaction_id IS NULL
UNION ALL SELECT 'accounts', 'account_id', 'not_null', count(*) FROM accounts WHERE account_id IS NULL
UNION ALL SELECT 'account_txns', 'transaction_id', 'unique', count(*) FROM account_txns
  WHERE transaction_id IN (SELECT transaction_id FROM account_txns GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'accounts', 'account_id', 'unique', count(*) FROM accounts WHERE account_id IN (SELECT account_id FROM accounts GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'account_txns', 'transaction_type', 'accepted_values', count(*) FROM account_txns WHERE transaction_type NOT IN ('credit', 'debit')
UNION ALL SELECT 'account_txns', 'account_id', 'relationships', count(*) FROM account_txns t
  WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)"""


def _profile_sql() -> str:
    """DuckDB statement of the feed profile, one SELECT per feed column,
    generated from the declared feed schemas."""
    from pyspark.sql import types as T

    from histload.schemas import FEEDS

    parts = []
    for table in ("account_txns", "accounts", "account_extracts"):
        for f in FEEDS[table].fields:
            empty = f"count(*) FILTER (WHERE length({f.name}) = 0)" if isinstance(f.dataType, T.StringType) else "CAST(NULL AS BIGINT)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) - count({f.name}) AS nulls, count(DISTINCT {f.name}) AS distinct_values, "
                f"{empty} AS empty_strings, "
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


SOURCE_QUALITY_PROFILE_SQL = _profile_sql()
