"""Continuous jobs, run over the feeds available now.

Given a table and a state folder, a job goes on where the last run with them
stopped. By default it starts anew, with both below the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histload.jobs import common
from histload.plans.snapshot_load import SNAPSHOT_TABLE
from histload.session import run_dir
from histload.sources.tables import create_schema_if_absent, target_exists
from histload.streaming import account_history, loads


#: Files of a feed in a micro-batch, so that a backlog does not become a single one.
FILES_AT_ONCE = 1000


def _warehouse_path(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def raw_transactions_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the raw transaction feed, exactly once, in a lake table
    partitioned by load day."""
    state = run_dir(spark, "ingest")
    path = _warehouse_path(spark, common.fresh_table("raw_transactions"))
    return loads.ingest_raw_transactions(spark, base_dir, path, f"{state}/checkpoint")


def late_transactions_by_load_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load day of the stream: rows, rows more than a week late, and the
    greatest lag in days."""
    state = run_dir(spark, "lateness")
    return loads.monitor_lateness(spark, base_dir, f"{state}/result", f"{state}/checkpoint")


def transactions_stream_delete_insert(spark: SparkSession, base_dir: str, table: str | None = None, state_dir: str | None = None) -> DataFrame:
    """The delete+insert load run continuously, one step per complete day."""
    table, state_dir = table or common.fresh_table("transactions"), state_dir or run_dir(spark, "fact-stream")
    return loads.delete_insert_stream(spark, base_dir, table, state_dir, ended=True, files_at_once=FILES_AT_ONCE)


def accounts_history_stream(spark: SparkSession, base_dir: str, table: str | None = None, state_dir: str | None = None) -> DataFrame:
    """The type-2 account history kept continuously from the change feed."""
    state = state_dir or run_dir(spark, "history-stream")
    table = table or common.fresh_table("accounts_history")
    return account_history.history_stream(spark, base_dir, table, f"{state}/aside", state, files_at_once=FILES_AT_ONCE)


def accounts_snapshot_stream(spark: SparkSession, base_dir: str, table: str | None = None, state_dir: str | None = None) -> DataFrame:
    """The weekly account snapshot run continuously, one run per complete
    extract day, into ``dbt_snapshots.snapshot_accounts``. A table of that
    name that this stream did not start is left alone, and the run writes a
    table beside it instead."""
    create_schema_if_absent(spark, "dbt_snapshots")
    if not table:
        taken = target_exists(spark, SNAPSHOT_TABLE)
        table = f"dbt_snapshots.{common.fresh_table('snapshot_accounts')}" if taken else SNAPSHOT_TABLE
    return loads.snapshot_stream(spark, base_dir, table, state_dir or run_dir(spark, "snapshot-stream"), ended=True, files_at_once=FILES_AT_ONCE)


# DuckDB statements of the same results over the raw tables; the tests
# compare the jobs with them.
RESULT_SQL = {
    "raw_transactions_stream_ingest": "SELECT *, CAST(load_timestamp AS DATE) AS load_day FROM account_txns",
    "late_transactions_by_load_day": """
SELECT CAST(load_timestamp AS DATE) AS load_day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(load_timestamp AS DATE) - CAST(transaction_date AS DATE) > 7) AS late_rows,
       CAST(max(CAST(load_timestamp AS DATE) - CAST(transaction_date AS DATE)) AS INTEGER) AS max_lag_days
FROM account_txns GROUP BY 1""",
    "transactions_stream_delete_insert": """
WITH r AS (SELECT *, CAST(load_timestamp AS DATE) AS run,
                  max(CAST(load_timestamp AS DATE)) OVER (PARTITION BY transaction_id) AS last_run FROM account_txns)
SELECT transaction_id, account_id, CAST(transaction_date AS DATE) AS transaction_date, amount,
       transaction_type, description, CAST(start_time AS DATE) AS start_time
FROM r WHERE transaction_id IS NULL OR run = last_run""",
}
