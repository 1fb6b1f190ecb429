"""Jobs of the transaction fact table: batches, delete+insert steps, the
full calendar load and its restarts, and reports on the loaded table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.functions.dates import day_bounds, loaded_on
from histload.jobs import common
from histload.operators import quality, reconcile
from histload.operators import transactions as tx
from histload.plans import delivery_log, incremental
from histload.session import shared_dir
from histload.sources import tables


def _before(raw: DataFrame, day: dt.date) -> DataFrame:
    lo, _ = day_bounds(day)
    return tx.project_transactions(raw.where(F.col("load_timestamp") < lo))


def load_day_batch(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """The daily batch of the incremental load: rows that arrived on ``day``,
    projected to the fact table's seven columns."""
    return tx.load_day_batch(common.transactions(spark, base_dir), day)


def stage_batch(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """Freeze ``day``'s batch in a staging table (replacing a leftover one)
    and return the rows read back from it; the staging table is dropped
    afterwards, also on failure."""
    batch = tx.load_day_batch(common.transactions(spark, base_dir), day)
    shared_dir(spark)
    with tables.staged(spark, batch, name="stg_transactions_batch") as frozen:
        return frozen.checkpoint(eager=True)


def delete_by_key(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """The delete half of delete+insert: rows loaded before ``day`` whose
    key is not in ``day``'s batch."""
    raw = common.transactions(spark, base_dir)
    return tx.delete_by_key(_before(raw, day), tx.load_day_batch(raw, day))


def touched_partitions(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """Partitions ``day``'s delete+insert must rewrite, with row counts
    before and after, and whether the step empties them."""
    raw = common.transactions(spark, base_dir)
    return tx.touched_partitions(_before(raw, day), tx.load_day_batch(raw, day))


def transactions_delete_insert_day(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """Load everything that arrived before ``day`` into a new table, then run
    ``day``'s delete+insert step, rewriting only the partitions it touches."""
    raw = common.transactions(spark, base_dir)
    table = common.fresh_table("transactions")
    return incremental.load_transactions(spark, raw, table, [day - dt.timedelta(days=1), day])


def append_by_name(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """Append ``day``'s batch, with its columns in another order, to a table
    of the rows loaded before it, matching columns by name."""
    raw = common.transactions(spark, base_dir)
    table = common.fresh_table("transactions_append")
    tables.write_table(spark, _before(raw, day), table)
    batch = tx.load_day_batch(raw, day)
    tables.append_by_name(spark, table, batch.select(*reversed(batch.columns)))
    return spark.table(table)


def transactions_first_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """First run: create the partitioned table and write the whole projected
    source into it in one load."""
    table = common.fresh_table("transactions")
    return incremental.first_load(spark, common.transactions(spark, base_dir), table)


def create_fact_table_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the empty fact table, fill it with a first load, then run the
    create again: the existing table and its rows stay as they are."""
    table = common.fresh_table("transactions")
    incremental.create_fact_table(spark, table)
    incremental.first_load(spark, common.transactions(spark, base_dir), table)
    incremental.create_fact_table(spark, table)
    return spark.table(table).select(*tx.FACT_COLUMNS)


def transactions_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily load over the whole calendar: a first load on the first
    date, then delete+insert of every later date's arrivals."""
    table = common.fresh_table("transactions")
    dates = common.calendar_dates(spark, base_dir)
    return incremental.load_transactions(spark, common.transactions(spark, base_dir), table, dates)


def transactions_table_as_of(spark: SparkSession, base_dir: str, day: dt.date = common.TABLE_AS_OF_DAY) -> DataFrame:
    """The fact table as it stood after the run of business date ``day``."""
    dates = common.calendar_dates(spark, base_dir, up_to=day)
    return tx.table_after(common.transactions(spark, base_dir), dates)


def transactions_replay_day(spark: SparkSession, base_dir: str, day: dt.date = common.RERUN_DAY) -> DataFrame:
    """Run business date ``day`` again after the full load: its keys go back
    to the rows delivered that day, and its NULL-key rows appear twice."""
    raw = common.transactions(spark, base_dir)
    table = common.fresh_table("transactions")
    incremental.load_transactions(spark, raw, table, common.calendar_dates(spark, base_dir))
    return incremental.rerun_date(spark, raw, table, day)


def transactions_load_resume(
    spark: SparkSession, base_dir: str, stopped_after: dt.date = common.TABLE_AS_OF_DAY
) -> DataFrame:
    """Load through ``stopped_after``, stop while the next date has rewritten
    only some of its partitions, then restart the load over the whole
    calendar: the interrupted date is finished from its staged copy and the
    remaining dates follow."""
    raw = common.transactions(spark, base_dir)
    table = common.fresh_table("transactions")
    dates = common.calendar_dates(spark, base_dir)
    incremental.load_transactions(spark, raw, table, [d for d in dates if d <= stopped_after])
    nxt = min(d for d in dates if d > stopped_after)
    step = incremental.stage_step(spark, raw, table, [nxt], first=False)
    half = step.touched[: max(1, len(step.touched) // 2)]
    tables.apply_staged_partitions(spark, table, step.staging, "start_time", step.touched, only=half)
    return incremental.load_transactions(spark, raw, table, dates)


def transactions_withdraw_day(spark: SparkSession, base_dir: str, day: dt.date = common.RERUN_DAY) -> DataFrame:
    """After the full load, withdraw the faulty delivery of ``day``: its rows
    go, and the rows that they had replaced come back."""
    raw = common.transactions(spark, base_dir)
    table = common.fresh_table("transactions")
    incremental.load_transactions(spark, raw, table, common.calendar_dates(spark, base_dir))
    return incremental.withdraw_date(spark, raw, table, day)


def transactions_load_new_columns(spark: SparkSession, base_dir: str, since: dt.date = common.RERUN_DAY) -> DataFrame:
    """The daily load of a source that begins to deliver closing times and
    deletion flags on ``since``: the table gets both columns then, and rows
    loaded before have nulls there."""
    raw = common.transactions(spark, base_dir)
    table = common.fresh_table("transactions")
    dates = common.calendar_dates(spark, base_dir)
    new = ["end_time", "delete_flag"]
    incremental.load_transactions(spark, raw.drop(*new), table, [d for d in dates if d < since])
    return incremental.load_transactions(spark, raw, table, dates, new_columns=new)


def transactions_change_feed(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Which rows each business date's run added to the fact table and took
    out of it, kept in a table for consumers that follow it. Called again with
    the same ``table``, it adds only the dates that came since."""
    dates = common.calendar_dates(spark, base_dir)
    return incremental.publish_changes(spark, common.transactions(spark, base_dir), table or common.fresh_table("changes"), dates)


def transactions_merge_on_read(spark: SparkSession, base_dir: str, compacted: dt.date = common.TABLE_AS_OF_DAY) -> DataFrame:
    """The fact table kept as its deliveries: runs only append, and reading
    resolves them. Compacted after the run of ``compacted``."""
    raw = common.transactions(spark, base_dir)
    table = common.fresh_table("deliveries")
    dates = common.calendar_dates(spark, base_dir)
    delivery_log.append_runs(spark, raw, table, [d for d in dates if d <= compacted])
    delivery_log.compact(spark, table)
    delivery_log.append_runs(spark, raw, table, dates)
    return delivery_log.current(spark, table)


def daily_load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business date of the full load: batch rows and keys, rows
    replaced, new keys and table rows after the run."""
    dates = common.calendar_dates(spark, base_dir)
    return reconcile.load_reconciliation(common.transactions(spark, base_dir), common.calendar(spark, base_dir), dates)


def partition_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per start-date partition of the fully loaded table: rows, distinct
    keys, NULL keys and total amount."""
    dates = common.calendar_dates(spark, base_dir)
    return quality.partition_counts(tx.table_after(common.transactions(spark, base_dir), dates))


def transaction_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions delivered more than once with differences."""
    return quality.transaction_corrections(common.transactions(spark, base_dir))


def transactions_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivered row of every transaction id."""
    return quality.current_state(common.transactions(spark, base_dir))


def approx_daily_distinct_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load day: rows and an estimate of distinct accounts (1% standard
    error, comfortably inside a 5% bound)."""
    return quality.daily_distinct_accounts(common.transactions(spark, base_dir))


def transactions_deleted_still_loaded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose latest delivery marks them deleted but which the
    fully loaded fact table still holds: the load never reads the deletion
    flag, so source deletes do not reach the table. One row per such id,
    with the deleting delivery's arrival and the rows still loaded."""
    raw = common.transactions(spark, base_dir)
    dates = common.calendar_dates(spark, base_dir)
    deleted = quality.current_state(raw).where(F.col("delete_flag")).select(
        "transaction_id", F.col("load_timestamp").alias("deleted_at")
    )
    loaded = (
        tx.table_after(raw, dates)
        .where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("table_rows"))
    )
    return deleted.join(loaded, "transaction_id").select(
        "transaction_id", "deleted_at", F.col("table_rows").cast("bigint")
    )


# DuckDB statements that state the same results over the raw tables; the
# tests compare the jobs with them.
LOAD_DAY_BATCH_SQL = """
SELECT transaction_id, account_id, CAST(transaction_date AS DATE) AS transaction_date, amount,
       transaction_type, description, CAST(start_time AS DATE) AS start_time
FROM account_txns WHERE CAST(load_timestamp AS DATE) = DATE '2024-02-01'
"""

DELETE_BY_KEY_SQL = """
SELECT transaction_id, account_id, CAST(transaction_date AS DATE) AS transaction_date, amount,
       transaction_type, description, CAST(start_time AS DATE) AS start_time
FROM account_txns t
WHERE CAST(load_timestamp AS DATE) < DATE '2024-02-01'
  AND NOT EXISTS (SELECT 1 FROM account_txns b
                  WHERE CAST(b.load_timestamp AS DATE) = DATE '2024-02-01'
                    AND b.transaction_id = t.transaction_id)
"""

DELETE_INSERT_DAY_SQL = (
    DELETE_BY_KEY_SQL
    + """
UNION ALL
"""
    + LOAD_DAY_BATCH_SQL
)

TOUCHED_PARTITIONS_SQL = """
WITH t AS (SELECT transaction_id, CAST(start_time AS DATE) AS start_time FROM account_txns
           WHERE CAST(load_timestamp AS DATE) < DATE '2024-02-01'),
     b AS (SELECT transaction_id, CAST(start_time AS DATE) AS start_time FROM account_txns
           WHERE CAST(load_timestamp AS DATE) = DATE '2024-02-01'),
     k AS (SELECT DISTINCT transaction_id FROM b WHERE transaction_id IS NOT NULL),
     before AS (SELECT start_time, count(*) AS rows_before,
                       count(*) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM k)) AS rows_deleted
                FROM t GROUP BY start_time),
     ins AS (SELECT start_time, count(*) AS rows_inserted FROM b GROUP BY start_time),
     j AS (SELECT coalesce(before.start_time, ins.start_time) AS start_time,
                  coalesce(rows_before, 0) AS rows_before, coalesce(rows_deleted, 0) AS rows_deleted,
                  coalesce(rows_inserted, 0) AS rows_inserted
           FROM before FULL OUTER JOIN ins ON before.start_time IS NOT DISTINCT FROM ins.start_time)
SELECT start_time, rows_before, rows_deleted, rows_inserted,
       rows_before - rows_deleted + rows_inserted AS rows_after,
       rows_before - rows_deleted + rows_inserted = 0 AS emptied
FROM j WHERE rows_deleted > 0 OR rows_inserted > 0
"""

APPEND_BY_NAME_SQL = """
SELECT transaction_id, account_id, CAST(transaction_date AS DATE) AS transaction_date, amount,
       transaction_type, description, CAST(start_time AS DATE) AS start_time
FROM account_txns WHERE CAST(load_timestamp AS DATE) <= DATE '2024-02-01'
"""

FIRST_LOAD_SQL = """
SELECT transaction_id, account_id, CAST(transaction_date AS DATE) AS transaction_date, amount,
       transaction_type, description, CAST(start_time AS DATE) AS start_time
FROM account_txns
"""


def _state_sql(last_day: str, source: str = "account_txns", more: str = "") -> str:
    """The fact table after the calendar's runs through ``last_day``, with ``more`` columns."""
    return f"""
WITH cal AS (SELECT min(business_date) AS d1 FROM load_calendar),
runs AS (
  SELECT a.*, greatest(CAST(a.load_timestamp AS DATE), cal.d1) AS run
  FROM {source} a, cal
  WHERE CAST(a.load_timestamp AS DATE) <= DATE '{last_day}'
    AND (CAST(a.load_timestamp AS DATE) <= cal.d1
         OR CAST(a.load_timestamp AS DATE) IN (SELECT business_date FROM load_calendar))),
ranked AS (SELECT *, max(run) OVER (PARTITION BY transaction_id) AS last_run FROM runs)
SELECT transaction_id, account_id, CAST(transaction_date AS DATE) AS transaction_date, amount,
       transaction_type, description, CAST(start_time AS DATE) AS start_time{more}
FROM ranked WHERE transaction_id IS NULL OR run = last_run
"""


INCREMENTAL_LOAD_SQL = _state_sql("2024-03-31")
TABLE_AS_OF_SQL = _state_sql("2024-02-10")
WITHDRAW_DAY_SQL = _state_sql(
    "2024-03-31", "(SELECT * FROM account_txns WHERE CAST(load_timestamp AS DATE) <> DATE '2024-02-15')"
)
LOAD_NEW_COLUMNS_SQL = _state_sql(
    "2024-03-31",
    more=""",
       CASE WHEN run >= DATE '2024-02-15' THEN end_time END AS end_time,
       CASE WHEN run >= DATE '2024-02-15' THEN delete_flag END AS delete_flag""",
)

CHANGE_FEED_SQL = """
WITH cal AS (SELECT min(business_date) AS d1, max(business_date) AS dn FROM load_calendar),
runs AS (
  SELECT greatest(CAST(load_timestamp AS DATE), d1) AS business_date, transaction_id, account_id,
         CAST(transaction_date AS DATE) AS transaction_date, amount, transaction_type, description,
         CAST(start_time AS DATE) AS start_time
  FROM account_txns, cal
  WHERE CAST(load_timestamp AS DATE) <= dn
    AND (CAST(load_timestamp AS DATE) <= d1
         OR CAST(load_timestamp AS DATE) IN (SELECT business_date FROM load_calendar))),
replaced AS (SELECT transaction_id, business_date,
                    lead(business_date) OVER (PARTITION BY transaction_id ORDER BY business_date) AS next
             FROM (SELECT DISTINCT transaction_id, business_date FROM runs WHERE transaction_id IS NOT NULL)),
signed AS (
  SELECT *, 1 AS n FROM runs
  UNION ALL
  SELECT r.* REPLACE (p.next AS business_date), -1
  FROM runs r JOIN replaced p USING (transaction_id, business_date) WHERE p.next IS NOT NULL)
SELECT business_date, transaction_id, account_id, transaction_date, amount, transaction_type, description, start_time,
       CAST(sum(n) AS BIGINT) AS change
FROM signed GROUP BY ALL HAVING sum(n) <> 0
"""

REPLAY_DAY_SQL = f"""
WITH loaded AS ({INCREMENTAL_LOAD_SQL}),
batch AS ({LOAD_DAY_BATCH_SQL.replace("2024-02-01", "2024-02-15")})
SELECT * FROM loaded
WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM batch WHERE transaction_id IS NOT NULL)
UNION ALL SELECT * FROM batch
"""

PARTITION_ROW_COUNTS_SQL = f"""
SELECT start_time, count(*) AS rows, count(DISTINCT transaction_id) AS distinct_keys,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_keys,
       CAST(sum(amount) AS DECIMAL(38,0)) AS total_amount
FROM ({INCREMENTAL_LOAD_SQL}) GROUP BY start_time
"""

DAILY_LOAD_RECONCILIATION_SQL = """
WITH cal AS (SELECT min(business_date) AS d1 FROM load_calendar),
runs AS (
  SELECT a.transaction_id, greatest(CAST(a.load_timestamp AS DATE), cal.d1) AS run
  FROM account_txns a, cal
  WHERE CAST(a.load_timestamp AS DATE) <= (SELECT max(business_date) FROM load_calendar)
    AND (CAST(a.load_timestamp AS DATE) <= cal.d1
         OR CAST(a.load_timestamp AS DATE) IN (SELECT business_date FROM load_calendar))),
per_key AS (SELECT transaction_id, run, count(*) AS n FROM runs WHERE transaction_id IS NOT NULL GROUP BY ALL),
lagged AS (SELECT *, lag(n) OVER (PARTITION BY transaction_id ORDER BY run) AS prev FROM per_key),
per_run AS (SELECT run, sum(n) AS keyed_rows, count(*) AS batch_keys, sum(coalesce(prev, 0)) AS replaced_rows,
                   count(*) FILTER (WHERE prev IS NULL) AS new_keys FROM lagged GROUP BY run),
nulls AS (SELECT run, count(*) AS null_rows FROM runs WHERE transaction_id IS NULL GROUP BY run),
j AS (SELECT c.business_date,
             CAST(coalesce(keyed_rows, 0) + coalesce(null_rows, 0) AS BIGINT) AS batch_rows,
             CAST(coalesce(batch_keys, 0) AS BIGINT) AS batch_keys,
             CAST(coalesce(replaced_rows, 0) AS BIGINT) AS replaced_rows,
             CAST(coalesce(new_keys, 0) AS BIGINT) AS new_keys
      FROM load_calendar c LEFT JOIN per_run p ON p.run = c.business_date
      LEFT JOIN nulls n ON n.run = c.business_date)
SELECT *, CAST(sum(batch_rows - replaced_rows) OVER (ORDER BY business_date) AS BIGINT) AS table_rows FROM j
"""

TRANSACTION_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_txns WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(*) AS deliveries, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load,
       arg_min_null(amount, (load_timestamp, amount IS NULL, -amount)) AS first_amount,
       arg_max_null(amount, (load_timestamp, amount IS NOT NULL, amount)) AS last_amount,
       count(DISTINCT CAST(start_time AS DATE)) AS partitions,
       count(DISTINCT CAST(start_time AS DATE)) > 1 AS moved,
       coalesce(bool_or(delete_flag), false) AS deleted
FROM d GROUP BY transaction_id HAVING count(*) > 1
"""

CURRENT_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY load_timestamp DESC NULLS LAST, start_time DESC NULLS LAST, amount DESC NULLS LAST,
               description DESC NULLS LAST, account_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
               transaction_type DESC NULLS LAST, end_time DESC NULLS LAST, delete_flag DESC NULLS LAST) AS rn
  FROM account_txns WHERE transaction_id IS NOT NULL) WHERE rn = 1
"""

DELETED_STILL_LOADED_SQL = f"""
WITH latest AS ({CURRENT_STATE_SQL}),
loaded AS (SELECT transaction_id, count(*) AS table_rows FROM ({INCREMENTAL_LOAD_SQL})
           WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT l.transaction_id, l.load_timestamp AS deleted_at, t.table_rows
FROM latest l JOIN loaded t USING (transaction_id) WHERE l.delete_flag
"""
