"""Jobs of the type-2 account history: batches, ids, the calendar load and
single merge steps, reruns, and questions asked of the history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.functions.ids import entity_id, version_id
from histload.jobs import common
from histload.jobs import transactions as tx_jobs
from histload.operators import history as hist
from histload.operators import quality, scd2
from histload.operators import transactions as tx
from histload.plans import scd2_load
from histload.schemas import ACCOUNT_PAYLOAD, scd2_columns
from histload.session import shared_dir
from histload.sources import tables

SCD2_COLUMNS = scd2_columns()


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned account versions: one per account and start date."""
    return scd2.clean_versions(common.accounts(spark, base_dir))


def scd2_history(spark: SparkSession, base_dir: str, before: dt.date | None = None) -> DataFrame:
    """The history the calendar load builds (through the dates before
    ``before``), as a DataFrame: one window per account, no table."""
    dates = common.calendar_dates(spark, base_dir)
    if before is not None:
        dates = [d for d in dates if d < before]
    versions = _versions(spark, base_dir).where(F.col("start_date").isin(dates))
    return scd2.history_from_versions(versions).select(*SCD2_COLUMNS)


def _day_batch(spark: SparkSession, base_dir: str, day: dt.date) -> DataFrame:
    return _versions(spark, base_dir).where(F.col("start_date") == F.lit(day))


def _raw_day_batch(spark: SparkSession, base_dir: str, day: dt.date) -> DataFrame:
    return scd2.stamp(scd2.effective_day_batch(common.accounts(spark, base_dir), day))


def effective_day_batch(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """Account versions taking effect on ``day``, whatever day they arrived."""
    return scd2.effective_day_batch(common.accounts(spark, base_dir), day)


def history_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity id (type-2 history) and version id (snapshot) of every
    distinct account version."""
    pairs = (
        common.accounts(spark, base_dir)
        .select("account_id", "start_date")
        .where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
        .distinct()
    )
    return pairs.select(
        "account_id",
        "start_date",
        entity_id("account_id").alias("entity_id"),
        version_id("account_id", "start_date").alias("version_id"),
    )


def scd2_initial(spark: SparkSession, base_dir: str, day: dt.date = common.FIRST_DAY) -> DataFrame:
    """Create a history table from ``day``'s account rows, every row open."""
    table = common.fresh_table("accounts_scd2")
    batch = scd2.effective_day_batch(common.accounts(spark, base_dir), day)
    return scd2_load.load_scd2(spark, table, batch)


def accounts_scd2_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type-2 account history loaded over every calendar date, written
    as a new table from a frozen copy of the dates' batches."""
    table = common.fresh_table("accounts_scd2")
    dates = common.calendar_dates(spark, base_dir)
    return scd2_load.load_scd2_dates(spark, table, _versions(spark, base_dir), dates)


def _history_table(spark: SparkSession, base_dir: str, before: dt.date | None = None) -> str:
    table = common.fresh_table("accounts_scd2")
    dates = common.calendar_dates(spark, base_dir)
    if before is not None:
        dates = [d for d in dates if d < before]
    scd2_load.load_scd2_dates(spark, table, _versions(spark, base_dir), dates)
    return table


def scd2_merge_day(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """One merge: the history of the dates before ``day`` takes ``day``'s
    batch; superseded open rows close the day before, the batch is appended."""
    table = _history_table(spark, base_dir, before=day)
    return scd2_load.load_scd2(spark, table, _day_batch(spark, base_dir, day)).select(*SCD2_COLUMNS)


def scd2_close_superseded(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """The close step of ``day``'s merge alone, inserting nothing."""
    shared_dir(spark)
    target = scd2_history(spark, base_dir, before=day).checkpoint()
    return scd2.close_superseded(target, scd2.stamp(_day_batch(spark, base_dir, day))).select(*SCD2_COLUMNS)


def scd2_newer_than_open(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """Raw batch rows of ``day`` strictly newer than an open version with
    the same id."""
    target = scd2_history(spark, base_dir, before=day)
    pairs = scd2.newer_than_open(_raw_day_batch(spark, base_dir, day), target)
    return pairs.select("account_id", "start_date", "address", "dbt_scd_id", "open_valid_from")


def scd2_merge_cardinality_check(spark: SparkSession, base_dir: str, day: dt.date = common.DAY) -> DataFrame:
    """Open versions that more than one newer raw batch row of ``day`` would
    close; any row here means the merge must stop before writing."""
    target = scd2_history(spark, base_dir, before=day)
    bad = scd2.multi_match_open_rows(_raw_day_batch(spark, base_dir, day), target)
    return bad.select("account_id", "dbt_valid_from", F.col("matches").cast("bigint"))


def scd2_current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The open version of every account."""
    return scd2.current_rows(scd2_history(spark, base_dir))


def _rerun(spark: SparkSession, base_dir: str, day: dt.date, skip_stale: bool) -> DataFrame:
    table = _history_table(spark, base_dir)
    return scd2_load.load_scd2(spark, table, _day_batch(spark, base_dir, day), skip_stale=skip_stale).select(*SCD2_COLUMNS)


def accounts_scd2_rerun_day(spark: SparkSession, base_dir: str, day: dt.date = common.RERUN_DAY) -> DataFrame:
    """Repeat ``day`` on the finished history as a naive retry would: nothing
    closes and the batch is appended again, damaging the history."""
    return _rerun(spark, base_dir, day, skip_stale=False)


def accounts_scd2_rerun_day_skip_stale(spark: SparkSession, base_dir: str, day: dt.date = common.RERUN_DAY) -> DataFrame:
    """Repeat ``day`` with stale rows skipped: the history stays as it was."""
    return _rerun(spark, base_dir, day, skip_stale=True)


def scd2_history_integrity(spark: SparkSession, base_dir: str, day: dt.date = common.RERUN_DAY) -> DataFrame:
    """Damage in the history after a naive rerun of ``day``: open rows other
    than one, overlaps, inverted intervals and gaps, per account."""
    shared_dir(spark)
    history = scd2_history(spark, base_dir).checkpoint()
    damaged = scd2.merge(history, scd2.stamp(_day_batch(spark, base_dir, day))).checkpoint()
    return hist.integrity(damaged)


def account_as_of_date(spark: SparkSession, base_dir: str, day: dt.date = common.AS_OF_DAY) -> DataFrame:
    """Each account's details on ``day``."""
    rows = hist.scd2_as_of(scd2_history(spark, base_dir), day)
    return rows.select(*ACCOUNT_PAYLOAD[:6], F.col("dbt_valid_from").alias("valid_from"))


def account_address_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's address on every business date from its first version."""
    dates = common.calendar_dates(spark, base_dir)
    rows = hist.by_business_day(scd2_history(spark, base_dir), dates)
    return rows.select("account_id", "business_date", "address", F.col("dbt_valid_from").alias("version_from"))


def account_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every version after an account's first: the attributes changed."""
    return hist.version_changes(scd2_history(spark, base_dir))


def accounts_history_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full history from the whole change feed in one pass, late,
    backdated and out-of-calendar versions included."""
    rows = common.accounts(spark, base_dir).where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
    return scd2.history_from_versions(scd2.clean_versions(rows)).select(*SCD2_COLUMNS)


def accounts_scd2_as_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history as the daily runs built it: date d loads only versions of
    d that had arrived by d's run time."""
    runs = common.calendar(spark, base_dir).select(F.col("business_date").alias("start_date"), "run_ts")
    arrived = (
        common.accounts(spark, base_dir)
        .join(tables.broadcast_if_small(runs), "start_date")
        .where(F.col("load_timestamp") <= F.col("run_ts"))
    )
    return scd2.history_from_versions(scd2.clean_versions(arrived)).select(*SCD2_COLUMNS)


def account_feed_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conflicting, late and backdated versions in the change feed."""
    return quality.account_feed_anomalies(common.accounts(spark, base_dir))


def lake_table_roundtrip(
    spark: SparkSession, base_dir: str, fmt: str = "parquet", location: str | None = None, schema: str = "lake"
) -> DataFrame:
    """Write the account feed as a catalog table in ``schema`` (format and
    location are parameters), refresh its metadata and read it back."""
    name = f"{schema}.{common.fresh_table('accounts')}"
    return tables.write_table(spark, common.accounts(spark, base_dir), name, fmt=fmt, location=location)


def transactions_with_account_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loaded transaction with the account version in force on its
    transaction date."""
    dates = common.calendar_dates(spark, base_dir)
    facts = tx.table_after(common.transactions(spark, base_dir), dates).select(
        "transaction_id", "account_id", "transaction_date", "amount"
    )
    history = scd2_history(spark, base_dir).withColumn("version_from", F.col("dbt_valid_from"))
    bound = common.accounts(spark, base_dir).count()
    out = hist.attach_version(facts, history, "transaction_date", ["last_name", "address", "version_from"], rows_bound=bound)
    return out.select("transaction_id", "account_id", "transaction_date", "amount", "last_name", "address", "version_from")


# DuckDB statements of the same results over the raw tables; the tests
# compare the jobs with them.
_PAYLOAD = "account_id, first_name, last_name, address, email, mobile, start_date"

_VERSIONS_SQL = f"""
versions AS (
  SELECT {_PAYLOAD} FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, start_date
      ORDER BY load_timestamp DESC NULLS LAST, address DESC NULLS LAST, first_name DESC NULLS LAST,
               last_name DESC NULLS LAST, email DESC NULLS LAST, mobile DESC NULLS LAST) AS rn
    FROM src WHERE account_id IS NOT NULL AND start_date IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT {_PAYLOAD} FROM src WHERE account_id IS NULL OR start_date IS NULL)
"""


def _history_sql(src: str = "accounts", dates: str = "SELECT business_date FROM load_calendar") -> str:
    """History built by loading the effective dates ``dates`` in order."""
    return f"""
WITH src AS ({src}), {_VERSIONS_SQL},
hist AS (
  SELECT {_PAYLOAD}, start_date AS dbt_valid_from,
         CASE WHEN account_id IS NULL THEN DATE '9999-12-31'
              ELSE coalesce(lead(start_date) OVER (PARTITION BY account_id ORDER BY start_date) - 1,
                            DATE '9999-12-31') END AS dbt_valid_to,
         upper(md5(CAST(account_id AS VARCHAR))) AS dbt_scd_id, CAST(0 AS INTEGER) AS dbt_dlet_flag
  FROM versions WHERE start_date IN ({dates}))
"""


_HIST = _history_sql("SELECT * FROM accounts")
_HIST_BEFORE_DAY = _history_sql(
    "SELECT * FROM accounts", "SELECT business_date FROM load_calendar WHERE business_date < DATE '2024-02-01'"
)
_STAMP = "start_date AS dbt_valid_from, DATE '9999-12-31' AS dbt_valid_to, upper(md5(CAST(account_id AS VARCHAR))) AS dbt_scd_id, CAST(0 AS INTEGER) AS dbt_dlet_flag"

RESULT_SQL = {
    "effective_day_batch": f"SELECT {_PAYLOAD} FROM accounts WHERE start_date = DATE '2024-02-01'",
    "history_row_ids": """
SELECT DISTINCT account_id, start_date, upper(md5(CAST(account_id AS VARCHAR))) AS entity_id,
       md5(CAST(account_id AS VARCHAR) || '|' || strftime(start_date, '%Y-%m-%d')) AS version_id
FROM accounts WHERE account_id IS NOT NULL AND start_date IS NOT NULL""",
    "scd2_initial": f"SELECT {_PAYLOAD}, {_STAMP} FROM accounts WHERE start_date = DATE '2024-01-01'",
    "accounts_scd2_load": _HIST + "SELECT * FROM hist",
    "scd2_current_rows": _HIST + "SELECT * FROM hist WHERE dbt_valid_to = DATE '9999-12-31'",
    "account_as_of_date": _HIST
    + """SELECT account_id, first_name, last_name, address, email, mobile, dbt_valid_from AS valid_from FROM hist
WHERE account_id IS NOT NULL AND dbt_valid_from <= DATE '2024-02-20' AND dbt_valid_to >= DATE '2024-02-20'""",
    "account_address_by_day": _HIST
    + """SELECT h.account_id, c.business_date, h.address, h.dbt_valid_from AS version_from
FROM hist h JOIN load_calendar c ON c.business_date BETWEEN h.dbt_valid_from AND h.dbt_valid_to
WHERE h.account_id IS NOT NULL""",
    "account_version_changes": _HIST
    + """, lagged AS (
  SELECT *, lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(address) OVER w AS p3,
         lag(email) OVER w AS p4, lag(mobile) OVER w AS p5, row_number() OVER w AS rn
  FROM hist WHERE account_id IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY dbt_valid_from, dbt_valid_to))
SELECT account_id, dbt_valid_from AS valid_from,
       list_filter([CASE WHEN first_name IS DISTINCT FROM p1 THEN 'first_name' END,
                    CASE WHEN last_name IS DISTINCT FROM p2 THEN 'last_name' END,
                    CASE WHEN address IS DISTINCT FROM p3 THEN 'address' END,
                    CASE WHEN email IS DISTINCT FROM p4 THEN 'email' END,
                    CASE WHEN mobile IS DISTINCT FROM p5 THEN 'mobile' END], lambda x: x IS NOT NULL) AS changed
FROM lagged WHERE rn > 1""",
    "accounts_history_rebuild": _history_sql(
        "SELECT * FROM accounts WHERE account_id IS NOT NULL AND start_date IS NOT NULL",
        "SELECT start_date FROM accounts",
    )
    + "SELECT * FROM hist",
    "accounts_scd2_as_run": _history_sql(
        "SELECT a.* FROM accounts a JOIN load_calendar c ON a.start_date = c.business_date AND a.load_timestamp <= c.run_ts"
    )
    + "SELECT * FROM hist",
    "scd2_merge_day": _HIST_BEFORE_DAY
    + f""", b AS (SELECT {_PAYLOAD}, {_STAMP} FROM versions WHERE start_date = DATE '2024-02-01')
SELECT {_PAYLOAD}, dbt_valid_from,
       CASE WHEN dbt_valid_to = DATE '9999-12-31' AND dbt_scd_id IN (SELECT dbt_scd_id FROM b)
            THEN DATE '2024-01-31' ELSE dbt_valid_to END AS dbt_valid_to, dbt_scd_id, dbt_dlet_flag
FROM hist UNION ALL SELECT * FROM b""",
    "scd2_close_superseded": _HIST_BEFORE_DAY
    + f""", b AS (SELECT {_PAYLOAD}, {_STAMP} FROM versions WHERE start_date = DATE '2024-02-01')
SELECT {_PAYLOAD}, dbt_valid_from,
       CASE WHEN dbt_valid_to = DATE '9999-12-31' AND dbt_scd_id IN (SELECT dbt_scd_id FROM b)
            THEN DATE '2024-01-31' ELSE dbt_valid_to END AS dbt_valid_to, dbt_scd_id, dbt_dlet_flag
FROM hist""",
    "scd2_newer_than_open": _HIST_BEFORE_DAY
    + """SELECT a.account_id, a.start_date, a.address, upper(md5(CAST(a.account_id AS VARCHAR))) AS dbt_scd_id,
       h.dbt_valid_from AS open_valid_from
FROM accounts a JOIN hist h ON h.dbt_scd_id = upper(md5(CAST(a.account_id AS VARCHAR)))
WHERE a.start_date = DATE '2024-02-01' AND h.dbt_valid_to = DATE '9999-12-31' AND a.start_date > h.dbt_valid_from""",
    "scd2_merge_cardinality_check": _HIST_BEFORE_DAY
    + """SELECT h.account_id, h.dbt_valid_from, count(*) AS matches
FROM hist h JOIN accounts a ON a.account_id = h.account_id AND a.start_date > h.dbt_valid_from
WHERE a.start_date = DATE '2024-02-01' AND h.dbt_valid_to = DATE '9999-12-31'
GROUP BY h.account_id, h.dbt_valid_from HAVING count(*) > 1""",
    "accounts_scd2_rerun_day": _HIST
    + f"SELECT * FROM hist UNION ALL SELECT {_PAYLOAD}, {_STAMP} FROM versions WHERE start_date = DATE '2024-02-15'",
    "accounts_scd2_rerun_day_skip_stale": _HIST
    + f"""SELECT * FROM hist UNION ALL
SELECT {_PAYLOAD}, {_STAMP} FROM versions WHERE start_date = DATE '2024-02-15' AND account_id IS NULL""",
    "scd2_history_integrity": _HIST
    + f""", h2 AS (SELECT * FROM hist UNION ALL
             SELECT {_PAYLOAD}, {_STAMP} FROM versions WHERE start_date = DATE '2024-02-15'),
r AS (SELECT row_number() OVER () AS rid, account_id, dbt_valid_from AS f, dbt_valid_to AS t FROM h2 WHERE account_id IS NOT NULL),
ov AS (SELECT a.account_id, count(*) AS overlaps FROM r a JOIN r b ON a.account_id = b.account_id AND a.rid < b.rid
       AND a.f <= a.t AND b.f <= b.t AND a.f <= b.t AND b.f <= a.t GROUP BY a.account_id),
g AS (SELECT account_id, f, t, lag(t) OVER (PARTITION BY account_id ORDER BY f, t) AS pt FROM r),
k AS (SELECT account_id, count(*) FILTER (WHERE t = DATE '9999-12-31') AS open_rows,
             count(*) FILTER (WHERE t < f) AS inverted, count(*) FILTER (WHERE f > pt + 1) AS gaps
      FROM g GROUP BY account_id)
SELECT k.account_id, k.open_rows, coalesce(ov.overlaps, 0) AS overlaps, k.inverted, k.gaps
FROM k LEFT JOIN ov USING (account_id)
WHERE k.open_rows <> 1 OR coalesce(ov.overlaps, 0) > 0 OR k.inverted > 0 OR k.gaps > 0""",
    "account_feed_anomalies": """
WITH x AS (SELECT * FROM accounts WHERE account_id IS NOT NULL AND start_date IS NOT NULL),
p AS (SELECT account_id, start_date, count(*) AS rows, min(load_timestamp) AS first_load,
             count(DISTINCT (first_name, last_name, address, email, mobile)) AS variants
      FROM x GROUP BY account_id, start_date),
q AS (SELECT *, min(first_load) OVER (PARTITION BY account_id ORDER BY start_date
                                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_first FROM p)
SELECT account_id, start_date, 'conflict' AS problem, rows FROM q WHERE variants > 1
UNION ALL SELECT account_id, start_date, 'late', rows FROM q WHERE CAST(first_load AS DATE) > start_date
UNION ALL SELECT account_id, start_date, 'backdated', rows FROM q WHERE later_first < first_load""",
    "lake_table_roundtrip": "SELECT * FROM accounts",
    "transactions_with_account_version": _HIST
    + """, facts AS (SELECT * FROM ("""
    + tx_jobs.INCREMENTAL_LOAD_SQL
    + """))
SELECT f.transaction_id, f.account_id, f.transaction_date, f.amount, h.last_name, h.address, h.dbt_valid_from AS version_from
FROM facts f LEFT JOIN hist h ON h.account_id = f.account_id
 AND f.transaction_date BETWEEN h.dbt_valid_from AND h.dbt_valid_to""",
}
