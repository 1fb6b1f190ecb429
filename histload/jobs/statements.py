"""Jobs of the monthly account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histload.jobs import accounts, common
from histload.jobs.transactions import CURRENT_STATE_SQL
from histload.operators import statements


def account_monthly_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each account was debited and credited in each month, net of
    corrections and deletions, with its address at the month's end."""
    history = accounts.accounts_history_rebuild(spark, base_dir)
    return statements.monthly_statements(common.transactions(spark, base_dir), history)


def statement_corrections(spark: SparkSession, base_dir: str, sent_on: int = 10) -> DataFrame:
    """Statements that later deliveries made wrong: the figures as sent at the
    end of day ``sent_on`` of the next month, and as they stand now."""
    return statements.corrected_statements(common.transactions(spark, base_dir), sent_on)


# DuckDB statements of the same results, for the tests.
_FIGURES_SQL = """count(*) AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(transaction_type)) = 'debit'), 0) AS DECIMAL(38,0)) AS debits,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(transaction_type)) = 'credit'), 0) AS DECIMAL(38,0)) AS credits"""
_COUNTED_SQL = "NOT delete_flag AND account_id IS NOT NULL AND transaction_date IS NOT NULL"

MONTHLY_STATEMENT_SQL = f"""
WITH latest AS ({CURRENT_STATE_SQL}),
history AS ({accounts.RESULT_SQL["accounts_history_rebuild"]}),
sums AS (SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_FIGURES_SQL}
         FROM latest WHERE {_COUNTED_SQL} GROUP BY ALL)
SELECT s.*, h.address FROM sums s
LEFT JOIN history h ON h.account_id = s.account_id AND last_day(s.month) BETWEEN h.dbt_valid_from AND h.dbt_valid_to
"""

# One month at a time: the latest rows among those that had arrived by its cutoff.
CORRECTIONS_SQL = f"""
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month
                FROM account_txns WHERE transaction_date IS NOT NULL),
known AS (
  SELECT m.month AS of, a.*, row_number() OVER (PARTITION BY m.month, transaction_id
      ORDER BY load_timestamp DESC NULLS LAST, start_time DESC NULLS LAST, amount DESC NULLS LAST,
               description DESC NULLS LAST, account_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
               transaction_type DESC NULLS LAST, end_time DESC NULLS LAST, delete_flag DESC NULLS LAST) AS rn
  FROM months m JOIN account_txns a ON CAST(a.load_timestamp AS DATE) <= CAST(m.month + INTERVAL 1 MONTH + INTERVAL 9 DAY AS DATE)
  WHERE transaction_id IS NOT NULL),
sent AS (SELECT account_id, of AS month, {_FIGURES_SQL} FROM known
         WHERE rn = 1 AND {_COUNTED_SQL} AND date_trunc('month', transaction_date) = of GROUP BY ALL),
latest AS ({CURRENT_STATE_SQL}),
now AS (SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, {_FIGURES_SQL}
        FROM latest WHERE {_COUNTED_SQL} GROUP BY ALL)
SELECT account_id, month, coalesce(s.transactions, 0) AS sent_transactions, coalesce(n.transactions, 0) AS transactions,
       coalesce(s.debits, 0) AS sent_debits, coalesce(n.debits, 0) AS debits,
       coalesce(s.credits, 0) AS sent_credits, coalesce(n.credits, 0) AS credits
FROM sent s FULL JOIN now n USING (account_id, month)
WHERE coalesce(s.transactions, 0) <> coalesce(n.transactions, 0) OR coalesce(s.debits, 0) <> coalesce(n.debits, 0)
   OR coalesce(s.credits, 0) <> coalesce(n.credits, 0)
"""
