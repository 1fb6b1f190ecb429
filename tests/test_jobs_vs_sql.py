"""Each job against a DuckDB statement of the same result, over the sf0.01
tables and over the small copy with NULLs, repeats and repeated keys."""

import pytest

from histload.jobs import accounts, operations, snapshots, statements, streams, transactions
from tests.conftest import assert_same_rows, data_dir, duck, norm_rows, rows_of

CASES = {
    "load_day_batch": (transactions.load_day_batch, transactions.LOAD_DAY_BATCH_SQL),
    "stage_batch": (transactions.stage_batch, transactions.LOAD_DAY_BATCH_SQL),
    "delete_by_key": (transactions.delete_by_key, transactions.DELETE_BY_KEY_SQL),
    "touched_partitions": (transactions.touched_partitions, transactions.TOUCHED_PARTITIONS_SQL),
    "transactions_delete_insert_day": (transactions.transactions_delete_insert_day, transactions.DELETE_INSERT_DAY_SQL),
    "append_by_name": (transactions.append_by_name, transactions.APPEND_BY_NAME_SQL),
    "transactions_first_load": (transactions.transactions_first_load, transactions.FIRST_LOAD_SQL),
    "create_fact_table_if_absent": (transactions.create_fact_table_if_absent, transactions.FIRST_LOAD_SQL),
    "transactions_incremental_load": (transactions.transactions_incremental_load, transactions.INCREMENTAL_LOAD_SQL),
    "transactions_table_as_of": (transactions.transactions_table_as_of, transactions.TABLE_AS_OF_SQL),
    "transactions_replay_day": (transactions.transactions_replay_day, transactions.REPLAY_DAY_SQL),
    "transactions_load_resume": (transactions.transactions_load_resume, transactions.INCREMENTAL_LOAD_SQL),
    "daily_load_reconciliation": (transactions.daily_load_reconciliation, transactions.DAILY_LOAD_RECONCILIATION_SQL),
    "partition_row_counts": (transactions.partition_row_counts, transactions.PARTITION_ROW_COUNTS_SQL),
    "transaction_corrections": (transactions.transaction_corrections, transactions.TRANSACTION_CORRECTIONS_SQL),
    "transactions_current_state": (transactions.transactions_current_state, transactions.CURRENT_STATE_SQL),
    "transactions_deleted_still_loaded": (
        transactions.transactions_deleted_still_loaded,
        transactions.DELETED_STILL_LOADED_SQL,
    ),
    "transactions_withdraw_day": (transactions.transactions_withdraw_day, transactions.WITHDRAW_DAY_SQL),
    "transactions_load_new_columns": (transactions.transactions_load_new_columns, transactions.LOAD_NEW_COLUMNS_SQL),
    "transactions_change_feed": (transactions.transactions_change_feed, transactions.CHANGE_FEED_SQL),
    "transactions_merge_on_read": (transactions.transactions_merge_on_read, transactions.INCREMENTAL_LOAD_SQL),
    "account_monthly_statement": (statements.account_monthly_statement, statements.MONTHLY_STATEMENT_SQL),
    "statement_corrections": (statements.statement_corrections, statements.CORRECTIONS_SQL),
}
CASES.update({name: (getattr(accounts, name), sql) for name, sql in accounts.RESULT_SQL.items()})
CASES.update({name: (getattr(snapshots, name), sql) for name, sql in snapshots.RESULT_SQL.items()})
CASES.update({name: (getattr(streams, name), sql) for name, sql in streams.RESULT_SQL.items()})
CASES["source_quality_profile"] = (operations.source_quality_profile, operations.SOURCE_QUALITY_PROFILE_SQL)
CASES["source_declaration_checks"] = (operations.source_declaration_checks, operations.SOURCE_DECLARATION_CHECKS_SQL)
CASES["accounts_history_stream"] = (streams.accounts_history_stream, accounts.RESULT_SQL["accounts_history_rebuild"])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, tables):
    job, sql = CASES[name]
    df = job(spark, data_dir(tables))
    want = duck(tables).execute(sql)
    want_cols = [d[0] for d in want.description]
    assert df.columns == want_cols
    assert_same_rows(rows_of(df), norm_rows(want.fetchall()), df.columns)
