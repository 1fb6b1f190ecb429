"""Physical plans: day filters reach the Parquet scan, and no job plans a
cartesian product or a row-at-a-time Python function."""

import pytest

from histload.jobs import accounts, snapshots, transactions
from histload.operators import quality
from tests.conftest import data_dir


def plan_of(df):
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)


def test_load_day_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(transactions.load_day_batch(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(load_timestamp), GreaterThanOrEqual(load_timestamp,2024-02-01T00:00), LessThan(load_timestamp,2024-02-02T00:00)]" in plan


def test_effective_day_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(accounts.effective_day_batch(spark, data_dir("sf0.01")))
    assert "EqualTo(start_date,2024-02-01)" in plan


def test_projection_prunes_the_scan(spark):
    plan = plan_of(transactions.load_day_batch(spark, data_dir("sf0.01")))
    read = plan.split("ReadSchema: ")[1].split("\\n")[0]
    assert "end_time" not in read and "delete_flag" not in read


@pytest.mark.parametrize(
    "job",
    [
        transactions.transactions_table_as_of,
        transactions.daily_load_reconciliation,
        transactions.transactions_current_state,
        transactions.transaction_corrections,
        accounts.account_address_by_day,
        accounts.transactions_with_account_version,
        accounts.scd2_history_integrity,
        snapshots.snapshot_daily_counts,
        snapshots.accounts_returned,
        snapshots.current_state_reconciliation,
    ],
)
def test_no_cartesian_product_or_python_rows(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feed_profile_deals_rows_out_before_it_looks_for_repeats(spark):
    plan = plan_of(quality.column_profile(spark.range(0, 100, 1, 1), "numbers"))
    assert plan.count("REPARTITION_BY_NUM") == 2  # for repeated values and for repeated rows
