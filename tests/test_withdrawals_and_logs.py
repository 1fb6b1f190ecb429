"""Withdrawn deliveries, change feeds and tables resolved when read: repeats, stops and orders of steps."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from histload.functions.dates import load_day
from histload.operators import transactions as tx
from histload.plans import delivery_log, incremental
from histload.session import unique_name
from histload.sources import tables
from tests.conftest import assert_same_rows, rows_of
from tests.test_stopped_loads import Stopped, stop_before

DAYS = [dt.date(2024, 1, d) for d in range(1, 7)]
#: Deliveries by (id, amount, partition's day, load day); id 1 comes four times, 2 moves, 3 comes once.
ROWS = [
    (1, 10, 1, 1), (1, 11, 2, 2), (1, 12, 2, 4), (1, 13, 2, 5), (2, 20, 1, 1), (2, 21, 3, 4), (3, 30, 4, 4),
    (4, 40, 1, 2), (4, 40, 1, 2), (4, 41, 1, 4), (None, 50, 1, 2), (None, 50, 1, 4), (None, 51, None, 4), (5, 60, 1, 1),
    (6, 70, 5, 2), (6, 70, 5, 4),
]


@pytest.fixture
def raw(spark):
    at = lambda day: dt.datetime(2024, 1, day, 7) if day else None
    rows = [(i, 1, at(1), Decimal(a), "debit", "made up", at(part), None, False, at(loaded)) for i, a, part, loaded in ROWS]
    return spark.createDataFrame(
        rows,
        "transaction_id long, account_id long, transaction_date timestamp_ntz, amount decimal(38,0), transaction_type string, "
        "description string, start_time timestamp_ntz, end_time timestamp_ntz, delete_flag boolean, load_timestamp timestamp_ntz",
    )


def without(raw, *days):
    return rows_of(tx.table_after(raw.where(~load_day().isin(*days)), DAYS))


def test_withdrawals_in_any_order(spark, raw):
    table = unique_name("withdrawn")
    incremental.load_transactions(spark, raw, table, DAYS)
    assert_same_rows(rows_of(incremental.withdraw_date(spark, raw, table, DAYS[3])), without(raw, DAYS[3]))
    assert dt.date(2024, 1, 4) not in tables.table_partitions(spark, table, "start_time")  # left empty
    for _ in range(2):
        assert_same_rows(rows_of(incremental.withdraw_date(spark, raw, table, DAYS[4])), without(raw, DAYS[3], DAYS[4]))
    incremental.withdraw_date(spark, raw, table, DAYS[2])  # nothing came on that day
    incremental.withdraw_date(spark, raw, table, dt.date(2024, 2, 1))  # not loaded
    assert dt.date(2024, 2, 1) not in incremental.completed_dates(spark, table)
    assert_same_rows(rows_of(incremental.load_transactions(spark, raw, table, DAYS)), without(raw, DAYS[3], DAYS[4]))
    incremental.rerun_date(spark, raw, table, DAYS[3])
    assert incremental.withdrawn_dates(spark, table) == {DAYS[2], DAYS[4]}


def test_only_changed_partitions_are_rewritten(spark, raw):
    table = unique_name("withdrawn")
    incremental.load_transactions(spark, raw, table, DAYS)
    untouched = spark.table(table).where("start_time = DATE'2024-01-05'").inputFiles()
    incremental.withdraw_date(spark, raw, table, DAYS[3])  # id 6 goes back to a row equal to the one withdrawn
    assert spark.table(table).where("start_time = DATE'2024-01-05'").inputFiles() == untouched


def test_stopped_withdrawal_is_finished(spark, raw, monkeypatch):
    table = unique_name("withdrawn")
    incremental.load_transactions(spark, raw, table, DAYS[:5])
    with monkeypatch.context() as patch:
        stop_before(patch, tables, "add_partitions")
        with pytest.raises(Stopped):
            incremental.withdraw_date(spark, raw, table, DAYS[3])
    assert_same_rows(rows_of(incremental.load_transactions(spark, raw, table, DAYS)), without(raw, DAYS[3]))


def test_changes_published_day_by_day(spark, raw, monkeypatch):
    table = unique_name("changes")
    for n in (1, 2, 4):
        incremental.publish_changes(spark, raw, table, DAYS[:n])
    with monkeypatch.context() as patch:
        stop_before(patch, incremental, "set_note")
        with pytest.raises(Stopped):
            incremental.publish_changes(spark, raw, table, DAYS)
    for _ in range(2):
        got = rows_of(incremental.publish_changes(spark, raw, table, DAYS))
        assert_same_rows(got, rows_of(tx.table_changes(raw, DAYS)))
    for day in DAYS:  # the changes up to a date give the table after its run
        summed = spark.table(table).where(F.col("business_date") <= day).groupBy(*tx.FACT_COLUMNS).agg(F.sum("change").alias("n")).where("n <> 0")
        want = tx.table_after(raw, [d for d in DAYS if d <= day]).groupBy(*tx.FACT_COLUMNS).count()
        assert_same_rows(rows_of(summed), rows_of(want))


def test_deliveries_resolved_when_read(spark, raw, monkeypatch):
    table = unique_name("deliveries")
    delivery_log.append_runs(spark, raw, table, DAYS[:2])
    with monkeypatch.context() as patch:
        stop_before(patch, delivery_log, "set_note")
        with pytest.raises(Stopped):
            delivery_log.append_runs(spark, raw, table, DAYS[:4])
        assert_same_rows(rows_of(delivery_log.current(spark, table)), rows_of(tx.table_after(raw, DAYS[:2])))
        stop_before(patch, delivery_log, "set_note")
        with pytest.raises(Stopped):
            delivery_log.compact(spark, table)
    for n in (4, 5, 6):
        delivery_log.append_runs(spark, raw, table, DAYS[:n])
        want = rows_of(tx.table_after(raw, DAYS[:n]))
        assert_same_rows(rows_of(delivery_log.current(spark, table)), want)
        replaced = delivery_log.compact(spark, table)
        assert (replaced is None) == (n == 4)
        assert_same_rows(rows_of(delivery_log.current(spark, table)), want)


def test_new_columns_survive_later_loads(spark, raw):
    table = unique_name("wider")
    new = ["end_time", "delete_flag"]
    incremental.load_transactions(spark, raw.drop(*new), table, DAYS[:3])
    incremental.load_transactions(spark, raw, table, DAYS[:4], new_columns=new)
    got = incremental.load_transactions(spark, raw, table, DAYS)
    assert got.columns == tx.FACT_COLUMNS + new
    assert {r.transaction_id: r.delete_flag for r in got.where("transaction_id is not null").collect()} == {1: False, 2: False, 3: False, 4: False, 5: None, 6: False}


def test_cached_copy_is_joined_where_it_lies(spark):
    accounts = spark.range(1000).withColumn("name", F.col("id").cast("string"))
    name = unique_name("cached")
    cached = tables.cache_table(spark, accounts, name, key="id")
    joined = cached.hint("merge").join(spark.range(5000).select((F.col("id") % 1000).alias("id")), "id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    above = plan.split("Scan In-memory table")[0].splitlines()[-2]
    assert joined.count() == 5000
    assert "SortMergeJoin" in above, plan  # with neither an exchange nor a sort between
    tables.release_table(spark, name)
