"""Guarantees of the table helpers: replaced staging tables, refused views,
refused appends, create-if-absent and in-memory tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from histload.jobs import common, snapshots, transactions
from histload.plans import incremental
from histload.schemas import SchemaMismatch
from histload.session import run_dir, unique_name
from histload.sources import tables
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_stage_batch_replaces_a_leftover_table(spark):
    base = data_dir("sf0.01")
    spark.range(5).write.mode("overwrite").saveAsTable("stg_transactions_batch")
    out = transactions.stage_batch(spark, base)
    assert_same_rows(rows_of(out), rows_of(transactions.load_day_batch(spark, base)))
    assert not spark.catalog.tableExists("stg_transactions_batch")


def test_staging_table_dropped_on_failure(spark):
    name = unique_name("stage_fail")
    with pytest.raises(RuntimeError):
        with tables.staged(spark, spark.range(3), name):
            raise RuntimeError("load failed")
    assert not spark.catalog.tableExists(name)


def test_create_if_absent_keeps_rows_and_refuses_views(spark):
    table = unique_name("fact_keep")
    assert incremental.create_fact_table(spark, table)
    raw = common.transactions(spark, data_dir("odd"))
    incremental.first_load(spark, raw, table)
    n = spark.table(table).count()
    assert not incremental.create_fact_table(spark, table)
    assert spark.table(table).count() == n == raw.count()
    view = unique_name("fact_view")
    spark.table(table).createOrReplaceTempView(view)
    with pytest.raises(tables.NotATable):
        incremental.create_fact_table(spark, view)


def _fact_batch(spark, **override):
    row = dict(transaction_id=1, account_id=2, transaction_date=dt.date(2024, 1, 1), amount=Decimal(5),
               transaction_type="debit", description="x", start_time=dt.date(2024, 1, 2))
    row.update(override)
    return spark.createDataFrame([tuple(row.values())], list(row.keys()))


def test_append_by_name_refuses_mismatches(spark):
    table = unique_name("fact_append")
    incremental.create_fact_table(spark, table)
    good = _fact_batch(spark).select(
        F.col("start_time"), F.col("description"), F.col("transaction_type"), F.col("amount").cast("decimal(38,0)"),
        F.col("transaction_date"), F.col("account_id"), F.col("transaction_id"),
    )
    tables.append_by_name(spark, table, good)
    tables.append_by_name(spark, table, good)
    assert spark.table(table).count() == 2
    bad_batches = [
        good.drop("description"),
        good.withColumn("extra", F.lit(1)),
        good.withColumn("account_id", F.col("account_id").cast("double")),
        good.withColumn("amount", F.col("amount").cast("decimal(38,2)")),
    ]
    for bad in bad_batches:
        with pytest.raises(SchemaMismatch):
            tables.append_by_name(spark, table, bad)
    assert spark.table(table).count() == 2
    row = spark.table(table).first()
    assert (row.transaction_id, row.account_id, row.description) == (1, 2, "x")


def test_cached_account_table_is_held_in_memory(spark):
    out = snapshots.cached_account_table(spark, data_dir("sf0.01"), name="latest_extract_test")
    assert spark.catalog.isCached("latest_extract_test")
    assert out.count() == spark.table("latest_extract_test").count()
    tables.release_table(spark, "latest_extract_test")
    assert not spark.catalog.tableExists("latest_extract_test")


def test_new_table_leaves_a_folder_it_does_not_know_alone(spark):
    from histload.sources import tables
    from histload.session import unique_name

    name = unique_name("taken")
    folder = spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri + "/" + name
    spark.range(3).write.parquet(folder)
    written = tables.write_table(spark, spark.range(5), name)
    assert written.count() == 5
    assert spark.read.parquet(folder).count() == 3


def test_changed_partitions_are_written_once(spark):
    """A managed table takes over staged files; an external one, whose files the catalog does not own, gets copies."""
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    row = "a int, p date"
    for location in (None, run_dir(spark, "external")):
        table = unique_name("switched")
        tables.write_table(spark, spark.createDataFrame([(1, days[0]), (2, days[1]), (3, None), (4, days[2])], row), table, ["p"], fmt="orc", location=location)
        staging = tables.stage_partitions(spark, table, spark.createDataFrame([(10, days[0]), (30, None)], row), "p")
        written = {os.path.basename(f) for f in spark.table(staging).inputFiles()}
        for only in ([days[0]], None, None):  # half of it, as if stopped, then all, then all again
            tables.apply_staged_partitions(spark, table, staging, "p", [days[0], days[1], None], only=only)
        tables.drop_table(spark, staging)
        assert_same_rows(rows_of(spark.table(table)), [(10, days[0]), (30, None), (4, days[2])])
        served = {os.path.basename(f) for f in spark.table(table).inputFiles()}
        assert (written <= served) == (location is None)
        tables.rewrite_partitions(spark, table, spark.createDataFrame([(11, days[0])], row), "p", [days[0]])
        spark.createDataFrame([(12, days[0])], row).write.insertInto(table)
        assert_same_rows(rows_of(spark.table(table)), [(11, days[0]), (12, days[0]), (30, None), (4, days[2])])
