"""Repair of damaged histories, snapshots of any query run by run, loads in other formats, and streams that go on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from histload.functions.dates import load_day
from histload.jobs import common, snapshots, streams
from histload.operators import scd2
from histload.plans import daily, rewrites, scd2_load
from histload.plans.snapshot_load import catch_up_snapshot, read_snapshot
from histload.session import run_dir, unique_name
from histload.sources import tables
from histload.streaming.day_buffer import LateRows
from tests.conftest import assert_same_rows, data_dir, rows_of
from tests.test_stopped_loads import Stopped, stop_before

DAYS = [dt.date(2024, 1, d) for d in range(1, 9)]


def test_repair_of_a_damaged_history(spark, monkeypatch):
    base, table = data_dir("odd"), unique_name("damaged")
    versions = scd2.clean_versions(common.accounts(spark, base))
    scd2_load.catch_up_scd2(spark, table, versions, DAYS)
    sound = rows_of(spark.table(table))
    assert sound
    again = scd2.stamp(versions.where(F.col("start_date").isin(DAYS)))
    again.select(*spark.table(table).columns).write.insertInto(table)
    stop_before(monkeypatch, tables, "add_partitions")  # the damaged partitions are gone, the repaired ones not yet in place
    with pytest.raises(Stopped):
        scd2_load.repair_scd2(spark, table)
    for _ in range(2):
        scd2_load.repair_scd2(spark, table)
        assert_same_rows(rows_of(spark.table(table)), sound)
    assert rewrites.applied_days(spark, table) == set(DAYS)


def test_transaction_snapshot_run_by_run(spark):
    base, table = data_dir("odd"), unique_name("snapshot_steps")
    raw = common.transactions(spark, base).where("transaction_id is not null and start_time is not null")
    days = sorted(r[0] for r in raw.select(load_day()).distinct().collect())
    for until in (-3, -2, -1, None):  # many runs at once, then one at a time
        catch_up_snapshot(spark, table, raw, days[:until], False, "transaction_id", "start_time", snapshots.TRANSACTION_ORDER)
    assert_same_rows(rows_of(read_snapshot(spark, table)), rows_of(snapshots.transactions_snapshot_history(spark, base)))


def test_missing_accounts_close_on_the_run_date(spark):
    base = data_dir("sf0.001")
    ran = {r.business_date: r.run_ts.date() for r in common.calendar(spark, base).collect()}
    by_day = {r.dbt_scd_id + str(r.dbt_valid_from) + str(r.load_timestamp): r for r in snapshots.snapshot_history(spark, base).collect()}
    moved = 0
    for r in snapshots.snapshot_run_ts_from_calendar(spark, base).collect():
        other = by_day.pop(r.dbt_scd_id + str(r.dbt_valid_from) + str(r.load_timestamp))
        moved += r.dbt_valid_to != other.dbt_valid_to
        assert r.dbt_valid_to in (other.dbt_valid_to, ran.get(other.dbt_valid_to))
    assert moved and not by_day


def test_loads_into_orc_tables_at_a_location(spark):
    base, folder = data_dir("sf0.001"), run_dir(spark, "orc")
    feeds = [f(spark, base) for f in (common.transactions, common.accounts, common.extracts, common.calendar)]
    results = []
    for place in ({}, {"fmt": "orc", "location": folder}):
        names = [unique_name("fact"), unique_name("history"), f"dbt_snapshots.{unique_name('snapshot')}"]
        for day in (DAYS[0], DAYS[-1]):
            daily.run_business_date(spark, day, *feeds, *names, **place)
        results.append([rows_of(spark.table(n)) for n in names])
        about = [tables.about_table(spark, n) for n in names]
        assert all((a["Provider"] == "orc") == (folder in a["Location"]) == bool(place) for a in about)
    for plain, orc in zip(*results, strict=True):
        assert_same_rows(orc, plain)


def test_stream_goes_on_after_an_end(spark):
    raw = common.transactions(spark, data_dir("odd"))
    folder, state, table = run_dir(spark, "deliveries"), run_dir(spark, "stream"), unique_name("stream")
    days = sorted(r[0] for r in raw.select(load_day()).distinct().collect())
    first, second, third = days[2:5]
    deliver = lambda part, rows: rows.write.parquet(f"{folder}/account_txns-{part}.parquet")
    run = lambda ended: streams.loads.delete_insert_stream(spark, folder, table, state, ended=ended)
    deliver(0, raw.where(load_day() <= F.lit(first)))
    run(True)
    halves = raw.where(load_day() == F.lit(second)).randomSplit([0.5, 0.5], 3)
    for part, half in enumerate(halves, 1):  # the second half of a day must not find the first applied
        deliver(part, half)
        run(False)
    deliver(3, raw.where(load_day() == F.lit(third)))
    run(True)
    assert_same_rows(rows_of(run(True)), rows_of(streams.transactions_stream_delete_insert(spark, folder)))
    deliver(4, raw.where(load_day() == F.lit(second)).limit(1))
    with pytest.raises(Exception, match=LateRows.__name__):
        run(False)
