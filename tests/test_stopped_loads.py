"""Loads stopped at each of their writes, and dates run out of step, end as undisturbed ones."""

import datetime as dt

import pytest

from histload.__main__ import main
from histload.jobs import common
from histload.operators import scd2
from histload.plans import incremental, rewrites
from histload.plans.scd2_load import catch_up_scd2
from histload.plans.snapshot_load import catch_up_snapshot
from histload.session import unique_name
from histload.sources import tables
from tests.conftest import assert_same_rows, data_dir, rows_of

DAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)]


class Stopped(Exception):
    pass


def stop_after(monkeypatch, module, name):
    """Let ``name`` do its work once and then stop the load."""
    real = getattr(module, name)

    def once(*args, **kwargs):
        monkeypatch.setattr(module, name, real)
        real(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(module, name, once)


def stop_before(monkeypatch, module, name):
    real = getattr(module, name)

    def once(*args, **kwargs):
        monkeypatch.setattr(module, name, real)
        raise Stopped

    monkeypatch.setattr(module, name, once)


def history(spark, base, table, dates):
    catch_up_scd2(spark, table, scd2.clean_versions(common.accounts(spark, base)), dates)


def snapshots(spark, base, table, dates):
    catch_up_snapshot(spark, table, common.extracts(spark, base), dates)


@pytest.mark.parametrize("load", [history, snapshots])
def test_stopped_history_loads(spark, monkeypatch, load):
    base = data_dir("sf0.001")
    whole = unique_name("whole")
    load(spark, base, whole, DAYS[:2])
    begun = rows_of(spark.table(whole))
    load(spark, base, whole, DAYS)
    for stop, step in [(stop_after, "_note"), (stop_before, "_log"), (stop_after, "_log")]:  # of a first write
        table = unique_name("stopped")
        stop(monkeypatch, rewrites, step)
        with pytest.raises(Stopped):
            load(spark, base, table, DAYS[:2])
        load(spark, base, table, DAYS[:2])
        assert_same_rows(rows_of(spark.table(table)), begun)
    for stop, step in [(stop_after, "_note"), (stop_before, "add_partitions"), (stop_after, "apply_staged_partitions")]:
        stop(monkeypatch, tables if step == "add_partitions" else rewrites, step)
        with pytest.raises(Stopped):
            load(spark, base, table, DAYS)
            load(spark, base, table, [*DAYS, dt.date(2024, 1, 22)])
    load(spark, base, table, DAYS)
    assert rewrites.applied_days(spark, table) == set(DAYS)
    assert_same_rows(rows_of(spark.table(table)), rows_of(spark.table(whole)))
    with pytest.raises(rewrites.OutOfOrder):
        load(spark, base, table, [dt.date(2024, 1, 3)])


def test_stopped_first_transaction_load(spark, monkeypatch):
    raw, dates = common.transactions(spark, data_dir("sf0.001")), [dt.date(2024, 1, d) for d in (1, 2, 3)]
    whole, table = unique_name("whole"), unique_name("stopped")
    incremental.load_transactions(spark, raw, whole, dates)
    real = incremental._log

    def log(spark, name, step, status):
        if status == "done":
            raise Stopped
        real(spark, name, step, status)

    monkeypatch.setattr(incremental, "_log", log)
    with pytest.raises(Stopped):
        incremental.load_transactions(spark, raw, table, dates)
    monkeypatch.setattr(incremental, "_log", real)
    incremental.load_transactions(spark, raw, table, dates)
    assert_same_rows(rows_of(spark.table(table)), rows_of(spark.table(whole)))


def test_run_date_leaves_no_gap(spark):
    def run(*commands):
        names = [unique_name("gap_fact"), unique_name("gap_scd2"), f"dbt_snapshots.{unique_name('gap_snap')}"]
        for command, flag, date, *more in commands:
            main([command, "--feeds", data_dir("sf0.001"), "--fact-table", names[0], "--scd2-table", names[1], "--snapshot-table", names[2], flag, date, *more])
        return names

    plain = run(("catch-up", "--through", "2024-01-16"))
    jumps = run(("run-date", "--date", "2024-01-01"), ("run-date", "--date", "2024-01-09", "--only", "account_history"), ("run-date", "--date", "2024-01-15"), ("catch-up", "--through", "2024-01-16"))
    for a, b in zip(plain, jumps, strict=True):
        assert_same_rows(rows_of(spark.table(b)), rows_of(spark.table(a)))
