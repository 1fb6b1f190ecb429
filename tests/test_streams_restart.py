"""Continuous jobs over a folder that receives the feed in several
deliveries, stopped and restarted between them: the final result equals a
single run over everything."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from histload.jobs import common
from histload.plans.snapshot_load import rebuild_snapshot
from histload.session import unique_name
from histload.sources.feeds import distinct_days
from histload.streaming import loads
from histload.streaming.day_buffer import LateRows
from tests.conftest import assert_same_rows, data_dir, rows_of


def deliveries(name, cuts):
    """Split feed ``name`` of the small odd-rows copy into files by arrival
    time, at midnight or at a given time; returns the file paths in delivery order."""
    table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
    folder = tempfile.mkdtemp(prefix="deliveries-")
    bounds = [None] + [c if isinstance(c, dt.datetime) else dt.datetime(c.year, c.month, c.day) for c in cuts] + [None]
    paths = []
    for i in range(len(bounds) - 1):
        mask = None
        lo, hi = bounds[i], bounds[i + 1]
        ts = table["load_timestamp"]
        if lo is not None:
            mask = pc.greater_equal(ts, lo)
        if hi is not None:
            m = pc.less(ts, hi)
            mask = m if mask is None else pc.and_(mask, m)
        part = table if mask is None else table.filter(mask)
        paths.append((folder, f"{name}_{i}.parquet", part))
    return folder, paths


def deliver(path_entry):
    folder, fname, part = path_entry
    pq.write_table(part, os.path.join(folder, fname))


def within_a_day(name):
    """A time that parts the rows of one of the feed's days, near the middle."""
    ts = sorted(t for t in pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))["load_timestamp"].to_pylist() if t)
    return min((b for a, b in zip(ts, ts[1:]) if a < b and a.date() == b.date()), key=lambda t: abs(t - ts[len(ts) // 2]))


def test_delete_insert_stream_restarts(spark):
    folder, files = deliveries("account_txns", [dt.date(2024, 1, 20), within_a_day("account_txns")])
    state = tempfile.mkdtemp(prefix="stream-state-")
    table = unique_name("fact_stream")
    for f in files:
        deliver(f)
        out = loads.delete_insert_stream(spark, folder, table, state, ended=f is files[-1])
    raw = common.transactions(spark, data_dir("odd"))
    from histload.operators import transactions as tx

    days = distinct_days(raw)
    expected = tx.latest_run_rows(tx.runs_of(raw, days, first_run=False)).select(*tx.FACT_COLUMNS)
    assert_same_rows(rows_of(out), rows_of(expected))


def test_ingest_stream_restarts_exactly_once(spark):
    folder, files = deliveries("account_txns", [dt.date(2024, 2, 1)])
    state = tempfile.mkdtemp(prefix="stream-state-")
    path = os.path.join(state, "table")
    for f in files:
        deliver(f)
        out = loads.ingest_raw_transactions(spark, folder, path, os.path.join(state, "cp"))
    out = loads.ingest_raw_transactions(spark, folder, path, os.path.join(state, "cp"))
    raw = common.transactions(spark, data_dir("odd"))
    assert out.count() == raw.count()
    assert_same_rows(rows_of(out.drop("load_day")), rows_of(raw))


def test_snapshot_stream_restarts(spark):
    """The second stop parts an extract day: half its rows come before, half after it."""
    folder, files = deliveries("account_extracts", [dt.date(2024, 1, 20)])
    last = files[-1][2]
    day = sorted({t.date() for t in last["load_timestamp"].to_pylist() if t})[2]
    days = [t.date() if t else None for t in last["load_timestamp"].to_pylist()]
    half = days.index(day) + days.count(day) // 2
    before = pa.array([d is not None and (d < day or (d == day and i < half)) for i, d in enumerate(days)])
    files[-1:] = [(folder, "account_extracts_1.parquet", last.filter(before)), (folder, "account_extracts_2.parquet", last.filter(pc.invert(before)))]
    state = tempfile.mkdtemp(prefix="stream-state-")
    table = unique_name("snap_stream")
    for f in files:
        deliver(f)
        out = loads.snapshot_stream(spark, folder, table, state, ended=f is files[-1])
    ex = common.extracts(spark, data_dir("odd"))
    expected = rebuild_snapshot(spark, unique_name("snap_once"), ex, distinct_days(ex))
    assert_same_rows(rows_of(out), rows_of(expected))
    deliver((folder, "account_extracts_late.parquet", last.slice(0, 1)))
    with pytest.raises(Exception, match=LateRows.__name__):
        loads.snapshot_stream(spark, folder, table, state)
