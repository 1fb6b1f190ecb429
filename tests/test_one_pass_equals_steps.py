"""The one-pass forms of multi-day loads equal running the days one by one,
over the small copy of the feeds with NULLs, repeats and repeated keys."""

import pyspark.sql.functions as F

from histload.functions.dates import loaded_on
from histload.jobs import common
from histload.operators import scd2, snapshot
from histload.operators import transactions as tx
from histload.plans import incremental
from histload.plans.scd2_load import load_scd2, load_scd2_dates
from histload.plans.snapshot_load import load_snapshot, rebuild_snapshot
from histload.schemas import scd2_columns, snapshot_columns
from histload.session import unique_name
from histload.sources.feeds import distinct_days
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_delete_insert_days_one_by_one(spark):
    base = data_dir("odd")
    raw = common.transactions(spark, base)
    dates = common.calendar_dates(spark, base)[:6]
    table = unique_name("fact_steps")
    out = incremental.load_transactions(spark, raw, table, dates, dates_per_step=1)
    assert_same_rows(rows_of(out), rows_of(tx.table_after(raw, dates)))


def test_scd2_dates_one_by_one(spark):
    base = data_dir("odd")
    versions = scd2.clean_versions(common.accounts(spark, base))
    dates = common.calendar_dates(spark, base)[:8]
    stepwise = unique_name("scd2_steps")
    for d in dates:
        load_scd2(spark, stepwise, versions.where(F.col("start_date") == F.lit(d)))
    together = load_scd2_dates(spark, unique_name("scd2_once"), versions, dates)
    assert_same_rows(rows_of(spark.table(stepwise).select(*scd2_columns())), rows_of(together))


def test_snapshot_extracts_one_by_one(spark):
    base = data_dir("odd")
    ex = common.extracts(spark, base)
    days = distinct_days(ex)[:5]
    stepwise = unique_name("snap_steps")
    for d in days:
        load_snapshot(spark, stepwise, snapshot.extract_batch(ex, d), d)
    together = rebuild_snapshot(spark, unique_name("snap_once"), ex, days)
    assert_same_rows(rows_of(spark.table(stepwise).select(*snapshot_columns())), rows_of(together))


def test_snapshot_keep_missing_one_by_one(spark):
    base = data_dir("odd")
    ex = common.extracts(spark, base)
    days = distinct_days(ex)[:4]
    hist = None
    for d in days:
        b = snapshot.extract_batch(ex, d)
        hist = snapshot.stamp(b) if hist is None else snapshot.merge(hist, b, d, hard_deletes=False).checkpoint()
    batches = snapshot.extract_batches(ex).where(F.col(snapshot.DAY).isin(days))
    once = snapshot.replay(batches, days, hard_deletes=False)
    assert_same_rows(rows_of(hist.select(*snapshot_columns())), rows_of(once.select(*snapshot_columns())))


def test_snapshot_counts_follow_their_laws(spark):
    ex = common.extracts(spark, data_dir("odd"))
    days = distinct_days(ex)
    rows = snapshot.run_counts(spark, snapshot.extract_batches(ex), days).orderBy("load_day").collect()
    prev = 0
    for r in rows:
        assert r.batch_rows == r.inserted_new + r.changed + r.unchanged
        assert r.table_rows == prev + r.inserted_new + r.changed
        prev = r.table_rows
    assert rows[-1].table_rows == snapshot.replay(snapshot.extract_batches(ex), days).count()
    first = loaded_on(ex, days[0]).where(F.col("account_id").isNotNull()).select("account_id").distinct().count()
    assert rows[0].inserted_new == first


def test_snapshot_counts_and_returns_match_stepwise_runs(spark):
    ex = common.extracts(spark, data_dir("odd"))
    days = distinct_days(ex)[:7]
    hist = None
    want_counts, want_returns = [], set()
    closed_at = {}
    for d in days:
        b = snapshot.extract_batch(ex, d)
        if hist is None:
            labels = {r.account_id: "new" for r in b.select("account_id").collect()}
            hist = snapshot.stamp(b)
        else:
            labels = {r.account_id: r.change for r in snapshot.classify_changes(hist, b).collect()}
            hist = snapshot.merge(hist, b, d).checkpoint()
        for k, c in labels.items():
            if c == "new" and k in closed_at:
                want_returns.add((k, closed_at.pop(k), d))
            if c == "missing":
                closed_at[k] = d
        n = [sum(1 for c in labels.values() if c == x) for x in ("new", "changed", "unchanged", "missing")]
        want_counts.append((d, n[0] + n[1] + n[2], n[0], n[1], n[2], n[3], hist.count()))
    batches = snapshot.extract_batches(ex).where(F.col(snapshot.DAY).isin(days))
    got = [tuple(r) for r in snapshot.run_counts(spark, batches, days).orderBy("load_day").collect()]
    assert got == want_counts
    got_returns = {(r.account_id, r.closed_on, r.returned_on) for r in snapshot.returns(batches, days).collect()}
    assert got_returns == want_returns


def test_scd2_catch_up_onto_existing_history(spark):
    base = data_dir("odd")
    versions = scd2.clean_versions(common.accounts(spark, base))
    dates = common.calendar_dates(spark, base)[:10]

    def day(d):
        return versions.where(F.col("start_date") == F.lit(d))

    for damaged in (False, True):
        stepwise, once = unique_name("scd2_steps"), unique_name("scd2_catch")
        for t in (stepwise, once):
            for d in dates[:4]:
                load_scd2(spark, t, day(d))
            if damaged:
                load_scd2(spark, t, day(dates[1]))
        for d in dates[4:]:
            load_scd2(spark, stepwise, day(d))
        load_scd2_dates(spark, once, versions, dates[4:])
        assert_same_rows(
            rows_of(spark.table(stepwise).select(*scd2_columns())), rows_of(spark.table(once).select(*scd2_columns()))
        )
