"""History operators against brute-force versions of the same question."""

import datetime as dt
import itertools

import pyspark.sql.functions as F

from histload.jobs import accounts, common
from histload.operators import history as hist
from histload.operators import scd2
from histload.operators import transactions as tx
from histload.schemas import scd2_columns
from tests.conftest import assert_same_rows, data_dir, rows_of

END = dt.date(9999, 12, 31)


def test_salted_version_join_equals_broadcast(spark):
    base = data_dir("odd")
    facts = tx.table_after(common.transactions(spark, base), common.calendar_dates(spark, base)).select(
        "transaction_id", "account_id", "transaction_date", "amount"
    )
    history = accounts.scd2_history(spark, base)
    keep = ["last_name", "address", "dbt_valid_from"]
    small = hist.attach_version(facts, history, "transaction_date", keep)
    salted = hist.attach_version(facts, history, "transaction_date", keep, broadcast_rows=0, salts=4)
    assert_same_rows(rows_of(salted.select(*small.columns)), rows_of(small))
    assert salted.count() == facts.count()


def test_integrity_counts_match_pairwise_check(spark):
    base = data_dir("odd")
    damaged = scd2.merge(
        accounts.scd2_history(spark, base),
        scd2.stamp(accounts._day_batch(spark, base, dt.date(2024, 2, 15))),
    )
    extra = damaged.limit(3).withColumn("dbt_valid_to", F.date_sub("dbt_valid_from", 2))
    damaged = damaged.unionByName(extra)
    got = {r.account_id: tuple(r)[1:] for r in hist.integrity(damaged).collect()}
    by_key = {}
    for r in damaged.where("account_id IS NOT NULL").collect():
        by_key.setdefault(r.account_id, []).append((r.dbt_valid_from, r.dbt_valid_to))
    want = {}
    for k, iv in by_key.items():
        open_rows = sum(1 for _, t in iv if t == END)
        inverted = sum(1 for f, t in iv if t < f)
        overlaps = sum(
            1 for (a, b) in itertools.combinations(iv, 2) if a[0] <= a[1] and b[0] <= b[1] and a[0] <= b[1] and b[0] <= a[1]
        )
        ordered = sorted(iv)
        gaps = sum(1 for p, q in zip(ordered, ordered[1:]) if (q[0] - p[1]).days > 1)
        if open_rows != 1 or overlaps or inverted or gaps:
            want[k] = (open_rows, overlaps, inverted, gaps)
    assert got == want


def test_late_versions_replay_equals_stepwise_merges(spark):
    base = data_dir("odd")
    accts = common.accounts(spark, base)
    history = accounts.scd2_history(spark, base, before=dt.date(2024, 2, 1))
    late = scd2.stamp(
        scd2.clean_versions(accts.where(F.col("start_date").between(dt.date(2023, 12, 20), dt.date(2024, 2, 10))))
    ).checkpoint()
    once = scd2.merge_dates_in_order(history, late)
    step = history
    for (d,) in late.select("start_date").distinct().orderBy("start_date").collect():
        step = scd2.merge(step, late.where(F.col("start_date") == F.lit(d)), check=False).checkpoint()
    assert_same_rows(rows_of(once.select(*scd2_columns())), rows_of(step.select(*scd2_columns())))


def test_approximate_distinct_accounts_within_five_percent(spark):
    raw = common.transactions(spark, data_dir("sf0.01"))
    from histload.operators.quality import daily_distinct_accounts

    approx = {r.load_day: (r.rows, r.approx_accounts) for r in daily_distinct_accounts(raw).collect()}
    exact = raw.groupBy(F.to_date("load_timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("account_id").alias("a")
    )
    for r in exact.collect():
        rows, est = approx[r.d]
        assert rows == r.n
        assert abs(est - r.a) <= 0.05 * r.a
