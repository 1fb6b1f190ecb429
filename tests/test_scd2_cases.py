"""Worked type-2 cases: each row is [valid_from, valid_to], one key unless
named otherwise."""

import datetime as dt

import pytest

from histload.operators import scd2
from histload.plans.scd2_load import load_scd2
from histload.schemas import ACCOUNT_PAYLOAD, scd2_columns
from histload.session import unique_name

END = dt.date(9999, 12, 31)
D = {i: dt.date(2024, 1, i) for i in range(1, 10)}
SCHEMA = "account_id bigint, first_name string, last_name string, address string, email string, mobile string, start_date date"


def batch(spark, *rows):
    """rows: (key, start_date, address)."""
    return spark.createDataFrame([(k, "F", "L", a, "e", "m", d) for k, d, a in rows], SCHEMA)


def intervals(df):
    return sorted((r["account_id"], r["dbt_valid_from"], r["dbt_valid_to"]) for r in df.collect())


def history(spark, *rows):
    """rows: (key, valid_from, valid_to)."""
    b = scd2.stamp(batch(spark, *[(k, f, "a") for k, f, _ in rows]))
    out = b.collect()
    data = []
    for r, (_, _, t) in zip(out, rows):
        d = r.asDict()
        d["dbt_valid_to"] = t
        data.append(tuple(d[c] for c in scd2_columns()))
    return spark.createDataFrame(data, b.schema)


def test_first_load_stamps(spark):
    out = scd2.stamp(batch(spark, (1, D[1], "a"))).collect()[0]
    assert (out.dbt_valid_from, out.dbt_valid_to, out.dbt_scd_id, out.dbt_dlet_flag) == (
        D[1], END, "C4CA4238A0B923820DCC509A6F75849B", 0)
    assert list(scd2.stamp(batch(spark, (1, D[1], "a"))).columns) == ACCOUNT_PAYLOAD + scd2_columns()[7:]


def test_change_closes_day_before(spark):
    out = scd2.merge(history(spark, (1, D[1], END)), scd2.stamp(batch(spark, (1, D[5], "b"))))
    assert intervals(out) == [(1, D[1], D[4]), (1, D[5], END)]


def test_leap_day(spark):
    out = scd2.merge(history(spark, (1, D[1], END)), scd2.stamp(batch(spark, (1, dt.date(2024, 3, 1), "b"))))
    assert intervals(out) == [(1, D[1], dt.date(2024, 2, 29)), (1, dt.date(2024, 3, 1), END)]


def test_replay_duplicates_unless_skip_stale(spark):
    t = history(spark, (1, D[1], END))
    b = scd2.stamp(batch(spark, (1, D[1], "a")))
    assert intervals(scd2.merge(t, b)) == [(1, D[1], END), (1, D[1], END)]
    assert intervals(scd2.merge(t, b, skip_stale=True)) == [(1, D[1], END)]


def test_late_row_leaves_two_open(spark):
    t = history(spark, (1, D[5], END))
    b = scd2.stamp(batch(spark, (1, D[1], "a")))
    assert intervals(scd2.merge(t, b)) == [(1, D[1], END), (1, D[5], END)]
    assert intervals(scd2.merge(t, b, skip_stale=True)) == [(1, D[5], END)]


def test_two_newer_rows_fail(spark):
    with pytest.raises(scd2.MergeCardinalityError):
        scd2.merge(history(spark, (1, D[1], END)), scd2.stamp(batch(spark, (1, D[3], "a"), (1, D[5], "b")))).collect()


def test_change_after_replay_fails(spark):
    t = history(spark, (1, D[1], END), (1, D[1], END))
    with pytest.raises(scd2.MergeCardinalityError):
        scd2.merge(t, scd2.stamp(batch(spark, (1, D[5], "b")))).collect()


def test_row_between_two_open_rows_closes_both(spark):
    t = history(spark, (1, D[1], END), (1, D[5], END))
    out = scd2.merge(t, scd2.stamp(batch(spark, (1, D[3], "c"))))
    assert intervals(out) == [(1, D[1], D[2]), (1, D[3], END), (1, D[5], D[2])]


def test_null_key_never_closes(spark):
    t = history(spark, (None, D[1], END))
    out = scd2.merge(t, scd2.stamp(batch(spark, (None, D[5], "b"))))
    assert intervals(out) == [(None, D[1], END), (None, D[5], END)]
    assert all(r.dbt_scd_id is None for r in out.collect())


def test_failed_load_leaves_table_unchanged(spark):
    table = unique_name("scd2_case")
    load_scd2(spark, table, batch(spark, (1, D[1], "a")))
    before = intervals(spark.table(table))
    with pytest.raises(scd2.MergeCardinalityError):
        load_scd2(spark, table, batch(spark, (1, D[3], "b"), (1, D[5], "c")))
    assert intervals(spark.table(table)) == before
    out = load_scd2(spark, table, batch(spark, (1, D[5], "c"), (2, D[5], "x")))
    assert intervals(out) == [(1, D[1], D[4]), (1, D[5], END), (2, D[5], END)]
    assert out.columns == scd2_columns()


def test_load_refuses_a_view(spark):
    name = unique_name("scd2_view")
    batch(spark, (1, D[1], "a")).createOrReplaceTempView(name)
    from histload.sources.tables import NotATable

    with pytest.raises(NotATable):
        load_scd2(spark, name, batch(spark, (1, D[2], "a")))


def test_custom_prefix(spark):
    out = scd2.stamp(batch(spark, (1, D[1], "a")), prefix="hist_")
    assert out.columns[-4:] == ["hist_valid_from", "hist_valid_to", "hist_scd_id", "hist_dlet_flag"]


def test_multi_date_load_refuses_repeated_key_and_date(spark):
    from histload.plans.scd2_load import load_scd2_dates

    table = unique_name("scd2_dates")
    bad = batch(spark, (1, D[1], "a"), (1, D[1], "b"), (2, D[2], "c"))
    with pytest.raises(scd2.MergeCardinalityError):
        load_scd2_dates(spark, table, bad, [D[1], D[2]])
    assert not spark.catalog.tableExists(table)
