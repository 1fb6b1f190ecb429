"""Worked snapshot cases: rows are [valid_from, valid_to), run date d9."""

import datetime as dt

import pytest

from histload.operators import snapshot
from histload.plans.snapshot_load import load_snapshot
from histload.schemas import ACCOUNTS_RAW, snapshot_columns
from histload.session import unique_name

D = {i: dt.date(2024, 1, i) for i in range(1, 10)}


def batch(spark, *rows):
    """rows: (key, start_date, address)."""
    return spark.createDataFrame(
        [(k, "F", "L", a, "e", "m", s, dt.date(9999, 12, 31), dt.datetime(2024, 1, 9, 5)) for k, s, a in rows],
        ACCOUNTS_RAW,
    )


def target(spark, *rows):
    """rows: (key, valid_from, valid_to)."""
    out = []
    for k, f, t in rows:
        r = snapshot.stamp(batch(spark, (k, f, "a"))).collect()[0].asDict()
        r["dbt_valid_to"] = t
        out.append(tuple(r[c] for c in snapshot_columns()))
    return spark.createDataFrame(out, snapshot.stamp(batch(spark, (1, D[1], "a"))).schema)


def intervals(df):
    return sorted(((r.account_id, r.dbt_valid_from, r.dbt_valid_to) for r in df.collect()), key=repr)


def test_first_load_id(spark):
    r = snapshot.stamp(batch(spark, (1, D[1], "a"))).collect()[0]
    assert r.dbt_scd_id == "cde1dfff4b7a496e6dd05230c598c632"
    assert (r.dbt_updated_at, r.dbt_valid_from, r.dbt_valid_to) == (D[1], D[1], None)


def test_change_closes_at_new_date(spark):
    out = snapshot.merge(target(spark, (1, D[1], None)), batch(spark, (1, D[5], "b")), D[9])
    assert intervals(out) == sorted([(1, D[1], D[5]), (1, D[5], None)], key=repr)


@pytest.mark.parametrize("day", [D[5], D[1]])
def test_same_or_older_date_ignored(spark, day):
    out = snapshot.merge(target(spark, (1, D[5], None)), batch(spark, (1, day, "new address")), D[9])
    assert intervals(out) == [(1, D[5], None)]


def test_missing_key_closed_at_run_date(spark):
    t = target(spark, (1, D[1], None))
    empty = batch(spark).limit(0)
    assert intervals(snapshot.merge(t, empty, D[9])) == [(1, D[1], D[9])]
    assert intervals(snapshot.merge(t, empty, D[9], hard_deletes=False)) == [(1, D[1], None)]


def test_returning_key_gets_new_open_row(spark):
    out = snapshot.merge(target(spark, (1, D[1], D[3])), batch(spark, (1, D[1], "a")), D[9])
    assert intervals(out) == sorted([(1, D[1], None), (1, D[1], D[3])], key=repr)


def test_duplicate_keys_refused(spark):
    table = unique_name("snap_case")
    load_snapshot(spark, table, batch(spark, (1, D[1], "a")), D[1])
    with pytest.raises(snapshot.BatchKeyError):
        load_snapshot(spark, table, batch(spark, (1, D[3], "a"), (1, D[5], "b")), D[9])
    assert intervals(spark.table(table)) == [(1, D[1], None)]


def test_load_run_time_cast_to_date(spark):
    table = unique_name("snap_case")
    load_snapshot(spark, table, batch(spark, (1, D[1], "a"), (2, D[1], "a")), dt.datetime(2024, 1, 1, 3))
    out = load_snapshot(spark, table, batch(spark, (1, D[4], "b")), dt.datetime(2024, 1, 8, 2, 30))
    assert intervals(out) == sorted([(1, D[1], D[4]), (1, D[4], None), (2, D[1], D[8])], key=repr)
    assert out.columns == snapshot_columns()


def test_rebuild_takes_run_times_cast_to_dates(spark):
    from histload.plans.snapshot_load import rebuild_snapshot

    rows = [(1, "F", "L", "a", "e", "m", D[1], None, dt.datetime(2024, 1, 1, 5)),
            (2, "F", "L", "a", "e", "m", D[1], None, dt.datetime(2024, 1, 1, 5)),
            (1, "F", "L", "a", "e", "m", D[1], None, dt.datetime(2024, 1, 8, 5))]
    ex = spark.createDataFrame(rows, ACCOUNTS_RAW)
    out = rebuild_snapshot(spark, unique_name("snap_rt"), ex, [D[1], D[8]],
                           run_dates=[dt.datetime(2024, 1, 2, 2), dt.datetime(2024, 1, 9, 2, 30)])
    assert intervals(out) == sorted([(1, D[1], None), (2, D[1], D[9])], key=repr)
