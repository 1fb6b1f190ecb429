"""Mock feed generators and the generic matched-update merge."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from histload.operators.merge import MergeMatchError, merge_update
from histload.schemas import ACCOUNTS_RAW, TRANSACTIONS_RAW
from histload.sources.generate import generate_accounts, generate_transactions
from tests.conftest import assert_same_rows, rows_of

AS_OF = dt.datetime(2024, 3, 10, 9, 30)


def test_generated_accounts_are_repeatable_and_shaped(spark):
    a = generate_accounts(spark, n=50, as_of=AS_OF, seed=7)
    b = generate_accounts(spark, n=50, as_of=AS_OF, seed=7).repartition(8)
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in ACCOUNTS_RAW]
    assert_same_rows(rows_of(a), rows_of(b))
    rows = a.collect()
    assert [r.account_id for r in rows] == list(range(1, 51))
    assert all("\n" not in r.address and ", " in r.address for r in rows)
    assert {r.start_date for r in rows} == {dt.date(2024, 2, 9)}
    assert rows_of(generate_accounts(spark, n=50, as_of=AS_OF, seed=8)) != rows_of(a)


def test_generated_transactions_follow_their_rules(spark):
    t = generate_transactions(spark, n=200, accounts=10, as_of=AS_OF, seed=3)
    assert [(f.name, f.dataType) for f in t.schema] == [(f.name, f.dataType) for f in TRANSACTIONS_RAW]
    rows = t.collect()
    assert {r.account_id for r in rows} <= set(range(1, 11))
    assert all(2 <= (AS_OF - r.transaction_date).days <= 5 for r in rows)
    assert all(0 <= r.amount <= 9999 for r in rows)
    assert {r.transaction_type for r in rows} == {"credit", "debit"}
    assert all(r.load_timestamp == AS_OF + dt.timedelta(days=1) and not r.delete_flag for r in rows)
    again = generate_transactions(spark, n=200, accounts=10, as_of=AS_OF, seed=3).repartition(5)
    assert_same_rows(rows_of(t), rows_of(again))


def test_merge_update_matches_and_refuses_double_matches(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 30)], "k int, v string, w int")
    updates = spark.createDataFrame([(1, "A"), (None, "N"), (3, "C")], "k int, v string")
    out = merge_update(target, updates, ["k"], {"v": F.col("u.v")})
    assert sorted(rows_of(out), key=repr) == sorted([(1, "A", 10), (2, "b", 20), (None, "n", 30)], key=repr)
    only_small = merge_update(target, updates, ["k"], {"v": F.col("u.v")}, condition=F.col("w") > 10)
    assert (1, "a", 10) in rows_of(only_small)
    twice = spark.createDataFrame([(1, "X"), (1, "Y")], "k int, v string")
    with pytest.raises(MergeMatchError):
        merge_update(target, twice, ["k"], {"v": F.col("u.v")})
