"""The account history kept by keyed state: whatever the order of arrival, and
after stops and compaction, it is the one that a single pass over the feed gives."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from histload.jobs import accounts
from histload.session import unique_name
from histload.streaming import account_history
from tests.conftest import assert_same_rows, data_dir, rows_of

FEED = os.path.join(data_dir("odd"), "accounts.parquet")


def deliver(folder, number, rows):
    pq.write_table(rows, os.path.join(folder, f"accounts_{number}.parquet"))


@pytest.mark.parametrize("backwards", [False, True])
def test_any_order_of_arrival_gives_the_rebuilt_history(spark, backwards):
    feed = pq.read_table(FEED)
    folder, state, table = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="state-"), unique_name("history")
    third = len(feed) // 3
    parts = [feed.slice(0, third), feed.slice(third, third), feed.slice(2 * third)]
    for number, rows in enumerate(reversed(parts) if backwards else parts):
        deliver(folder, number, rows)
        account_history.history_stream(spark, folder, table, f"{state}/aside", state)
        if number == 1:
            assert account_history.compact(spark, table) is None
    want = rows_of(accounts.accounts_history_rebuild(spark, data_dir("odd")))
    assert_same_rows(rows_of(account_history.current(spark, table)), want)
    assert account_history.compact(spark, table)
    assert_same_rows(rows_of(account_history.current(spark, table)), want)
    unkeyed = "account_id IS NULL OR start_date IS NULL"
    assert spark.read.parquet(f"{state}/aside").count() == spark.read.parquet(FEED).where(unkeyed).count() > 0


def test_a_batch_writes_only_what_it_changes_and_can_be_repeated(spark):
    feed = pq.read_table(FEED)
    folder, state, table = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="state-"), unique_name("history")
    run = lambda: rows_of(account_history.history_stream(spark, folder, table, f"{state}/aside", state))
    deliver(folder, 0, feed)
    before = run()
    deliver(folder, 1, feed.slice(0, 200))  # nothing new
    assert_same_rows(run(), before)
    # A version between two others, made up for the test, ends the one before it and nothing else.
    history = spark.read.parquet(FEED).where("account_id IS NOT NULL AND start_date IS NOT NULL")
    one = history.groupBy("account_id").agg(F.min("start_date").alias("first"), F.max("start_date").alias("last")).where("datediff(last, first) > 2").first()
    row = feed.slice(0, 1).to_pylist()[0] | {"account_id": one.account_id, "start_date": one.last.replace(year=one.last.year + 5)}
    deliver(folder, 2, feed.schema.empty_table().from_pylist([row], feed.schema))
    after = run()
    assert len(after) == len(before) + 1
    written = {r["batch"]: r["count"] for r in spark.table(table).groupBy("batch").count().collect()}
    assert sorted(written) == [0, 2] and written[2] == 2
    # A stop between writing a batch and noting it in the checkpoint repeats the batch.
    os.replace(f"{state}/checkpoint/commits/2", f"{state}/not-committed")
    os.replace(f"{state}/checkpoint/commits/.2.crc", f"{state}/not-committed.crc")
    assert_same_rows(run(), after)
    assert spark.table(table).where("batch = 2").count() == 2
