"""Worked delete+insert cases: rows are (id, amount, partition)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from histload.operators import transactions as tx
from histload.plans import incremental
from histload.session import unique_name

D = {i: dt.date(2024, 1, i) for i in range(1, 10)}
FACT = "transaction_id bigint, account_id bigint, transaction_date date, amount decimal(38,0), transaction_type string, description string, start_time date"


def fact(spark, *rows):
    return spark.createDataFrame([(k, 7, p, Decimal(a), "debit", "x", p) for k, a, p in rows], FACT)


def triples(df):
    return sorted(((r.transaction_id, int(r.amount), r.start_time) for r in df.collect()), key=repr)


def test_replace_and_add(spark):
    out = tx.delete_insert(fact(spark, (1, 10, D[1]), (2, 20, D[1])), fact(spark, (1, 11, D[1]), (3, 30, D[2])))
    assert triples(out) == sorted([(1, 11, D[1]), (2, 20, D[1]), (3, 30, D[2])], key=repr)


def test_duplicate_batch_keys_all_kept(spark):
    out = tx.delete_insert(fact(spark, (1, 10, D[1])), fact(spark, (1, 11, D[1]), (1, 12, D[1])))
    assert triples(out) == [(1, 11, D[1]), (1, 12, D[1])]


def test_null_keys_pile_up(spark):
    out = tx.delete_insert(fact(spark, (None, 10, D[1])), fact(spark, (None, 10, D[1])))
    assert triples(out) == [(None, 10, D[1]), (None, 10, D[1])]


def test_empty_batch_changes_nothing(spark):
    out = tx.delete_insert(fact(spark, (1, 10, D[1])), fact(spark))
    assert triples(out) == [(1, 10, D[1])]


def ts(d):
    return dt.datetime(d.year, d.month, d.day, 10)


def _raw(spark, rows):
    """rows: (id, amount, start day, load day)."""
    schema = ("transaction_id bigint, account_id bigint, transaction_date timestamp_ntz, amount decimal(38,0), "
              "transaction_type string, description string, start_time timestamp_ntz, end_time timestamp_ntz, "
              "delete_flag boolean, load_timestamp timestamp_ntz")
    return spark.createDataFrame(
        [(k, 7, ts(s), Decimal(a), "debit", "x", ts(s), None, False, ts(l)) for k, a, s, l in rows], schema)


def test_emptied_partition_is_dropped(spark):
    table = unique_name("fact_case")
    raw = _raw(spark, [(1, 10, D[1], D[1]), (1, 11, D[2], D[2])])
    incremental.load_transactions(spark, raw, table, [D[1]])
    assert triples(spark.table(table)) == [(1, 10, D[1])]
    out = incremental.load_transactions(spark, raw, table, [D[1], D[2]], dates_per_step=1)
    assert triples(out) == [(1, 11, D[2])]
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert parts == ["start_time=2024-01-02"]


def test_interrupted_step_is_finished_once(spark):
    table = unique_name("fact_case")
    raw = _raw(spark, [(1, 10, D[1], D[1]), (None, 5, D[1], D[2]), (2, 20, D[3], D[2]), (1, 12, D[3], D[2])])
    incremental.load_transactions(spark, raw, table, [D[1]])
    step = incremental.stage_step(spark, raw, table, [D[2]], first=False)
    from histload.sources.tables import apply_staged_partitions

    apply_staged_partitions(spark, table, step.staging, "start_time", step.touched, only=[D[1]])
    out = incremental.load_transactions(spark, raw, table, [D[1], D[2]])
    assert triples(out) == sorted([(None, 5, D[1]), (1, 12, D[3]), (2, 20, D[3])], key=repr)
    assert incremental.completed_dates(spark, table) == {D[1], D[2]}


def test_existing_table_without_log_is_loaded_incrementally(spark):
    from histload.sources.tables import drop_table

    table = unique_name("fact_case")
    raw = _raw(spark, [(1, 10, D[1], D[1]), (2, 20, D[1], D[1]), (1, 11, D[2], D[2])])
    incremental.create_fact_table(spark, table)
    fact(spark, (9, 90, D[1])).write.insertInto(table)
    drop_table(spark, incremental.progress_table(table))
    out = incremental.load_transactions(spark, raw, table, [D[2]])
    assert triples(out) == sorted([(9, 90, D[1]), (1, 11, D[2])], key=repr)


def test_runs_are_resolved_with_the_table_in_one_join(spark):
    target = fact(spark, (1, 10, D[1]), (2, 20, D[1]), (2, 20, D[1]), (None, 30, D[1]))
    first = fact(spark, (1, 11, D[2]), (3, 31, D[2])).withColumn(tx.RUN, F.lit(D[2]))
    second = fact(spark, (1, 12, D[3]), (1, 13, D[3]), (None, 30, D[1])).withColumn(tx.RUN, F.lit(D[3]))
    out = tx.apply_runs(target, first.unionByName(second))
    assert triples(out) == sorted(
        [(1, 12, D[3]), (1, 13, D[3]), (2, 20, D[1]), (2, 20, D[1]), (3, 31, D[2]), (None, 30, D[1]), (None, 30, D[1])], key=repr)
    # A second join, of keys alone, would put all its rows in a few tasks: they are small until they are sorted.
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
