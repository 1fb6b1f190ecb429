"""Timestamp snapshot load of any query, with or without hard deletes.

The query's key and version column (``updated_at``, a date or a timestamp) are
parameters, and so is which of a key's rows in a batch counts. The table is
partitioned by the day its rows were closed: open rows sit in the NULL partition
and a run rewrites only it and the partitions of the days it closes rows at. The run time is a parameter, cast to a date. Closes and
inserts of a run are written together as one partition rewrite, from a
frozen copy of the batch. A batch with a NULL or repeated key is refused. A
run that stopped while writing is finished by the next one (``plans.rewrites``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histload.functions.dates import loaded_on
from histload.operators import snapshot
from histload.plans import rewrites
from histload.schemas import history_columns
from histload.sources.tables import (
    create_schema_if_absent,
    distinct_values,
    partition_filter,
    staged,
    target_exists,
)

SNAPSHOT_TABLE = "dbt_snapshots.snapshot_accounts"
#: Partition column of snapshots by timestamp, after the prefix: the day of ``valid_to``.
CLOSED_ON = "closed_on"


def _as_date(run_ts) -> dt.date:
    return run_ts.date() if isinstance(run_ts, dt.datetime) else run_ts


def _schema(table: str) -> None | str:
    return table.split(".")[-2] if "." in table else None


def read_snapshot(spark: SparkSession, table: str, prefix: str = "dbt_") -> DataFrame:
    return spark.table(table).drop(f"{prefix}{CLOSED_ON}")


def _by_day(rows: DataFrame, prefix: str) -> tuple[DataFrame, str]:
    """``rows`` with their partition column, and its name: ``valid_to`` itself where it is a date, else its day."""
    end = history_columns(prefix)["valid_to"]
    if isinstance(rows.schema[end].dataType, T.DateType):
        return rows, end
    return rows.withColumn(f"{prefix}{CLOSED_ON}", F.to_date(end)), f"{prefix}{CLOSED_ON}"


def load_snapshot(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    run_ts: dt.datetime | dt.date,
    hard_deletes: bool = True,
    key: str = "account_id",
    updated_at: str = "start_date",
    prefix: str = "dbt_",
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """One snapshot run of a cleaned batch, logged by its run date; returns the
    table. A new one is created as ``fmt`` at ``location``."""
    h = history_columns(prefix)
    run_date = _as_date(run_ts)
    if _schema(table):
        create_schema_if_absent(spark, _schema(table))
    exists = target_exists(spark, table)
    rewrites.recover(spark, table)
    with staged(spark, batch) as frozen:
        snapshot.check_batch_keys(frozen, key)
        if not exists:
            rewrites.fill(spark, table, *_by_day(snapshot.stamp(frozen, key, updated_at, prefix), prefix), [run_date], fmt, location)
            return read_snapshot(spark, table, prefix)
        target, day = _by_day(read_snapshot(spark, table, prefix), prefix)
        opened = target.where(F.col(h["valid_to"]).isNull())
        c = snapshot.classify_changes(opened, frozen, key, prefix, updated_at)
        ends = distinct_values(c.where(F.col("change") == "changed").select(F.to_date("batch_start_date").alias("end")), "end")
        if hard_deletes and c.where(F.col("change") == "missing").limit(1).count():
            ends.append(run_date)
        touched = [None] + sorted({e for e in ends if e is not None})
        scoped = spark.table(table).where(partition_filter(day, touched)).select(*read_snapshot(spark, table, prefix).columns)
        content = snapshot.merge(scoped, frozen, run_date, hard_deletes, key, updated_at, prefix)
        rewrites.rewrite(spark, table, *_by_day(content, prefix), touched, [run_date])
    return read_snapshot(spark, table, prefix)


def rebuild_snapshot(
    spark: SparkSession,
    table: str,
    extracts: DataFrame,
    days: Sequence[dt.date],
    run_dates: Sequence[dt.date | dt.datetime] | None = None,
    hard_deletes: bool = True,
    key: str = "account_id",
    prefix: str = "dbt_",
    updated_at: str = "start_date",
    order: Sequence[str] = snapshot.EXTRACT_ORDER,
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Replace ``table`` with the snapshot that running every day of ``days`` in
    order (run date = the day, or ``run_dates``: run times cast to dates)
    produces, written once from a frozen copy of the cleaned batches.

    ``extracts`` is the result of any query with a ``load_timestamp``, whose day
    names the run. Of a key's rows in one run the greatest by ``order`` counts."""
    if run_dates is not None:
        run_dates = [_as_date(r) for r in run_dates]
    if _schema(table):
        create_schema_if_absent(spark, _schema(table))
    target_exists(spark, table)
    batches = snapshot.extract_batches(extracts, key, order).where(F.col(snapshot.DAY).isin(list(days)))
    with staged(spark, batches) as frozen:
        history = snapshot.replay(frozen, days, run_dates, hard_deletes, key, updated_at, prefix)
        rewrites.fill(spark, table, *_by_day(history, prefix), days, fmt, location)
    return read_snapshot(spark, table, prefix)


def catch_up_snapshot(
    spark: SparkSession,
    table: str,
    extracts: DataFrame,
    days: Sequence[dt.date],
    hard_deletes: bool = True,
    key: str = "account_id",
    updated_at: str = "start_date",
    order: Sequence[str] = snapshot.EXTRACT_ORDER,
    fmt: str = "parquet",
    location: str | None = None,
) -> None:
    """Run every day of ``days`` that the run log of ``table`` lacks, in order. A
    new table takes all of them in one pass; an existing one takes them run by
    run."""
    rewrites.recover(spark, table)
    left = rewrites.days_left(spark, table, days)
    if left and not target_exists(spark, table):
        rebuild_snapshot(spark, table, extracts, left, hard_deletes=hard_deletes, key=key, updated_at=updated_at, order=order, fmt=fmt, location=location)
        return
    for d in left:
        batch = snapshot.clean_batch(loaded_on(extracts, d), key, order=order)
        load_snapshot(spark, table, batch, d, hard_deletes, key, updated_at)
