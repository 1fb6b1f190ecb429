"""Type-2 history load ("materialization").

The history table is partitioned by ``valid_to``. Open rows all live in the
``9999-12-31`` partition and a row closed by a run moves to the partition
of its new end date, so a run rewrites the open partition (one row per
entity) and the partitions it closes rows into, never the whole history.

A run:

1. looks up the target, refusing a view of that name;
2. freezes the batch in a staging table, dropped afterwards also on failure;
3. with no target, creates the table from the stamped batch, every row open;
4. otherwise checks that no open row would be closed by more than one batch
   row, raising before anything is written, then writes the closes and the
   appended batch together as one partition rewrite.

A run that stopped while writing is finished by the next one (``plans.rewrites``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.functions.dates import END_OF_TIME
from histload.operators import scd2
from histload.schemas import history_columns, scd2_columns
from histload.plans import rewrites
from histload.sources.tables import distinct_values, partition_filter, staged, target_exists


def read_history(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    return spark.table(table).select(*columns)


def load_scd2(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    key: str = "account_id",
    updated_at: str = "start_date",
    prefix: str = "dbt_",
    skip_stale: bool = False,
    days: Sequence[dt.date] = (),
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Run one batch into the history ``table``, log ``days`` as loaded and return the table.
    A new table is created as ``fmt`` at ``location``."""
    h = history_columns(prefix)
    columns = list(batch.columns) + [h["valid_from"], h["valid_to"], h["scd_id"], h["dlet_flag"]]
    exists = target_exists(spark, table)
    rewrites.recover(spark, table)
    with staged(spark, batch) as frozen:
        stamped = scd2.stamp(frozen, key, updated_at, prefix)
        if not exists:
            rewrites.fill(spark, table, stamped, h["valid_to"], days, fmt, location)
            return read_history(spark, table, columns)
        target = read_history(spark, table, columns)
        opened = target.where(scd2.is_open(prefix))
        if skip_stale:
            stamped = scd2.drop_stale(stamped, opened, prefix)
        scd2.check_cardinality(stamped, opened, prefix)
        closes = scd2.newer_than_open(stamped.select(h["scd_id"], h["valid_from"]), opened, prefix)
        ends = distinct_values(closes.select(F.date_sub(h["valid_from"], 1).alias("__e")), "__e")
        touched = [END_OF_TIME] + [e for e in ends if e != END_OF_TIME]
        scoped = target.where(partition_filter(h["valid_to"], touched))
        content = scd2.merge(scoped, stamped, prefix, check=False)
        rewrites.rewrite(spark, table, content, h["valid_to"], touched, days)
    return read_history(spark, table, columns)


def _check_one_row_per_key_and_date(batches: DataFrame, key: str, updated_at: str) -> None:
    """Two rows of one key on one date would both close the same open row:
    refuse such batches before anything is written."""
    bad = (
        batches.where(F.col(key).isNotNull())
        .groupBy(key, updated_at)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .limit(5)
        .collect()
    )
    if bad:
        raise scd2.MergeCardinalityError(f"several batch rows for one key and date: {[(r[0], r[1]) for r in bad]}")


def load_scd2_dates(
    spark: SparkSession,
    table: str,
    versions: DataFrame,
    dates: Sequence[dt.date],
    key: str = "account_id",
    updated_at: str = "start_date",
    prefix: str = "dbt_",
    fmt: str = "parquet",
    location: str | None = None,
) -> DataFrame:
    """Load the effective ``dates`` in order. ``versions`` holds cleaned rows
    (one per key and date, NULL-key rows distinct).

    All the dates' batches are frozen together in one staging table, dropped
    afterwards. With no target, the history table is created from them in
    one write: from an empty table each version simply ends the day before
    its key's next one. Onto an existing table the dates have the same
    closed form as long as every key they touch has at most one open row
    and only strictly newer versions (checked first): the open row ends the
    day before the key's first new version. That is written as one
    partition rewrite (the open partition and the partitions rows close
    into). Otherwise the dates run one by one. A batch with two rows for one
    key and date is refused before anything is written."""
    dates = sorted(set(dates))
    h = history_columns(prefix)
    columns = list(versions.columns) + [h["valid_from"], h["valid_to"], h["scd_id"], h["dlet_flag"]]
    if not dates:
        return read_history(spark, table, columns) if target_exists(spark, table) else None
    rewrites.recover(spark, table)
    batches = versions.where(F.col(updated_at).isin(dates))
    with staged(spark, batches) as frozen:
        _check_one_row_per_key_and_date(frozen, key, updated_at)
        if not target_exists(spark, table):
            history = scd2.history_from_versions(frozen, key, updated_at, prefix)
            rewrites.fill(spark, table, history, h["valid_to"], dates, fmt, location)
            return read_history(spark, table, columns)
        target = read_history(spark, table, columns)
        if scd2.chain_violations(target, frozen, key, updated_at, prefix).limit(1).count():
            for d in dates:
                load_scd2(spark, table, frozen.where(F.col(updated_at) == F.lit(d)), key, updated_at, prefix, days=[d])
            return read_history(spark, table, columns)
        chained = scd2.chain_onto(target.where(scd2.is_open(prefix)), frozen, key, updated_at, prefix)
        ends = distinct_values(chained.select(F.col(h["valid_to"]).alias("__e")), "__e")
        touched = [END_OF_TIME] + [e for e in ends if e != END_OF_TIME]
        closed_before = target.where(partition_filter(h["valid_to"], touched) & ~scd2.is_open(prefix))
        rewrites.rewrite(spark, table, closed_before.unionByName(chained), h["valid_to"], touched, dates)
    return read_history(spark, table, columns)


def catch_up_scd2(
    spark: SparkSession, table: str, versions: DataFrame, dates: Sequence[dt.date], fmt: str = "parquet", location: str | None = None
) -> None:
    """Load those of the effective ``dates`` that the run log of ``table`` lacks."""
    rewrites.recover(spark, table)
    load_scd2_dates(spark, table, versions, rewrites.days_left(spark, table, dates), fmt=fmt, location=location)


def repair_scd2(spark: SparkSession, table: str, prefix: str = "dbt_") -> DataFrame:
    """Put a history right that repeated runs have damaged, using only the table
    itself; see ``scd2.repaired``. The repaired rows are written beside the damaged
    ones, which go once all are there: a stopped repair loses nothing, and the
    next load or repair finishes it. The log of loaded days stays."""
    rewrites.recover(spark, table)
    columns = scd2_columns(prefix)
    rewrites.rewrite(spark, table, scd2.repaired(read_history(spark, table, columns), prefix=prefix), history_columns(prefix)["valid_to"], None)
    return read_history(spark, table, columns)
