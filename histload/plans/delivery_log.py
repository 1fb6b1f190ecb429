"""A transaction table kept as its deliveries, for frequent small corrections.

A run only appends its rows, in a partition of its own, whatever partitions of
the fact table its corrections fall into. Reading resolves the deliveries: a
key has the rows of its latest run. Compaction writes what is resolved so far
to a base table, and later reads resolve only newer runs against it.

Two table properties say how far the log goes and which base to read. Each is
set once the rows it speaks of are in place, so a run or a compaction that
stopped is simply repeated, and readers see it whole or not at all. The log
keeps its runs, also those in the base.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histload.operators.transactions import FACT_COLUMNS, RUN, apply_runs, latest_run_rows, runs_of
from histload.schemas import FACT_PARTITION, TRANSACTIONS_FACT
from histload.session import unique_name
from histload.sources.tables import create_table_if_absent, dynamic_overwrite, rebalanced, set_note, table_notes, write_table

#: The last date appended; the base table and the last date in it.
APPENDED, BASE = "histload.appended", "histload.base"
SCHEMA = T.StructType([*TRANSACTIONS_FACT.fields, T.StructField("run", T.DateType())])


def append_runs(spark: SparkSession, raw: DataFrame, table: str, dates: Sequence[dt.date]) -> None:
    """Append the deliveries of those ``dates`` that follow the last one
    appended. The first run of a new log takes every row arrived by then."""
    create_table_if_absent(spark, table, SCHEMA, ["run"])
    last = table_notes(spark, table).get(APPENDED)
    todo = sorted(d for d in set(dates) if not last or d > dt.date.fromisoformat(last))
    if not todo:
        return
    batch = runs_of(raw, todo, first_run=not last).withColumnRenamed(RUN, "run")
    with dynamic_overwrite(spark):  # a run that stopped writes the same partitions again
        rebalanced(batch.select(*spark.table(table).columns), ["run"]).write.insertInto(table, overwrite=True)
    set_note(spark, table, APPENDED, todo[-1].isoformat())
    spark.catalog.refreshTable(table)


def current(spark: SparkSession, table: str) -> DataFrame:
    """The fact table after all runs that were appended in full."""
    notes = table_notes(spark, table)
    log = spark.table(table).where(F.col("run") <= F.lit(notes.get(APPENDED)).cast("date")).withColumnRenamed("run", RUN)
    if BASE not in notes:
        return latest_run_rows(log).select(*FACT_COLUMNS)
    base, through = notes[BASE].split()
    newer = log.where(F.col(RUN) > F.lit(through).cast("date"))
    return apply_runs(spark.table(base).select(*FACT_COLUMNS), newer)


def compact(spark: SparkSession, table: str) -> str | None:
    """Write the resolved rows to a new base table, partitioned like the fact
    table, and read it from now on. Returns the base that it replaces, for its
    owner to drop once nobody reads it."""
    notes = table_notes(spark, table)
    if APPENDED not in notes:
        return None
    base = unique_name(f"{table}__base")
    write_table(spark, current(spark, table), base, partition_by=[FACT_PARTITION])
    set_note(spark, table, BASE, f"{base} {notes[APPENDED]}")
    return notes[BASE].split()[0] if BASE in notes else None
