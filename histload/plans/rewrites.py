"""Changes of history tables that a stop cannot leave half-done.

A change is staged, noted in the table's properties, swapped in, and its days are
logged in ``<name>__runs``; then the note goes. ``recover``, which each load calls
first, finishes a change that is still noted: swapping the staged partitions in
again gives the same table. A first write is noted before it starts, and one that
stopped loses its log, is emptied and loaded anew.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from histload.sources.tables import (
    append_by_name,
    apply_staged_partitions,
    create_table_if_absent,
    drop_table,
    rebalanced,
    set_note,
    stage_partitions,
    table_notes,
    table_partitions,
    target_exists,
    write_table,
)

RUNS_DDL = "run_day date, logged_at timestamp"
#: The table property that notes an unfinished change.
PENDING = "histload.pending"


class OutOfOrder(ValueError):
    """A day to load is older than one that is already loaded."""


def runs_table(table: str) -> str:
    return f"{table}__runs"


def applied_days(spark: SparkSession, table: str) -> set[dt.date]:
    """The days already loaded into ``table``, from its run log."""
    if not target_exists(spark, runs_table(table)):
        return set()
    return {r[0] for r in spark.table(runs_table(table)).select("run_day").distinct().collect()}


def days_left(spark: SparkSession, table: str, days: Sequence[dt.date]) -> list[dt.date]:
    """Those of ``days`` not loaded yet, in order. Days before the newest loaded
    one cannot be merged in any more and are refused, never skipped."""
    done = applied_days(spark, table)
    left = sorted(set(days) - done)
    if left and done and left[0] < max(done):
        raise OutOfOrder(f"{table} holds {max(done)} but not {left[0]}; rebuild it to add an older day")
    return left


def _log(spark: SparkSession, table: str, days: Sequence[dt.date]) -> None:
    if not days:
        return
    rows = spark.createDataFrame([(d, dt.datetime.now()) for d in days], RUNS_DDL).coalesce(1)
    if target_exists(spark, runs_table(table)):
        append_by_name(spark, runs_table(table), rows)
    else:
        write_table(spark, rows, runs_table(table))


def _note(spark: SparkSession, table: str, staging: str | None, part_col: str, touched: Sequence, days: Sequence[dt.date]) -> None:
    dates = lambda some: [d and d.isoformat() for d in some]
    set_note(spark, table, PENDING, json.dumps([staging, part_col, dates(touched), dates(days)]))


def recover(spark: SparkSession, table: str) -> None:
    """Finish the change of ``table`` that an earlier load left noted, if any."""
    if not target_exists(spark, table):
        return
    note = table_notes(spark, table).get(PENDING)
    if not note:
        return
    staging, part_col, *dates = json.loads(note)
    touched, days = ([d and dt.date.fromisoformat(d) for d in some] for some in dates)
    if not staging:
        drop_table(spark, runs_table(table))
        spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)
        spark.catalog.refreshTable(table)
    elif target_exists(spark, staging):  # dropped last, when all else is done
        apply_staged_partitions(spark, table, staging, part_col, touched)
        if days and not set(days) <= applied_days(spark, table):
            _log(spark, table, days)
        drop_table(spark, staging)
    set_note(spark, table, PENDING, None)


def fill(
    spark: SparkSession, table: str, rows: DataFrame, part_col: str, days: Sequence[dt.date] = (), fmt: str = "parquet", location: str | None = None
) -> None:
    """Make ``rows`` the whole content of ``table``, created if absent (as ``fmt``
    at ``location``), and ``days`` the only days in its run log."""
    create_table_if_absent(spark, table, rows.schema, [part_col], fmt, location)
    _note(spark, table, None, part_col, [], days)
    drop_table(spark, runs_table(table))
    rebalanced(rows.select(*spark.table(table).columns), [part_col]).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    _log(spark, table, days)
    set_note(spark, table, PENDING, None)


def rewrite(spark: SparkSession, table: str, rows: DataFrame, part_col: str, touched: Sequence | None, days: Sequence[dt.date] = ()) -> None:
    """Make ``rows`` the whole content of the ``touched`` partitions (None: of the
    whole table, which ``rows`` may come from) and log ``days`` as loaded."""
    staging = stage_partitions(spark, table, rows, part_col)
    if touched is None:
        touched = list({*table_partitions(spark, table, part_col), *table_partitions(spark, staging, part_col)})
    _note(spark, table, staging, part_col, touched, days)
    recover(spark, table)
