"""Delete+insert load of the transaction fact table, partitioned by
``start_time`` and keyed by ``transaction_id``.

A *step* applies one or more business dates:

1. stage the dates' batch (rows that arrived on those days) as a frozen copy;
2. work out the touched partitions: those holding a table row with a batch
   key, and those the batch writes to (a correction may move a key to
   another partition);
3. compute the new content of the touched partitions and stage it;
4. record the step as *staged* in the table's progress log;
5. swap the staged partitions in and drop the ones left empty;
6. record the dates as *done* and drop the staging tables.

Step 5 is idempotent, so a step that stopped part-way is finished by
redoing step 5 from its staged copy: nothing is lost and nothing, not even a
NULL-key row, is applied twice. A restarted load first finishes such a step
and then continues from the first date not done.

The first run of a new table loads every row arrived by the first date. A
step may cover many dates (``dates_per_step``): a key then ends with the
rows of the latest date that delivered it, which is what running the dates
one by one gives, at the cost of one pass instead of one per date. Only
partitions touched by some date of the step are rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.functions.dates import load_day, loaded_on
from histload.operators.transactions import (
    FACT_COLUMNS,
    RUN,
    apply_runs,
    arrived_by,
    latest_run_rows,
    runs_of,
    table_changes,
    touched_partition_values,
)
from histload.schemas import FACT_KEY, FACT_PARTITION, TRANSACTIONS_FACT
from histload.session import unique_name
from histload.sources.tables import (
    apply_staged_partitions,
    create_table_if_absent,
    distinct_values,
    drop_table,
    dynamic_overwrite,
    partition_filter,
    rebalanced,
    set_note,
    stage_partitions,
    staged,
    table_notes,
    table_partitions,
    target_exists,
    write_table,
)

#: Begins the ids of steps that withdraw their dates.
WITHDRAWAL = "withdrawal-"
#: The table property with the last date whose changes are published.
PUBLISHED = "histload.published"
PROGRESS_DDL = "step string, dates array<date>, status string, staging string, touched array<date>, logged_at timestamp"


@dataclass
class Step:
    """A staged step: its id, dates, staging table and touched partitions."""

    step: str
    dates: list[dt.date]
    staging: str
    touched: list


def progress_table(table: str) -> str:
    return f"{table}__progress"


def create_fact_table(spark: SparkSession, table: str, fmt: str = "parquet", location: str | None = None) -> bool:
    """Create the empty seven-column table partitioned by ``start_time`` and
    its progress log, unless present. Refuses a view of that name."""
    created = create_table_if_absent(spark, table, TRANSACTIONS_FACT, [FACT_PARTITION], fmt, location)
    if not target_exists(spark, progress_table(table)):
        spark.createDataFrame([], PROGRESS_DDL).write.format("parquet").saveAsTable(progress_table(table))
    return created


def _log(spark: SparkSession, table: str, step: Step, status: str) -> None:
    row = [(step.step, step.dates, status, step.staging, step.touched, dt.datetime.now())]
    spark.createDataFrame(row, PROGRESS_DDL).write.insertInto(progress_table(table))
    spark.catalog.refreshTable(progress_table(table))


def _entries(spark: SparkSession, table: str) -> list:
    """The progress log: one row per step and status, a few per run date."""
    return spark.table(progress_table(table)).collect()


def completed_dates(spark: SparkSession, table: str) -> set[dt.date]:
    return {d for r in _entries(spark, table) if r["status"] == "done" for d in r["dates"]}


def withdrawn_dates(spark: SparkSession, table: str) -> set[dt.date]:
    """Dates whose deliveries were taken out again and not loaded anew since."""
    found: set[dt.date] = set()
    for r in sorted(_entries(spark, table), key=lambda r: r["logged_at"]):
        if r["status"] == "done":
            found = found | set(r["dates"]) if r["step"].startswith(WITHDRAWAL) else found - set(r["dates"])
    return found


def columns_of(spark: SparkSession, table: str) -> list[str]:
    """The table's columns: the seven, then those added since."""
    return FACT_COLUMNS + [c for c in spark.table(table).columns if c not in FACT_COLUMNS]


def add_columns(spark: SparkSession, table: str, raw: DataFrame, names: Sequence[str]) -> None:
    """Add those of ``names`` that the table lacks, with their types in ``raw``.
    The rows it holds stay where they are and have nulls there."""
    missing = [raw.schema[n] for n in names if n not in spark.table(table).columns]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in missing)})")
        spark.catalog.refreshTable(table)


def interrupted_steps(spark: SparkSession, table: str) -> list[Step]:
    """Steps logged as staged but never as done."""
    rows = _entries(spark, table)
    done = {r["step"] for r in rows if r["status"] == "done"}
    return [
        Step(r["step"], list(r["dates"]), r["staging"], list(r["touched"]))
        for r in sorted(rows, key=lambda r: r["logged_at"])
        if r["status"] == "staged" and r["step"] not in done
    ]


def first_load_stopped(spark: SparkSession, table: str) -> bool:
    """Whether a first load was started and none was finished."""
    logged = {(r["step"], r["status"]) for r in _entries(spark, table)}
    started = {step for step, status in logged if status == "first"}
    return bool(started) and not any((step, "done") in logged for step in started)


def stage_step(spark: SparkSession, raw: DataFrame, table: str, dates: Sequence[dt.date], first: bool) -> Step:
    """Steps 1-4 for business ``dates`` of the raw feed: freeze the batch,
    find touched partitions, stage their new content and log the step as
    staged. The table is not changed. A ``first`` step loads every row
    arrived by the (single) date and replaces the whole table."""
    dates = sorted(dates)
    if first:
        batch = arrived_by(raw, dates[-1]).withColumn(RUN, F.lit(dates[-1]))
    else:
        added = [c for c in columns_of(spark, table) if c not in FACT_COLUMNS and c in raw.columns]
        batch = runs_of(raw, dates, first_run=False, more=added)
    return stage_tagged(spark, table, batch, dates, first=first)


def stage_tagged(
    spark: SparkSession,
    table: str,
    tagged: DataFrame,
    dates: Sequence[dt.date],
    first: bool = False,
    step_id: str | None = None,
) -> Step:
    """Steps 1-4 for a batch already projected and tagged with its run
    (column ``__run``), whatever its origin (the raw feed, a micro-batch).
    Columns that only the table has stay null in its rows."""
    step = Step(step_id or uuid.uuid4().hex[:12], sorted(dates), "", [])
    batch_name = unique_name(f"{table.replace('.', '_')}__batch")
    target = spark.table(table).select(*columns_of(spark, table))
    lacking = {f.name: F.lit(None).cast(f.dataType) for f in target.schema if f.name not in tagged.columns}
    tagged.withColumns(lacking).select(*target.columns, RUN).write.format("parquet").mode("overwrite").saveAsTable(batch_name)
    try:
        frozen = spark.table(batch_name)
        if first:
            touched = distinct_values(frozen, FACT_PARTITION)
            touched += [v for v in table_partitions(spark, table, FACT_PARTITION) if v not in touched]
            content = frozen.select(*target.columns)
        else:
            touched = distinct_values(touched_partition_values(target, frozen), FACT_PARTITION)
            scoped = target.where(partition_filter(FACT_PARTITION, touched))
            content = apply_runs(scoped, frozen, FACT_KEY)
        step.touched = touched
        step.staging = stage_partitions(spark, table, content, FACT_PARTITION)
    finally:
        drop_table(spark, batch_name)
    _log(spark, table, step, "staged")
    return step


def finish_interrupted(spark: SparkSession, table: str) -> None:
    """Finish every step that was staged but never logged as done."""
    for step in interrupted_steps(spark, table):
        finish_step(spark, table, step)


def step_done(spark: SparkSession, table: str, step_id: str) -> bool:
    return any(r["step"] == step_id and r["status"] == "done" for r in _entries(spark, table))


def finish_step(spark: SparkSession, table: str, step: Step) -> None:
    """Steps 5-6: swap in the staged partitions, drop emptied ones, log the
    dates as done and drop the stage. Safe to repeat."""
    apply_staged_partitions(spark, table, step.staging, FACT_PARTITION, step.touched)
    _log(spark, table, step, "done")
    drop_table(spark, step.staging)


def load_transactions(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    dates: Sequence[dt.date],
    dates_per_step: int | None = None,
    fmt: str = "parquet",
    location: str | None = None,
    new_columns: Sequence[str] = (),
) -> DataFrame:
    """Bring ``table`` up to date with the business ``dates``: create it if
    absent, finish an interrupted step, run the first load into a new or
    empty table, then delete+insert the dates not done yet,
    ``dates_per_step`` at a time (all at once by default). A table that
    already holds rows but has no logged run is loaded incrementally, never
    replaced. Returns the table. ``fmt`` and ``location`` are those of a new one.
    ``new_columns`` of the feed are added to an existing table, for the rows
    loaded from now on; later loads fill them without being told."""
    created = create_fact_table(spark, table, fmt, location)
    finish_interrupted(spark, table)
    done = completed_dates(spark, table)
    todo = sorted(d for d in set(dates) if d not in done)
    if not todo:
        return spark.table(table).select(*columns_of(spark, table))
    if not done and (created or first_load_stopped(spark, table) or spark.table(table).limit(1).count() == 0):
        _first_load_step(spark, raw, table, todo[0])
        todo = todo[1:]
    if todo:
        add_columns(spark, table, raw, new_columns)
    size = dates_per_step or max(len(todo), 1)
    for i in range(0, len(todo), size):
        finish_step(spark, table, stage_step(spark, raw, table, todo[i : i + size], first=False))
    return spark.table(table).select(*columns_of(spark, table))


def _first_load_step(spark: SparkSession, raw: DataFrame, table: str, day: dt.date | None) -> None:
    """A first load replaces the whole table with every row arrived by
    ``day`` (all rows without a day). Repeating it after a stop gives the
    same table, so it needs no staged copy; it is logged before and after,
    which tells a restarted load to repeat it."""
    step = Step(uuid.uuid4().hex[:12], [day] if day else [], "", [])
    _log(spark, table, step, "first")
    rows = rebalanced(arrived_by(raw, day), [FACT_PARTITION])
    rows.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    _log(spark, table, step, "done")


def rerun_date(spark: SparkSession, raw: DataFrame, table: str, day: dt.date) -> DataFrame:
    """Run ``day`` again on a loaded table, as a restart that lost its
    progress would: its batch replaces every row of its keys."""
    finish_step(spark, table, stage_step(spark, raw, table, [day], first=False))
    return spark.table(table).select(*FACT_COLUMNS)


def withdraw_date(spark: SparkSession, raw: DataFrame, table: str, day: dt.date) -> DataFrame:
    """Take out what was delivered on ``day`` and bring back the rows that it
    had replaced: the table as the same runs build it from a feed without that
    day.

    Only keys delivered on ``day`` can change, so only their other deliveries
    are resolved again. NULL-key rows have nothing to tell them apart by; those of the
    day's partitions are taken from the feed anew. Partitions are rewritten
    only where some row comes or goes. The step is logged like a load, so a
    stopped one is finished by the next load or withdrawal. A day that was not
    loaded changes nothing. Expects runs that loaded their dates in order, and
    a table of the seven columns."""
    finish_interrupted(spark, table)
    dates = sorted(completed_dates(spark, table))
    if day not in dates:
        return spark.table(table).select(*FACT_COLUMNS)
    gone = sorted(withdrawn_dates(spark, table) | {day})
    target = spark.table(table).select(*FACT_COLUMNS)
    faulty = loaded_on(raw, day)
    keys = faulty.select(FACT_KEY).where(F.col(FACT_KEY).isNotNull()).distinct()
    others = runs_of(raw.where(~load_day().isin(gone)), dates)
    restored = latest_run_rows(others.where(F.col(FACT_KEY).isNotNull()).join(keys, FACT_KEY, "left_semi"))
    parts = distinct_values(faulty.where(F.col(FACT_KEY).isNull()).select(F.to_date(FACT_PARTITION).alias(FACT_PARTITION)), FACT_PARTITION)
    unkeyed = F.col(FACT_KEY).isNull() & partition_filter(FACT_PARTITION, parts)
    leaving = target.join(keys, FACT_KEY, "left_semi").select(*FACT_COLUMNS).unionByName(target.where(unkeyed))
    coming = restored.select(*FACT_COLUMNS).unionByName(others.where(unkeyed).select(*FACT_COLUMNS))
    signed = leaving.withColumn("__n", F.lit(-1)).unionByName(coming.withColumn("__n", F.lit(1)))
    with staged(spark, signed.groupBy(*FACT_COLUMNS).agg(F.sum("__n").alias("__n")).where("__n <> 0")) as changes:
        step = Step(WITHDRAWAL + uuid.uuid4().hex[:12], [day], "", distinct_values(changes, FACT_PARTITION))
        scoped = target.where(partition_filter(FACT_PARTITION, step.touched)).withColumn("__n", F.lit(1))
        copies = scoped.unionByName(changes).groupBy(*FACT_COLUMNS).agg(F.sum("__n").alias("__n"))
        content = copies.select(*FACT_COLUMNS, F.explode(F.expr("if(__n > 0, sequence(1L, __n), array())"))).select(*FACT_COLUMNS)
        step.staging = stage_partitions(spark, table, content, FACT_PARTITION)
    _log(spark, table, step, "staged")
    finish_step(spark, table, step)
    return spark.table(table).select(*FACT_COLUMNS)


def publish_changes(spark: SparkSession, raw: DataFrame, table: str, dates: Sequence[dt.date]) -> DataFrame:
    """Keep what each date's run changed in ``table``, partitioned by
    ``business_date``, for consumers that follow the fact table.

    Only dates after the last published one are worked out. That one is noted
    once their partitions are in place; a stopped run writes them again."""
    last = table_notes(spark, table).get(PUBLISHED) if target_exists(spark, table) else None
    since = dt.date.fromisoformat(last) if last else None
    changes = table_changes(raw, dates, since)
    if since is None:
        write_table(spark, changes, table, partition_by=["business_date"])
    elif any(d > since for d in dates):
        with dynamic_overwrite(spark):
            rebalanced(changes.select(*spark.table(table).columns), ["business_date"]).write.insertInto(table, overwrite=True)
    if dates:
        set_note(spark, table, PUBLISHED, max([*dates, *([since] if since else [])]).isoformat())
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*changes.columns)


def first_load(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Create the table and write the whole projected source in one load,
    whatever its arrival dates."""
    create_fact_table(spark, table)
    _first_load_step(spark, raw, table, None)
    return spark.table(table).select(*FACT_COLUMNS)
