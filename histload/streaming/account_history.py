"""The type-2 account history kept from the change feed, by keyed state.

Spark's state store holds the versions of each account. A micro-batch reads and
changes the state of its own accounts only and gives the history rows that came
out differently: new versions, and those before them, which now end earlier. So
its work follows the rows that arrived, not the length of the history.

Changes are appended to a log table, a partition for each micro-batch. Reading
resolves them: an account and start date have the row of the latest batch.
Compaction writes what is resolved so far to a base table, and later reads
resolve only newer batches against it. Two table properties say how far the log
goes and which base to read; each is set once its rows are in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from histload.functions.dates import END_OF_TIME
from histload.functions.pick import latest_per_key
from histload.operators import scd2
from histload.schemas import ACCOUNT_PAYLOAD, ACCOUNTS_RAW, history_columns, scd2_columns
from histload.session import unique_name
from histload.sources.tables import create_table_if_absent, dynamic_overwrite, set_note, table_notes, write_table
from histload.streaming.sources import feed_stream, run_until_caught_up

#: The last micro-batch in the log; the base table and the last batch in it.
APPENDED, BASE = "histload.appended", "histload.base"
BATCH = "batch"

#: What decides between deliveries of one version, in this order: the greatest wins, NULL is lowest.
DECIDING = ["arrived", "address", "first_name", "last_name", "email", "mobile"]
_TEXTS = ", ".join(f"{c} string" for c in DECIDING)
#: Days are numbers from 1970-01-01.
VERSION = f"account_id long, day int, {_TEXTS}"
STATE = f"versions array<struct<day: int, {_TEXTS.replace(' string', ': string')}>>"
OPEN_END = (END_OF_TIME - dt.date(1970, 1, 1)).days

Version = tuple  # a day and the DECIDING values


def _rank(version: Version) -> list:
    return [(value is not None, value or "") for value in version[1:]]


def take_in(known: dict, rows: Iterable[tuple]) -> set:
    """Add ``rows`` (a key and a version each) to the best versions ``known``, and tell for which keys they changed."""
    changed = set()
    for key, version in rows:
        if key not in known or _rank(version) > _rank(known[key]):
            known[key] = version
            changed.add(key)
    return changed


def best_of_each_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop deliveries that others beside them beat, so that a busy account sends little to its one state."""
    for batch in batches:
        best: dict = {}
        take_in(best, ((row[:2], row[1:]) for row in batch.itertuples(index=False, name=None)))
        yield pd.DataFrame([(key[0], *version) for key, version in best.items()], columns=batch.columns)


def changed_rows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take an account's new versions into its state, and give the history rows that this changes."""
    known = {version[0]: tuple(version) for version in state.get[0]} if state.exists else {}
    before = set(known)
    changed: set = set()
    for batch in batches:
        changed |= take_in(known, ((row[1], row[1:]) for row in batch.itertuples(index=False, name=None)))
    if not changed:
        return
    days = sorted(known)
    state.update(([known[day] for day in days],))
    rows = [
        (key[0], *known[day], OPEN_END if after is None else after - 1)
        for day, after in zip(days, [*days[1:], None])
        if day in changed or (after is not None and after not in before)
    ]
    yield pd.DataFrame(rows, columns=["account_id", "day", *DECIDING, "last_day"])


def changes(accounts: DataFrame) -> DataFrame:
    """The stream of changed history rows that a stream of keyed account rows causes."""
    texts = [F.col("load_timestamp").cast("string").alias("arrived"), *DECIDING[1:]]
    versions = accounts.select("account_id", F.unix_date("start_date").alias("day"), *texts)
    best = versions.mapInPandas(best_of_each_batch, VERSION)
    found = best.groupBy("account_id").applyInPandasWithState(
        changed_rows, f"{VERSION}, last_day int", STATE, "append", GroupStateTimeout.NoTimeout
    )
    rows = scd2.stamp(found.withColumn("start_date", F.date_from_unix_date("day")).select(*ACCOUNT_PAYLOAD, "last_day"))
    return rows.withColumn(history_columns()["valid_to"], F.date_from_unix_date("last_day")).select(*scd2_columns())


def log_schema(spark: SparkSession) -> T.StructType:
    payload = T.StructType([f for f in ACCOUNTS_RAW.fields if f.name in ACCOUNT_PAYLOAD])
    history = scd2.stamp(spark.createDataFrame([], payload)).select(*scd2_columns())
    return T.StructType([*history.schema.fields, T.StructField(BATCH, T.LongType())])


def history_stream(
    spark: SparkSession, folder: str, table: str, aside_path: str, state_dir: str, files_at_once: int | None = None
) -> DataFrame:
    """Append to the log ``table`` what the account feed changes in the type-2
    history, and return the history.

    Of an account's rows for one start date the latest arrival counts, then the
    greatest address. Neither the order of arrival nor the limits of
    micro-batches matter, and one that is repeated after a stop replaces its own
    partition. ``table`` and ``state_dir`` belong together. The state's number of
    partitions is that of the session's shuffles at the first start. Rows with a
    NULL account or start date are set aside at ``aside_path``, exactly once."""
    create_table_if_absent(spark, table, log_schema(spark), [BATCH])
    keyed = F.col("account_id").isNotNull() & F.col("start_date").isNotNull()

    def append(rows: DataFrame, batch_id: int) -> None:
        with dynamic_overwrite(rows.sparkSession):  # the stream's own session
            numbered = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            numbered.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
        set_note(spark, table, APPENDED, str(batch_id))
        spark.catalog.refreshTable(table)

    feed = feed_stream(spark, folder, "accounts", files_at_once)
    aside = feed.where(~keyed).writeStream.format("parquet").option("path", aside_path)
    run_until_caught_up(aside, f"{state_dir}/aside-checkpoint")
    run_until_caught_up(changes(feed.where(keyed)).writeStream.foreachBatch(append), f"{state_dir}/checkpoint")
    return current(spark, table)


def current(spark: SparkSession, table: str) -> DataFrame:
    """The history after all micro-batches that were appended in full."""
    notes = table_notes(spark, table)
    log = spark.table(table).where(F.col(BATCH) <= F.lit(int(notes.get(APPENDED, -1))))
    if BASE in notes:
        base, through = notes[BASE].split()
        log = log.where(F.col(BATCH) > int(through)).unionByName(spark.table(base).withColumn(BATCH, F.lit(int(through))))
    return latest_per_key(log, ["account_id", "start_date"], [BATCH], scd2_columns())


def compact(spark: SparkSession, table: str) -> str | None:
    """Write the resolved history to a new base table, and read it from now on.
    Returns the base that it replaces, for its owner to drop once nobody reads it."""
    notes = table_notes(spark, table)
    if APPENDED not in notes:
        return None
    base = unique_name(f"{table}__base")
    write_table(spark, current(spark, table), base)
    set_note(spark, table, BASE, f"{base} {notes[APPENDED]}")
    return notes[BASE].split()[0] if BASE in notes else None
