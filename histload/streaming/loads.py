"""Continuous loads: raw ingest, arrival monitoring, delete+insert of
complete load days, and the snapshot run once per complete extract day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.functions.dates import load_day
from histload.operators import quality, snapshot
from histload.operators.transactions import FACT_COLUMNS, RUN, project_transactions
from histload.plans import incremental, rewrites
from histload.plans.snapshot_load import load_snapshot, read_snapshot, rebuild_snapshot
from histload.sources.tables import target_exists
from histload.streaming.day_buffer import DayBuffer
from histload.streaming.sources import feed_stream, run_until_caught_up


def ingest_raw_transactions(spark: SparkSession, folder: str, path: str, checkpoint: str) -> DataFrame:
    """Append every raw transaction row, with its ``load_day``, to a Parquet
    lake table at ``path`` partitioned by ``load_day``. The file sink's
    commit log together with the checkpoint makes each row land exactly
    once across stops and restarts; reads of ``path`` honour that log."""
    rows = feed_stream(spark, folder, "account_txns").withColumn("load_day", load_day())
    writer = rows.writeStream.format("parquet").partitionBy("load_day").option("path", path)
    run_until_caught_up(writer, checkpoint)
    return spark.read.parquet(path)


def monitor_lateness(spark: SparkSession, folder: str, path: str, checkpoint: str, late_after_days: int = 7) -> DataFrame:
    """Keep per load day the rows received, the rows more than
    ``late_after_days`` days late and the greatest lag, over the whole
    stream. The aggregation has no watermark, so no row is ever dropped as
    too late; its state is one row per load day. Each micro-batch rewrites
    the small result table at ``path``."""
    counts = quality.lateness(feed_stream(spark, folder, "account_txns"), late_after_days)

    def publish(df: DataFrame, batch_id: int) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(path)

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(path)


def delete_insert_stream(
    spark: SparkSession, folder: str, table: str, state_dir: str, ended: bool = False, files_at_once: int | None = None
) -> DataFrame:
    """Apply each complete load day of the raw feed to the fact ``table`` as
    a delete+insert step (only touched partitions are rewritten). Steps go
    through the table's progress log, so a micro-batch replayed after a
    failure finishes or skips its step instead of applying it twice.

    The newest load day waits for the next one, across stops and restarts with
    the same ``state_dir``. ``ended`` says that the feed is over for now and applies
    it too. A whole day that arrives after later ones is applied when it is there:
    the last run wins, not the latest day. More rows of an applied day raise
    ``LateRows``."""
    incremental.create_fact_table(spark, table)
    buffer = DayBuffer(spark, f"{state_dir}/held", RUN, late_days=True)

    def apply(rows: DataFrame, days: list[dt.date], step_id: str) -> None:
        incremental.finish_interrupted(spark, table)
        if not incremental.step_done(spark, table, step_id):
            incremental.finish_step(spark, table, incremental.stage_tagged(spark, table, rows, days, step_id=step_id))

    def process(df: DataFrame, batch_id: int) -> None:
        incremental.finish_interrupted(spark, table)
        buffer.process(project_transactions(df, load_day().alias(RUN)), batch_id, apply)

    stream = feed_stream(spark, folder, "account_txns", files_at_once)
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{state_dir}/checkpoint")
    if ended:
        buffer.flush(project_transactions(stream, load_day().alias(RUN)).schema, apply)
    return spark.table(table).select(*FACT_COLUMNS)


def snapshot_stream(
    spark: SparkSession, folder: str, table: str, state_dir: str, ended: bool = False, files_at_once: int | None = None
) -> DataFrame | None:
    """Run the account snapshot once per complete extract day, dated by that
    day. The table's run log names the applied days, so a day replayed after a
    failure is skipped.
    The first complete days, into a table that does not exist yet, are
    applied together by the one-pass replay, which equals running them in
    order.

    The newest extract day waits for the next one, across stops and restarts
    with the same ``state_dir``. ``ended`` says that the feed is over and applies
    it too; rows of an applied day that arrive later raise ``LateRows``. Returns
    None while no day is complete."""
    day_col = snapshot.DAY
    buffer = DayBuffer(spark, f"{state_dir}/held", day_col)

    def apply(rows: DataFrame, days: list[dt.date], step_id: str) -> None:
        rewrites.recover(spark, table)
        done = rewrites.applied_days(spark, table)
        if not target_exists(spark, table):
            rebuild_snapshot(spark, table, rows.drop(day_col), days)
            return
        for d in days:
            if d in done:  # by the same step, before it was interrupted
                continue
            load_snapshot(spark, table, snapshot.clean_batch(rows.where(F.col(day_col) == F.lit(d)).drop(day_col)), d)

    def process(df: DataFrame, batch_id: int) -> None:
        buffer.process(df.withColumn(day_col, F.to_date("load_timestamp")), batch_id, apply)

    stream = feed_stream(spark, folder, "account_extracts", files_at_once)
    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{state_dir}/checkpoint")
    if ended:
        buffer.flush(stream.withColumn(day_col, F.to_date("load_timestamp")).schema, apply)
    return read_snapshot(spark, table) if target_exists(spark, table) else None
