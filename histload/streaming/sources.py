"""Feed streams and the per-run state folders of the continuous jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histload.schemas import FEEDS


def feed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of feed ``name`` in ``folder``: files, or folders
    of files, named ``<name>.parquet`` or ``<name>*.parquet`` (one per delivery),
    with the feed's declared schema, never an inferred one."""
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Start a ``foreachBatch`` or sink writer with ``checkpoint``, process
    everything available now, and wait for it to finish."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
