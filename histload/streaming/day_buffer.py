"""Hold back the newest day of a stream until a later day arrives.

A feed's day (a load day, an extract day) is complete once a later day has
been seen, or the caller says that the feed has ended; a stream that merely
stops keeps its newest day held back. Rows that arrive for a day already
handed on raise :class:`LateRows`: they are neither dropped nor applied as if
they were the whole day. A whole day that arrives after later ones is refused in
the same way, unless the load can take it: then it is complete once rows of other
days follow it, and is handed on by itself. Each micro-batch is joined to the rows
held back so far; the complete days are handed on, and the rows of the
newest day are written as the new held-back set, under the micro-batch id.
A small log records which micro-batches are done, so a replayed micro-batch
(after a failure) is skipped, and the held-back set always belongs to the
last finished micro-batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_DDL = "batch_id bigint, status string, days array<date>"


class LateRows(ValueError):
    """Rows arrived for a day that has been applied, or that later days have passed."""


class DayBuffer:
    def __init__(self, spark: SparkSession, state_dir: str, day_col: str, late_days: bool = False):
        self.late_days = late_days
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.day_col = day_col

    def _log_path(self) -> str:
        return f"{self.dir}/log"

    def _held_path(self, batch_id: int) -> str:
        return f"{self.dir}/held/batch={batch_id}"

    def _entries(self) -> list:
        try:
            return self.spark.read.schema(LOG_DDL).parquet(self._log_path()).collect()
        except Exception as e:  # the log does not exist before the first batch
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return []
            raise

    def _log(self, batch_id: int, status: str, days: list[dt.date]) -> None:
        self.spark.createDataFrame([(batch_id, status, days)], LOG_DDL).coalesce(1).write.mode("append").parquet(self._log_path())

    def _days(self, rows: DataFrame) -> list[dt.date]:
        found = rows.select(self.day_col).where(F.col(self.day_col).isNotNull()).distinct()
        return sorted(r[0] for r in found.collect())  # a row for each day

    def last_done(self) -> tuple[int | None, bool]:
        """(last finished micro-batch id, whether its held rows were flushed)."""
        rows = self._entries()
        done = [r.batch_id for r in rows if r.status == "done"]
        if not done:
            return None, False
        last = max(done)
        flushed = any(r.batch_id == last and r.status == "flushed" for r in rows)
        return last, flushed

    def is_done(self, batch_id: int) -> bool:
        return any(r.batch_id == batch_id and r.status == "done" for r in self._entries())

    def held(self, schema) -> DataFrame | None:
        last, flushed = self.last_done()
        if last is None or flushed:
            return None
        return self.spark.read.schema(schema).parquet(self._held_path(last))

    def process(self, batch: DataFrame, batch_id: int, apply: Callable[[DataFrame, list[dt.date], str], None]) -> None:
        """Hand the complete days of held rows plus ``batch`` to ``apply``
        (rows, their days in order, a name of the step that stays the same when
        it is repeated) and hold back the newest day, and late ones that may go on."""
        if self.is_done(batch_id):
            return
        last, flushed = self.last_done()
        if not flushed and any(r.status == "ending" and r.batch_id == last for r in self._entries()):
            self.flush(batch.schema, apply)  # an end that was interrupted comes first
        applied = {d for r in self._entries() if r.status != "ending" for d in r.days}
        through = max(applied, default=dt.date.min)
        arrived = self._days(batch)
        passed = [d for d in arrived if d <= through and (d in applied or not self.late_days)]
        if passed:
            raise LateRows(f"rows of {passed[0]} arrived after the days through {through} had been applied")
        held = self.held(batch.schema)
        rows = batch if held is None else held.unionByName(batch)
        days = sorted({*arrived, *(self._days(held) if held is not None else [])})
        new = [d for d in days if d > through]
        late = [d for d in days if d <= through and arrived and d not in arrived]
        kept = [d for d in days if d not in new[:-1] and d not in late]
        day = F.col(self.day_col)
        rows.where(day.isin(kept)).write.mode("overwrite").parquet(self._held_path(batch_id))
        self._apply(rows, new[:-1], late, f"stream-{batch_id}", apply)
        self._log(batch_id, "done", new[:-1] + late)

    def _apply(self, rows: DataFrame, days: list[dt.date], late: list[dt.date], step: str, apply) -> None:
        """The days in order together, then each late one as a step of its own."""
        if days:
            apply(rows.where(F.col(self.day_col).isin(days)), days, step)
        for d in late:
            apply(rows.where(F.col(self.day_col) == F.lit(d)), [d], f"{step}-{d}")

    def flush(self, schema, apply: Callable[[DataFrame, list[dt.date], str], None]) -> None:
        """At the end of the feed, hand on the held-back days as complete."""
        last, flushed = self.last_done()
        if last is None or flushed:
            return
        rows = self.spark.read.schema(schema).parquet(self._held_path(last))
        days = self._days(rows)
        through = max((d for r in self._entries() if r.status != "ending" for d in r.days), default=dt.date.min)
        if days:
            self._log(last, "ending", days)
            self._apply(rows, [d for d in days if d > through], [d for d in days if d <= through], f"flush-{last}", apply)
        self._log(last, "flushed", days)
