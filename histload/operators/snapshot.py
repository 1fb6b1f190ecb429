"""Timestamp snapshot of the batches of any query, with or without hard deletes.

Rows carry ``scd_id`` (lower-case hex MD5 of ``key|updated_at``, so it names
a *version*), ``updated_at``, ``valid_from`` and ``valid_to``; intervals are
half-open and the open row has a NULL ``valid_to``. They are dates or timestamps,
as the query's ``updated_at`` column is. One run against a batch:

* a key with no open row is inserted (new, or returning after a close);
* a strictly later ``updated_at`` closes the open row at that value and
  inserts the batch row;
* an equal or older ``updated_at`` changes nothing, whatever else differs;
* with hard deletes, an open key missing from the batch closes at the run
  date.

A key has at most one open row. Replaying every extract day from an empty
table has a closed form per key: a *run* is a stretch of consecutive extract
days on which the key is present. Within a run the first row is inserted and
later rows are inserted when they beat the running maximum; each inserted
row ends at the next inserted row's date, or at the first extract day after
the run. :func:`replay` computes it with windows over one shuffle by key,
instead of one pass over the whole history per extract day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histload.functions.dates import loaded_on
from histload.functions.ids import version_id
from histload.functions.pick import latest_per_key
from histload.schemas import history_columns

DAY = "__day"
#: Which of several rows of a key in one account extract counts: the greatest of these, in this order.
EXTRACT_ORDER = ("start_date", "load_timestamp", "address")


class BatchKeyError(ValueError):
    """A snapshot batch holds a NULL key or a key more than once."""


def extract_batch(extracts: DataFrame, day: dt.date, key: str = "account_id") -> DataFrame:
    """The cleaned batch of extract day ``day``: rows loaded that day, NULL
    keys dropped, one row per key (greatest ``start_date``, then latest
    ``load_timestamp``, then greatest address)."""
    return clean_batch(loaded_on(extracts, day), key)


def clean_batch(rows: DataFrame, key: str = "account_id", extra_keys: Sequence[str] = (), order: Sequence[str] = EXTRACT_ORDER) -> DataFrame:
    """One row per key, the greatest by ``order``; NULL keys are dropped."""
    keyed = rows.where(F.col(key).isNotNull())
    cols = [c for c in rows.columns]
    return latest_per_key(keyed, [key, *extra_keys], list(order), columns=cols).select(*cols)


def extract_batches(extracts: DataFrame, key: str = "account_id", order: Sequence[str] = EXTRACT_ORDER) -> DataFrame:
    """Cleaned batches of every extract day at once, tagged with ``__day``.

    Rows are grouped by key once; the per-day cleaning and the replay's
    windows over each key's days then run without another shuffle."""
    tagged = extracts.where(F.col(key).isNotNull()).withColumn(DAY, F.to_date("load_timestamp")).repartition(key)
    return clean_batch(tagged, key, extra_keys=[DAY], order=order)


def check_batch_keys(batch: DataFrame, key: str = "account_id") -> None:
    """Raise :class:`BatchKeyError` on a NULL or repeated key."""
    bad = (
        batch.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(key).isNull() | (F.col("n") > 1))
        .limit(5)
        .collect()
    )
    if bad:
        raise BatchKeyError(f"batch keys null or repeated: {[r[key] for r in bad]}")


def stamp(batch: DataFrame, key: str = "account_id", updated_at: str = "start_date", prefix: str = "dbt_") -> DataFrame:
    h = history_columns(prefix)
    return batch.select(
        "*",
        version_id(key, updated_at).alias(h["scd_id"]),
        F.col(updated_at).alias(h["updated_at"]),
        F.col(updated_at).alias(h["valid_from"]),
        F.lit(None).cast(batch.schema[updated_at].dataType).alias(h["valid_to"]),
    )


def classify_changes(
    target: DataFrame, batch: DataFrame, key: str = "account_id", prefix: str = "dbt_", updated_at: str = "start_date"
) -> DataFrame:
    """Label each key open in ``target`` or present in ``batch``: ``new``,
    ``changed``, ``unchanged`` or ``missing``."""
    h = history_columns(prefix)
    opened = target.where(F.col(h["valid_to"]).isNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("__ok"), F.col(h["updated_at"]).alias("open_updated_at")
    )
    b = batch.where(F.col(key).isNotNull()).select(F.col(key).alias("__bk"), F.col(updated_at).alias("batch_start_date"))
    j = opened.join(b, opened["__ok"] == b["__bk"], "full_outer")
    change = (
        F.when(F.col("__ok").isNull(), "new")
        .when(F.col("__bk").isNull(), "missing")
        .when(F.col("batch_start_date") > F.col("open_updated_at"), "changed")
        .otherwise("unchanged")
    )
    return j.select(
        F.coalesce("__ok", "__bk").alias(key), change.alias("change"), "open_updated_at", "batch_start_date"
    )


def hard_delete_closes(target: DataFrame, batch: DataFrame, run_date: dt.date, key: str = "account_id", prefix: str = "dbt_") -> DataFrame:
    """Open rows whose key is missing from ``batch``, with ``valid_to`` set to
    the run date: the rows a run closes as deleted."""
    h = history_columns(prefix)
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    gone = target.where(F.col(h["valid_to"]).isNull()).join(keys, on=key, how="left_anti")
    return gone.withColumn(h["valid_to"], F.lit(run_date)).select(*target.columns)


def merge(
    target: DataFrame,
    batch: DataFrame,
    run_date: dt.date,
    hard_deletes: bool = True,
    key: str = "account_id",
    updated_at: str = "start_date",
    prefix: str = "dbt_",
) -> DataFrame:
    """One snapshot run of a cleaned batch (one row per key) against
    ``target``. Closed rows pass through without a shuffle."""
    h = history_columns(prefix)
    is_open = F.col(h["valid_to"]).isNull()
    opened = target.where(is_open)
    closed = target.where(~is_open)
    b = batch.select(F.col(key).alias("__bk"), F.col(updated_at).alias("__bu"))
    j = opened.join(b, opened[key] == b["__bk"], "left")
    kind = target.schema[h["valid_to"]].dataType
    new_to = F.when(F.col("__bk").isNotNull() & (F.col("__bu") > F.col(h["updated_at"])), F.col("__bu"))
    if hard_deletes:
        new_to = new_to.when(F.col("__bk").isNull(), F.lit(run_date).cast(kind))
    opened_out = j.withColumn(h["valid_to"], new_to.otherwise(F.lit(None).cast(kind))).select(*target.columns)
    o = opened.select(F.col(key).alias("__ok"), F.col(h["updated_at"]).alias("__ou"))
    ins = batch.join(o, batch[key] == o["__ok"], "left").where(
        F.col("__ok").isNull() | (F.col(updated_at) > F.col("__ou"))
    )
    inserted = stamp(ins.select(*batch.columns), key, updated_at, prefix).select(*target.columns)
    return closed.unionByName(opened_out).unionByName(inserted)


def _day_index(days: Sequence[dt.date]) -> Column:
    return F.array_position(F.array(*[F.lit(d) for d in days]), F.col(DAY)).cast("int")


def _day_at(days: Sequence[dt.date], idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in days]), idx)


def annotate_runs(batches: DataFrame, days: Sequence[dt.date], hard_deletes: bool = True, key: str = "account_id", updated_at: str = "start_date") -> DataFrame:
    """Tag every cleaned batch row (one per key and ``__day``) with what the
    replay does to it: ``__i`` (extract index), ``__run`` (presence run),
    ``__start`` (first row of its run), ``__ins`` (inserted), ``__end``
    (index of its run's last day) and ``__next`` (date of the next inserted
    row of the run)."""
    days = sorted(days)
    w = Window.partitionBy(key).orderBy("__i")
    x = batches.withColumn("__i", _day_index(days)).where(F.col("__i") > 0)
    prev = F.lag("__i").over(w)
    if hard_deletes:
        start = prev.isNull() | (prev != F.col("__i") - 1)
    else:
        start = prev.isNull()
    x = x.withColumn("__start", start)
    x = x.withColumn("__run", F.sum(F.col("__start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wr = Window.partitionBy(key, "__run").orderBy("__i")
    prevmax = F.max(updated_at).over(wr.rowsBetween(Window.unboundedPreceding, -1))
    first_u = F.first(updated_at).over(wr.rowsBetween(Window.unboundedPreceding, 0))
    x = x.withColumn(
        "__ins", F.col("__start") | F.coalesce(first_u.isNotNull() & (F.col(updated_at) > prevmax), F.lit(False))
    )
    x = x.withColumn("__end", F.max("__i").over(Window.partitionBy(key, "__run")))
    return x


def replay(
    batches: DataFrame,
    days: Sequence[dt.date],
    run_dates: Sequence[dt.date] | None = None,
    hard_deletes: bool = True,
    key: str = "account_id",
    updated_at: str = "start_date",
    prefix: str = "dbt_",
) -> DataFrame:
    """The snapshot after running every extract day in order from an empty
    table. ``batches`` are cleaned batches tagged with ``__day``;
    ``run_dates`` (default: the days) date the hard-delete closes."""
    days = sorted(days)
    run_dates = list(run_dates) if run_dates is not None else days
    h = history_columns(prefix)
    x = annotate_runs(batches, days, hard_deletes, key, updated_at).where(F.col("__ins"))
    wi = Window.partitionBy(key, "__run").orderBy("__i")
    nxt, kind = F.lead(updated_at).over(wi), batches.schema[updated_at].dataType
    m = len(days)
    end = F.when(F.col("__end") < m, _day_at(run_dates, F.col("__end") + 1).cast(kind)) if hard_deletes else F.lit(None).cast(kind)
    x = x.withColumn("__vt", F.coalesce(nxt, end))
    out = stamp(x.select(*[c for c in batches.columns if c != DAY], "__vt"), key, updated_at, prefix)
    return out.withColumn(h["valid_to"], F.col("__vt")).drop("__vt")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def run_counts(spark: SparkSession, batches: DataFrame, days: Sequence[dt.date], hard_deletes: bool = True, key: str = "account_id", updated_at: str = "start_date") -> DataFrame:
    """Per extract day of a replay: batch rows, inserted new or returning,
    changed, unchanged, closed as missing, and table rows after the run.

    Each batch row counts on its own day, and the last row of a presence
    run also counts a close on the day after the run; one aggregation sums
    both."""
    days = sorted(days)
    x = annotate_runs(batches, days, hard_deletes, key, updated_at)
    one, zero = F.lit(1), F.lit(0)
    own = F.struct(
        F.col("__i").alias("i"),
        one.alias("batch_rows"),
        F.col("__start").cast("int").alias("inserted_new"),
        (~F.col("__start") & F.col("__ins")).cast("int").alias("changed"),
        (~F.col("__start") & ~F.col("__ins")).cast("int").alias("unchanged"),
        zero.alias("closed_missing"),
    )
    closes_next = (F.col("__i") == F.col("__end")) & (F.col("__end") < len(days)) & F.lit(hard_deletes)
    close = F.when(
        closes_next,
        F.struct((F.col("__end") + 1).alias("i"), zero.alias("batch_rows"), zero.alias("inserted_new"), zero.alias("changed"), zero.alias("unchanged"), one.alias("closed_missing")),
    )
    events = x.select(F.explode(F.array(own, close)).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    metrics = ["batch_rows", "inserted_new", "changed", "unchanged", "closed_missing"]
    per_day = events.groupBy(F.col("i").alias("__i")).agg(*[F.sum(m).alias(m) for m in metrics])
    base = spark.createDataFrame([(i + 1, d) for i, d in enumerate(days)], "__i int, load_day date")
    # per_day has at most one row per extract day, a bound known here.
    out = base.join(F.broadcast(per_day), "__i", "left").select("__i", "load_day", *[_zero(m) for m in metrics])
    grow = F.col("inserted_new") + F.col("changed")
    total = F.sum(grow).over(Window.orderBy("__i").rowsBetween(Window.unboundedPreceding, 0))
    return out.withColumn("table_rows", total.cast("bigint")).drop("__i")


def returns(batches: DataFrame, days: Sequence[dt.date], key: str = "account_id", updated_at: str = "start_date") -> DataFrame:
    """Each time a key closed as missing comes back: the closing extract day,
    the returning extract day, and whether it returned with the version it
    was closed with."""
    days = sorted(days)
    x = annotate_runs(batches, days, True, key, updated_at)
    runs = x.groupBy(key, "__run").agg(
        F.min("__i").alias("__a"),
        F.max("__i").alias("__b"),
        F.max(F.when(F.col("__ins"), F.col(updated_at))).alias("__last_u"),
        F.max(F.when(F.col("__start"), F.col(updated_at))).alias("__first_u"),
        F.max(F.when(F.col("__start"), F.lit(1))).alias("__has_start"),
    )
    w = Window.partitionBy(key).orderBy("__run")
    runs = runs.withColumn("__pb", F.lag("__b").over(w)).withColumn("__pu", F.lag("__last_u").over(w))
    back = runs.where(F.col("__pb").isNotNull())
    return back.select(
        key,
        _day_at(days, F.col("__pb") + 1).alias("closed_on"),
        _day_at(days, F.col("__a")).alias("returned_on"),
        F.coalesce(F.col("__first_u") == F.col("__pu"), F.lit(False)).alias("same_version"),
    )


def closed_keys(history: DataFrame, key: str = "account_id", prefix: str = "dbt_") -> DataFrame:
    """Keys with no open row: the greatest end date (the day they were last
    closed), the start date of that row, and their number of rows."""
    h = history_columns(prefix)
    g = history.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.when(F.col(h["valid_to"]).isNull(), 1)).alias("__open"),
        F.max(F.struct(F.col(h["valid_to"]).alias("vt"), F.col("start_date").alias("sd"))).alias("__last"),
        F.count(F.lit(1)).alias("versions"),
    )
    return g.where(F.col("__open") == 0).select(
        key,
        F.col("__last.vt").alias("closed_on"),
        F.col("__last.sd").alias("last_start_date"),
        F.col("versions").cast("bigint"),
    )
