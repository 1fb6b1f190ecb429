"""Delete+insert of a date-partitioned fact table keyed by ``transaction_id``.

One step of the load is ``T' = (T anti-join B on key) UNION ALL B``: every
row of a key found in the batch is replaced by the batch's rows, duplicate
batch keys are all kept, and a NULL key matches nothing, so NULL-key rows
only accumulate. This is not an upsert: the last *run* wins.

Applying several load days in order has a closed form: a key ends with the
rows of the latest run that delivered it. :func:`apply_runs` and
:func:`table_after` use it to apply any number of days with one shuffle by
key instead of one full pass per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histload.functions.dates import load_day, loaded_on, on_or_before_day
from histload.schemas import FACT_KEY, FACT_PARTITION, TRANSACTIONS_FACT

FACT_COLUMNS = [f.name for f in TRANSACTIONS_FACT.fields]
RUN = "__run"


def project_transactions(raw: DataFrame, *extra: Column) -> DataFrame:
    """The fact table's seven columns: ids, amount and text as delivered,
    ``transaction_date`` and ``start_time`` reduced to dates. ``extra``
    columns are appended."""
    return raw.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        F.col("account_id").cast("bigint").alias("account_id"),
        F.to_date("transaction_date").alias("transaction_date"),
        F.col("amount").cast("decimal(38,0)").alias("amount"),
        F.col("transaction_type").cast("string").alias("transaction_type"),
        F.col("description").cast("string").alias("description"),
        F.to_date("start_time").alias("start_time"),
        *extra,
    )


def load_day_batch(raw: DataFrame, day: dt.date) -> DataFrame:
    """Rows that arrived on ``day`` (the load-day filter reaches the scan as a
    timestamp range), projected to the fact columns. No cleaning."""
    return project_transactions(loaded_on(raw, day))


def arrived_by(raw: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Rows that arrived on ``day`` or earlier (all rows without a day),
    projected: the batch of a first load."""
    return project_transactions(raw if day is None else on_or_before_day(raw, day))


def delete_by_key(target: DataFrame, batch: DataFrame, key: str = FACT_KEY) -> DataFrame:
    """Target rows whose key occurs in no batch row. NULL keys never match,
    so NULL-key target rows are always kept."""
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    return target.join(keys, on=key, how="left_anti")


def delete_insert(target: DataFrame, batch: DataFrame, key: str = FACT_KEY) -> DataFrame:
    """One delete+insert step: replace all rows of every batch key."""
    return delete_by_key(target, batch, key).unionByName(batch.select(*target.columns))


def runs_of(raw: DataFrame, dates: Sequence[dt.date], first_run: bool = True, more: Sequence[str] = ()) -> DataFrame:
    """Projected rows tagged (column ``__run``) with the business date whose
    run loads them. ``more`` names columns to carry besides the seven.

    With ``first_run``, ``dates[0]`` is a first load that takes every row
    arrived by then; each later date takes the rows that arrived on it. Rows
    arriving on no run date (after the last one, or in a calendar gap) are
    left out. Run dates are a short bounded list, so they become literals."""
    dates = sorted(dates)
    if not dates:
        return project_transactions(raw.limit(0), *map(F.col, more), F.lit(None).cast("date").alias(RUN))
    d1, dn = dates[0], dates[-1]
    day = load_day()
    later = [d for d in dates if d > d1] if first_run else list(dates)
    cond = day.isin(later) if later else F.lit(False)
    if first_run:
        cond = cond | (day <= F.lit(d1))
    src = on_or_before_day(raw, dn).where(cond)
    run = F.greatest(day, F.lit(d1)) if first_run else day
    return project_transactions(src, *map(F.col, more), run.alias(RUN))


def latest_run_rows(tagged: DataFrame, key: str = FACT_KEY) -> DataFrame:
    """Of run-tagged rows, keep for each non-NULL key the rows of its latest
    run (all of them, repeats included) and every NULL-key row.

    The latest run per key is an aggregation combined map-side, so a key
    holding a large share of the rows ships one value per task; the join
    back on the key is one that adaptive execution can split when a key is
    hot. A window over the key would instead put all of a hot key's rows
    in one task. NULL-key rows bypass the shuffle altogether."""
    keyed = tagged.where(F.col(key).isNotNull())
    last = keyed.groupBy(key).agg(F.max(RUN).alias("__last"))
    kept = keyed.join(last, key).where(F.col(RUN) == F.col("__last")).drop("__last")
    return kept.select(*tagged.columns).unionByName(tagged.where(F.col(key).isNull()))


def table_after(raw: DataFrame, dates: Sequence[dt.date], key: str = FACT_KEY) -> DataFrame:
    """Content of the fact table after a first load on ``dates[0]`` and a
    delete+insert for every later date, computed in one pass."""
    return latest_run_rows(runs_of(raw, dates), key).select(*FACT_COLUMNS)


def apply_runs(target: DataFrame, tagged: DataFrame, key: str = FACT_KEY) -> DataFrame:
    """The table after applying run-tagged batches to ``target`` in run order
    with delete+insert. Equals applying them one by one.

    The target's rows count as those of a run before all others, so one join
    resolves them with the batches. An anti join of their keys alone would be
    small in bytes, and adaptive execution would put all its rows in a few tasks."""
    held = target.withColumn(RUN, F.lit("0001-01-01").cast("date"))
    return latest_run_rows(held.unionByName(tagged.select(*held.columns)), key).select(*target.columns)


def table_changes(raw: DataFrame, dates: Sequence[dt.date], since: dt.date | None = None, key: str = FACT_KEY) -> DataFrame:
    """What each date's run adds to the table and takes out of it: per
    ``business_date`` and distinct row, the ``change`` in its number of copies.

    A run's rows of a key come with it and go with the key's next run, so each
    delivered row counts once for and once against, whatever the number of
    dates. The runs of a key are first reduced to one row for each. With
    ``since``, only dates after it are worked out, from their keys alone."""
    tagged = runs_of(raw, dates)
    if since is not None:
        new, old = tagged.where(F.col(RUN) > since), tagged.where(F.col(RUN) <= since)
        tagged = new.unionByName(old.join(new.select(key).distinct(), key, "left_semi"))
    keyed = tagged.where(F.col(key).isNotNull())
    after = F.lead(RUN).over(Window.partitionBy(key).orderBy(RUN))
    runs = keyed.select(key, RUN).distinct().withColumn("__next", after)
    copies = keyed.groupBy(*FACT_COLUMNS, RUN).agg(F.count(F.lit(1)).alias("__n"))
    replaced = copies.join(runs.where(F.col("__next").isNotNull()), [key, RUN])
    unkeyed = tagged.where(F.col(key).isNull()).groupBy(*FACT_COLUMNS, RUN).agg(F.count(F.lit(1)).alias("__n"))
    come = copies.unionByName(unkeyed).select(F.col(RUN).alias("business_date"), *FACT_COLUMNS, "__n")
    gone = replaced.select(F.col("__next").alias("business_date"), *FACT_COLUMNS, (-F.col("__n")).alias("__n"))
    changes = come.unionByName(gone).groupBy("business_date", *FACT_COLUMNS).agg(F.sum("__n").alias("change"))
    return changes.where((F.col("change") != 0) & (F.lit(True) if since is None else F.col("business_date") > since))


def touched_partition_values(
    target: DataFrame, batch: DataFrame, key: str = FACT_KEY, part: str = FACT_PARTITION
) -> DataFrame:
    """Distinct partition values a delete+insert of ``batch`` must rewrite:
    partitions holding a target row with a batch key, and the batch's own."""
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    hit = target.select(key, part).join(keys, on=key, how="left_semi").select(part)
    return hit.unionByName(batch.select(part)).distinct()


def null_safe_full_join(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    """Full outer join on ``col`` where NULL matches NULL."""
    lft = left.withColumnRenamed(col, "__l")
    rgt = right.withColumnRenamed(col, "__r")
    j = lft.join(rgt, lft["__l"].eqNullSafe(rgt["__r"]), "full_outer")
    return j.withColumn(col, F.coalesce("__l", "__r")).drop("__l", "__r")


def touched_partitions(
    target: DataFrame, batch: DataFrame, key: str = FACT_KEY, part: str = FACT_PARTITION
) -> DataFrame:
    """Per touched partition: rows before, deleted, inserted and after, and
    whether the step empties it. Untouched partitions are not listed; a NULL
    partition value forms its own partition."""
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__hit", F.lit(1))
    before = (
        target.select(key, part)
        .join(keys, on=key, how="left")
        .groupBy(part)
        .agg(F.count(F.lit(1)).alias("rows_before"), F.count("__hit").alias("rows_deleted"))
    )
    inserted = batch.groupBy(part).agg(F.count(F.lit(1)).alias("rows_inserted"))
    out = null_safe_full_join(before, inserted, part).select(
        part,
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_deleted", F.lit(0)).cast("bigint").alias("rows_deleted"),
        F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
    )
    out = out.where((F.col("rows_deleted") > 0) | (F.col("rows_inserted") > 0))
    after = F.col("rows_before") - F.col("rows_deleted") + F.col("rows_inserted")
    return out.withColumn("rows_after", after).withColumn("emptied", after == 0)
