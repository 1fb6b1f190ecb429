"""Questions asked of a history table: as-of views, per-day expansion,
change audits, integrity checks, and attaching the version in force to
facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histload.schemas import ACCOUNT_ATTRIBUTES, history_columns


def scd2_as_of(history: DataFrame, day: dt.date, prefix: str = "dbt_", key: str = "account_id") -> DataFrame:
    """Rows in force on ``day`` under inclusive intervals, NULL keys left out."""
    h = history_columns(prefix)
    d = F.lit(day)
    return history.where(F.col(key).isNotNull() & (F.col(h["valid_from"]) <= d) & (F.col(h["valid_to"]) >= d))


def snapshot_as_of(history: DataFrame, day: dt.date, prefix: str = "dbt_") -> DataFrame:
    """Rows in force on ``day`` under half-open intervals: a row closed on
    ``day`` is out, its successor from ``day`` is in."""
    h = history_columns(prefix)
    d = F.lit(day)
    return history.where((F.col(h["valid_from"]) <= d) & (F.col(h["valid_to"]).isNull() | (F.col(h["valid_to"]) > d)))


def by_business_day(
    history: DataFrame, dates: Sequence[dt.date], prefix: str = "dbt_", key: str = "account_id"
) -> DataFrame:
    """One row per history row and business date inside its inclusive
    interval (``business_date`` added). Each row expands in place from its
    own interval, so there is no join and no shuffle."""
    h = history_columns(prefix)
    dates = sorted(dates)
    if not dates:
        return history.limit(0).withColumn("business_date", F.lit(None).cast("date"))
    lo = F.greatest(F.col(h["valid_from"]), F.lit(dates[0]))
    hi = F.least(F.col(h["valid_to"]), F.lit(dates[-1]))
    span = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    out = history.where(F.col(key).isNotNull()).withColumn("business_date", F.explode(span))
    if len(dates) != (dates[-1] - dates[0]).days + 1:
        out = out.where(F.col("business_date").isin(dates))
    return out


def version_changes(
    history: DataFrame, prefix: str = "dbt_", key: str = "account_id", attributes: Sequence[str] = ACCOUNT_ATTRIBUTES
) -> DataFrame:
    """For every version after a key's first: the attributes that differ from
    the previous version, in attribute order (NULL equals NULL)."""
    h = history_columns(prefix)
    w = Window.partitionBy(key).orderBy(h["valid_from"], h["valid_to"])
    x = history.where(F.col(key).isNotNull())
    for a in attributes:
        x = x.withColumn(f"__p_{a}", F.lag(a).over(w))
    x = x.withColumn("__has_prev", F.lag(F.lit(1)).over(w).isNotNull()).where("__has_prev")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"__p_{a}")), F.lit(a)) for a in attributes])
    )
    return x.select(key, F.col(h["valid_from"]).alias("valid_from"), changed.alias("changed"))


def integrity(history: DataFrame, prefix: str = "dbt_", key: str = "account_id") -> DataFrame:
    """Per key with damage: open rows (other than one), overlapping pairs,
    inverted intervals and gaps, under inclusive intervals.

    Overlapping pairs are counted with a sweep, never by pairing rows: for
    each interval, the valid intervals that started before it minus those
    that already ended before it."""
    h = history_columns(prefix)
    vf, vt = F.col(h["valid_from"]), F.col(h["valid_to"])
    x = history.where(F.col(key).isNotNull()).select(key, vf.alias("__f"), vt.alias("__t"))
    valid = x.where(F.col("__f") <= F.col("__t"))
    starts = valid.select(key, F.col("__f").alias("__d"), F.lit(0).alias("__k"))
    ends = valid.select(key, F.col("__t").alias("__d"), F.lit(1).alias("__k"))
    ev = starts.unionByName(ends)
    we = Window.partitionBy(key).orderBy("__d", "__k").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("__sb", F.coalesce(F.sum(1 - F.col("__k")).over(we), F.lit(0)))
    ev = ev.withColumn("__eb", F.coalesce(F.sum(F.col("__k")).over(we), F.lit(0)))
    overlaps = ev.where(F.col("__k") == 0).groupBy(key).agg(F.sum(F.col("__sb") - F.col("__eb")).alias("overlaps"))
    wg = Window.partitionBy(key).orderBy("__f", "__t")
    g = x.withColumn("__pt", F.lag("__t").over(wg))
    per_key = g.groupBy(key).agg(
        F.count(F.when(F.col("__t") == F.lit(dt.date(9999, 12, 31)), 1)).alias("open_rows"),
        F.count(F.when(F.col("__t") < F.col("__f"), 1)).alias("inverted"),
        F.count(F.when(F.col("__f") > F.date_add(F.col("__pt"), 1), 1)).alias("gaps"),
    )
    out = per_key.join(overlaps, key, "left").select(
        key,
        F.col("open_rows").cast("bigint"),
        F.coalesce("overlaps", F.lit(0)).cast("bigint").alias("overlaps"),
        F.col("inverted").cast("bigint"),
        F.col("gaps").cast("bigint"),
    )
    return out.where(
        (F.col("open_rows") != 1) | (F.col("overlaps") > 0) | (F.col("inverted") > 0) | (F.col("gaps") > 0)
    )


def attach_version(
    facts: DataFrame,
    history: DataFrame,
    fact_date: str,
    keep: Sequence[str],
    prefix: str = "dbt_",
    key: str = "account_id",
    broadcast_rows: int = 2_000_000,
    salts: int = 16,
    rows_bound: int | None = None,
) -> DataFrame:
    """Left-join each fact row to the history row of its key whose inclusive
    interval holds ``fact_date``; ``keep`` names the history columns to add.

    Facts are heavily skewed by key (one settlement account holds a tenth of
    them), while a key has only a few versions. A history under
    ``broadcast_rows`` rows (counted first) is broadcast, so the facts never
    shuffle. A larger one is replicated ``salts`` times and each fact row
    picks one replica by a hash of its own values, which spreads a hot key's
    facts over ``salts`` tasks."""
    h = history_columns(prefix)
    side = history.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__hk"), F.col(h["valid_from"]).alias("__hf"), F.col(h["valid_to"]).alias("__ht"), *keep
    )
    n = rows_bound if rows_bound is not None else side.count()
    if n <= broadcast_rows:
        side = F.broadcast(side)
        cond = (facts[key] == side["__hk"]) & (facts[fact_date] >= side["__hf"]) & (facts[fact_date] <= side["__ht"])
        return facts.join(side, cond, "left").drop("__hk", "__hf", "__ht")
    salted = facts.withColumn("__salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salts)))
    side = side.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (
        (salted[key] == side["__hk"])
        & (salted["__salt"] == side["__salt"])
        & (salted[fact_date] >= side["__hf"])
        & (salted[fact_date] <= side["__ht"])
    )
    return salted.join(side, cond, "left").drop("__hk", "__hf", "__ht", "__salt")
