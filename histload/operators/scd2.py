"""Type-2 slowly changing dimension keyed by an entity hash.

Each batch row is stamped, in this order, with ``valid_from`` (its
``updated_at``), ``valid_to`` = 9999-12-31, ``scd_id`` = upper-case hex MD5
of the key's text, and ``dlet_flag`` = 0. Both ends of an interval are
inclusive.

A merge joins the batch to the open rows on ``scd_id`` where the batch row
is strictly newer; every open row of a matched id then ends the day before
that batch row's date, and the whole batch is appended. Payloads are not
compared, a NULL key is never closed, and a replayed or late row closes
nothing but is still appended. An open row matched by more than one newer
batch row is an error, raised before anything is written.

Loading effective dates in ascending order from an empty table has a closed
form: each key's versions in date order, each ending the day before the
next. :func:`history_from_versions` computes it with one window per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histload.functions.dates import END_OF_TIME
from histload.functions.ids import entity_id
from histload.functions.pick import latest_per_key
from histload.schemas import ACCOUNT_PAYLOAD, history_columns


class MergeCardinalityError(RuntimeError):
    """An open history row would be closed by more than one batch row."""


def effective_day_batch(accounts: DataFrame, day: dt.date, columns=ACCOUNT_PAYLOAD) -> DataFrame:
    """Account versions taking effect on ``day``, whatever day they arrived,
    projected to the payload columns. Repeats and NULL keys are kept."""
    return accounts.where(F.col("start_date") == F.lit(day)).select(*columns)


def clean_versions(
    rows: DataFrame,
    key: str = "account_id",
    updated_at: str = "start_date",
    columns=ACCOUNT_PAYLOAD,
    arrival: str = "load_timestamp",
) -> DataFrame:
    """One row per key and ``updated_at``: exact repeats count once, and of
    differing rows the latest ``arrival`` wins, then the greatest address.

    Rows with a NULL key or date cannot be told apart by key, so they are
    only de-duplicated as exact repeats: their group also carries the whole
    row. One aggregation does both, with map-side partial aggregation.
    ``rows`` must hold ``columns`` and ``arrival``; the result holds
    ``columns``."""
    columns = list(columns)
    unkeyed = F.col(key).isNull() | F.col(updated_at).isNull()
    whole = F.when(unkeyed, F.struct(*[F.col(c) for c in columns]))
    order = [F.col(arrival)] + ([F.col("address")] if "address" in columns else [])
    tagged = rows.withColumn("__whole", whole)
    best = latest_per_key(tagged, [key, updated_at, "__whole"], order, columns=columns + ["__whole"])
    return best.select(*columns)


def stamp(batch: DataFrame, key: str = "account_id", updated_at: str = "start_date", prefix: str = "dbt_") -> DataFrame:
    """Add the four history columns to batch rows: open versions."""
    h = history_columns(prefix)
    return batch.select(
        "*",
        F.col(updated_at).cast("date").alias(h["valid_from"]),
        F.lit(END_OF_TIME).alias(h["valid_to"]),
        entity_id(key).alias(h["scd_id"]),
        F.lit(0).cast("int").alias(h["dlet_flag"]),
    )


def is_open(prefix: str = "dbt_"):
    return F.col(history_columns(prefix)["valid_to"]) == F.lit(END_OF_TIME)


def newer_than_open(stamped_batch: DataFrame, target: DataFrame, prefix: str = "dbt_") -> DataFrame:
    """Pairs of a batch row and an open target row with the same ``scd_id``
    where the batch row is strictly newer. Adds ``open_valid_from``."""
    h = history_columns(prefix)
    opened = target.where(is_open(prefix)).select(
        F.col(h["scd_id"]).alias("__sid"), F.col(h["valid_from"]).alias("open_valid_from")
    )
    j = stamped_batch.join(
        opened,
        (stamped_batch[h["scd_id"]] == opened["__sid"]) & (stamped_batch[h["valid_from"]] > opened["open_valid_from"]),
        "inner",
    )
    return j.drop("__sid")


def multi_match_open_rows(stamped_batch: DataFrame, target: DataFrame, prefix: str = "dbt_") -> DataFrame:
    """Open target rows that more than one strictly newer batch row with the
    same id would close: (scd_id, open valid_from, matches)."""
    h = history_columns(prefix)
    opened = target.where(is_open(prefix)).select(
        F.col(h["scd_id"]).alias("__sid"), F.col(h["valid_from"]).alias("__ovf"), *[c for c in target.columns if c == "account_id"]
    )
    b = stamped_batch.select(F.col(h["scd_id"]).alias("__bsid"), F.col(h["valid_from"]).alias("__bvf"))
    j = opened.join(b, (opened["__sid"] == b["__bsid"]) & (b["__bvf"] > opened["__ovf"]), "inner")
    group = [c for c in ["account_id"] if c in target.columns]
    out = j.groupBy("__sid", "__ovf", *group).agg(F.count(F.lit(1)).alias("matches")).where(F.col("matches") > 1)
    return out.select(*group, F.col("__sid").alias(h["scd_id"]), F.col("__ovf").alias(h["valid_from"]), "matches")


def _updates(stamped_batch: DataFrame, target: DataFrame, prefix: str) -> DataFrame:
    """The merge's ``updates``: per id, the batch rows newer than one of its
    open rows, with their count."""
    h = history_columns(prefix)
    pairs = newer_than_open(stamped_batch.select(h["scd_id"], h["valid_from"]), target, prefix)
    return pairs.groupBy(h["scd_id"]).agg(
        F.count(F.lit(1)).alias("__n"), F.max(h["valid_from"]).alias("__u")
    )


def check_cardinality(stamped_batch: DataFrame, target: DataFrame, prefix: str = "dbt_") -> None:
    """Raise :class:`MergeCardinalityError` when an open row would be matched
    by more than one update, as a ``MERGE`` would fail."""
    h = history_columns(prefix)
    bad = _updates(stamped_batch, target, prefix).where(F.col("__n") > 1).limit(5).collect()
    if bad:
        ids = ", ".join(str(r[h["scd_id"]]) for r in bad)
        raise MergeCardinalityError(f"open rows matched by several batch rows, ids: {ids}")


def drop_stale(stamped_batch: DataFrame, target: DataFrame, prefix: str = "dbt_") -> DataFrame:
    """Batch rows strictly newer than every open row of their id; rows of an
    id with no open row, NULL ids included, are kept."""
    h = history_columns(prefix)
    opened = target.where(is_open(prefix)).select(
        F.col(h["scd_id"]).alias("__sid"), F.col(h["valid_from"]).alias("__ovf")
    )
    cond = (stamped_batch[h["scd_id"]] == opened["__sid"]) & (stamped_batch[h["valid_from"]] <= opened["__ovf"])
    return stamped_batch.join(opened, cond, "left_anti")


def close_superseded(target: DataFrame, stamped_batch: DataFrame, prefix: str = "dbt_", check: bool = True) -> DataFrame:
    """The close step alone: every open row whose id has a strictly newer
    batch row ends the day before that row's date. Nothing is inserted.

    Only open rows take part in the join; closed rows pass through."""
    h = history_columns(prefix)
    if check:
        check_cardinality(stamped_batch, target, prefix)
    updates = _updates(stamped_batch, target, prefix).select(F.col(h["scd_id"]).alias("__sid"), "__u")
    opened = target.where(is_open(prefix))
    closed = target.where(~is_open(prefix) | F.col(h["valid_to"]).isNull())
    j = opened.join(updates, opened[h["scd_id"]] == updates["__sid"], "left")
    new_to = F.when(F.col("__u").isNotNull(), F.date_sub(F.col("__u"), 1)).otherwise(F.col(h["valid_to"]))
    reclosed = j.withColumn(h["valid_to"], new_to).select(*target.columns)
    return closed.unionByName(reclosed)


def merge(
    target: DataFrame, stamped_batch: DataFrame, prefix: str = "dbt_", skip_stale: bool = False, check: bool = True
) -> DataFrame:
    """One merge: close superseded open rows, then append the whole batch.

    With ``skip_stale``, batch rows no newer than their id's open row are
    dropped first, which makes a retried date leave the history unchanged."""
    if skip_stale:
        stamped_batch = drop_stale(stamped_batch, target, prefix)
    closed = close_superseded(target, stamped_batch, prefix, check)
    return closed.unionByName(stamped_batch.select(*target.columns))


def history_from_versions(
    versions: DataFrame, key: str = "account_id", updated_at: str = "start_date", prefix: str = "dbt_"
) -> DataFrame:
    """Closed form of loading cleaned versions (one per key and date) in date
    order into an empty history: each version ends the day before its key's
    next one, the last stays open. NULL-key rows stay open with a NULL id.

    One window: keyed rows are partitioned by key, NULL-key rows by a hash of
    the whole row, so they spread over tasks instead of forming one group."""
    h = history_columns(prefix)
    stamped = stamp(versions, key, updated_at, prefix)
    spread = F.when(F.col(key).isNull(), F.xxhash64(*[F.col(c) for c in versions.columns]))
    stamped = stamped.withColumn("__spread", spread)
    nxt = F.lead(F.col(h["valid_from"])).over(Window.partitionBy(key, "__spread").orderBy(h["valid_from"]))
    valid_to = F.when(F.col(key).isNull(), F.lit(END_OF_TIME)).otherwise(
        F.coalesce(F.date_sub(nxt, 1), F.lit(END_OF_TIME))
    )
    return stamped.withColumn(h["valid_to"], valid_to).drop("__spread")


def chain_violations(target: DataFrame, versions: DataFrame, key: str = "account_id", updated_at: str = "start_date", prefix: str = "dbt_") -> DataFrame:
    """Keys for which loading ``versions`` in date order is not a plain
    chain: the key has several open rows, or a version not strictly newer
    than its open row. Such keys need the merges run date by date."""
    h = history_columns(prefix)
    opened = target.where(is_open(prefix) & F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("__open"), F.max(h["valid_from"]).alias("__ovf")
    )
    first = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(updated_at).alias("__first"))
    j = first.join(opened, key)
    return j.where((F.col("__open") > 1) | (F.col("__first") <= F.col("__ovf"))).select(key)


def chain_onto(target: DataFrame, versions: DataFrame, key: str = "account_id", updated_at: str = "start_date", prefix: str = "dbt_") -> DataFrame:
    """The history after loading cleaned ``versions`` (one per key and date)
    in date order onto ``target``, for keys without chain violations: each
    key's open row ends the day before its first new version, the new
    versions end the day before their successor, the last stays open.
    NULL-key versions are appended open."""
    h = history_columns(prefix)
    fresh = history_from_versions(versions, key, updated_at, prefix).select(*target.columns)
    first = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(updated_at).alias("__first"))
    opened = target.where(is_open(prefix))
    closed = target.where(~is_open(prefix) | F.col(h["valid_to"]).isNull())
    j = opened.join(first, key, "left")
    new_to = F.when(F.col("__first").isNotNull(), F.date_sub("__first", 1)).otherwise(F.col(h["valid_to"]))
    return closed.unionByName(j.withColumn(h["valid_to"], new_to).select(*target.columns)).unionByName(fresh)


def current_rows(history: DataFrame, prefix: str = "dbt_") -> DataFrame:
    """Rows whose end is still the open-ended sentinel."""
    return history.where(is_open(prefix))


def merge_dates_in_order(
    history: DataFrame, versions: DataFrame, key: str = "account_id", prefix: str = "dbt_"
) -> DataFrame:
    """Run the plain merge (no stale-row or cardinality guard) once per date of
    the stamped ``versions`` (one per key and date), in date order.

    A version newer than one of its key's open rows closes all of them the day
    before it. From the second date on that is always so. The rows open at the
    start therefore end before the first date, or before the second if none of
    them is older than the first. NULL-key versions are appended open."""
    h = history_columns(prefix)
    valid_from, valid_to = h["valid_from"], h["valid_to"]
    hit = is_open(prefix) & F.col(key).isNotNull()
    opened = history.where(hit)
    oldest = opened.groupBy(key).agg(F.min(valid_from).alias("__oldest"))
    dates = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_set(valid_from)).alias("__dates"))
    closing = dates.join(oldest, key).select(key, F.expr("get(__dates, if(__oldest < __dates[0], 0, 1))").alias("__closing"))
    ended = F.coalesce(F.date_sub("__closing", 1), F.col(valid_to))
    closed = opened.join(closing, key, "left").withColumn(valid_to, ended).select(*history.columns)
    keyed = versions.where(F.col(key).isNotNull())
    after = F.lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
    chained = keyed.withColumn(valid_to, F.coalesce(F.date_sub(after, 1), F.lit(END_OF_TIME)))
    others = history.where(~F.coalesce(hit, F.lit(False)))
    appended = chained.unionByName(versions.where(F.col(key).isNull()))
    return others.unionByName(closed).unionByName(appended.select(*history.columns))


def repaired(history: DataFrame, key: str = "account_id", payload=ACCOUNT_PAYLOAD, prefix: str = "dbt_") -> DataFrame:
    """A damaged history put right from nothing but its own rows.

    Rows with equal ``payload`` are one version, whatever their ends. Each version
    ends the day before its key's next one, and the last stays open, as do those
    without a key. A sound history stays as it is."""
    h = history_columns(prefix)
    own = [c for c in history.columns if c not in payload and c != h["valid_to"]]
    versions = history.groupBy(*payload).agg(F.max(F.struct(*own)).alias("__own")).select(*payload, "__own.*")
    spread = F.when(F.col(key).isNull(), F.xxhash64(*payload))  # rows without a key are not one group
    after = F.lead(h["valid_from"]).over(Window.partitionBy(key, "__spread").orderBy(h["valid_from"], *payload))
    end = F.coalesce(F.when(F.col(key).isNotNull(), F.date_sub(after, 1)), F.lit(END_OF_TIME))
    return versions.withColumn("__spread", spread).withColumn(h["valid_to"], end).select(*history.columns)
