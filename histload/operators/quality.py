"""Checks and profiles of the raw feeds, run before loading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histload.functions.dates import load_day
from histload.functions.pick import latest_per_key
from histload.schemas import ACCOUNT_ATTRIBUTES


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table rows, NULLs, distinct non-NULL values
    (text compared exactly), empty strings (NULL for non-text columns) and
    the table's repeated rows (rows minus distinct rows).

    NULL and empty counts come from one plain aggregation. Distinct values
    come from unpivoting the table to (column, value) pairs, de-duplicated
    with map-side partial aggregation and then counted per column, which
    keeps one simple plan however many columns there are. Values are
    compared through their text form, which is exact for every feed type.

    Rows are dealt out evenly before repeats are looked for. A task remembers
    all that it meets, and would otherwise meet a whole split of a file."""
    fields = df.schema.fields
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("__row", F.monotonically_increasing_id()).repartition(tasks, "__row").select(*[F.col(f"`{f.name}`") for f in fields])
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(F.length(c) == 0, 1)).alias(f"e{i}"))
    plain = df.agg(*aggs)
    per_column = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            (F.col(f"e{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("bigint")).alias("empty"),
        )
        for i, f in enumerate(fields)
    ]
    base = plain.select("__rows", F.explode(F.array(*per_column)).alias("c")).select("__rows", "c.*")
    pairs = dealt.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{f.name}`").cast("string").alias("v")) for i, f in enumerate(fields)]))
    ).select("col.*")
    distinct = pairs.where(F.col("v").isNotNull()).distinct().groupBy("i").agg(F.count(F.lit(1)).alias("__d"))
    dup = dealt.distinct().agg(F.count(F.lit(1)).alias("__distinct")).withColumn("__k", F.lit(1))
    out = base.join(distinct, "i", "left").withColumn("__k", F.lit(1)).join(dup, "__k")
    return out.orderBy("i").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("__rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.coalesce("__d", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("empty").cast("bigint").alias("empty_strings"),
        (F.col("__rows") - F.col("__distinct")).cast("bigint").alias("duplicate_rows"),
    )


def account_feed_anomalies(accounts: DataFrame, attributes=ACCOUNT_ATTRIBUTES) -> DataFrame:
    """Per (account_id, start_date) pair and problem: ``conflict`` (rows that
    differ in an attribute, NULL equal to NULL), ``late`` (first arrival on a
    day after start_date) and ``backdated`` (a later start_date of the same
    account arrived first)."""
    x = accounts.where(F.col("account_id").isNotNull() & F.col("start_date").isNotNull())
    pair = ["account_id", "start_date"]
    variants = x.select(*pair, *attributes).distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("__variants"))
    per = x.groupBy(*pair).agg(F.count(F.lit(1)).alias("rows"), F.min("load_timestamp").alias("__first"))
    w = Window.partitionBy("account_id").orderBy("start_date").rowsBetween(1, Window.unboundedFollowing)
    per = per.withColumn("__later_first", F.min("__first").over(w))
    per = per.join(variants, pair)
    problems = F.array_compact(
        F.array(
            F.when(F.col("__variants") > 1, F.lit("conflict")),
            F.when(F.to_date("__first") > F.col("start_date"), F.lit("late")),
            F.when(F.col("__later_first") < F.col("__first"), F.lit("backdated")),
        )
    )
    return per.select(*pair, F.explode(problems).alias("problem"), F.col("rows").cast("bigint"))


def transaction_corrections(raw: DataFrame) -> DataFrame:
    """Transactions delivered more than once with differences (exact repeats
    count once): deliveries, first and last load, first and last amount
    (ties to the greater amount, NULL lowest), partitions spanned, whether
    they moved partition, and whether any delivery was a delete."""
    # Whole-row de-duplication spreads a hot id's distinct rows over tasks,
    # and the per-id aggregation that follows combines map-side.
    rows = raw.where(F.col("transaction_id").isNotNull()).distinct()
    amount_first = F.struct(
        F.col("load_timestamp").alias("t"), F.col("amount").isNull().alias("n"), F.negative("amount").alias("a")
    )
    g = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.min(amount_first).alias("__first"),
        F.max(F.struct("load_timestamp", "amount")).alias("__last"),
        F.countDistinct(F.to_date("start_time")).alias("partitions"),
        F.max(F.col("delete_flag").cast("int")).alias("__del"),
    )
    return g.where(F.col("deliveries") > 1).select(
        "transaction_id",
        F.col("deliveries").cast("bigint"),
        "first_load",
        "last_load",
        F.negative(F.col("__first.a")).cast("decimal(38,0)").alias("first_amount"),
        F.col("__last.amount").alias("last_amount"),
        F.col("partitions").cast("bigint"),
        (F.col("partitions") > 1).alias("moved"),
        F.coalesce(F.col("__del") == 1, F.lit(False)).alias("deleted"),
    )


def current_state(raw: DataFrame) -> DataFrame:
    """The latest delivered row of each non-NULL transaction id: greatest
    load_timestamp, then start_time, amount and description, NULL lowest.
    A max-by aggregation, so each task ships one row per id."""
    order = ["load_timestamp", "start_time", "amount", "description"]
    keyed = raw.where(F.col("transaction_id").isNotNull())
    return latest_per_key(keyed, ["transaction_id"], order).select(*raw.columns)


def batch_key_check(extracts: DataFrame, key: str = "account_id") -> DataFrame:
    """Per load day and key: groups with a NULL key or more than one row,
    with the row count and the number of different rows."""
    cols = extracts.columns
    x = extracts.withColumn("load_day", load_day())
    g = x.groupBy("load_day", key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*[F.col(c) for c in cols])).alias("distinct_rows"),
    )
    return g.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
        "load_day", key, F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")
    )


def daily_distinct_accounts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per load day: exact rows and an estimate (HyperLogLog++, relative
    standard deviation ``rsd``) of distinct non-NULL account ids. The
    estimate merges map-side in fixed-size sketches, so a day with a hot
    account costs no more than any other."""
    return (
        raw.groupBy(load_day().alias("load_day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("account_id", rsd).alias("approx_accounts"))
        .select("load_day", F.col("rows").cast("bigint"), F.col("approx_accounts").cast("double"))
    )


def lateness(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per load day: rows received, rows more than ``late_after_days`` days
    after their transaction date, and the greatest lag in days."""
    lag = F.datediff(load_day(), F.to_date("transaction_date"))
    return (
        raw.withColumn("__lag", lag)
        .groupBy(load_day().alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("__lag") > late_after_days, 1)).alias("late_rows"),
            F.max("__lag").alias("max_lag_days"),
        )
        .select("load_day", F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"), F.col("max_lag_days").cast("int"))
    )


def partition_counts(fact: DataFrame, key: str = "transaction_id", part: str = "start_time") -> DataFrame:
    """Per partition value (NULL as one group): rows, distinct non-NULL keys,
    NULL keys and the total of non-NULL amounts."""
    return fact.groupBy(part).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct(key).cast("bigint").alias("distinct_keys"),
        F.count(F.when(F.col(key).isNull(), 1)).cast("bigint").alias("null_keys"),
        F.sum("amount").cast("decimal(38,0)").alias("total_amount"),
    )


@dataclass(frozen=True)
class Check:
    """What a source is declared to keep to: ``column`` is ``not_null`` or ``unique``,
    holds only ``values`` (``accepted_values``), or only what a column of another
    table holds (``relationships``, ``refers_to`` names table and column)."""

    table: str
    column: str
    rule: str
    values: tuple[str, ...] = ()
    refers_to: tuple[str, str] | None = None


def failing_rows(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """The number of rows that break each check, zero included.

    A NULL breaks ``not_null`` alone, and every row of a repeated value breaks
    ``unique``. All row by row checks of a table share one scan. For the others its
    rows are first counted by value, so a value that many rows hold is one row
    from then on."""
    unknown = {c.rule for c in checks} - {"not_null", "accepted_values", "unique", "relationships"}
    if unknown:
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    failed = lambda c: F.col(c.column).isNull() if c.rule == "not_null" else ~F.col(c.column).isin(*c.values)
    named = lambda c, n: F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.rule).alias("rule"), F.coalesce(n, F.lit(0)).cast("bigint").alias("failing_rows"))
    results = []
    for table, rows in tables.items():
        by_row = [c for c in checks if c.table == table and c.rule in ("not_null", "accepted_values")]
        if by_row:
            counted = rows.agg(*[F.count_if(failed(c)).alias(f"n{i}") for i, c in enumerate(by_row)])
            results.append(counted.select(F.inline(F.array(*[named(c, F.col(f"n{i}")) for i, c in enumerate(by_row)]))))
    for c in checks:
        if c.rule not in ("unique", "relationships"):
            continue
        values = tables[c.table].where(F.col(c.column).isNotNull()).groupBy(F.col(c.column).alias("value")).agg(F.count("*").alias("n"))
        if c.rule == "unique":
            values = values.where("n > 1")
        else:
            other, column = c.refers_to
            values = values.join(tables[other].select(F.col(column).alias("value")), "value", "left_anti")
        results.append(values.agg(F.sum("n").alias("n")).select(F.inline(F.array(named(c, F.col("n"))))))
    return reduce(DataFrame.unionByName, results)
