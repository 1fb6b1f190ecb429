"""Per-run reconciliation of the delete+insert load, in one pass.

For each business date: rows loaded, distinct keys, rows the run deleted,
keys new to the table, and table rows after the run. A key's rows before a
run are exactly the rows of its previous run, so ``lag`` over a key's runs
gives the deleted rows without replaying the table day by day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histload.operators.transactions import RUN, runs_of
from histload.schemas import FACT_KEY


def z(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def load_reconciliation(raw: DataFrame, calendar: DataFrame, dates: Sequence[dt.date], key: str = FACT_KEY) -> DataFrame:
    tagged = runs_of(raw, dates)
    # Counting per (key, run) first combines map-side, so a hot key reaches
    # the window over its runs as one row per run, not as all of its rows.
    keyed = tagged.where(F.col(key).isNotNull()).select(key, RUN)
    per_key = keyed.groupBy(key, RUN).agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_key.withColumn("__prev", F.lag("__n").over(Window.partitionBy(key).orderBy(RUN)))
    keyed = per_key.groupBy(RUN).agg(
        F.sum("__n").alias("__keyed_rows"),
        F.count(F.lit(1)).alias("batch_keys"),
        F.sum(F.coalesce("__prev", F.lit(0))).alias("replaced_rows"),
        F.count(F.when(F.col("__prev").isNull(), 1)).alias("new_keys"),
    )
    unkeyed = tagged.where(F.col(key).isNull()).groupBy(RUN).agg(F.count(F.lit(1)).alias("__null_rows"))
    last = max(dates) if dates else None
    base = calendar.select(F.col("business_date").alias(RUN)).where(F.col(RUN).isNotNull() & (F.col(RUN) <= F.lit(last))).distinct()
    out = base.join(keyed, RUN, "left").join(unkeyed, RUN, "left")
    out = out.select(
        F.col(RUN).alias("business_date"),
        (z("__keyed_rows") + z("__null_rows")).alias("batch_rows"),
        z("batch_keys").alias("batch_keys"),
        z("replaced_rows").alias("replaced_rows"),
        z("new_keys").alias("new_keys"),
    )
    grow = F.col("batch_rows") - F.col("replaced_rows")
    total = F.sum(grow).over(Window.orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0))
    return out.withColumn("table_rows", total.cast("bigint"))
