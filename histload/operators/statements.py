"""Monthly account statements from the transaction deliveries.

A statement counts each transaction as its latest delivery has it: deleted
ones not at all, moved ones where they are now. Statements sent at a cutoff
knew only what had arrived by then. Both sets of figures come from one pass:
a delivery stands from the day it arrives until the next one of its
transaction, so it is in a month's sent statement if the cutoff lies between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histload.functions.dates import load_day
from histload.functions.pick import latest_per_key

FIGURES = ["transactions", "debits", "credits"]


def standing_deliveries(raw: DataFrame) -> DataFrame:
    """The last delivery of each transaction and load day (``arrived``), and
    the load day of its next one (``replaced``).

    Deliveries are first reduced to one for each day, so the window holds no
    more rows of a transaction than there are days."""
    order = ["load_timestamp", "start_time", "amount", "description"]
    keyed = raw.where(F.col("transaction_id").isNotNull()).withColumn("arrived", load_day())
    daily = latest_per_key(keyed, ["transaction_id", "arrived"], order, columns=[*raw.columns, "arrived"])
    after = F.lead("arrived").over(Window.partitionBy("transaction_id").orderBy("arrived"))
    return daily.withColumn("replaced", after)


def _counted(deliveries: DataFrame) -> DataFrame:
    """Deliveries that a statement counts, with the month they fall into."""
    counted = ~F.col("delete_flag") & F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()
    return deliveries.where(counted).withColumn("month", F.trunc("transaction_date", "month"))


def _figures(when: Column, prefix: str = "") -> list[Column]:
    """The number of transactions, debits and credits of the rows where ``when`` holds."""
    kind = F.lower(F.trim("transaction_type"))
    total = lambda k: F.coalesce(F.sum(F.when(when & (kind == k), F.col("amount"))), F.lit(0)).cast("decimal(38,0)")
    return [
        F.count_if(when).alias(f"{prefix}transactions"),
        total("debit").alias(f"{prefix}debits"),
        total("credit").alias(f"{prefix}credits"),
    ]


def monthly_statements(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Per account and month: transactions, debits, credits, and the address
    that the account ``history`` has for the month's last day."""
    latest = standing_deliveries(raw).where(F.col("replaced").isNull())
    sums = _counted(latest).groupBy("account_id", "month").agg(*_figures(F.lit(True)))
    known = history.select(F.col("account_id").alias("__id"), "address", "dbt_valid_from", "dbt_valid_to")
    end = F.last_day("month")
    in_force = (F.col("account_id") == F.col("__id")) & end.between(F.col("dbt_valid_from"), F.col("dbt_valid_to"))
    return sums.join(known, in_force, "left").select("account_id", "month", *FIGURES, "address")


def corrected_statements(raw: DataFrame, sent_on: int = 10) -> DataFrame:
    """Statements whose figures are no longer those sent at the end of day
    ``sent_on`` of the next month."""
    cutoff = F.date_add(F.add_months("month", 1), sent_on - 1)
    sent = (F.col("arrived") <= cutoff) & (F.col("replaced").isNull() | (F.col("replaced") > cutoff))
    figures = _counted(standing_deliveries(raw)).groupBy("account_id", "month").agg(
        *_figures(F.coalesce(sent, F.lit(False)), "sent_"), *_figures(F.col("replaced").isNull())
    )
    differs = F.lit(False)
    for name in FIGURES:
        differs = differs | (F.col(f"sent_{name}") != F.col(name))
    return figures.where(differs).select("account_id", "month", *[c for n in FIGURES for c in (f"sent_{n}", n)])
