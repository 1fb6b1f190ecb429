"""Repeatable mock feeds, generated on the cluster.

Every random choice is a hash of (seed, row id, column name), so the same
arguments give the same rows whatever the partitioning, and rows are made
by ``spark.range`` in parallel rather than inserted one at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.schemas import ACCOUNTS_RAW, TRANSACTIONS_RAW, conform

# Small word lists of our own for names, places and descriptions.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Farah", "Gus", "Hana", "Ivo", "Jona", "Kira", "Lars", "Mila", "Nico", "Oona", "Pia"]
LAST_NAMES = ["Berg", "Castell", "Dunmore", "Eskildsen", "Faber", "Grant", "Holm", "Ibarra", "Jansen", "Keller", "Lindqvist", "Moreau"]
STREETS = ["Elm Street", "Harbour Road", "Mill Lane", "Orchard Way", "Station Row", "Willow Close", "Bridge Street", "Park Avenue"]
TOWNS = ["Ashford", "Brookvale", "Claymore", "Dunhill", "Eastwick", "Fairport", "Glenrock", "Highmoor"]
WORDS = ["payment", "transfer", "refund", "grocery", "utility", "salary", "rent", "coffee", "fuel", "ticket", "online", "store"]
TYPES = ["credit", "debit"]


def _draw(seed: int, column: str, modulus: int) -> Column:
    """A repeatable draw in ``[0, modulus)`` for each row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(column)), F.lit(modulus))


def _pick(seed: int, column: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, column, len(values)) + 1).cast("int"))


def _at(as_of: dt.datetime, days: Column) -> Column:
    return F.lit(as_of).cast("timestamp_ntz") + F.make_dt_interval(days.cast("int"))


def generate_accounts(spark: SparkSession, n: int = 20, as_of: dt.datetime | None = None, seed: int = 0) -> DataFrame:
    """Accounts 1..n with a name, a one-line address, an email and a phone
    number, in effect from 30 days before ``as_of`` and arriving at it."""
    as_of = as_of or dt.datetime(2024, 1, 31)
    rows = spark.range(1, n + 1)
    first, last = _pick(seed, "first", FIRST_NAMES), _pick(seed, "last", LAST_NAMES)
    street = F.concat_ws(" ", (_draw(seed, "number", 999) + 1).cast("string"), _pick(seed, "street", STREETS))
    town = F.concat_ws(" ", _pick(seed, "town", TOWNS), F.lpad((_draw(seed, "zip", 90000) + 10000).cast("string"), 5, "0"))
    address = F.replace(F.concat_ws("\n", street, town), F.lit("\n"), F.lit(", "))
    email = F.lower(F.concat(first, F.lit("."), last, F.col("id").cast("string"), F.lit("@example.com")))
    mobile = F.concat(F.lit("+1 555 "), F.lpad(_draw(seed, "mobile", 10_000_000).cast("string"), 7, "0"))
    out = rows.select(
        F.col("id").alias("account_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        address.alias("address"),
        email.alias("email"),
        mobile.alias("mobile"),
        F.to_date(_at(as_of, F.lit(-30))).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(as_of).cast("timestamp_ntz").alias("load_timestamp"),
    )
    return conform(out, ACCOUNTS_RAW)


def generate_transactions(
    spark: SparkSession, n: int = 10, accounts: int = 10, as_of: dt.datetime | None = None, seed: int = 0
) -> DataFrame:
    """Transactions 1..n on accounts 1..``accounts``, dated 2 to 5 days
    before ``as_of``, of up to four digits, credit or debit, with a short
    description; active from ``as_of``, never ended or deleted, and
    delivered one day after ``as_of``."""
    as_of = as_of or dt.datetime(2024, 1, 31)
    rows = spark.range(1, n + 1)
    words = F.concat_ws(" ", *[_pick(seed, f"word{i}", WORDS) for i in range(3)])
    out = rows.select(
        F.col("id").alias("transaction_id"),
        (_draw(seed, "account", accounts) + 1).alias("account_id"),
        _at(as_of, -(_draw(seed, "days", 4) + 2)).alias("transaction_date"),
        F.bround(_draw(seed, "amount", 10_000).cast("decimal(38,0)"), 2).alias("amount"),
        _pick(seed, "type", TYPES).alias("transaction_type"),
        F.initcap(words).alias("description"),
        F.lit(as_of).cast("timestamp_ntz").alias("start_time"),
        F.lit(None).cast("timestamp_ntz").alias("end_time"),
        F.lit(False).alias("delete_flag"),
        _at(as_of, F.lit(1)).alias("load_timestamp"),
    )
    return conform(out, TRANSACTIONS_RAW)
