"""Declared schemas of the raw feeds and of the tables the loads write.

Every column is nullable: keys are load configuration, not constraints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw transaction deliveries.
TRANSACTIONS_RAW = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(38, 0)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("delete_flag", T.BooleanType()),
        T.StructField("load_timestamp", T.TimestampNTZType()),
    ]
)

# The seven-column fact table, partitioned by start_time.
TRANSACTIONS_FACT = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("amount", T.DecimalType(38, 0)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("start_time", T.DateType()),
    ]
)
FACT_KEY = "transaction_id"
FACT_PARTITION = "start_time"

# Account change feed and weekly extracts share these nine columns.
ACCOUNTS_RAW = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("mobile", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("load_timestamp", T.TimestampNTZType()),
    ]
)

# Payload of the type-2 history: the first seven account columns.
ACCOUNT_PAYLOAD = [f.name for f in ACCOUNTS_RAW.fields[:7]]
ACCOUNT_ATTRIBUTES = ["first_name", "last_name", "address", "email", "mobile"]

LOAD_CALENDAR = T.StructType(
    [
        T.StructField("business_date", T.DateType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("has_extract", T.BooleanType()),
    ]
)

FEEDS = {
    "account_txns": TRANSACTIONS_RAW,
    "accounts": ACCOUNTS_RAW,
    "account_extracts": ACCOUNTS_RAW,
    "load_calendar": LOAD_CALENDAR,
}


def history_columns(prefix: str = "dbt_") -> dict[str, str]:
    """Names of the history columns, given their common prefix."""
    return {
        "valid_from": f"{prefix}valid_from",
        "valid_to": f"{prefix}valid_to",
        "scd_id": f"{prefix}scd_id",
        "dlet_flag": f"{prefix}dlet_flag",
        "updated_at": f"{prefix}updated_at",
    }


def scd2_columns(prefix: str = "dbt_") -> list[str]:
    h = history_columns(prefix)
    return ACCOUNT_PAYLOAD + [h["valid_from"], h["valid_to"], h["scd_id"], h["dlet_flag"]]


def snapshot_columns(prefix: str = "dbt_") -> list[str]:
    h = history_columns(prefix)
    return [f.name for f in ACCOUNTS_RAW.fields] + [
        h["scd_id"],
        h["updated_at"],
        h["valid_from"],
        h["valid_to"],
    ]


class SchemaMismatch(ValueError):
    """A batch does not fit the table it is written to."""


def _lossless(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` converts to ``dst`` unchanged."""
    if src == dst or isinstance(src, T.NullType):
        return True
    ints = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    if type(src) in ints and type(dst) in ints:
        return ints.index(type(src)) <= ints.index(type(dst))
    if type(src) in ints and isinstance(dst, T.DecimalType):
        digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}[type(src)]
        return dst.precision - dst.scale >= digits
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
    if isinstance(src, T.FloatType) and isinstance(dst, T.DoubleType):
        return True
    if isinstance(src, T.DateType) and isinstance(dst, (T.TimestampNTZType, T.TimestampType)):
        return True
    return False


def check_fits(df: DataFrame, schema: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has exactly the columns of
    ``schema`` (by name, any order) with types that convert without loss."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    if missing or extra:
        raise SchemaMismatch(f"columns differ: missing {missing}, extra {extra}")
    bad = [n for n in want if not _lossless(have[n], want[n])]
    if bad:
        detail = ", ".join(f"{n}: {have[n].simpleString()} -> {want[n].simpleString()}" for n in bad)
        raise SchemaMismatch(f"types do not convert without loss: {detail}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def cols(names: list[str]) -> list[Column]:
    return [F.col(n) for n in names]
