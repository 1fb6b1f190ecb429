"""Lake tables: lookup, creation, staging, appends and partition rewrites.

Parquet tables have no ``MERGE``, ``UPDATE`` or ``DELETE``, and a plan may not
overwrite a table it reads. Every change is therefore computed as the new
content of the partitions it touches and written once, into a folder within the
table's own. Then the catalog drops the old partitions, files included, and
takes the new ones from where they lie. Untouched partitions keep their files.

The catalog does not own the files of an external table, so there the new
content is staged elsewhere and copied in with a dynamic partition overwrite.

A single writer per table is assumed.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histload.schemas import check_fits, conform
from histload.session import unique_name


#: Folder within a table's own that holds the partitions put in place by changes.
CHANGES = "_changes"
#: Noted on a staging table once partitions begin to be replaced by its own.
SWITCHING = "histload.switching"


class NotATable(TypeError):
    """The name belongs to a view or another non-table relation."""


def table_kind(spark: SparkSession, name: str) -> str | None:
    """``None`` if nothing has that name, else the catalog's table type
    (``MANAGED``, ``EXTERNAL``, ``VIEW`` or ``TEMPORARY``)."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).tableType


def target_exists(spark: SparkSession, name: str) -> bool:
    """Whether a load's target exists; raises :class:`NotATable` when the name
    belongs to a view."""
    kind = table_kind(spark, name)
    if kind is None:
        return False
    if kind not in ("MANAGED", "EXTERNAL"):
        raise NotATable(f"{name} is a {kind.lower()}, not a table")
    return True


def create_schema_if_absent(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")


def _schema_of(name: str) -> str | None:
    parts = name.split(".")
    return parts[-2] if len(parts) >= 2 else None


def free_location(spark: SparkSession, name: str) -> str | None:
    """A folder of its own for a new table whose usual folder is taken.

    A folder can outlive the catalog that knew its table, or belong to another
    session's catalog. It may hold a live history, so it is left as it is.
    None where the usual folder is free."""
    base = spark.catalog.getDatabase(_schema_of(name) or spark.catalog.currentDatabase()).locationUri
    usual = f"{base.rstrip('/')}/{name.split('.')[-1].strip('`').lower()}"
    path = spark._jvm.org.apache.hadoop.fs.Path(usual)
    taken = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return unique_name(usual) if taken else None


def create_table_if_absent(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    location: str | None = None,
) -> bool:
    """Create an empty typed table unless one exists. Returns True when it
    created the table. An existing table and its rows are left untouched."""
    if target_exists(spark, name):
        return False
    schema_name = _schema_of(name)
    if schema_name:
        create_schema_if_absent(spark, schema_name)
    location = location or free_location(spark, name)
    empty = spark.createDataFrame([], schema)
    writer = empty.write.format(fmt).mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return True


def write_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    location: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as catalog table ``name`` (creating its schema if absent)
    and return the table read back, with ``df``'s column order."""
    schema_name = _schema_of(name)
    if schema_name:
        create_schema_if_absent(spark, schema_name)
    if not location and not target_exists(spark, name):
        location = free_location(spark, name)
    writer = (rebalanced(df, partition_by) if partition_by else df).write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*df.columns)


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by the table's partition columns before a partitioned
    write, letting adaptive execution split large partitions and merge small
    ones, so that each table partition gets a few well-sized files instead
    of one small file per task."""
    return df.hint("rebalance", *partition_by)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextlib.contextmanager
def staged(spark: SparkSession, df: DataFrame, name: str | None = None) -> Iterator[DataFrame]:
    """Freeze ``df`` in a staging table for the duration of a load.

    A leftover table of the same name is replaced, never appended to. The
    staging table is dropped afterwards, also when the load fails. Later
    steps read the frozen rows, so a source that changes meanwhile cannot
    make them disagree (``cache()`` would not guarantee that: an evicted
    block is recomputed from the source)."""
    name = name or unique_name("stage")
    drop_table(spark, name)
    df.write.format("parquet").mode("overwrite").saveAsTable(name)
    try:
        yield spark.table(name).select(*df.columns)
    finally:
        drop_table(spark, name)


def append_by_name(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Append ``batch`` to ``table`` matching columns by name, keeping
    duplicates. A batch that lacks a column, has an extra one, or has a type
    that does not convert without loss is refused before anything is written."""
    target_cols = spark.table(table).schema
    check_fits(batch, target_cols)
    conform(batch, target_cols).write.insertInto(table)
    spark.catalog.refreshTable(table)


def partition_filter(col: str, values: Sequence) -> "F.Column":
    """Predicate selecting the partitions whose ``col`` is in ``values``;
    ``None`` in ``values`` selects the NULL partition."""
    non_null = [v for v in values if v is not None]
    cond = F.col(col).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def _partition_spec(col: str, value) -> str:
    if value is None:
        return f"`{col}` = NULL"
    if isinstance(value, dt.date):
        return f"`{col}` = DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return f"`{col}` = '{value}'"
    return f"`{col}` = {value}"


def distinct_values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column. Partition values are bounded
    by the table's partition count, so they may come to the driver."""
    return [r[0] for r in df.select(col).distinct().collect()]


def partition_folders(spark: SparkSession, table: str, col: str) -> dict:
    """The folder name (``col=value``) of each value of a table's single partition
    column, read from the catalog (no scan). The NULL partition is ``None``;
    values keep the column's type."""
    dtype = dict((f.name, f.dataType) for f in spark.table(table).schema.fields)[col]
    out = {}
    for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        raw = spec.split("=", 1)[1]
        if raw == "__HIVE_DEFAULT_PARTITION__":
            value = None
        elif isinstance(dtype, T.DateType):
            value = dt.date.fromisoformat(raw)
        elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            value = int(raw)
        else:
            value = raw
        out[value] = spec
    return out


def table_partitions(spark: SparkSession, table: str, col: str) -> list:
    return list(partition_folders(spark, table, col))


def _some(values: Sequence) -> Iterator[Sequence]:
    """``values`` in lots that fit into one statement."""
    return (values[i : i + 500] for i in range(0, len(values), 500))


def drop_partitions(spark: SparkSession, table: str, col: str, values: Sequence) -> None:
    for some in _some(values):
        specs = ", ".join(f"PARTITION ({_partition_spec(col, v)})" for v in some)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def add_partitions(spark: SparkSession, table: str, col: str, locations: dict) -> None:
    """Add the partitions whose files lie at ``locations``, by value."""
    for some in _some(list(locations.items())):
        specs = " ".join(f"PARTITION ({_partition_spec(col, v)}) LOCATION '{at}'" for v, at in some)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def about_table(spark: SparkSession, table: str) -> dict[str, str]:
    """What the catalog says of a table, such as its ``Type``, ``Provider`` and ``Location``."""
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def table_notes(spark: SparkSession, table: str) -> dict[str, str]:
    """The table's properties."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def set_note(spark: SparkSession, table: str, name: str, value: str | None) -> None:
    """Set a property of the table, or remove it. Takes no Spark job, and is seen whole or not at all."""
    if value is None:
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{name}')")
    else:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{name}' = '{value}')")


@contextlib.contextmanager
def dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Switch the session to dynamic partition overwrite for one write."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stage_partitions(spark: SparkSession, table: str, new_rows: DataFrame, part_col: str, name: str | None = None) -> str:
    """Freeze the new content of a set of partitions in a staging table with
    the target's layout and format. Returns the staging table's name.

    Its files lie within a managed target's folder, where the target takes
    them over; they stay when the staging table is dropped."""
    name = name or unique_name(f"{table.replace('.', '_')}__parts")
    about = about_table(spark, table)
    drop_table(spark, name)
    rows = rebalanced(new_rows.select(*spark.table(table).columns), [part_col])
    writer = rows.write.format(about["Provider"]).mode("overwrite").partitionBy(part_col)
    if about["Type"] == "MANAGED":
        writer = writer.option("path", f"{about['Location']}/{CHANGES}/{name}")
    writer.saveAsTable(name)
    return name


def apply_staged_partitions(
    spark: SparkSession,
    table: str,
    staging: str,
    part_col: str,
    touched: Sequence,
    only: Sequence | None = None,
) -> None:
    """Replace ``table``'s touched partitions with the staged content, and drop
    those that the staged content leaves empty.

    Applying the same staging table again gives the same table, so a run
    that stopped half-way is finished by applying it once more. ``only``
    limits the step to some of the touched partitions."""
    scope = list(touched) if only is None else [v for v in touched if v in set(only) or (v is None and None in only)]
    folders = {v: f for v, f in partition_folders(spark, staging, part_col).items() if v in set(scope)}
    location = about_table(spark, staging)["Location"]
    if f"/{CHANGES}/" in location:
        if SWITCHING in table_notes(spark, staging):  # begun before: what is in place already must not be dropped
            served = spark.table(table).where(partition_filter(part_col, scope)).inputFiles()
            placed = {v for v, f in folders.items() if any(f"/{staging}/{f}/" in path for path in served)}
            scope = [v for v in scope if v not in placed]
        set_note(spark, staging, SWITCHING, "true")
        drop_partitions(spark, table, part_col, scope)
        add_partitions(spark, table, part_col, {v: f"{location}/{folders[v]}" for v in scope if v in folders})
    else:
        if folders:
            with dynamic_overwrite(spark):
                rows = spark.table(staging).where(partition_filter(part_col, scope))
                rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
        drop_partitions(spark, table, part_col, [v for v in scope if v not in folders])
    spark.catalog.refreshTable(table)


def rewrite_partitions(spark: SparkSession, table: str, new_rows: DataFrame, part_col: str, touched: Sequence) -> None:
    """Make ``new_rows`` the whole content of the ``touched`` partitions of
    ``table``: stage, swap in, drop emptied partitions, drop the stage."""
    staging = stage_partitions(spark, table, new_rows, part_col)
    try:
        apply_staged_partitions(spark, table, staging, part_col, touched)
    finally:
        drop_table(spark, staging)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most
    ``max_rows`` rows; otherwise unchanged, so the join falls back to a
    shuffle join (which adaptive execution may still broadcast at run time
    from measured sizes)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def cache_table(spark: SparkSession, df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """Register ``df`` under ``name`` and hold it in memory until
    :func:`release_table`. Reads by the name use the cached copy.

    With ``key``, the copy is dealt out and sorted by it once, and joins on it
    shuffle and sort only their other side. Meant for keys that few rows share."""
    if key:
        df = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortWithinPartitions(key)
    df.createOrReplaceTempView(name)
    spark.catalog.cacheTable(name)
    spark.table(name).count()
    return spark.table(name)


def release_table(spark: SparkSession, name: str) -> None:
    spark.catalog.uncacheTable(name)
    spark.catalog.dropTempView(name)
