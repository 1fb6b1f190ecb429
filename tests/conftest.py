import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = ["account_txns", "accounts", "account_extracts", "load_calendar"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="histload-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("histload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck(dir_name: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(dir_name)}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df):
    return norm_rows(df.collect())


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(r):
    return tuple((x is None, repr(x)) for x in r)


def assert_same_rows(got, want, columns=None):
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    if g != w:
        gs, ws = set(g), set(w)
        only_g = [r for r in g if r not in ws][:5]
        only_w = [r for r in w if r not in gs][:5]
        raise AssertionError(
            f"rows differ: got {len(g)}, want {len(w)}\nonly in got: {only_g}\nonly in want: {only_w}\ncolumns: {columns}"
        )
