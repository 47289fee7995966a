"""Result comparison between Spark DataFrames and DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["purchases", "shoppers", "scores", "key_counts", "readings", "raw_lines", "lineitem", "events", "repo_documents"]


def data_dir(scale: str) -> str:
    """The folder of one scale, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, order-free-comparable form of a result value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [norm(tuple(r)) for r in con.sql(sql).fetchall()]


def _key(r):
    return repr(r)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False):
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        duck_rows = sorted(duck_rows, key=_key)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert a == b, f"row {i}: spark={a!r} duckdb={b!r}"
