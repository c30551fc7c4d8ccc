"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, max_show: int = 5) -> int:
    """Spark rows and DuckDB rows must be equal as multisets, column by column."""
    cols = spark_df.columns
    got = normalise(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    duck_cols = rel.columns
    assert [c.lower() for c in duck_cols] == [c.lower() for c in cols], (duck_cols, cols)
    want = normalise(rel.fetchall())
    if got != want:
        extra = sorted((got - want).elements(), key=_key)[:max_show]
        missing = sorted((want - got).elements(), key=_key)[:max_show]
        raise AssertionError(
            f"{sum(got.values())} spark rows vs {sum(want.values())} duckdb rows\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
    return sum(got.values())
