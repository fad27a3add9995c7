"""Run reference SQL in DuckDB over a data folder and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "dump_pages", "revision_log", "daily_views", "api_responses",
    "category_links", "title_lines", "title_topics", "daily_top",
)


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return float(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: repr(r))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    """Same multiset of rows over the Spark result's columns."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    assert list(duck_df.columns) == list(columns), (list(duck_df.columns), columns)
    duck_df = duck_df.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date":
            duck_df[field.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in duck_df[field.name]]
    a, b = rows(got, columns), rows(duck_df, columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} duckdb rows\nonly spark: {only_spark}\nonly duckdb: {only_duck}"
        )
