"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def normalise(value):
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=sort_key)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    columns, expected = duckdb_rows(sql, tables_dir)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = as_multiset(spark_df.collect())
    want = as_multiset(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
