"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from recoverykit.sources.tables import SOURCE_TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:5]
        only_d = list((d_rows - s_rows).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(s_rows.values())}, duckdb {sum(d_rows.values())}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
