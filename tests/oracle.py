"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pandas as pd


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` with every Parquet file of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _cell(v) -> str:
    if v is None or v is pd.NaT:
        return "NULL"
    if isinstance(v, float):
        if v != v:
            return "NULL"
        return f"{round(v, 6):.6f}"
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return "NULL"
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return f"{float(v):.6f}"
    try:
        if pd.isna(v):
            return "NULL"
    except (TypeError, ValueError):
        pass
    if type(v).__name__.startswith("float"):
        return f"{round(float(v), 6):.6f}"
    if type(v).__name__ == "bool_" or isinstance(v, bool):
        return str(bool(v))
    return str(v)


def canonical(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of canonical text, insensitive to row order."""
    rows = [tuple(_cell(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    got = spark_df.toPandas()
    want = run_sql(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = canonical(got), canonical(want)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
