"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("feed_files", "feed_lines", "line_fixes", "readings")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(sql: str, tables: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm_value(v.item())
    return v


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    df = df[columns]
    for col in columns:
        if pd.api.types.is_datetime64_any_dtype(df[col]):
            s = df[col]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df = df.assign(**{col: s})
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) if not pd.isna(v) or isinstance(v, (list, tuple)) else None for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, sql: str, tables: str) -> None:
    """Spark rows equal DuckDB rows as multisets, column by column name."""
    got = spark_rows(spark_df)
    want = duck(sql, tables)
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = normalize(got, cols), normalize(want, cols)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; extra {list(gs - ws)[:5]}; missing {list(ws - gs)[:5]}"
        )
