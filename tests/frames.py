"""Comparing a Spark result with a DuckDB result as unordered row sets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

RETAIL_TABLES = ("invoice_lines", "promo_calendar", "excluded_codes", "country_aliases", "events", "documents")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, data_dir: str, tables=RETAIL_TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for name in tables:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, oracle_df: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Same column names and the same multiset of rows, numbers within tolerance."""
    assert list(spark_df.columns) == list(oracle_df.columns), (list(spark_df.columns), list(oracle_df.columns))
    columns = list(spark_df.columns)
    left = sorted(_rows(spark_df, columns), key=_sort_key)
    right = sorted(_rows(oracle_df, columns), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for col, x, y in zip(columns, a, b):
            assert _close(x, y, rel, abs_), f"row {i} column {col}: {x!r} != {y!r}\n{a}\n{b}"
