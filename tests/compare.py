"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

FEEDS = ("patients", "encounters", "conditions", "medications")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if f == 0:
            return 0.0
        scale = digits - int(math.floor(math.log10(abs(f))))
        return round(f, scale)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> Counter:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return Counter(tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False, name=None))


def spark_rows(df, digits: int = 9) -> Counter:
    return rows_of(df.toPandas(), digits)


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    return rows_of(con.sql(sql).df(), digits)


def assert_same(spark_df, con, sql: str, digits: int = 9, drop: tuple[str, ...] = ()) -> None:
    """Same column names in the same order, and the same rows (floats to `digits` significant digits)."""
    ref = con.sql(sql)
    ref_cols = [c for c in ref.columns if c not in drop]
    got = spark_df.drop(*drop)
    assert got.columns == ref_cols, f"columns differ:\n{got.columns}\n{ref_cols}"
    a = rows_of(got.toPandas(), digits)
    ref_df = ref.df()[ref_cols]
    for c, t in zip(ref.columns, ref.types):
        if c in ref_cols and str(t) == "DATE":
            ref_df[c] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in ref_df[c]]
    b = rows_of(ref_df, digits)
    if a != b:
        extra, missing = a - b, b - a
        raise AssertionError(f"{sum(extra.values())} unexpected rows, {sum(missing.values())} missing rows;\n"
                             f"unexpected: {list(extra)[:3]}\nmissing: {list(missing)[:3]}")
