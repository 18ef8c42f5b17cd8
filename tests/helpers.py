"""Comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("activity", "countries", "installs", "purchases", "guild_joins", "ad_spend")


def data_dir(name: str) -> str:
    """Folder of one test dataset (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("v", v)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif v[0] == "n":
            out.append((0, f"{v[1]:.6e}" if v[1] != 0 else "0"))
        else:
            out.append((0, str(v[1])))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    pdf = df.toPandas()
    return [tuple(_norm(_py(v)) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _py(v):
    """pandas/numpy scalars as plain Python values (NaT and NA become None)."""
    import pandas as pd

    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes, Decimal)):
        return v.item()
    return v


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(spark_rows, duck_rows, columns=None, rel=1e-9):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ: {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            if not _close(u, v, rel=rel):
                name = columns[j] if columns else j
                raise AssertionError(f"row {i} column {name}: spark {x} vs duckdb {y}")
