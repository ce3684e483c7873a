"""Result comparison: two DataFrames (Spark or pandas) as multisets of rows, doubles within tolerance."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("sensor_lines", "sensor_readings", "text_lines", "kafka_messages")


def duck(sql: str, table_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    cur = con.execute(sql)
    rows = cur.fetchall()
    # Object columns keep null (None) apart from NaN.
    return pd.DataFrame(rows, columns=[d[0] for d in cur.description], dtype=object)


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if pd.isna(v) if not isinstance(v, (list, tuple, bytes, str)) else False:
        return ("null",)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("f", float(v))
    return ("v", v)


def rows_of(df, columns) -> list[tuple]:
    if not isinstance(df, pd.DataFrame):
        return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]
    df = df[list(columns)].astype(object)
    return [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def assert_same_rows(actual, expected, columns, rel=1e-9):
    a = sorted(rows_of(actual, columns), key=repr)
    e = sorted(rows_of(expected, columns), key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    # Sort keys put float-near rows next to each other; compare pairwise.
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
