"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

JSON_COLUMNS = {"record", "doc"}


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return value
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.11g}")
    if isinstance(value, int):
        return value
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, (dt.datetime, dt.date, dt.timedelta, str)):
        return value
    return value


def normalise(cols: list[str], rows) -> list[tuple]:
    return [tuple(_norm(v, c) for v, c in zip(row, cols)) for row in rows]


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when both give the same bag of rows, else a short description."""
    s_cols = spark_df.columns
    s_rows = normalise(s_cols, [tuple(r) for r in spark_df.collect()])
    d_cols, d_rows = duckdb_rows(root, sql)
    d_rows = normalise(s_cols, d_rows)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"spark {len(s_rows)} rows, duckdb {len(d_rows)}; only spark {only_s}; only duckdb {only_d}"
