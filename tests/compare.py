"""Comparing a Spark result with rows computed another way (DuckDB or plain Python)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from ledgerlens.sources.schemas import TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    data = [dict(zip(cols, r)) for r in rel.fetchall()]
    con.close()
    return cols, data


def spark_rows(df) -> tuple[list[str], list[dict]]:
    return df.columns, [r.asDict() for r in df.collect()]


def assert_same_rows(spark_df, expected_cols, expected_rows, label=""):
    cols, rows = spark_rows(spark_df)
    assert cols == list(expected_cols), f"{label}: columns {cols} != {list(expected_cols)}"
    got, want = normalized(rows, cols), normalized(expected_rows, cols)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
