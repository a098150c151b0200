"""Helpers comparing a Spark job with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from regmart.sources.tables import REFERENCE_TABLES, REGISTRY_TABLES

TABLES = REGISTRY_TABLES + REFERENCE_TABLES


def data_dir(sf: str) -> str:
    """Folder of one scale factor, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A value in a form both engines agree on."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def compare(spark_df, sql: str, root: str) -> tuple[bool, str]:
    """Multiset comparison of a Spark result with the SQL result on the same tables."""
    con = duck(root)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    duck_rows = [dict(zip(cols, r)) for r in res.fetchall()]
    spark_cols = spark_df.columns
    if sorted(spark_cols) != sorted(cols):
        return False, f"columns differ: spark {spark_cols} vs sql {cols}"
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    want = rows_of(duck_rows, cols)
    if got == want:
        return True, f"{sum(got.values())} rows agree"
    only_s = list((got - want).items())[:3]
    only_d = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"only spark: {only_s}; only sql: {only_d}")
