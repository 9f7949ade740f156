"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb



def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for entry in sorted(os.listdir(data_dir)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{entry}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append(("f", "nan" if math.isnan(v) else f"{v:.6g}"))
        elif v is None:
            out.append((kind, ""))
        else:
            out.append((kind, str(v)))
    return out


def _close(a, b) -> bool:
    if a == b:
        return True
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return False
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return False


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    """Order-insensitive equality with a float tolerance; returns the row count."""
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, right_raw = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    right = [tuple(_norm(v) for v in r) for r in right_raw]
    assert len(left) == len(right), (len(left), len(right))
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
    return len(left)
