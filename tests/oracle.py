"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["listings", "web_pages", "civic_numbers", "map_features", "incident_reports", "daily_counts",
          "league_ballots", "league_items", "photo_faces", "reference_faces", "posts", "token_scores"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v) or v == 0:
            return v
        # compare at ``digits`` significant digits (and ignore noise below 1e-9 in absolute terms)
        return 0.0 if abs(v) < 1e-9 else float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2 ** 53 else v
    return v


def rows_equal(spark_rows, duck_rows, digits: int = 9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark {x} vs duckdb {y}"
    return True, ""


def check(spark_df, sql: str, root: str, digits: int = 9):
    con = duck(root)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    ok, msg = rows_equal(got, expected, digits)
    assert ok, msg
