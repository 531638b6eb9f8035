"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("players", "rankings", "tour_matches", "qual_matches", "match_lines")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is None or (not isinstance(v, (list, tuple, dict)) and pd.isna(v)):
                out.append(None)
            elif isinstance(v, pd.Timestamp):
                out.append(int(v.tz_convert("UTC").value // 1000) if v.tzinfo else int(v.value // 1000))
            elif hasattr(v, "item"):
                out.append(v.item())
            else:
                out.append(v)
        rows.append(tuple(out))
    return rows


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same rows and columns."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _normalize(got), _normalize(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_sort_key), sorted(w, key=_sort_key)
    for i, (x, y) in enumerate(zip(g, w)):
        assert len(x) == len(y)
        for c, (a, b) in enumerate(zip(x, y)):
            assert _close(a, b, rel), f"row {i} column {got.columns[c]}: {a!r} != {b!r}\n{x}\n{y}"
    return len(g)
