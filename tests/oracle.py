"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _split(row):
    key = tuple("<float>" if isinstance(v, float) else _plain(v) for v in row)
    nums = tuple(v for v in row if isinstance(v, float))
    return key, nums


def _close(a: float, b: float, rel: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def assert_same_rows(spark_df, base_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Equal column names and equal multisets of rows, floats compared with a relative
    tolerance (sums of doubles depend on their order)."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got: dict = {}
    want: dict = {}
    for rows, into in ((spark_df.collect(), got), (expected, want)):
        for r in rows:
            k, nums = _split(tuple(r))
            into.setdefault(k, []).append(nums)
    assert Counter({k: len(v) for k, v in got.items()}) == Counter({k: len(v) for k, v in want.items()}), (
        f"row keys differ: extra {list(set(got) - set(want))[:3]}, missing {list(set(want) - set(got))[:3]}")
    for k, nums in got.items():
        a, b = sorted(nums), sorted(want[k])
        for x, y in zip(a, b):
            assert all(_close(p, q, rel) for p, q in zip(x, y)), (k, x, y)
