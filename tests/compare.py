"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import posixpath
from collections import defaultdict

import duckdb

TABLES = ("raw_readings", "report_pages", "stations")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL over views named after the tables; return column names and rows."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{posixpath.join(data_dir, t)}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _split(row):
    key = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return key, floats


def _close(a: tuple, b: tuple, tol: float) -> bool:
    return len(a) == len(b) and all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=tol, abs_tol=tol) for x, y in zip(a, b)
    )


def same_rows(spark_rows, sql_rows, tol: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality; float columns equal within ``tol`` (relative or absolute)."""
    groups_a, groups_b = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        k, f = _split(tuple(r))
        groups_a[k].append(f)
    for r in sql_rows:
        k, f = _split(tuple(r))
        groups_b[k].append(f)
    if set(groups_a) != set(groups_b):
        only_a = [k for k in groups_a if k not in groups_b][:3]
        only_b = [k for k in groups_b if k not in groups_a][:3]
        return False, f"keys only in spark {only_a}; only in sql {only_b}"
    for k, fa in groups_a.items():
        fb = groups_b[k]
        if len(fa) != len(fb):
            return False, f"{k}: {len(fa)} rows vs {len(fb)}"
        fa, fb = sorted(fa, key=_sort_key), sorted(fb, key=_sort_key)
        for x, y in zip(fa, fb):
            if not _close(x, y, tol):
                return False, f"{k}: {x} vs {y}"
    return True, ""


def _sort_key(t):
    return tuple((1, 0.0) if math.isnan(v) else (0, v) for v in t)
