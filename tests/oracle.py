"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "documents", "labels", "benchmark",
    "user_behavior", "behavior_log_lines", "behavior_messages", "ip_ranges",
    "topic_offsets", "order_totals", "cohort_specs",
]


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if hasattr(v, "isoformat"):
        return (1, str(pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)))
    return (1, str(v) if not isinstance(v, (int,)) else v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is pd.NaT or (not isinstance(v, (list, str)) and pd.isna(v))) else v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, (cols, list(expected.columns))
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u[1], float) or isinstance(v[1], float):
                assert u[0] == v[0] and math.isclose(float(u[1]), float(v[1]), rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
