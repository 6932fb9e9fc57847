"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as plain Python values (NULL stays distinct from NaN), timestamps
in UTC, maps as sorted key/value pairs, floats with a relative tolerance.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = ["specimens", "log_events", "log_lines", "score_requests", "scored_rows", "train_metrics", "tracking_runs",
          "model_versions", "vector_pairs", "request_labels"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _cell(v):
    if isinstance(v, datetime):
        return (v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _cell(x)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _cell(v.item())
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((x is None, "nan" if math.isnan(x) else f"{x:.3g}"))
        else:
            out.append((x is None, str(x)))
    return tuple(out)


def _same(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    return x == y


def assert_same(spark_df, sql: str, data_dir: str) -> None:
    result = duck(data_dir).sql(sql)
    expected_cols = list(result.columns)
    expected = sorted((tuple(_cell(v) for v in r) for r in result.fetchall()), key=_sort_key)
    assert spark_df.columns == expected_cols
    actual = sorted((tuple(_cell(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert all(_same(x, y) for x, y in zip(a, e)), (a, e)
