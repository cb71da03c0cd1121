"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    *("archives", "payload_lines", "stored_bars", "metafile_lines", "listing_lines", "source_updates"),
    *("fresh_archives", "fresh_lines", "listing_servings", "feed_lines"),
)
REL_TOL = 1e-9


def duckdb_rows(folder: str, sql: str, views: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql``; ``views`` names the table to read in place of another."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{(views or {}).get(name, name)}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    columns = table.column_names
    return columns, [tuple(r.values()) for r in table.to_pylist()]


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return ("naive", value.isoformat())
        return ("instant", value.astimezone(dt.timezone.utc).isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, folder: str, sql: str, label: str = "", views: dict[str, str] | None = None) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql, views)
    assert s_cols == d_cols, f"{label}: columns differ: {s_cols} vs {d_cols}"
    left = sorted((tuple(normal(v) for v in r) for r in s_rows), key=_sort_key)
    right = sorted((tuple(normal(v) for v in r) for r in d_rows), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} Spark rows vs {len(right)} expected rows"
    for a, b in zip(left, right):
        assert _close(a, b), f"{label}: first differing row\n spark: {a}\n   sql: {b}"
