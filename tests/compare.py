"""Compare a Spark result with a DuckDB statement over the same tables, as multisets of rows."""

from __future__ import annotations

import math
import os

import datetime as dt

import duckdb

TABLES = ("signal_samples", "source_files", "gap_reports", "second_means", "live_feed", "gap_settings", "downsample_settings")


def duck(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm(v) for v in r) for r in zip(*cols)]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _float_free_key(r: tuple):
    exact = tuple((0, "") if isinstance(x, float) else (1, "") if x is None else (2, str(x)) for x in r)
    approx = tuple(round(x, 6) if isinstance(x, float) and math.isfinite(x) else 0.0 for x in r)
    return exact, approx


def assert_same(spark_df, duck_df, rel: float = 1e-9) -> None:
    got = spark_df.toArrow()
    assert list(got.column_names) == list(duck_df.column_names), (got.column_names, duck_df.column_names)
    a = sorted(rows(got), key=_float_free_key)
    b = sorted(rows(duck_df), key=_float_free_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            assert _close(x, y, rel), (ra, rb)
