"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("log_events", "song_catalogue", "log_lines", "song_docs", "log_json_paths")


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def duckdb_rows(tables_dir: str, sql: str, views: dict[str, str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    for name, files in (views or {}).items():
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con.sql(sql).fetchall()


def _split(row):
    key = tuple(x for x in row if not isinstance(x, float))
    floats = tuple(x for x in row if isinstance(x, float))
    return key, floats


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    """Same multiset of rows; floats compared with a relative tolerance of 1e-9."""
    a = [tuple(normalize(x) for x in r) for r in spark_rows]
    b = [tuple(normalize(x) for x in r) for r in duck_rows]
    ka, kb = Counter(_split(r)[0] for r in a), Counter(_split(r)[0] for r in b)
    if ka != kb:
        only_spark = list((ka - kb).items())[:5]
        only_duck = list((kb - ka).items())[:5]
        raise AssertionError(f"{label}: {sum((ka - kb).values())} rows only in Spark {only_spark}; "
                             f"{sum((kb - ka).values())} only in DuckDB {only_duck}")
    fa, fb = {}, {}
    for r in a:
        k, f = _split(r)
        fa.setdefault(k, []).append(f)
    for r in b:
        k, f = _split(r)
        fb.setdefault(k, []).append(f)
    for k in fa:
        xs, ys = sorted(fa[k]), sorted(fb[k])
        for x, y in zip(xs, ys):
            if not _close(x, y):
                raise AssertionError(f"{label}: values differ for {k}: {x} vs {y}")
