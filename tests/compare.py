"""Row comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

RAW_TABLES = ("app_events", "session_versions", "page_views", "app_errors", "event_payloads", "rollout_errors")
SQL_DIR = Path(__file__).resolve().parent.parent / "apptally" / "plans" / "sql"


def duck_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if hasattr(v, "__int__") and not isinstance(v, bool | dt.date | str):
        return int(v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, raw_dir: str, sql: str, ignore_cols=()) -> int:
    cols, expected = duck_rows(raw_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore_cols]
    g = normalized(tuple(r[i] for i in keep) for r in got)
    e = normalized(tuple(r[i] for i in keep) for r in expected)
    if g != e:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
    return len(g)
