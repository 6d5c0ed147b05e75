"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["tracking", "tracking_messages", "tracking_csv_lines", "job", "hourly_facts", "visitor_events", "job_owners"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps rendered in the session zone (UTC), so the test
    process's own zone plays no part."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType | T.TimestampNTZType):
            cols.append(F.date_format(F.col(f"`{f.name}`"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff_rows(a: list[tuple], b: list[tuple], limit: int = 10) -> str:
    ca, cb = collections.Counter(a), collections.Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"


def assert_same_rows(a: list[tuple], b: list[tuple]) -> None:
    assert collections.Counter(a) == collections.Counter(b), diff_rows(a, b)
