"""Helpers for tests: building fixes, comparing results as multisets, DuckDB references."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from proxigrid.schemas import CONTACT, FIX

TABLES = ["fix_log", "contact_log", "fix_topic", "track_lines", "follow_requests"]


def at_ms(ms: int) -> datetime:
    """A UTC datetime from epoch milliseconds."""
    return datetime.fromtimestamp(ms / 1000.0, tz=timezone.utc)


def ms_of(ts) -> int | None:
    """Epoch milliseconds of a collected timestamp (naive values are UTC)."""
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(round(ts.timestamp() * 1000))


def fixes(spark: SparkSession, rows) -> DataFrame:
    """Fix rows from (id, latitude, longitude, seconds[, altitude]) tuples; event at those seconds."""
    out = []
    for r in rows:
        device, lat, lon, secs = r[:4]
        alt = r[4] if len(r) > 4 else 0
        out.append((device, int(secs), float(lat), float(lon), alt, at_ms(int(round(secs * 1000)))))
    return spark.createDataFrame(out, FIX)


def contacts(spark: SparkSession, rows) -> DataFrame:
    """Contact rows from (id, nearby, label_ms, event_ms) tuples."""
    return spark.createDataFrame([(a, b, at_ms(t), at_ms(e)) for a, b, t, e in rows], CONTACT)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert(None) if v.tzinfo else v).value // 1000
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return _norm(float(v))
    return v


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing)[:3]}, extra {list(extra)[:3]}"
