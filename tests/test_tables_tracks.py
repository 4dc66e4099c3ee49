"""Upserts, cursors, segments, leases and polylines on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from proxigrid.functions.timecols import utc_literal
from proxigrid.operators import fixes as X
from proxigrid.operators import tables as TB
from proxigrid.schemas import FIX, FOLLOW_REQUEST
from support import at_ms, contacts, fixes, ms_of, rows_of


def _fix(device, ts, alt, event_ms, lat=39.9, lon=116.3):
    return (device, ts, lat, lon, alt, at_ms(event_ms))


def test_latest_fix_greatest_event_wins(spark):
    log = spark.createDataFrame([_fix(1, 100, 1, 10_000), _fix(1, 100, 3, 30_000), _fix(1, 100, 2, 20_000)], FIX)
    rows = X.latest_fixes(log).collect()
    assert len(rows) == 1 and rows[0]["altitude"] == 3


def test_latest_fix_ties_and_nan(spark):
    nan = float("nan")
    log = spark.createDataFrame(
        [_fix(1, 5, 7, 1000, lat=1.0), _fix(1, 5, 7, 1000, lat=nan), _fix(1, 5, 6, 1000, lat=2.0)], FIX
    )
    row = X.latest_fixes(log).collect()[0]
    assert row["altitude"] == 7 and row["latitude"] != row["latitude"]


def test_upserts_idempotent_and_order_free(spark, small_dir):
    from proxigrid.sources.tables import read_contact_log, read_fix_log

    log = read_fix_log(spark, small_dir)
    once = X.latest_fixes(log)
    assert rows_of(X.latest_fixes(once)) == rows_of(once)
    assert rows_of(X.latest_fixes(log.orderBy(F.rand(7)))) == rows_of(once)
    c = read_contact_log(spark, small_dir)
    c1 = TB.latest_contacts(c)
    assert rows_of(TB.latest_contacts(c1.unionByName(c))) == rows_of(c1)


def test_latest_contact_keeps_last_event(spark):
    c = contacts(spark, [(1, 2, 149999, 20_000), (1, 2, 149999, 25_000)])
    rows = TB.latest_contacts(c).collect()
    assert len(rows) == 1 and ms_of(rows[0]["event"]) == 25_000


def _requests(spark, rows):
    return spark.createDataFrame([(r, v, at_ms(c) if c is not None else None, at_ms(0)) for r, v, c in rows], FOLLOW_REQUEST)


def test_track_since_strictly_after_cursor(spark):
    log = spark.createDataFrame([_fix(1, 1, 0, 10_000), _fix(1, 2, 0, 11_000), _fix(1, 3, 0, 11_001)], FIX)
    got = TB.track_since(log, _requests(spark, [(7, 1, 11_000), (8, 1, None), (9, 99, None)])).collect()
    assert sorted((r["request_id"], r["timestamp"]) for r in got) == [(7, 3), (8, 1), (8, 2), (8, 3)]


def test_next_cursor_unchanged_without_rows(spark):
    log = spark.createDataFrame([_fix(1, 1, 0, 10_000)], FIX)
    req = _requests(spark, [(1, 1, None), (2, 1, 10_000), (3, 5, None)])
    delivered = TB.track_since(log, req)
    cur = {r["request_id"]: ms_of(r["next_cursor"]) for r in TB.next_cursors(delivered, req).collect()}
    assert cur == {1: 11_000, 2: 10_000, 3: None}


def _lease_rows(df):
    return sorted((ms_of(r["lease_start"]), ms_of(r["lease_end"])) for r in df.collect())


def test_retain_recent_keeps_future(spark):
    log = spark.createDataFrame([_fix(1, 1, 0, 0), _fix(1, 2, 0, 1_000_000), _fix(1, 3, 0, 10**12)], FIX)
    kept = X.retain_recent(log, utc_literal("1970-01-01 00:20:00"), 1800).collect()
    assert sorted(r["timestamp"] for r in kept) == [1, 2, 3]
    kept = X.retain_recent(log, utc_literal("1970-01-01 01:00:00"), 1800).collect()
    assert sorted(r["timestamp"] for r in kept) == [3]
