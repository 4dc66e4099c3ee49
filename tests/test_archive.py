"""The trip archive: raw files to lines, parsing, ids, recording order and replay timeline."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from proxigrid.functions.timecols import utc_literal
from proxigrid.operators import archive as AR
from proxigrid.plans.archive import replay_records
from proxigrid.schemas import TRACK_LINE
from proxigrid.sources.archive import read_trajectory_files
from proxigrid.sources.wire import decode_fix_records
from support import ms_of

HEADER = ["Geo trip file", "WGS 84", "Altitude is in Feet", "Reserved 3", "0,2,255,My Track,0,0,2,8421376", "0"]


def _write(root, device, name, lines, newline="\r\n", bom=False):
    folder = os.path.join(root, device, "Trajectory")
    os.makedirs(folder, exist_ok=True)
    text = newline.join(HEADER + lines) + newline
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(("﻿" if bom else "") + text)


def _archive(root):
    _write(root, "000", "a.plt", ["39.9,116.3,0,2.5,0,2024-01-01,00:00:00", "39.9001,116.3,0,3.5,0,2024-01-01,00:00:05"])
    _write(root, "000", "b.plt", ["39.9002,116.3,0,-777,0,2024-01-01,02:00:00"])
    _write(root, "007", "a.plt", ["39.9,116.3001,0,10,0,2023-06-01,12:00:00"], newline="\n", bom=True)


def test_files_to_typed_fixes(spark, scratch):
    _archive(scratch)
    lines = read_trajectory_files(spark, scratch)
    assert lines.where("line_no < 6").count() == 18
    assert all(r["line"].endswith("\r") for r in lines.where("device_dir = '000'").collect())
    fixes, rejects = AR.archive_fixes(lines)
    assert rejects.count() == 0
    got = sorted((r["id"], r["file_name"], r["timestamp"], r["altitude"]) for r in fixes.collect())
    assert got == [(1, "a.plt", 1704067200, 2), (1, "a.plt", 1704067205, 4), (1, "b.plt", 1704074400, -777),
                   (2, "a.plt", 1685620800, 10)]
    timed = AR.rebase_timeline(fixes, utc_literal("1970-01-01 00:00:00"), 900, key="id")
    offsets = sorted((r["id"], r["file_name"], r["line_no"], ms_of(r["event"])) for r in timed.collect())
    assert [o[3] for o in offsets] == [0, 5000, 905000, 0]


def test_bad_lines_are_rejected_not_dropped(spark):
    # Made-up dirty lines of the kinds a real archive holds.
    lines = [
        "39.9,116.3,0,10,0,2024-01-01,00:00:00\r",
        "39.9,116.3,0,10,0,2024-01-01\r",
        "abc,116.3,0,10,0,2024-01-01,00:00:00\r",
        "nan,nan,0,0,0,2024-01-01,00:00:00\r",
        "91.0,116.3,0,10,0,2024-01-01,00:00:00\r",
        "39.9,116.3,0,10,0,2024/01/01,00:00:00\r",
        "39.9,116.3,0,10,0,2024-01-01,00:00:00,extra\r",
        "  39.9, 116.3,0,10,0,2024-01-01,00:00:01  \r",
        "﻿39.9,116.3,0,10.5,0,2024-01-01,00:00:02",
        "",
        "1.5d,116.3,0,10,0,2024-01-01,00:00:00",
    ]
    rows = [("000001", "f.plt", i, h) for i, h in enumerate(HEADER)]
    rows += [("000001", "f.plt", 6 + i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, TRACK_LINE)
    parsed = {r["line_no"]: r for r in AR.parse_fix_lines(df).collect()}
    assert len(parsed) == len(lines)
    ok = sorted(n - 6 for n, r in parsed.items() if r["ok"])
    assert ok == [0, 7, 8]
    assert parsed[14]["altitude"] == 10 and parsed[13]["timestamp"] == 1704067201
    assert all(r["latitude"] is None for r in parsed.values() if not r["ok"])
    fixes, rejects = AR.archive_fixes(df)
    assert fixes.count() + rejects.count() == len(lines)


def test_device_ids_and_order(spark):
    rows = [(d, f, n, "x") for d in ["010", "002", "0003"] for f in ["b.plt", "a.plt"] for n in [6, 7, 8]]
    df = spark.createDataFrame(rows, TRACK_LINE)
    ids = {r["device_dir"]: r["id"] for r in AR.assign_device_ids(df).collect()}
    assert ids == {"0003": 1, "002": 2, "010": 3}
    stable = {r["device_dir"]: r["id"] for r in AR.device_id_from_path(df).collect()}
    assert stable == {"0003": 3, "002": 2, "010": 10}
    seq = {(r["device_dir"], r["file_name"], r["line_no"]): r["seq"] for r in AR.recording_order(df).collect()}
    assert seq[("010", "a.plt", 6)] == 1 and seq[("010", "b.plt", 8)] == 6


def test_replay_records_decode_back(spark, scratch):
    _archive(scratch)
    recs = replay_records(read_trajectory_files(spark, scratch), utc_literal("2024-03-01 00:00:00"), schema_id=1)
    recs = recs.selectExpr("key", "value", "timestamp", "0 AS partition", "CAST(monotonically_increasing_id() AS BIGINT) AS offset")
    dec = decode_fix_records(recs, schema_id=1).collect()
    assert all(r["ok"] for r in dec) and len(dec) == 4
    assert sorted(ms_of(r["event"]) - 1709251200000 for r in dec) == [0, 0, 5000, 905000]


def test_long_files_split_into_blocks(spark, small_dir, monkeypatch):
    """With blocks of a few lines, every file spans many scan buckets; results must not change."""
    from proxigrid.plans import archive as jobs
    from support import assert_same, duck

    monkeypatch.setattr(AR, "LINES_PER_BLOCK", 7)
    con = duck(small_dir)
    assert_same(jobs.recording_order_job(spark, small_dir), con, jobs.RECORDING_ORDER_SQL)
    assert_same(jobs.rebase_timeline_job(spark, small_dir), con, jobs.REBASE_TIMELINE_SQL)
    assert_same(jobs.archive_quality_report_job(spark, small_dir), con, jobs.ARCHIVE_QUALITY_REPORT_SQL)


def test_recorded_times_in_a_zone(spark):
    text = spark.createDataFrame([("2024-01-15", "08:00:00"), ("2024-07-15", "08:00:00"), ("2024-07-15", "8")], "d string, t string")
    seconds = lambda zone: [r[0] for r in text.select(AR.recorded_seconds(F.col("d"), F.col("t"), zone)).collect()]
    utc = [1705305600, 1721030400, None]
    assert seconds("UTC") == utc
    # One hour ahead in winter, two in summer.
    assert seconds("Europe/Berlin") == [utc[0] - 3600, utc[1] - 7200, None]
