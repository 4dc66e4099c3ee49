"""Lasting tables after late, corrected, repeated and interrupted deliveries, against a full recomputation."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from proxigrid.operators.fixes import latest_fixes
from proxigrid.plans import maintenance
from proxigrid.plans.maintenance import load_fixes, open_fix_table
from proxigrid.schemas import FIX
from support import at_ms, fixes

BASE = 1_709_251_200  # 2024-03-01 00:00 UTC


def rows_of(df):
    return Counter(map(str, df.collect()))


def contacts_of(df):
    return rows_of(df.select("id", "nearby", "timestamp"))


def made_up_deliveries():
    """Invented fixes of 12 devices around one place over four hours; later deliveries bring gaps, corrections and odd rows."""
    rng = random.Random(5)
    step = lambda: rng.randrange(8) * 0.0002
    fix = lambda i, t, late=0: (i, t, 40 + step(), 116 + step(), rng.randrange(50), at_ms(1000 * (t + late)))
    all_fixes = [fix(rng.randrange(12), BASE + rng.randrange(4 * 3600)) for _ in range(500)]
    first, late = all_fixes[:400], all_fixes[400:]
    corrected = [fix(i, t, late=rng.choice([0, 1, 3700])) for i, t, *_ in rng.sample(first, 40)]
    odd = [(None, BASE, 40.0, 116.0, 1, at_ms(1000 * BASE)), (1, None, 40.0, 116.0, 1, at_ms(1000 * BASE)), (2, BASE, 40.0, 116.0, 1, None),
           (3, BASE + 1, float("nan"), 116.0, None, at_ms(1000 * BASE)), (4, BASE, 40.0, 116.0, 1, at_ms(1000 * (BASE + 366 * 86400)))]
    return [first, late + late[:10] + odd, corrected + odd]


def test_only_changed_hours_are_rewritten(spark, scratch):
    fix = lambda i, t, event: (i, BASE + t, 40.0, 116.0, 0, at_ms(1000 * (BASE + event)))
    load = lambda *rows: {(r.hour.hour, r.added, r.removed, r.fixes) for r in load_fixes(spark, scratch, spark.createDataFrame(list(rows), FIX)).collect()}
    folders = lambda: {r.hour: r.folder for r in open_fix_table(spark, scratch).hours.collect()}
    assert load(fix(1, 0, 0), fix(2, 0, 0), fix(1, 3600, 3600), fix(1, 7200, 7200)) == {(0, 2, 0, 2), (1, 1, 0, 1), (2, 1, 0, 1)}
    before = folders()
    # a newer version moves a fix from the second hour to the third
    assert load(fix(1, 3600, 7300), fix(1, 0, 0)) == {(1, 0, 1, 0), (2, 1, 0, 2)}
    after = folders()
    assert [hour - min(before) for hour in before if before[hour] != after[hour]] == [1, 2]
    assert load(fix(1, 3600, 7300), fix(1, 0, 0)) == set()
    assert folders() == after


def test_following_one_fix_opens_only_the_hours_that_may_hold_it(spark, scratch):
    rows = [(1, BASE + 3600 * h, 40.0, 116.0, 0, at_ms(1000 * (BASE + 3600 * h))) for h in range(6)]
    load_fixes(spark, scratch, spark.createDataFrame(rows, FIX))
    found = open_fix_table(spark, scratch).find(spark.createDataFrame(rows[4:5], FIX))
    assert found.count() == 1
    assert len({f.split("/hour=")[1].split("/")[0] for f in found.inputFiles() if "/hour=" in f}) == 1


def test_hourly_loads_add_up_to_the_current_fixes(spark, small_dir):
    report = maintenance.load_fixes_hourly_job(spark, small_dir)
    held = latest_fixes(spark.read.parquet(f"{small_dir}/fix_log.parquet")).groupBy(F.date_trunc("hour", "event").alias("hour")).count()
    total = report.groupBy("hour").agg((F.sum("added") - F.sum("removed")).alias("count")).where("count > 0")
    assert rows_of(total) == rows_of(held)


def test_an_hourly_load_opens_no_other_hours_files(spark, scratch, monkeypatch):
    opened = []

    def record(spark, path, arrived):
        opened.append(set(arrived.inputFiles()))
        return spark.createDataFrame([], "hour timestamp, added long, removed long, fixes long")

    monkeypatch.setattr(maintenance, "load_fixes", record)
    fixes(spark, [(device, 1.0, 1.0, hour * 3600 + device) for device in range(5) for hour in range(3)]).write.parquet(f"{scratch}/fix_log.parquet")
    maintenance.load_fixes_hourly_job(spark, scratch)
    assert len(opened) == 3
    assert sum(map(len, opened)) == len(set().union(*opened))
