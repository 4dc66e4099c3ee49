"""Hand-built cases of the exposure, reconciliation, dwell and trip reports."""

from __future__ import annotations

import os

import pytest

from proxigrid.operators.analytics import contact_duration_daily, reconcile_contacts
from proxigrid.operators.archive import trip_summary
from proxigrid.operators.dwell import vertex_dwell
from proxigrid.plans.archive import TRIP_SUMMARY_SQL, archive_trip_summary_job
from proxigrid.schemas import TRACK_LINE
from support import contacts, duck, fixes, ms_of

DAY = 86_400_000


def test_touching_contacts_count_once_and_midnight_divides(spark):
    end = 150_000 - 1
    log = contacts(spark, [(1, 2, end, 0), (2, 1, end, 5), (2, 1, 2 * end + 1, 0), (3, 3, end, 0), (5, 4, DAY + 49_999, 0)])
    got = {(r.u, r.v, str(r.day)): r.covered_ms for r in contact_duration_daily(log).collect()}
    assert got == {(1, 2, "1970-01-01"): 300_000, (4, 5, "1970-01-01"): 100_000, (4, 5, "1970-01-02"): 50_000}


def test_only_differences_are_reported(spark):
    expected = contacts(spark, [(1, 2, 10, 0), (2, 1, 10, 0), (1, 3, 10, 0), (1, 3, 10, 0)])
    recorded = contacts(spark, [(1, 2, 10, 7), (1, 2, 10, 8), (2, 1, 10, 0), (4, 4, 10, 0)])
    got = {(r.id, r.nearby, r.status) for r in reconcile_contacts(expected, recorded).collect()}
    assert got == {(1, 3, "missing"), (4, 4, "unsupported")}
    assert reconcile_contacts(expected, expected).count() == 0


def test_dwell_needs_a_shared_corner_and_a_short_gap(spark):
    night = DAY // 1000
    log = fixes(spark, [(1, 10.0, 10.0, night - 60), (1, 10.0, 10.0, night + 40), (1, 10.0, 10.0, night + 400), (2, 10.0, 10.0, night + 5), (2, 20.0, 10.0, night + 65)])
    rows = vertex_dwell(log).collect()
    there = {(str(r.day), r.devices, r.dwell_ms) for r in rows if r.vx < 60_000}
    assert there == {("1970-01-01", 1, 60_000), ("1970-01-02", 2, 40_000)}
    assert {(r.devices, r.dwell_ms) for r in rows if r.vx > 60_000} == {(1, 0)}


def test_trip_times_follow_the_zone_and_distance_skips_empty_readings(spark):
    line = lambda lat, lon, day, time: f"{lat},{lon},0,10,0,{day},{time}\r"
    texts = [line(0, 1, "2019-03-31", "02:30:00"), line(0, 0, "2019-03-31", "12:00:00"), "junk", line(0, 2, "2019-07-01", "12:00:00")]
    lines = spark.createDataFrame([("1", "a.plt", 99_997 + i, t) for i, t in enumerate(texts)] + [("1", "bad.plt", 6, "junk")], TRACK_LINE)
    [trip] = trip_summary(lines, "Europe/Paris").collect()
    assert (ms_of(trip.started_at), ms_of(trip.ended_at), trip.fixes) == (1_553_995_800_000, 1_561_975_200_000, 3)
    assert trip.distance_m == pytest.approx(111_194.93, abs=0.01)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trips_equal_their_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such table copies")
    want = {(a, b): (ms_of(s), ms_of(e), n, pytest.approx(m)) for a, b, s, e, n, m in duck(path).execute(TRIP_SUMMARY_SQL).fetchall()}
    got = {(r.device_dir, r.file_name): (ms_of(r.started_at), ms_of(r.ended_at), r.fixes, r.distance_m) for r in archive_trip_summary_job(spark, path).collect()}
    assert got == want
