"""Archive jobs: from raw trip lines to typed fixes, ids, replay timeline and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS
from proxigrid.functions.timecols import utc_literal
from proxigrid.operators import archive as AR
from proxigrid.plans.sql_fragments import ts
from proxigrid.plans.storage import materialize, new_work_dir, write_table
from proxigrid.sources import wire
from proxigrid.sources.tables import read_track_lines

FIX_ARCHIVE_COLUMNS = ["id", "file_name", "line_no", "timestamp", "latitude", "longitude", "altitude"]


def read_trajectory_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every trip file, header lines skipped."""
    return AR.data_lines(read_track_lines(spark, data_dir))


def parse_fix_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive data lines parsed into typed fields, with a flag for lines that do not parse."""
    return AR.parse_fix_lines(read_track_lines(spark, data_dir)).drop("line")


def assign_device_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive device directories numbered from 1 in text order."""
    return AR.assign_device_ids(read_track_lines(spark, data_dir))


def device_id_from_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable device id from each directory name."""
    return AR.device_id_from_path(read_track_lines(spark, data_dir))


def recording_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's archive data lines numbered in recording order."""
    return AR.recording_order(read_track_lines(spark, data_dir))


def parsed_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Parse the archive once into a typed table under the shared folder.

    The ordered scans that follow read their input in two branches (rows and
    per-file summaries); reading a written table makes that a cheap columnar
    re-read instead of a second pass of text parsing, and cuts the lineage.
    """
    return materialize(spark, AR.parse_fix_lines(lines).drop("line"), "parsed_lines")


def rebase_timeline_job(spark: SparkSession, data_dir: str, start: str = "2024-03-01 00:00:00",
                        cap_seconds: int = DEFAULTS.replay_gap_cap_seconds) -> DataFrame:
    """Archived good lines on one replay timeline from a start time, idle gaps capped at 15 minutes."""
    good = parsed_lines(spark, read_track_lines(spark, data_dir)).where("ok")
    return AR.rebase_timeline(good, utc_literal(start), cap_seconds).select(
        "device_dir", "file_name", "line_no", "timestamp", "event"
    )


def archive_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive device: files, data lines, good and bad lines, sentinel altitudes, repeats."""
    return AR.archive_quality_report(read_track_lines(spark, data_dir))


def archive_trip_summary_job(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """One row per archived trip: start and end by the recorder's clock, fixes and distance."""
    return AR.trip_summary(read_track_lines(spark, data_dir), zone)


def load_track_archive(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the archive's fixes, rejects and per-device reject counts under out_dir.

    Tables: fixes/ (partitioned by nothing, sorted by id and time), rejects/
    and reject_counts/.  Returns the fixes as read back.
    """
    fixes, rejects = AR.archive_fixes(lines, materialize(spark, AR.parse_fix_lines(lines), "parsed_lines"))
    write_table(fixes.select(*FIX_ARCHIVE_COLUMNS), f"{out_dir}/fixes", sort_by=["id", "file_name", "line_no"])
    write_table(rejects, f"{out_dir}/rejects")
    counts = spark.read.parquet(f"{out_dir}/rejects").groupBy("device_dir").agg(F.count(F.lit(1)).alias("rejects"))
    write_table(counts, f"{out_dir}/reject_counts")
    return spark.read.parquet(f"{out_dir}/fixes")


def load_track_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fixes of the archive with device ids; rejects kept in their own table."""
    return load_track_archive(spark, read_track_lines(spark, data_dir), new_work_dir(spark, "archive"))


def replay_records(lines: DataFrame, start, schema_id: int = 1, cap_seconds: int = DEFAULTS.replay_gap_cap_seconds,
                   parsed: DataFrame | None = None) -> DataFrame:
    """Fix-topic records of the archive replayed on one timeline that starts together for all devices."""
    fixes, _ = AR.archive_fixes(lines, parsed)
    timed = AR.rebase_timeline(fixes, start, cap_seconds, key="id")
    return wire.encode_fixes(timed, schema_id)


def replay_archive_to_topic_job(spark: SparkSession, data_dir: str, start: str = "2024-03-01 00:00:00",
                                schema_id: int = 1) -> DataFrame:
    """Replay the archive into a folder of (key, value, timestamp) fix-topic records."""
    path = new_work_dir(spark, "fix_topic_replay")
    lines = read_track_lines(spark, data_dir)
    parsed = materialize(spark, AR.parse_fix_lines(lines), "parsed_lines")
    write_table(replay_records(lines, utc_literal(start), schema_id, parsed=parsed), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# DuckDB reference SQL (views named after the tables).

_PARSED = r"""
d AS (SELECT device_dir, file_name, line_no, line,
             regexp_replace(line, '^[\s\x{FEFF}\x{0B}]+|[\s\x{FEFF}\x{0B}]+$', '', 'g') AS s
      FROM track_lines WHERE line_no >= 6),
fl AS (SELECT *, list_transform(string_split(s, ','),
                                lambda x: regexp_replace(x, '^[\s\x{FEFF}\x{0B}]+|[\s\x{FEFF}\x{0B}]+$', '', 'g')) AS f FROM d),
num AS (
  SELECT device_dir, file_name, line_no, line, s, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[1] AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END AS lon,
    CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(round_even(TRY_CAST(f[4] AS DOUBLE), 0) AS INTEGER) END AS alt,
    CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(f[7], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN epoch(try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S')) END AS secs
  FROM fl
),
parsed AS (
  SELECT device_dir, file_name, line_no, line, s,
         coalesce(n = 7 AND isfinite(lat) AND isfinite(lon) AND abs(lat) <= 90 AND abs(lon) <= 180
                  AND alt IS NOT NULL AND secs IS NOT NULL, false) AS ok, lat, lon, alt, secs
  FROM num
)"""

READ_TRAJECTORY_LINES_SQL = "SELECT device_dir, file_name, line_no, line FROM track_lines WHERE line_no >= 6"

PARSE_FIX_LINES_SQL = f"""
WITH {_PARSED}
SELECT device_dir, file_name, line_no, ok,
       CASE WHEN ok THEN lat END AS latitude, CASE WHEN ok THEN lon END AS longitude,
       CASE WHEN ok THEN alt END AS altitude, CASE WHEN ok THEN CAST(secs AS BIGINT) END AS timestamp
FROM parsed
"""

ASSIGN_DEVICE_IDS_SQL = """
SELECT device_dir, CAST(dense_rank() OVER (ORDER BY device_dir) AS BIGINT) AS id
FROM (SELECT DISTINCT device_dir FROM track_lines)
"""

DEVICE_ID_FROM_PATH_SQL = """
SELECT device_dir, CASE WHEN regexp_full_match(device_dir, '[0-9]+') THEN TRY_CAST(device_dir AS BIGINT) END AS id
FROM (SELECT DISTINCT device_dir FROM track_lines)
"""

RECORDING_ORDER_SQL = """
SELECT device_dir, file_name, line_no,
       row_number() OVER (PARTITION BY device_dir ORDER BY file_name, line_no) AS seq
FROM track_lines WHERE line_no >= 6
"""

REBASE_TIMELINE_SQL = f"""
WITH {_PARSED},
g AS (SELECT device_dir, file_name, line_no, CAST(secs AS BIGINT) AS ts FROM parsed WHERE ok),
st AS (SELECT *, coalesce(least(900, greatest(0, ts - lag(ts) OVER (PARTITION BY device_dir ORDER BY file_name, line_no))), 0) AS step FROM g)
SELECT device_dir, file_name, line_no, ts AS timestamp,
       {ts("epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00') + 1000000 * sum(step) OVER (PARTITION BY device_dir ORDER BY file_name, line_no ROWS UNBOUNDED PRECEDING)")} AS event
FROM st
"""

ARCHIVE_QUALITY_REPORT_SQL = f"""
WITH {_PARSED},
rep AS (SELECT *, coalesce(s = lag(s) OVER (PARTITION BY device_dir, file_name ORDER BY line_no), false) AS rep FROM parsed),
per AS (
  SELECT device_dir, count(*) AS data_lines, count(*) FILTER (WHERE ok) AS good_lines,
         count(*) FILTER (WHERE ok AND alt = -777) AS sentinel_altitude, count(*) FILTER (WHERE rep) AS repeated_lines
  FROM rep GROUP BY device_dir
),
files AS (SELECT device_dir, count(DISTINCT file_name) AS files FROM track_lines GROUP BY device_dir)
SELECT device_dir, files, coalesce(data_lines, 0) AS data_lines, coalesce(good_lines, 0) AS good_lines,
       coalesce(data_lines, 0) - coalesce(good_lines, 0) AS bad_lines,
       coalesce(sentinel_altitude, 0) AS sentinel_altitude, coalesce(repeated_lines, 0) AS repeated_lines
FROM files LEFT JOIN per USING (device_dir)
"""

LOAD_TRACK_ARCHIVE_SQL = f"""
WITH {_PARSED},
ids AS (SELECT device_dir, dense_rank() OVER (ORDER BY device_dir) AS id FROM (SELECT DISTINCT device_dir FROM track_lines))
SELECT CAST(ids.id AS BIGINT) AS id, file_name, line_no, CAST(secs AS BIGINT) AS timestamp, lat AS latitude,
       lon AS longitude, alt AS altitude
FROM parsed JOIN ids USING (device_dir) WHERE ok
"""

# Distances are sums of doubles, so compare them within a tolerance.
TRIP_SUMMARY_SQL = f"""
WITH {_PARSED},
good AS (SELECT device_dir, file_name, line_no, secs, radians(lat) AS a, radians(lon) AS b, lat = 0 AND lon = 0 AS nothing FROM parsed WHERE ok),
steps AS (
  SELECT device_dir, file_name, a, b, lag(a) OVER w AS pa, lag(b) OVER w AS pb
  FROM good WHERE NOT nothing WINDOW w AS (PARTITION BY device_dir, file_name ORDER BY line_no)
),
far AS (
  SELECT device_dir, file_name, sum(2 * 6371000 * asin(sqrt(least(1, sin((a - pa) / 2) ** 2 + cos(a) * cos(pa) * sin((b - pb) / 2) ** 2)))) AS m
  FROM steps WHERE pa IS NOT NULL GROUP BY device_dir, file_name
)
SELECT device_dir, file_name, {ts('min(secs) * 1000000')} AS started_at, {ts('max(secs) * 1000000')} AS ended_at,
       count(*) AS fixes, coalesce(any_value(m), 0) AS distance_m
FROM good LEFT JOIN far USING (device_dir, file_name) GROUP BY device_dir, file_name
"""
