"""The raw trip archive: data lines, parsing, device ids, recording order, replay timeline.

Each trip file has six header lines, then data lines
`lat,lon,flag,altitude_feet,days,yyyy-MM-dd,HH:mm:ss`.  Bad lines are kept
apart as rejects instead of stopping the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from proxigrid.config import DEFAULTS
from proxigrid.functions.timecols import from_micros, micros, US_PER_SECOND
from proxigrid.operators.ordering import bucketed_lag, bucketed_row_number, bucketed_running_gaps, dense_ids

HEADER_LINES = 6
# Ordered scans over a device's lines run per (file, block of line numbers),
# so a single very long file is still spread over several tasks.
LINES_PER_BLOCK = 100_000
# White space stripped around a line and around each field: space, tab, LF,
# vertical tab, form feed, CR and the byte-order mark.
_STRIP_CHARS = " \t\n\x0b\x0c\r\ufeff"
# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss Z"
EARTH_RADIUS_M = 6_371_000


def strip_text(c: Column) -> Column:
    return F.btrim(c, F.lit(_STRIP_CHARS))


def parse_number(c: Column) -> Column:
    """A double if the text is a plain number, else null."""
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def recorded_seconds(date: Column, time: Column, zone: str = "UTC") -> Column:
    """Epoch seconds of 'yyyy-MM-dd' and 'HH:mm:ss' in a time zone (null when malformed)."""
    ts = F.try_to_timestamp(F.concat(date, F.lit(" "), time, F.lit(" +0000")), F.lit(_TIME_PATTERN))
    return F.unix_seconds(F.to_utc_timestamp(ts, zone))


def data_lines(lines: DataFrame) -> DataFrame:
    """Rows of the archive past the six header lines, unchanged."""
    return lines.where(F.col("line_no") >= F.lit(HEADER_LINES))


def parse_fix_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each data line with ok and its typed fields (null unless ok).

    ok: exactly 7 comma-separated fields; finite latitude and longitude within
    +-90 and +-180; a numeric altitude (rounded half to even); a valid
    'yyyy-MM-dd HH:mm:ss' date and time, recorded in the given zone.
    """
    d = data_lines(lines)
    fields = F.transform(F.split(strip_text(F.col("line")), ",", -1), lambda s: strip_text(s))
    d = d.withColumn("_f", fields)
    lat = parse_number(F.get(F.col("_f"), 0))
    lon = parse_number(F.get(F.col("_f"), 1))
    alt = F.bround(parse_number(F.get(F.col("_f"), 3))).try_cast("int")
    secs = recorded_seconds(F.get(F.col("_f"), 5), F.get(F.col("_f"), 6), zone)
    d = d.select(
        "device_dir", "file_name", "line_no", "line", F.size("_f").alias("_n"),
        lat.alias("_lat"), lon.alias("_lon"), alt.alias("_alt"), secs.alias("_ts"),
    )
    ok = (
        (F.col("_n") == 7)
        & (F.abs("_lat") <= 90.0)
        & (F.abs("_lon") <= 180.0)
        & F.col("_alt").isNotNull()
        & F.col("_ts").isNotNull()
    )
    d = d.withColumn("ok", F.coalesce(ok, F.lit(False)))
    def keep(c: str) -> Column:
        return F.when(F.col("ok"), F.col(c))

    return d.select(
        "device_dir", "file_name", "line_no", "line", "ok",
        keep("_lat").alias("latitude"), keep("_lon").alias("longitude"),
        keep("_alt").alias("altitude"), keep("_ts").alias("timestamp"),
    )


def assign_device_ids(lines: DataFrame) -> DataFrame:
    """(device_dir, id): directories numbered from 1 in ascending binary text order."""
    return dense_ids(lines, "device_dir", "id")


def device_id_from_path(lines: DataFrame) -> DataFrame:
    """(device_dir, id): the directory's integer value when it is all ASCII digits and fits 64 bits."""
    d = lines.select("device_dir").distinct()
    return d.select("device_dir", F.when(F.col("device_dir").rlike(r"\A[0-9]+\z"), F.col("device_dir").try_cast("long")).alias("id"))


def line_block(file_name: str = "file_name", line_no: str = "line_no") -> Column:
    """Scan bucket that follows (file_name, line_no) order: the file and a block of its lines."""
    return F.struct(F.col(file_name).alias("f"), F.floor(F.col(line_no) / F.lit(LINES_PER_BLOCK)).alias("b"))


def recording_order(lines: DataFrame) -> DataFrame:
    """Data lines of each device numbered from 1 by (file_name, line_no)."""
    d = data_lines(lines).select("device_dir", "file_name", "line_no")
    return bucketed_row_number(d, ["device_dir"], line_block(), [F.col("line_no")], "seq")


def rebase_timeline(good: DataFrame, start: Column, cap_seconds: int = DEFAULTS.replay_gap_cap_seconds,
                    key: str = "device_dir") -> DataFrame:
    """Replay times: each device starts at `start`; later lines add the recorded gap, capped, never negative.

    good: parsed good lines with file_name, line_no and timestamp (epoch seconds).
    Adds column event.
    """
    blocked = good.withColumn("_blk", line_block())
    off = bucketed_running_gaps(blocked, [key], "_blk", "line_no", "timestamp", cap_seconds, "_off")
    return off.withColumn("event", from_micros(micros(start) + F.col("_off") * F.lit(US_PER_SECOND))).drop("_off", "_blk")


def archive_fixes(lines: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(fixes, rejects) of the archive.

    fixes: id, file_name, line_no, timestamp, latitude, longitude, altitude,
    with ids numbered over all directories.  rejects: device_dir, file_name,
    line_no, text of every data line that is not a fix.  `parsed` may pass in
    parse_fix_lines(lines) already computed (for example written once).
    """
    parsed = parsed if parsed is not None else parse_fix_lines(lines)
    ids = assign_device_ids(lines)
    fixes = parsed.where("ok").join(ids, "device_dir").select(
        "id", "device_dir", "file_name", "line_no", "timestamp", "latitude", "longitude", "altitude"
    )
    rejects = parsed.where(~F.col("ok")).select("device_dir", "file_name", "line_no", F.col("line").alias("text"))
    return fixes, rejects


def archive_quality_report(lines: DataFrame) -> DataFrame:
    """Per device directory: files, data lines, good and bad lines, sentinel altitudes, repeated lines."""
    parsed = parse_fix_lines(lines).withColumn("_s", strip_text(F.col("line"))).withColumn("_blk", line_block())
    parsed = bucketed_lag(parsed, ["device_dir", "file_name"], "_blk", "line_no", "_s", "_prev")
    parsed = parsed.withColumn("_rep", F.coalesce(F.col("_s") == F.col("_prev"), F.lit(False)))
    per = parsed.groupBy("device_dir").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("ok"), 1)).alias("good_lines"),
        F.count(F.when(F.col("ok") & (F.col("altitude") == -777), 1)).alias("sentinel_altitude"),
        F.count(F.when(F.col("_rep"), 1)).alias("repeated_lines"),
    )
    files = lines.groupBy("device_dir").agg(F.countDistinct("file_name").alias("files"))
    return files.join(per, "device_dir", "left").select(
        "device_dir",
        "files",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("good_lines", F.lit(0)).alias("good_lines"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("good_lines", F.lit(0))).alias("bad_lines"),
        F.coalesce("sentinel_altitude", F.lit(0)).alias("sentinel_altitude"),
        F.coalesce("repeated_lines", F.lit(0)).alias("repeated_lines"),
    )


def great_circle_m(a: Column, b: Column) -> Column:
    """Metres between two points with latitude and longitude in degrees (haversine; null if either is)."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    half = lambda x: F.pow(F.sin(x / 2), 2)
    h = half(lat_b - lat_a) + F.cos(lat_a) * F.cos(lat_b) * half(F.radians(b["longitude"] - a["longitude"]))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def trip_summary(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per trip file with a good line: first and last recorded time, good lines, and the distance covered.

    Times are read in the recorder's zone.  Lines at exactly 0,0 hold no reading and count for
    everything but the distance.  Lines are scanned in blocks; the steps between blocks come from each
    block's first and last point.
    """
    trip = ["device_dir", "file_name"]
    read = (F.col("latitude") != 0) | (F.col("longitude") != 0)
    good = parse_fix_lines(lines, zone).where("ok").select(
        *trip, "line_no", "timestamp", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block"),
        F.when(read, F.struct("latitude", "longitude")).alias("point"))
    before = Window.partitionBy(*trip, "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    steps = good.withColumn("step", great_circle_m(F.last("point", ignorenulls=True).over(before), F.col("point")))
    at = F.when(F.col("point").isNotNull(), F.col("line_no"))
    blocks = steps.groupBy(*trip, "block").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("fixes"),
        F.sum("step").alias("inside"), F.min_by("point", at).alias("first"), F.max_by("point", at).alias("last"))
    earlier = Window.partitionBy(*trip).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("edge", great_circle_m(F.last("last", ignorenulls=True).over(earlier), F.col("first")))
    metres = F.coalesce("inside", F.lit(0.0)) + F.coalesce("edge", F.lit(0.0))
    return blocks.groupBy(*trip).agg(
        F.timestamp_seconds(F.min("started")).alias("started_at"), F.timestamp_seconds(F.max("ended")).alias("ended_at"),
        F.sum("fixes").alias("fixes"), F.sum(metres).alias("distance_m"))
