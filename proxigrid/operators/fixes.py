"""Operators on the fix table: validity, upsert view, grid placement, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.grid import cover_axis, grid_x, grid_y, valid_position
from proxigrid.functions.timecols import (
    US_PER_MS,
    US_PER_SECOND,
    from_micros,
    micros,
    slot_of,
    truncate_ts,
    window_end_us,
    window_ends,
)
from proxigrid.schemas import FIX_COLUMNS


def conform_fixes(fixes: DataFrame) -> DataFrame:
    """Keep fixes whose six fields are present and whose position is a real coordinate.

    Position 0,0 and the altitude sentinel -777 are valid values and stay.
    Repeated rows stay repeated.
    """
    present = F.lit(True)
    for c in FIX_COLUMNS:
        present = present & F.col(c).isNotNull()
    return fixes.select(*FIX_COLUMNS).where(present & valid_position())


def valid_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes with a finite position inside the coordinate ranges (other columns as they are)."""
    return fixes.where(valid_position())


def distinct_fixes(fixes: DataFrame) -> DataFrame:
    """Drop rows repeated in all six fields (Spark groups NaN with NaN)."""
    return fixes.select(*FIX_COLUMNS).distinct()


def latest_fixes(log: DataFrame) -> DataFrame:
    """Upsert view of the fix log on (id, timestamp).

    The row with the greatest event wins; ties go to the greatest altitude,
    then latitude, then longitude (NaN ranks above every number).  max() over
    a struct is algebraic, so Spark combines map-side before the shuffle and a
    hot key never gathers its raw rows in one place.
    """
    best = F.max(F.struct("event", "altitude", "latitude", "longitude")).alias("best")
    return log.groupBy("id", "timestamp").agg(best).select(
        "id",
        "timestamp",
        F.col("best.latitude").alias("latitude"),
        F.col("best.longitude").alias("longitude"),
        F.col("best.altitude").alias("altitude"),
        F.col("best.event").alias("event"),
    )


def current_valid_fixes(log: DataFrame) -> DataFrame:
    """Upsert first, then the position filter (a filter before the upsert
    would let a replaced row come back)."""
    return valid_fixes(latest_fixes(log))


def grid_coordinates(fixes: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Valid fixes with their grid coordinates gx, gy (repeats kept)."""
    return valid_fixes(fixes).select(
        "id", "timestamp", "event", grid_x("latitude", cfg).alias("gx"), grid_y("longitude", cfg).alias("gy")
    )


def cover_vertices(fixes: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """One row per valid fix and distinct corner (vx, vy) of its grid square: 4, 2 or 1."""
    g = grid_coordinates(fixes, cfg)
    return (
        g.withColumn("vx", F.explode(cover_axis("gx")))
        .withColumn("vy", F.explode(cover_axis("gy")))
        .select("id", "timestamp", "event", "vx", "vy")
    )


def sliding_window_labels(fixes: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Each fix with each window holding its event (two at the defaults) and the label end - 1 ms."""
    w = fixes.select("id", "timestamp", "event", F.explode(window_ends(slot_of(micros("event"), cfg), cfg)).alias("w"))
    end = window_end_us("w", cfg)
    return w.select(
        "id",
        "timestamp",
        "event",
        from_micros(end - F.lit(cfg.window_us)).alias("window_start"),
        from_micros(end).alias("window_end"),
        from_micros(end - F.lit(US_PER_MS)).alias("label"),
    )


def retain_recent(fixes: DataFrame, as_of, ttl_seconds: int = DEFAULTS.retention_seconds) -> DataFrame:
    """Rows whose event is at most ttl before as_of, as topic retention keeps them.

    Rows after as_of are kept.  A simple lower bound on event, so it reaches
    the Parquet scan as a pushed filter; a log with an event_hour column, as
    ingest writes it, is also pruned by partition.
    """
    bound = as_of - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    kept = fixes.where(F.col("event") >= bound)
    return kept.where(F.col("event_hour") >= truncate_ts(bound, 3600 * US_PER_SECOND)) if "event_hour" in fixes.columns else kept
