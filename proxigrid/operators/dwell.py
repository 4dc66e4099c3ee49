"""How long devices stay at grid corners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.grid import cover_axis, grid_x, grid_y
from proxigrid.functions.timecols import floor_div, floor_to, micros, US_PER_DAY, US_PER_MS
from proxigrid.operators.fixes import current_valid_fixes
from proxigrid.operators.ordering import bucketed_lag


def vertex_dwell(log: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Per UTC day and grid corner: distinct devices there and their total dwell time (day, vx, vy, devices, dwell_ms).

    Between two successive fixes of a track segment a device dwells at every corner that both
    cover; time across midnight is divided.  A corner with fixes but no such time has dwell 0.  Rows are
    reduced per device before they are per corner, so a crowded corner is combined before each shuffle.
    """
    fixes = current_valid_fixes(log).select(
        "id", F.struct("event", "timestamp").alias("order"), micros("event").alias("e"),
        cover_axis(grid_x("latitude", cfg)).alias("xs"), cover_axis(grid_y("longitude", cfg)).alias("ys"))
    fixes = fixes.withColumn("bucket", floor_to("e", cfg.scan_bucket_us)).withColumn("here", F.struct("e", "xs", "ys"))
    fixes = bucketed_lag(fixes, ["id"], "bucket", "order", "here", "before")
    corners = fixes.select("id", "e", "before", F.explode("xs").alias("vx"), "ys").withColumn("vy", F.explode("ys"))
    stayed = (
        (F.col("e") - F.col("before.e") <= cfg.track_gap_us)
        & F.array_contains("before.xs", F.col("vx")) & F.array_contains("before.ys", F.col("vy"))
    )
    corners = corners.withColumn("since", F.when(stayed, F.col("before.e")).otherwise(F.col("e")))
    # a segment's gaps are shorter than a day, so at most one midnight lies between two fixes
    day, midnight = floor_div("e", US_PER_DAY), floor_to("e", US_PER_DAY)
    today = F.struct(day.alias("d"), (F.col("e") - F.greatest("since", midnight)).alias("us"))
    eve = F.struct((day - 1).alias("d"), (midnight - F.col("since")).alias("us"))
    parts = F.when(F.col("since") < midnight, F.array(today, eve)).otherwise(F.array(today))
    stays = corners.select("id", "vx", "vy", F.inline(parts))
    each = stays.groupBy("d", "vx", "vy", "id").agg(F.sum("us").alias("us"))
    return each.groupBy("d", "vx", "vy").agg(F.count(F.lit(1)).alias("devices"), F.sum("us").alias("us")).select(
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "vx", "vy", "devices", floor_div("us", US_PER_MS).alias("dwell_ms"))
