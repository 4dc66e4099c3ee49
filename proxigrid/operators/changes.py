"""What a delivery of fixes changes: which current fixes, and through them which contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.timecols import from_micros, micros, slot_of, window_end_us, window_ends, window_label, US_PER_MS, floor_div
from proxigrid.operators.contacts import fix_cells, in_near_tiles, in_own_tile, mirror
from proxigrid.operators.fixes import valid_fixes
from proxigrid.schemas import CONTACT_COLUMNS, FIX_COLUMNS


def changed_fixes(arrived: DataFrame, held: DataFrame) -> DataFrame:
    """Fix versions that become current (removed = false) or stop being so (removed = true).

    held has the current fixes with the keys of those that arrived.  The rules are those of latest_fixes, so a
    delivery that repeats rows, or brings older versions, changes nothing.
    """
    value = F.struct("event", "altitude", "latitude", "longitude")
    rows = arrived.select(*FIX_COLUMNS, F.lit(False).alias("held")).unionByName(held.select(*FIX_COLUMNS, F.lit(True).alias("held")))
    versions = rows.groupBy("id", "timestamp").agg(F.max(value).alias("now"), F.max(F.when(F.col("held"), value)).alias("before"))
    versions = versions.where(~F.col("now").eqNullSafe(F.col("before")))
    both = F.array(F.struct(F.lit(False).alias("removed"), F.col("now").alias("fix")), F.struct(F.lit(True).alias("removed"), F.col("before").alias("fix")))
    changes = versions.select("id", "timestamp", F.inline(both)).where("fix is not null")
    return changes.select(*[c if c in ("id", "timestamp") else f"fix.{c}" for c in FIX_COLUMNS], "removed")


def touched_windows(changes: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """(id, w): the devices whose valid fixes change, with the windows that hold these."""
    return valid_fixes(changes).select("id", F.explode(window_ends(slot_of(micros("event"), cfg), cfg)).alias("w")).distinct()


def changed_contacts(touched: DataFrame, fixes: DataFrame, contacts: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Contacts to add to a table (removed = false) or to withdraw from it (removed = true), in both directions.

    Only pairs with a device and window in touched are looked at: no other contact can have changed.  fixes are
    the current ones of at least these windows, contacts the stored ones.  A contact that stays keeps its event.
    """
    slots = touched.select(F.explode(F.sequence(F.col("w") - cfg.windows_per_fix, F.col("w") - 1)).alias("slot")).distinct()
    near = fixes.withColumn("slot", slot_of(micros("event"), cfg)).join(slots, "slot", "left_semi")
    cell = ["id", "fx", "cx", "fy", "cy"]
    rows = fix_cells(near, cfg).withColumn("w", F.explode(window_ends("slot", cfg))).groupBy("w", *cell).agg(F.min("e").alias("e"))
    a, b = in_own_tile(rows.join(touched, ["id", "w"], "left_semi")), in_near_tiles(rows)
    a, b = (side.select("w", "tx", "ty", *[F.col(c).alias(f"{c}_{name}") for c in (*cell, "e")]) for side, name in ((a, "a"), (b, "b")))
    meet = ((F.col("fx_a") <= F.col("cx_b")) & (F.col("fx_b") <= F.col("cx_a"))
            & (F.col("fy_a") <= F.col("cy_b")) & (F.col("fy_b") <= F.col("cy_a")))
    found = a.join(b, ["w", "tx", "ty"]).where((F.col("id_a") != F.col("id_b")) & meet)
    found = found.select(F.least("id_a", "id_b").alias("u"), F.greatest("id_a", "id_b").alias("v"), window_label("w", cfg).alias("timestamp"),
                         from_micros(F.greatest("e_a", "e_b")).alias("event"), F.lit(False).alias("stored"))

    # Both directions are stored, so looking at id alone finds every pair.
    labels = touched.select("id", window_label("w", cfg).alias("timestamp"))
    stored = contacts.join(labels, ["id", "timestamp"], "left_semi").select(
        F.least("id", "nearby").alias("u"), F.greatest("id", "nearby").alias("v"), "timestamp", "event", F.lit(True).alias("stored"))
    pairs = found.unionByName(stored).groupBy("u", "v", "timestamp").agg(
        F.min("event").alias("event"), F.bool_and("stored").alias("removed"), F.bool_or("stored").alias("stored"))
    return mirror(pairs.where("removed or not stored"), extra=["timestamp", "event", "removed"]).select(*CONTACT_COLUMNS, "removed")


def hours_of_windows(touched: DataFrame, unit_us: int, cfg: ProximityConfig = DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """The hours in which fixes of these windows lie, and those in which their labels do (units of unit_us since 1970)."""
    end = window_end_us("w", cfg)
    windows = touched.select("w").distinct()
    first, last = floor_div(end - F.lit(cfg.window_us), unit_us), floor_div(end - F.lit(1), unit_us)
    return (windows.select(F.explode(F.sequence(first, last)).alias("hour")).distinct(),
            windows.select(floor_div(end - F.lit(US_PER_MS), unit_us).alias("hour")).distinct())
