"""Where live detection works hardest: fix pairs compared and reported at each vertex hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.grid import cover_axis, grid_x, grid_y, min_shared, vertex_hash
from proxigrid.functions.timecols import micros, slot_of, window_ends, window_label
from proxigrid.operators.fixes import conform_fixes, distinct_fixes


def vertex_key_load(fixes: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """One row per window and hash with a compared pair: timestamp, vertex_hash, fixes, compared, reported.

    Two fixes of different devices are compared at every hash that both have, and reported at the smallest one.
    Pairs are counted, not formed: fixes are first counted by device and set of hashes.  Few different sets meet at
    a corner, so the numbers of pairs follow from products of these counts, less the pairs within one device.
    """
    g = distinct_fixes(conform_fixes(fixes)).select(
        "id", slot_of(micros("event"), cfg).alias("slot"), cover_axis(grid_x(cfg=cfg)).alias("xs"), cover_axis(grid_y(cfg=cfg)).alias("ys"))
    g = g.groupBy("id", "slot", "xs", "ys").agg(F.count("*").alias("n"))
    corner = lambda x, y: vertex_hash(F.element_at("xs", x), F.element_at("ys", y), cfg)
    hashes = F.array_sort(F.array_distinct(F.array(*[corner(x, y) for x in (1, -1) for y in (1, -1)])))
    sets = g.select("id", F.explode(window_ends("slot", cfg)).alias("w"), hashes.alias("hashes"), "n")
    at = sets.select("w", F.explode("hashes").alias("h"), "id", "hashes", "n")
    by_device = at.groupBy("w", "h", "id", "hashes").agg(F.sum("n").alias("n"))
    by_set = by_device.groupBy("w", "h", "hashes").agg(F.sum("n").alias("n"))

    def pairs(counts: DataFrame, keys: list[str]) -> DataFrame:
        """Ordered pairs of fixes, all and those whose smallest shared hash this is, added up per window and hash."""
        a, b = (counts.select(*keys, F.col("hashes").alias(f"hashes_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
        product = F.col("n_a") * F.col("n_b")
        return a.join(b, keys).groupBy("w", "h").agg(
            F.sum(product).alias("all"), F.sum(F.when(min_shared("hashes_a", "hashes_b") == F.col("h"), product).otherwise(0)).alias("owned"))

    total = by_set.groupBy("w", "h").agg(F.sum("n").alias("fixes"))
    every, within = pairs(by_set, ["w", "h"]), pairs(by_device, ["w", "h", "id"])
    within = within.select("w", "h", F.col("all").alias("all_within"), F.col("owned").alias("owned_within"))
    half = lambda c: ((F.col(c) - F.col(f"{c}_within")) / 2).cast("long")
    return total.join(every, ["w", "h"]).join(within, ["w", "h"]).select(
        window_label("w", cfg).alias("timestamp"), F.col("h").alias("vertex_hash"), "fixes", half("all").alias("compared"), half("owned").alias("reported"),
    ).where("compared > 0")
