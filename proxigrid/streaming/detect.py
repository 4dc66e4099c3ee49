"""Live contact detection: the grid self-join as a stream-stream join.

Each new fix is matched in the same micro-batch against the fixes stored for
its window and tile of the grid, so a contact is emitted as soon as its second fix
arrives, without waiting for the window to close.  State is bounded by one
watermark of 15 minutes (10 minutes of delay plus 5 of allowed lateness):
the window struct is part of both the join key and the deduplication key,
so state of windows behind the watermark is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.grid import grid_x, grid_y, valid_position
from proxigrid.functions.timecols import micros, window_struct_label
from proxigrid.operators.contacts import TILE_CELLS
from proxigrid.sources.topics import Topic, subscribe
from proxigrid.sources.wire import split_records
from proxigrid.streaming.clock import ahead_of_clock
from proxigrid.streaming.runner import start_file_sink


def with_event_time(fixes: DataFrame, cfg: ProximityConfig = DEFAULTS, clock: Column | None = None) -> DataFrame:
    """Valid fixes with the watermark on event, without those dated ahead of the clock."""
    return fixes.where(valid_position() & ~ahead_of_clock(clock, cfg)).withWatermark("event", f"{cfg.lateness_seconds} seconds")


def _cells(fixes: DataFrame, cfg: ProximityConfig) -> DataFrame:
    """One row for each slide of the windows, device and cell of the grid, passed on when its first fix arrives."""
    g = fixes.select("id", micros("event").alias("e"), F.window("event", f"{cfg.slide_seconds} seconds").alias("slot"),
                     grid_x("latitude", cfg).alias("gx"), grid_y("longitude", cfg).alias("gy"))
    return g.select("slot", "id", "e", F.floor("gx").alias("fx"), F.ceil("gx").alias("cx"), F.floor("gy").alias("fy"),
                    F.ceil("gy").alias("cy")).dropDuplicates(["slot", "id", "fx", "cx", "fy", "cy"])


def live_pairs(fixes: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Undirected contacts (w, u, v, e_us) of a watermarked fix stream, each (w, u, v) once.

    A device's further fixes in a cell are dropped before anything is copied, as the batch job reduces fixes: they
    add no contact, and the state then grows with distinct presences rather than with fixes.

    Fixes meet in tiles of several cells.  One side stands in its own tile, the other in all tiles that hold
    cells next to it, mostly one.  So two fixes meet once, and the join holds a third of the rows that
    copies for every corner would give.
    """
    def tile(cell: Column) -> Column:
        return F.floor(cell / TILE_CELLS)

    w = F.window(F.window_time("slot"), f"{cfg.window_seconds} seconds", f"{cfg.slide_seconds} seconds")
    p = _cells(fixes, cfg).select(w.alias("w"), "id", "fx", "cx", "fy", "cy", "e")
    a = p.select("w", tile(F.col("fx")).alias("tx"), tile(F.col("fy")).alias("ty"),
                 *[F.col(c).alias(f"{c}_a") for c in ("id", "fx", "cx", "fy", "cy", "e")])
    b = p.withColumn("tx", F.explode(F.array_distinct(F.array(tile(F.col("fx") - 1), tile(F.col("cx"))))))
    b = b.withColumn("ty", F.explode(F.array_distinct(F.array(tile(F.col("fy") - 1), tile(F.col("cy"))))))
    b = b.select(*[F.col(c).alias(f"{c}_b") for c in ("w", "tx", "ty", "id", "fx", "cx", "fy", "cy", "e")])
    same_tile = (F.col("w") == F.col("w_b")) & (F.col("tx") == F.col("tx_b")) & (F.col("ty") == F.col("ty_b"))
    near = ((F.col("fx_a") <= F.col("cx_b")) & (F.col("fx_b") <= F.col("cx_a"))
            & (F.col("fy_a") <= F.col("cy_b")) & (F.col("fy_b") <= F.col("cy_a")))
    pairs = a.join(b, same_tile & (F.col("id_a") < F.col("id_b")) & near)
    pairs = pairs.select("w", F.col("id_a").alias("u"), F.col("id_b").alias("v"), F.greatest("e_a", "e_b").alias("e_us"))
    return pairs.dropDuplicates(["w", "u", "v"])


def live_contacts(fixes: DataFrame, cfg: ProximityConfig = DEFAULTS, clock: Column | None = None) -> DataFrame:
    """Directed contacts (id, nearby, timestamp, event) of a fix stream; event is the emission time.

    Fixes dated ahead of the clock take no part; the batch backfill finds their contacts.
    """
    und = live_pairs(with_event_time(fixes, cfg, clock), cfg).select(
        "u", "v", window_struct_label("w").alias("timestamp"), F.current_timestamp().alias("event")
    )
    fwd = F.struct(F.col("u").alias("id"), F.col("v").alias("nearby"), "timestamp", "event")
    back = F.struct(F.col("v").alias("id"), F.col("u").alias("nearby"), "timestamp", "event")
    return und.select(F.inline(F.array(fwd, back)))


def detect_from_topic(spark: SparkSession, topic: Topic, folder: str, trigger: dict | None = None, cfg: ProximityConfig = DEFAULTS,
                      clock: Column | None = None, state_partitions: int | None = None) -> tuple[StreamingQuery, ...]:
    """Detect contacts live over a fix topic of any transport.

    The folder gets the tables contacts, quarantine (records that don't decode) and ahead (fixes dated ahead of the
    clock), and the checkpoints from which a later run goes on.
    """
    good, bad = split_records(subscribe(spark, topic), cfg.fix_schema_id)
    outputs = {"contacts": (live_contacts(good, cfg, clock), state_partitions), "quarantine": (bad, 1),
               "ahead": (good.where(ahead_of_clock(clock, cfg)), 1)}
    return tuple(start_file_sink(rows, f"{folder}/{name}", f"{folder}/checkpoints/{name}", trigger, state_partitions=n)
                 for name, (rows, n) in outputs.items())
