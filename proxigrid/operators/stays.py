"""Stays: where a device stopped, found by a greedy search along each track segment.

Where a search resumes depends on the stay before it, so a track can't simply be cut in pieces.  But only two things can
cross from one time block of a device to the next: nothing, or a stay that goes on, and of that only the grid square of
its first fix matters.  So every block is searched on its own for each square that could come in, one short scan
per device joins the answers of its blocks, and the blocks then report their parts of the true stays.

Whether a stay begins at a fix is known within the shortest stay and one gap after it.  Blocks see that much of what
follows them.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.grid import grid_x, grid_y
from proxigrid.functions.timecols import floor_div, from_micros, micros

#: The corners of a fix's grid square, first and last along each axis.
SQUARE = ["x1", "x2", "y1", "y2"]
#: What one block tells the next about a stay that goes on: its first fix.
FIRST = ["segment", "began", "began_ts", *SQUARE]

_ANSWER = ", ".join(["id long, block long, first_segment int, has_stays boolean, goes_on boolean"]
                    + [f"in_{c} long" for c in SQUARE] + [f"{c} long" for c in FIRST])
_ENTRY = ", ".join(["id long, block long"] + [f"in_{c} long" for c in FIRST])


def _near(square: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Whether grid squares share a corner with the given ones."""
    return (square[..., 0] <= squares[..., 1]) & (squares[..., 0] <= square[..., 1]) & (square[..., 2] <= squares[..., 3]) & (squares[..., 2] <= square[..., 3])


class _Block:
    """One device's fixes of one time block in order, followed by those that decide whether its last fixes begin stays."""

    def __init__(self, rows: pd.DataFrame, shortest: int):
        rows = rows.sort_values(["t", "timestamp"])
        self.rows, self.size = rows, int(rows["own"].sum())
        self.t, self.segment, self.squares = rows["t"].to_numpy(), rows["segment"].to_numpy(), rows[SQUARE].to_numpy()
        self.starts = self._stay_starts(shortest)

    def _stay_starts(self, shortest: int) -> np.ndarray:
        """Fixes from which all following ones are near for long enough."""
        at, found = np.arange(self.size), []
        for step in range(len(self.t)):
            at = at[at + step < len(self.t)]
            then = at + step
            on = (self.segment[then] == self.segment[at]) & _near(self.squares[at], self.squares[then])
            at, then = at[on], then[on]
            enough = self.t[then] - self.t[at] >= shortest
            found.append(at[enough])
            at = at[~enough]
            if not len(at):
                break
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def end(self, place: int, segment: int, square: np.ndarray) -> int:
        """The first fix from `place` on that a stay at that square doesn't hold."""
        on = (self.segment[place:self.size] == segment) & _near(square, self.squares[place:self.size])
        return place + (len(on) if on.all() else int(np.argmin(on)))

    def stays(self, place: int) -> list[tuple[int, int]]:
        """First fix and end of each stay that a search from `place` finds; one that ends with the block may go on."""
        found = []
        while (nth := np.searchsorted(self.starts, place)) < len(self.starts):
            first = int(self.starts[nth])
            place = self.end(first, self.segment[first], self.squares[first])
            found.append((first, place))
        return found

    def open_after(self, place: int) -> tuple:
        """The first fix of the stay that is still open at the end of the block, as FIRST; nulls if there is none."""
        found = self.stays(place)
        if not found or found[-1][1] < self.size:
            return (None,) * len(FIRST)
        first = found[-1][0]
        return int(self.segment[first]), int(self.t[first]), int(self.rows["timestamp"].iloc[first]), *map(int, self.squares[first])


def _squares_near(square: np.ndarray) -> list[tuple[int, ...]]:
    """All squares that share a corner with this one; on a grid line a square has no width."""
    axis = lambda first, last: [(a, b) for a in range(first - 1, last + 1) for b in (a, a + 1) if b >= first]
    return [(*x, *y) for x, y in product(axis(*map(int, square[:2])), axis(*map(int, square[2:])))]


def _answers(shortest: int):
    def answers(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """How the block ends if no stay comes in, and for each square where a stay that comes in makes a difference."""
        block = _Block(rows, shortest)
        columns = [c.split(" ")[0] for c in _ANSWER.split(", ")]
        if not block.size:
            return pd.DataFrame(columns=columns)
        segment = int(block.segment[0])
        head = (*key, segment, len(block.starts) > 0)
        ends = {0: block.open_after(0)}
        out = [(*head, False, *(None,) * len(SQUARE), *ends[0])]
        for square in _squares_near(block.squares[0]):
            place = block.end(0, segment, np.array(square))
            if place < block.size and place not in ends:
                ends[place] = block.open_after(place)
            if place == block.size or ends[place] != ends[0]:
                out.append((*head, place == block.size, *square, *ends.get(place, (None,) * len(FIRST))))
        return pd.DataFrame(out, columns=columns).astype({c: "Int64" for c in columns if c not in ("has_stays", "goes_on")})

    return answers


def _entries(key: tuple, answers: pd.DataFrame) -> pd.DataFrame:
    """For one device, the blocks into which a stay goes on, and that stay's first fix."""
    known: dict[int, dict] = {}
    for row in answers.astype(object).where(answers.notna(), None).to_dict("records"):
        known.setdefault(row["block"], {})[tuple(row[f"in_{c}"] for c in SQUARE)] = row
    out, stay = [], None
    for block in sorted(known):
        plain = known[block][(None,) * len(SQUARE)]
        if stay and stay[0] != plain["first_segment"]:
            stay = None
        if stay:
            out.append((*key, block, *stay))
        answer = known[block].get(stay[-len(SQUARE):], plain) if stay else plain
        if not answer["goes_on"]:
            stay = tuple(answer[c] for c in FIRST) if answer["began"] is not None else None
    return pd.DataFrame(out, columns=[c.split(" ")[0] for c in _ENTRY.split(", ")])


def _parts(shortest: int):
    def parts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """The block's part of each stay."""
        block, place, out = _Block(rows, shortest), 0, []
        entry = rows.iloc[0]
        if entry["enters"]:
            place = block.end(0, entry["in_segment"], entry[[f"in_{c}" for c in SQUARE]].to_numpy(np.int64))
            if place:
                out.append((key[0], entry["in_began"], entry["in_began_ts"], block.t[place - 1], place, None, None))
        for first, end in block.stays(place):
            row = block.rows.iloc[first]
            out.append((key[0], row["t"], row["timestamp"], block.t[end - 1], end - first, row["latitude"], row["longitude"]))
        return pd.DataFrame(out, columns=["id", "began", "began_ts", "until", "fixes", "latitude", "longitude"])

    return parts


def _blocks(segmented: DataFrame, shortest: int, cfg: ProximityConfig) -> DataFrame:
    """Fixes with their time block, and once more for each earlier block that needs them to decide on its last fixes."""
    ahead = shortest + cfg.track_gap_us
    corners = lambda g: (F.floor(g).cast("long"), F.ceil(g).cast("long"))
    squares = [c.alias(name) for name, c in zip(SQUARE, [*corners(grid_x(cfg=cfg)), *corners(grid_y(cfg=cfg))], strict=True)]
    rows = segmented.select("id", "timestamp", micros("event").alias("t"), "latitude", "longitude", "segment", *squares)
    at: Column = floor_div("t", cfg.scan_bucket_us)
    rows = rows.withColumn("home", at).withColumn("block", F.explode(F.sequence(floor_div(F.col("t") - ahead, cfg.scan_bucket_us), at)))
    return rows.withColumn("own", F.col("home") == F.col("block")).drop("home")


def find_stays(segmented: DataFrame, shortest_seconds: int = 300, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """One row per stay: id, arrived, left, fixes, latitude, longitude.

    segmented: current fixes with their track `segment`.  From a segment's first fix on, the longest run of successive fixes
    near the run's first one is a stay if it lasts `shortest_seconds` or more, and the search resumes after it; else
    it resumes at the run's second fix.  The position is that of the first fix.  Near means sharing a grid corner.
    The fixes are read twice, so they should be a written table.
    """
    shortest = shortest_seconds * 1_000_000
    rows = _blocks(segmented, shortest, cfg)
    answers = rows.groupBy("id", "block").applyInPandas(_answers(shortest), _ANSWER)
    entries = answers.groupBy("id").applyInPandas(_entries, _ENTRY).withColumn("enters", F.lit(True))
    busy = answers.where("in_x1 is null").select("id", "block", "has_stays").join(entries, ["id", "block"], "left").where("has_stays or enters")
    busy = busy.select("id", "block", F.coalesce("enters", F.lit(False)).alias("enters"), *[F.coalesce(f"in_{c}", F.lit(0)).alias(f"in_{c}") for c in FIRST])
    parts = rows.join(busy, ["id", "block"]).groupBy("id", "block").applyInPandas(
        _parts(shortest), "id long, began long, began_ts long, until long, fixes long, latitude double, longitude double")
    return parts.groupBy("id", "began", "began_ts").agg(
        F.max("until").alias("until"), F.sum("fixes").alias("fixes"), F.max("latitude").alias("latitude"), F.max("longitude").alias("longitude"),
    ).select("id", from_micros("began").alias("arrived"), from_micros("until").alias("left"), "fixes", "latitude", "longitude")
