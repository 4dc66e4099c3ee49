"""proxigrid: proximity and trajectory analytics on GPS fixes, built on Spark DataFrames.

Devices report fixes (id, recorded time, position, send time).  The library finds
which devices were near each other in sliding windows on a fixed grid, keeps
upsert views of the fix and contact logs, and builds every device's track next
to its neighbours' tracks.  Every operator is a DataFrame transformation that
covers all devices at once, in batch or in Structured Streaming.
"""

from proxigrid.config import DEFAULTS, ProximityConfig

__all__ = ["DEFAULTS", "ProximityConfig"]
