"""Live track sessions: a device's fixes split at event gaps over 301 seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.grid import valid_position
from proxigrid.streaming.clock import ahead_of_clock


def track_sessions(fix_stream: DataFrame, cfg: ProximityConfig = DEFAULTS, clock: Column | None = None) -> DataFrame:
    """Closed sessions per device: (id, session_start, session_end, first_event, last_event, fixes, bounds).

    A session window joins the next fix when it comes at most the gap after
    the last one (a gap of exactly 301 s stays, 301.001 s splits), so the
    session gap is the track gap plus one microsecond.  In append mode a
    session is emitted once the watermark passes its end; those still open
    when the input ends are not.  Fixes dated ahead of the clock take no part.
    """
    gap_us = cfg.track_gap_us + 1
    gap = f"{gap_us} microseconds"
    f = fix_stream.where(valid_position() & ~ahead_of_clock(clock, cfg)).withWatermark("event", f"{cfg.lateness_seconds} seconds")
    s = f.groupBy("id", F.session_window("event", gap).alias("s")).agg(
        F.min("event").alias("first_event"),
        F.max("event").alias("last_event"),
        F.count(F.lit(1)).alias("fixes"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )
    return s.select(
        "id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
        "first_event", "last_event", "fixes", "min_latitude", "max_latitude", "min_longitude", "max_longitude",
    )


LIVE_SEGMENT_SCHEMA = "id long, timestamp long, event timestamp, segment int"
_LIVE_STATE_SCHEMA = "last_us long, segment int"


def live_segments(fix_stream: DataFrame, cfg: ProximityConfig = DEFAULTS, clock: Column | None = None) -> DataFrame:
    """Label every live fix with its device's segment number as soon as it arrives.

    Per device the state is the greatest event seen and the current segment.
    A micro-batch's new fixes are ordered by (event, timestamp) and a new
    segment starts after a gap over 301 s, continuing from the state, so an
    in-order stream gets the same numbers as the batch split.  A fix older
    than the device's greatest event is labelled with the current segment.  So is
    one dated ahead of the clock, which leaves the state as it is: later gaps still split.
    The state is two numbers per device and never expires, so numbering
    continues across idle periods.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    gap_us = cfg.track_gap_us

    def label(key, frames, state):
        import numpy as np
        import pandas as pd

        pdf = pd.concat(list(frames), ignore_index=True)
        if pdf.empty:
            return
        ev = pd.to_datetime(pdf["event"], utc=True)
        pdf["_us"] = (ev - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
        pdf = pdf.sort_values(["_us", "timestamp"], kind="stable")
        last, seg = state.get if state.exists else (None, 0)
        us = pdf["_us"].to_numpy(np.int64)
        ahead = pdf["ahead"].to_numpy(bool)
        known = us[~ahead]
        # Greatest event before each fix (the state's for the first one); a
        # fix more than the gap past it starts a new segment.
        if last is None and len(known):
            last = int(known[0])
        if last is None:
            out = np.full(len(us), seg)
        else:
            front = np.maximum.accumulate(np.concatenate([[last], np.where(ahead, last, us)]))
            out = seg + np.cumsum(~ahead & (us - front[:-1] > gap_us))
            state.update((int(front[-1]), int(out[-1])))
        yield pd.DataFrame({"id": pdf["id"].to_numpy(np.int64), "timestamp": pdf["timestamp"].to_numpy(np.int64),
                            "event": pdf["event"].to_numpy(), "segment": out.astype(np.int32)})

    f = fix_stream.where(valid_position()).select("id", "timestamp", "event", ahead_of_clock(clock, cfg).alias("ahead"))
    return f.groupBy("id").applyInPandasWithState(
        label, LIVE_SEGMENT_SCHEMA, _LIVE_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
