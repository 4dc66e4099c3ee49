"""Upsert views and incremental reads of the fix and contact tables.

The fix table in_gps and the contact table out_nearby are append-only logs;
their current contents are latest-row views.  Filters on the key and a lower
bound on event may run before the upsert; any other filter runs after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.timecols import lag_ms, micros, truncate_ts, US_PER_MS, US_PER_SECOND
from proxigrid.operators.fixes import latest_fixes
from proxigrid.operators.ordering import bucketed_row_number


def latest_contacts(log: DataFrame) -> DataFrame:
    """Upsert view of the contact log on (id, nearby, timestamp): greatest event wins."""
    return log.groupBy("id", "nearby", "timestamp").agg(F.max("event").alias("event"))


def current_contacts(log: DataFrame) -> DataFrame:
    """Latest contacts without self-contacts."""
    return latest_contacts(log).where(F.col("id") != F.col("nearby"))


def after_cursor(event: Column, cursor: Column) -> Column:
    """event strictly after the cursor; a null cursor takes everything."""
    return cursor.isNull() | (event > cursor)


def requested(log: DataFrame, requests: DataFrame) -> DataFrame:
    """The log rows of devices that someone follows, so that no other history is shuffled."""
    return log.join(requests.select(F.col("viewer_id").alias("id")).distinct(), "id", "left_semi")


def track_since(fixes: DataFrame, requests: DataFrame) -> DataFrame:
    """For each follow request, the followed device's current fixes after its cursor.

    An equi-join on the device id; repeated requests each get their rows and
    unknown devices get none.  Spark picks broadcast or shuffle from the
    measured sizes (AQE), so the request table is never assumed small.
    """
    cur = latest_fixes(requested(fixes, requests))
    r = requests.select("request_id", F.col("viewer_id").alias("id"), "cursor")
    return cur.join(r, "id").where(after_cursor(F.col("event"), F.col("cursor"))).select(
        "request_id", "id", "timestamp", "latitude", "longitude", "altitude", "event"
    )


def contacts_since(contacts: DataFrame, requests: DataFrame) -> DataFrame:
    """For each follow request, the followed device's current contacts emitted after its cursor."""
    cur = latest_contacts(requested(contacts, requests))
    r = requests.select("request_id", F.col("viewer_id").alias("id"), "cursor")
    return cur.join(r, "id").where(after_cursor(F.col("event"), F.col("cursor"))).select(
        "request_id", "nearby", "timestamp", "event"
    )


def next_cursors(delivered: DataFrame, requests: DataFrame, bump_seconds: float = 1.0) -> DataFrame:
    """Each request's next cursor: last delivered event + bump; unchanged when nothing came."""
    last = delivered.groupBy("request_id").agg(F.max("event").alias("_last"))
    bump = F.expr(f"INTERVAL {int(bump_seconds * 1_000_000)} MICROSECONDS")
    return requests.select("request_id", "cursor").join(last, "request_id", "left").select(
        "request_id", F.coalesce(F.col("_last") + bump, F.col("cursor")).alias("next_cursor")
    )


def event_order(fixes: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Current fixes of each device numbered from 1 in (event, timestamp) order."""
    cur = latest_fixes(fixes).select("id", "timestamp", "event")
    bucket = micros("event") - F.pmod(micros("event"), F.lit(cfg.scan_bucket_us))
    return bucketed_row_number(cur, ["id"], bucket, [F.col("event"), F.col("timestamp")], "seq").select(
        "id", "timestamp", "event", "seq"
    )


def time_buckets(fixes: DataFrame) -> DataFrame:
    """event truncated to millisecond, second, minute and hour (UTC)."""
    return fixes.select(
        "id",
        "timestamp",
        "event",
        truncate_ts("event", US_PER_MS).alias("event_ms"),
        truncate_ts("event", US_PER_SECOND).alias("event_second"),
        truncate_ts("event", 60 * US_PER_SECOND).alias("event_minute"),
        truncate_ts("event", 3600 * US_PER_SECOND).alias("event_hour"),
    )


def freshness_lag(fixes: DataFrame, as_of: Column) -> DataFrame:
    """How far behind as_of each fix is, in milliseconds (negative for later fixes)."""
    return fixes.select("id", "timestamp", "event", lag_ms(as_of, "event").alias("lag_ms"))
