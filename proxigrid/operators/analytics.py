"""Contact analytics: encounter episodes, co-travel, daily summaries, quality reports, sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.grid import valid_position
from proxigrid.functions.timecols import floor_div, from_micros, micros, to_millis, truncate_ts, utc_date, US_PER_DAY, US_PER_MS, US_PER_SECOND
from proxigrid.operators.leases import lease_episodes
from proxigrid.operators.ordering import gap_segments
from proxigrid.schemas import CONTACT_COLUMNS


def distinct_contacts(contact_log: DataFrame) -> DataFrame:
    """Distinct (id, nearby, timestamp) without self-contacts."""
    return contact_log.where(F.col("id") != F.col("nearby")).select("id", "nearby", "timestamp").distinct()


def episodes(contacts: DataFrame, keys: list[str], cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Runs of labels exactly one slide apart, per key: first_label, last_label, windows."""
    c = contacts.select(*keys, micros("timestamp").alias("_t"))
    seg = gap_segments(c, keys, "_t", [], cfg.slide_us, cfg.scan_bucket_us, out="_ep", exact_step=True)
    return seg.groupBy(*keys, "_ep").agg(
        from_micros(F.min("_t")).alias("first_label"),
        from_micros(F.max("_t")).alias("last_label"),
        F.count(F.lit(1)).alias("windows"),
    ).drop("_ep")


def contact_episodes(contact_log: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Each directed pair's contacts in consecutive windows merged into encounter episodes."""
    return episodes(distinct_contacts(contact_log), ["id", "nearby"], cfg)


def co_travel_pairs(contact_log: DataFrame, min_windows: int = 12, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Unordered pairs with at least one episode of min_windows or more consecutive windows."""
    und = contact_log.where(F.col("id") != F.col("nearby")).select(
        F.least("id", "nearby").alias("u"), F.greatest("id", "nearby").alias("v"), "timestamp"
    ).distinct()
    ep = episodes(und, ["u", "v"], cfg)
    long_ep = ep.where(F.col("windows") >= F.lit(min_windows))
    return long_ep.groupBy("u", "v").agg(
        F.count(F.lit(1)).alias("long_episodes"), F.max("windows").alias("longest")
    )


def contact_summary_daily(contact_log: DataFrame) -> DataFrame:
    """Per device and UTC day of the label: distinct neighbours and windows, first and last contact."""
    c = distinct_contacts(contact_log).withColumn("day", utc_date("timestamp"))
    return c.groupBy("id", "day").agg(
        F.countDistinct("nearby").alias("neighbours"),
        F.countDistinct("timestamp").alias("windows"),
        F.min("timestamp").alias("first_contact"),
        F.max("timestamp").alias("last_contact"),
    )


def contact_duration_daily(contact_log: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Per unordered pair and UTC day, the milliseconds that their merged leases cover: (u, v, day, covered_ms).

    One direction of a contact is enough.  Leases are merged first, so time that several
    contacts cover counts once; a lease across midnight is divided between its days.
    """
    pairs = contact_log.where(F.col("id") != F.col("nearby")).select(
        F.least("id", "nearby").alias("u"), F.greatest("id", "nearby").alias("v"), truncate_ts("timestamp", US_PER_MS).alias("timestamp")
    ).distinct()
    leases = lease_episodes(pairs, ["u", "v"], cfg).select("u", "v", to_millis("lease_start").alias("after"), to_millis("lease_end").alias("until"))
    day_ms = US_PER_DAY // US_PER_MS
    days = F.sequence(floor_div(F.col("after") + 1, day_ms), floor_div("until", day_ms))
    each = leases.withColumn("d", F.explode(days))
    covered = F.least("until", (F.col("d") + 1) * day_ms - 1) - F.greatest("after", F.col("d") * day_ms - 1)
    return each.groupBy("u", "v", F.date_from_unix_date(F.col("d").cast("int")).alias("day")).agg(F.sum(covered).alias("covered_ms"))


def reconcile_contacts(expected: DataFrame, recorded: DataFrame) -> DataFrame:
    """Contacts (id, nearby, timestamp) that only one of two tables has, with a status.

    'missing': expected, but not recorded; 'unsupported': recorded, but not expected.
    Repeats and emission times don't matter.  Both tables share one aggregate, so rows
    are combined before the shuffle and neither side is joined.
    """
    key = CONTACT_COLUMNS[:3]
    rows = expected.select(*key, F.lit(True).alias("e")).unionByName(recorded.select(*key, F.lit(False).alias("e")))
    sides = rows.groupBy(*key).agg(F.bool_or("e").alias("expected"), F.bool_and("e").alias("only_expected"))
    status = F.when(F.col("only_expected"), "missing").when(~F.col("expected"), "unsupported")
    return sides.select(*key, status.alias("status")).where("status is not null")


def approx_distinct_neighbours(contact_log: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of each device's distinct neighbours (one pass).

    A sketch starts as a short list, so devices with few neighbours cost little.
    """
    c = contact_log.where(F.col("id") != F.col("nearby"))
    return c.groupBy("id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("nearby", lg_buckets)).cast("double").alias("neighbours_estimate"))


def approx_hourly_devices(fix_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per UTC hour of event."""
    h = fix_log.select(truncate_ts("event", 3600 * US_PER_SECOND).alias("hour"), "id")
    return h.groupBy("hour").agg(F.approx_count_distinct("id", rsd).cast("double").alias("devices_estimate"))


def contact_emission_lag_quantiles(contact_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of the label: approximate p50, p90, p99 of emission lag after the window end."""
    lag = (micros("event") - micros("timestamp") - F.lit(US_PER_MS)) / F.lit(US_PER_MS)
    c = contact_log.select(utc_date("timestamp").alias("day"), lag.alias("lag_ms"))
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return c.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "day", "rows",
        F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p90_ms"),
        F.col("q")[2].cast("double").alias("p99_ms"),
    )


def fix_log_quality_report(fix_log: DataFrame, as_of: Column) -> DataFrame:
    """Per device: rows, distinct rows, keys, corrected keys, invalid and future rows.

    Three aggregates (per distinct row, per key, per device), each combined
    map-side before its shuffle, so exact repeats and a heavily retried key
    collapse early instead of gathering in one task.
    """
    f = fix_log
    invalid = F.coalesce(~valid_position(), F.lit(True))
    rows = f.groupBy("id", "timestamp", "latitude", "longitude", "altitude", "event").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(invalid).alias("bad"),
        F.first(F.col("event") > as_of).alias("future"),
    )
    keys = rows.groupBy("id", "timestamp").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("distinct"),
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("future"), F.col("n")).otherwise(0)).alias("future"),
    )
    return keys.groupBy("id").agg(
        F.sum("n").alias("rows"),
        F.sum("distinct").alias("distinct_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("distinct") > 1, 1)).alias("corrected_keys"),
        F.sum("bad").alias("invalid_rows"),
        F.sum("future").alias("future_rows"),
    )
