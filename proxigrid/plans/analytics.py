"""Analytics jobs over the contact and fix logs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.timecols import from_micros, micros, utc_date, utc_literal
from proxigrid.operators import analytics as AN
from proxigrid.operators import graph as GR
from proxigrid.operators.contacts import detect_contacts
from proxigrid.operators.dwell import vertex_dwell
from proxigrid.plans.contacts import DETECT_CONTACTS_SQL
from proxigrid.plans.sql_fragments import GX, GY, SEGMENTS, ts
from proxigrid.sources.tables import read_contact_log, read_fix_log


def contact_episodes_job(spark: SparkSession, data_dir: str, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Each directed pair's contacts in consecutive windows merged into encounter episodes."""
    return AN.contact_episodes(read_contact_log(spark, data_dir), cfg)


def co_travel_pairs_job(spark: SparkSession, data_dir: str, min_windows: int = 12, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Device pairs that stayed together for at least half an hour of consecutive windows."""
    return AN.co_travel_pairs(read_contact_log(spark, data_dir), min_windows, cfg)


def contact_summary_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: distinct neighbours and contact windows, first and last contact."""
    return AN.contact_summary_daily(read_contact_log(spark, data_dir))


def contact_duration_daily_job(spark: SparkSession, data_dir: str, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Per device pair and day, how long their contacts lasted in total, to rank sustained exposure."""
    return AN.contact_duration_daily(read_contact_log(spark, data_dir), cfg)


def reconcile_contact_table_job(spark: SparkSession, data_dir: str, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Recorded contacts without fixes behind them, and contacts of the fixes that were never recorded."""
    return AN.reconcile_contacts(detect_contacts(read_fix_log(spark, data_dir), cfg), read_contact_log(spark, data_dir))


def vertex_dwell_hotspots_job(spark: SparkSession, data_dir: str, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Per day and grid corner, how many devices were there and how long they stayed."""
    return vertex_dwell(read_fix_log(spark, data_dir), cfg)


def approx_distinct_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct neighbours per device (HyperLogLog)."""
    return AN.approx_distinct_neighbours(read_contact_log(spark, data_dir))


def approx_hourly_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active devices per hour (HyperLogLog)."""
    return AN.approx_hourly_devices(read_fix_log(spark, data_dir))


def contact_emission_lag_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, approximate quantiles of how long after a window closes its contacts are emitted."""
    return AN.contact_emission_lag_quantiles(read_contact_log(spark, data_dir))


def fix_log_quality_report_job(spark: SparkSession, data_dir: str, as_of: str = "2024-03-10 00:00:00") -> DataFrame:
    """Per device: how dirty its ingested fix history is."""
    return AN.fix_log_quality_report(read_fix_log(spark, data_dir), utc_literal(as_of))


def contact_components(contact_log: DataFrame) -> DataFrame:
    """Per UTC day of the label: each device's component (smallest member) and its size."""
    e = AN.distinct_contacts(contact_log).select(
        utc_date("timestamp").alias("day"), F.least("id", "nearby").alias("a"), F.greatest("id", "nearby").alias("b")
    )
    labels = GR.connected_components(e, ["day"])
    sizes = labels.groupBy("day", "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["day", "component"]).select("day", F.col("node").alias("id"), "component", "size")


def contact_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, groups of devices linked by contacts (connected components)."""
    return contact_components(read_contact_log(spark, data_dir))


def exposure_chains(contact_log: DataFrame, source: int = 42, start: str = "2024-03-01 00:00:00") -> DataFrame:
    """Devices reachable from `source` through time-respecting contact chains starting at `start`."""
    begin = datetime.strptime(start, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    start_us = int(begin.timestamp()) * 1_000_000
    c = AN.distinct_contacts(contact_log)
    usable = c.select(F.col("id").alias("a"), F.col("nearby").alias("b"), micros("timestamp").alias("t_us")).unionByName(
        c.select(F.col("nearby").alias("a"), F.col("id").alias("b"), micros("timestamp").alias("t_us"))
    ).distinct()
    best = GR.earliest_arrival(usable, source, start_us)
    return best.select("id", from_micros("t_us").alias("reached_at"), F.col("hops").cast("int").alias("hops"))


def exposure_chains_job(spark: SparkSession, data_dir: str, source: int = 42, start: str = "2024-03-01 00:00:00") -> DataFrame:
    """Devices reachable from a source through time-respecting contact chains, and when first."""
    return exposure_chains(read_contact_log(spark, data_dir), source, start)


# ---------------------------------------------------------------------------
# DuckDB reference SQL (views named after the tables).

_DISTINCT = "dc AS (SELECT DISTINCT id, nearby, timestamp FROM contact_log WHERE id <> nearby)"

CONTACT_EPISODES_SQL = f"""
WITH {_DISTINCT},
st AS (SELECT *, CASE WHEN epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY id, nearby ORDER BY timestamp) = 150000000
                 THEN 0 ELSE 1 END AS brk FROM dc),
ep AS (SELECT *, sum(brk) OVER (PARTITION BY id, nearby ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS e FROM st)
SELECT id, nearby, {ts('min(epoch_us(timestamp))')} AS first_label, {ts('max(epoch_us(timestamp))')} AS last_label,
       count(*) AS windows
FROM ep GROUP BY id, nearby, e
"""

CO_TRAVEL_PAIRS_SQL = """
WITH dc AS (SELECT DISTINCT least(id, nearby) AS u, greatest(id, nearby) AS v, timestamp FROM contact_log WHERE id <> nearby),
st AS (SELECT *, CASE WHEN epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY u, v ORDER BY timestamp) = 150000000
                 THEN 0 ELSE 1 END AS brk FROM dc),
ep AS (SELECT *, sum(brk) OVER (PARTITION BY u, v ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS e FROM st),
runs AS (SELECT u, v, e, count(*) AS windows FROM ep GROUP BY u, v, e)
SELECT u, v, count(*) AS long_episodes, max(windows) AS longest FROM runs WHERE windows >= 12 GROUP BY u, v
"""

CONTACT_SUMMARY_DAILY_SQL = f"""
WITH {_DISTINCT}
SELECT id, CAST({ts('epoch_us(timestamp)')} AS DATE) AS day, count(DISTINCT nearby) AS neighbours,
       count(DISTINCT timestamp) AS windows, {ts('min(epoch_us(timestamp))')} AS first_contact,
       {ts('max(epoch_us(timestamp))')} AS last_contact
FROM dc GROUP BY id, day
"""

CONTACT_COMPONENTS_SQL = f"""
WITH RECURSIVE
e AS (
  SELECT DISTINCT CAST({ts('epoch_us(timestamp)')} AS DATE) AS day, id AS a, nearby AS b FROM contact_log WHERE id <> nearby
  UNION SELECT DISTINCT CAST({ts('epoch_us(timestamp)')} AS DATE) AS day, nearby AS a, id AS b FROM contact_log WHERE id <> nearby
),
r(day, src, dst) AS (
  SELECT DISTINCT day, a, a FROM e
  UNION SELECT r.day, r.src, e.b FROM r JOIN e ON e.day = r.day AND e.a = r.dst
),
c AS (SELECT day, src AS id, min(dst) AS component FROM r GROUP BY day, src)
SELECT day, id, component, count(*) OVER (PARTITION BY day, component) AS size FROM c
"""

FIX_LOG_QUALITY_REPORT_SQL = """
WITH rows AS (
  SELECT id, timestamp, latitude, longitude, altitude, event, count(*) AS n,
         NOT coalesce(isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS bad,
         event > TIMESTAMPTZ '2024-03-10 00:00:00+00' AS future
  FROM fix_log GROUP BY ALL
),
keys AS (
  SELECT id, timestamp, sum(n) AS n, count(*) AS d, sum(CASE WHEN bad THEN n ELSE 0 END) AS bad,
         sum(CASE WHEN future THEN n ELSE 0 END) AS future
  FROM rows GROUP BY id, timestamp
)
SELECT id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(d) AS BIGINT) AS distinct_rows, count(*) AS keys,
       count(*) FILTER (WHERE d > 1) AS corrected_keys, CAST(sum(bad) AS BIGINT) AS invalid_rows,
       CAST(sum(future) AS BIGINT) AS future_rows
FROM keys GROUP BY id
"""

CONTACT_DURATION_DAILY_SQL = """
WITH c AS (SELECT DISTINCT least(id, nearby) AS u, greatest(id, nearby) AS v, epoch_ms(timestamp) AS t FROM contact_log WHERE id <> nearby),
own AS (SELECT u, v, t, greatest(t - 150000, coalesce(lag(t) OVER (PARTITION BY u, v ORDER BY t), t - 150000)) AS a FROM c),
d AS (SELECT u, v, a, t, unnest(range((a + 1) // 86400000, t // 86400000 + 1)) AS d FROM own)
SELECT u, v, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       CAST(sum(least(t, (d + 1) * 86400000 - 1) - greatest(a, d * 86400000 - 1)) AS BIGINT) AS covered_ms
FROM d GROUP BY u, v, d
"""

RECONCILE_CONTACT_TABLE_SQL = f"""
WITH expected AS (SELECT id, nearby, timestamp FROM ({DETECT_CONTACTS_SQL})),
recorded AS (SELECT DISTINCT id, nearby, {ts('epoch_us(timestamp)')} AS timestamp FROM contact_log)
SELECT *, 'missing' AS status FROM (SELECT * FROM expected EXCEPT SELECT * FROM recorded)
UNION ALL SELECT *, 'unsupported' AS status FROM (SELECT * FROM recorded EXCEPT SELECT * FROM expected)
"""

VERTEX_DWELL_HOTSPOTS_SQL = f"""
WITH {SEGMENTS},
g AS (SELECT id, epoch_us(event) AS e, lead(epoch_us(event)) OVER s AS f, {GX} AS gx, {GY} AS gy,
             lead({GX}) OVER s AS hx, lead({GY}) OVER s AS hy
      FROM segments WINDOW s AS (PARTITION BY id, segment ORDER BY event, timestamp)),
x AS (SELECT *, unnest(list_distinct([floor(gx), ceil(gx)])) AS vx FROM g),
c AS (SELECT *, unnest(list_distinct([floor(gy), ceil(gy)])) AS vy FROM x),
here AS (SELECT e // 86400000000 AS d, vx, vy, count(DISTINCT id) AS devices FROM c GROUP BY ALL),
shared AS (SELECT vx, vy, e, f, unnest(range(e // 86400000000, f // 86400000000 + 1)) AS d FROM c
         WHERE vx IN (floor(hx), ceil(hx)) AND vy IN (floor(hy), ceil(hy))),
dwell AS (SELECT d, vx, vy, sum(least(f, (d + 1) * 86400000000) - greatest(e, d * 86400000000)) AS us FROM shared GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(vx AS BIGINT) AS vx, CAST(vy AS BIGINT) AS vy, devices,
       CAST(coalesce(us, 0) // 1000 AS BIGINT) AS dwell_ms
FROM here LEFT JOIN dwell USING (d, vx, vy)
"""
