"""Topic jobs: decode and quarantine fix records, publish fixes and contacts, tap metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS
from proxigrid.functions.keys import pair_high, pair_key, pair_low
from proxigrid.operators.ordering import bucketed_prior_max
from proxigrid.plans.sql_fragments import ts
from proxigrid.plans.storage import new_work_dir, write_table
from proxigrid.sources import wire
from proxigrid.sources.tables import read_contact_log, read_fix_log, read_fix_topic

LATE_AFTER_MS = 15 * 60 * 1000
OFFSET_BUCKET = 100_000


def decode_fix_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix-topic records decoded into typed columns, with a flag for records that do not decode."""
    return wire.decode_fix_records(read_fix_topic(spark, data_dir))


def quarantined_topic_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fix-topic records that do not decode, unchanged."""
    return wire.quarantined_records(read_fix_topic(spark, data_dir))


def publish_fixes_job(spark: SparkSession, data_dir: str, schema_id: int = DEFAULTS.fix_schema_id) -> DataFrame:
    """Encode the fix log as fix-topic records into a folder of (key, value, timestamp)."""
    path = new_work_dir(spark, "fix_topic_out")
    write_table(wire.encode_fixes(read_fix_log(spark, data_dir), schema_id), path)
    return spark.read.parquet(path)


def publish_contacts_job(spark: SparkSession, data_dir: str, schema_id: int = DEFAULTS.contact_schema_id) -> DataFrame:
    """Encode the contact log as contact-topic records into a folder of (key, value)."""
    path = new_work_dir(spark, "contact_topic_out")
    write_table(wire.encode_contacts(read_contact_log(spark, data_dir), schema_id), path)
    return spark.read.parquet(path)


def fix_stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, decodable records, greatest record time and offset."""
    return wire.fix_stream_metrics(read_fix_topic(spark, data_dir))


def late_records(records: DataFrame, late_after_ms: int = LATE_AFTER_MS, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Records more than late_after_ms behind the greatest record time seen earlier in their partition."""
    r = records.select("partition", "offset", "timestamp")
    fronted = bucketed_prior_max(r, ["partition"], "offset", offset_bucket, "timestamp", "front")
    behind = F.unix_millis("front") - F.unix_millis("timestamp")
    return fronted.where(behind > F.lit(late_after_ms)).select("partition", "offset", "timestamp", behind.alias("behind_ms"))


def late_fix_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records too far behind their partition's event-time front to be joined live."""
    return late_records(read_fix_topic(spark, data_dir))


def pair_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device pair packed into one 64-bit key and unpacked again."""
    pairs = read_contact_log(spark, data_dir).select("id", "nearby").distinct()
    k = pairs.withColumn("pair_key", pair_key("id", "nearby"))
    return k.select("id", "nearby", "pair_key", pair_high("pair_key").alias("u"), pair_low("pair_key").alias("v"))


def mirror_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact log closed under swapping id and nearby, each triple once."""
    c = read_contact_log(spark, data_dir).where(F.col("id") != F.col("nearby"))
    both = c.select(F.inline(F.array(
        F.struct(F.col("id").alias("id"), F.col("nearby").alias("nearby"), "timestamp"),
        F.struct(F.col("nearby").alias("id"), F.col("id").alias("nearby"), "timestamp"),
    )))
    return both.distinct()


# ---------------------------------------------------------------------------
# DuckDB reference SQL (views named after the tables).

LATE_FIX_AUDIT_SQL = f"""
WITH f AS (
  SELECT "partition", "offset", timestamp,
         max(epoch_ms(timestamp)) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
  FROM fix_topic
)
SELECT "partition", "offset", {ts('epoch_us(timestamp)')} AS timestamp, front - epoch_ms(timestamp) AS behind_ms
FROM f WHERE front - epoch_ms(timestamp) > 900000
"""

PAIR_KEYS_SQL = """
SELECT id, nearby, (least(id, nearby) << 32) + greatest(id, nearby) AS pair_key,
       least(id, nearby) AS u, greatest(id, nearby) AS v
FROM (SELECT DISTINCT id, nearby FROM contact_log)
"""

MIRROR_CONTACTS_SQL = f"""
WITH c AS (SELECT DISTINCT id, nearby, timestamp FROM contact_log WHERE id <> nearby)
SELECT DISTINCT id, nearby, {ts('epoch_us(timestamp)')} AS timestamp FROM (
  SELECT id, nearby, timestamp FROM c UNION ALL SELECT nearby, id, timestamp FROM c)
"""
