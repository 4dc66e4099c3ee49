"""Jobs that keep the lasting fix and contact tables right as late and corrected fixes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.config import DEFAULTS, ProximityConfig
from proxigrid.functions.timecols import floor_div, from_micros
from proxigrid.operators.changes import changed_contacts, changed_fixes, hours_of_windows, touched_windows
from proxigrid.operators.fixes import latest_fixes
from proxigrid.plans.hourly import HOUR_US, NO_HOUR, HourlyTable, hour_number
from proxigrid.plans.storage import materialize, new_work_dir, write_table
from proxigrid.schemas import CONTACT, FIX
from proxigrid.sources.tables import read_fix_log

#: Every key comes anew in each hour that has a version of it, and leaves the hour before.
LOAD_FIXES_HOURLY_SQL = """
WITH versions AS (SELECT DISTINCT id, timestamp, date_trunc('hour', event) AS load_hour FROM fix_log WHERE event IS NOT NULL),
moves AS (
    SELECT load_hour, load_hour AS hour, 1 AS added, 0 AS removed FROM versions
    UNION ALL
    SELECT load_hour, lag(load_hour) OVER (PARTITION BY id, timestamp ORDER BY load_hour), 0, 1 FROM versions
),
changes AS (
    SELECT load_hour, hour, sum(added)::BIGINT AS added, sum(removed)::BIGINT AS removed FROM moves WHERE hour IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(added - removed) OVER (PARTITION BY hour ORDER BY load_hour))::BIGINT AS fixes FROM changes
"""


def open_fix_table(spark: SparkSession, path: str) -> HourlyTable:
    """The in_gps table: current fixes under the hour of their event, found through the hour of their recording."""
    recorded = F.coalesce(floor_div("timestamp", 3600), F.lit(NO_HOUR))
    return HourlyTable(spark, path, FIX, "event", ["id", "timestamp"], recorded)


def open_contact_table(spark: SparkSession, path: str) -> HourlyTable:
    """The out_nearby table: contacts under the hour of their window's label."""
    return HourlyTable(spark, path, CONTACT, "timestamp", ["id", "nearby", "timestamp"], hour_number("timestamp"))


def stage_fixes(spark: SparkSession, table: HourlyTable, arrived: DataFrame) -> DataFrame:
    """Upsert fixes into a table without publishing it; returns the versions that came and went."""
    latest = materialize(spark, latest_fixes(arrived), "arrived_fixes")
    changes = materialize(spark, changed_fixes(latest, table.find(latest)), "changed_fixes")
    table.stage(changes)
    return changes


def load_fixes(spark: SparkSession, path: str, arrived: DataFrame) -> DataFrame:
    """Upsert fixes into the table at a path and report its changed hours: hour, added, removed, fixes.

    Hours without changes keep their files.  A newer version of a fix leaves the hour of the old one.
    Loading the same fixes again changes nothing and reports nothing.
    """
    table = open_fix_table(spark, path)
    changes = stage_fixes(spark, table, arrived)
    table.publish()
    changed = changes.groupBy(hour_number("event").alias("hour")).agg(F.count_if(~F.col("removed")).alias("added"), F.count_if("removed").alias("removed"))
    return changed.join(table.hours, "hour").select(
        F.when(F.col("hour") != NO_HOUR, from_micros(F.col("hour") * HOUR_US)).alias("hour"), "added", "removed", F.col("rows").alias("fixes"))


def deliver_fixes(spark: SparkSession, fix_path: str, contact_path: str, arrived: DataFrame, cfg: ProximityConfig = DEFAULTS) -> DataFrame:
    """Upsert fixes and bring the contact table in line with them; returns the contacts that came and went.

    Afterwards the contact table holds what detect_contacts finds in all current fixes.  Only the hours around
    changed fixes are read.  Contacts are published before fixes: a run that dies in between is repeated in
    full by the next attempt, and finds its contacts in place.
    """
    fixes, contacts = open_fix_table(spark, fix_path), open_contact_table(spark, contact_path)
    touched = materialize(spark, touched_windows(stage_fixes(spark, fixes, arrived), cfg), "touched_windows")
    fix_hours, label_hours = hours_of_windows(touched, HOUR_US, cfg)
    changes = materialize(spark, changed_contacts(touched, fixes.read(fix_hours), contacts.read(label_hours), cfg), "changed_contacts")
    contacts.stage(changes)
    contacts.publish()
    fixes.publish()
    return changes


def load_fixes_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fix log hour by hour, as a scheduler would, and report every stored hour that each load changes.

    The log is first laid out by hour, so that a load opens the files of its own hour only.
    """
    work, log = new_work_dir(spark, "hourly_loads"), read_fix_log(spark, data_dir)
    write_table(log.where("event is not null").withColumn("load_hour", hour_number("event")), f"{work}/arrivals", ["load_hour"], ["id", "timestamp"])
    hours = spark.read.schema("load_hour long").parquet(f"{work}/arrivals").distinct().orderBy("load_hour").collect()
    report = spark.createDataFrame([], "load_hour timestamp, hour timestamp, added long, removed long, fixes long")
    for (hour,) in hours:
        loaded = load_fixes(spark, f"{work}/in_gps", spark.read.schema(FIX).parquet(f"{work}/arrivals/load_hour={hour}"))
        loaded.select(from_micros(F.lit(hour * HOUR_US)).alias("load_hour"), "*").write.mode("append").parquet(f"{work}/report")
    return spark.read.schema(report.schema).parquet(f"{work}/report") if hours else report
