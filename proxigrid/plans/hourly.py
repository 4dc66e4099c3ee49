"""A lasting table stored by the hour, of which a change rewrites only the hours that it touches.

    <path>/version-7/rows/hour=475000/...    the hours that version 7 changed, whole
    <path>/version-7/hours                   for every hour of the table, the folder that holds it now

The list of hours is written last and makes a version valid; a run that dies before leaves the table as it was.
Files are never altered or deleted, so a reader keeps the version that it opened.  One writer at a time.

The list also says which blocks of keys each hour holds.  With it, the stored rows of some keys are found
without opening the other hours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxigrid.functions.timecols import US_PER_SECOND, floor_div, micros
from proxigrid.plans.storage import table_versions, write_table

HOUR_US = 3600 * US_PER_SECOND
#: The hour of rows without a time.
NO_HOUR = -(1 << 40)
HOURS = "hour long, folder string, rows long, blocks array<long>"


def hour_number(time: str | Column) -> Column:
    """Hours since 1970 (UTC)."""
    return F.coalesce(floor_div(micros(time), HOUR_US), F.lit(NO_HOUR))


def same_keys(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    """Equal keys, where null equals null."""
    return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in keys])


class HourlyTable:
    """The newest version of the table at a path; an empty one where there is none.

    time names the column whose hour says where a row is kept, keys those that identify a row, and block is a
    number computed from the keys: the coarser it is, the shorter the list of hours, and the more hours a search opens.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, time: str, keys: list[str], block: Column):
        self.spark, self.schema, self.time, self.keys, self.block = spark, schema, time, keys, block
        newest, self._next = table_versions(spark, path, "hours")
        self.hours = self._list(f"{newest}/hours") if newest else spark.createDataFrame([], HOURS)
        self._staged = False

    def _list(self, path: str) -> DataFrame:
        return self.spark.read.schema(HOURS).parquet(path)

    def read(self, hours: DataFrame | None = None) -> DataFrame:
        """All rows, or those of the hours in a column `hour`; only the files of these hours are opened."""
        held = self.hours if hours is None else self.hours.join(hours.select("hour").distinct(), "hour", "left_semi")
        folders = [row.folder for row in held.where("rows > 0").select("folder").collect()]  # one short row an hour
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def find(self, rows: DataFrame) -> DataFrame:
        """The stored rows that have the keys of the given ones."""
        blocks = rows.select(self.block.alias("block")).distinct()
        stored = self.read(self.hours.select("hour", F.explode("blocks").alias("block")).join(blocks, "block"))
        keys = rows.select(*self.keys)
        return stored.join(keys, same_keys(stored, keys, self.keys), "left_semi")

    def stage(self, changes: DataFrame) -> None:
        """Write the hours that changes touch.  This object shows the result at once, others after publish().

        changes has the table's columns and `removed`: true for a stored row that goes, false for one that comes.
        A row that is replaced is in it twice.  Without changes no version is made.
        """
        if self._staged:
            raise RuntimeError("these changes follow others that are not published yet")
        touched = changes.select(hour_number(self.time).alias("hour")).distinct()
        if touched.isEmpty():
            return
        columns = self.schema.fieldNames()
        stored, gone = self.read(touched), changes.where("removed").select(*self.keys)
        rows = stored.join(gone, same_keys(stored, gone, self.keys), "left_anti").unionByName(changes.where("not removed").select(*columns))
        folder = f"{self._next}/rows"
        write_table(rows.withColumn("hour", hour_number(self.time)), folder, ["hour"], self.keys)
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("hour", T.LongType())])).parquet(folder)
        now = written.groupBy("hour").agg(F.count("*").alias("rows"), F.collect_set(self.block).alias("blocks"))
        now = touched.join(now, "hour", "left").select(
            "hour", F.concat(F.lit(f"{folder}/hour="), "hour").alias("folder"), F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("blocks", F.array().cast("array<long>")).alias("blocks"))
        hours = self.hours.join(touched, "hour", "left_anti").unionByName(now)
        hours.coalesce(1).write.parquet(f"{self._next}/staged_hours")
        self.hours, self._staged = self._list(f"{self._next}/staged_hours"), True

    def publish(self) -> None:
        """Make the staged changes part of the lasting table."""
        if self._staged:
            self.hours.coalesce(1).write.parquet(f"{self._next}/hours")
            self._staged = False
