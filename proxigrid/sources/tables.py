"""Batch and streaming readers for the stored tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from proxigrid import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "fix_log": schemas.FIX,
    "contact_log": schemas.CONTACT,
    "fix_topic": schemas.TOPIC_RECORD,
    "track_lines": schemas.TRACK_LINE,
    "follow_requests": schemas.FOLLOW_REQUEST,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, as <data_dir>/<name>.parquet, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_fix_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fix_log")


def read_contact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_log")


def read_fix_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fix_topic")


def read_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_lines")


def read_follow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_requests")


_GLOB_CHARS = set("*?[]{}")


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The source takes folders and globs, but not a bare file; bracketing the
    last character makes a glob that matches exactly the given path.
    """
    path = path.rstrip("/")
    if any(ch in _GLOB_CHARS for ch in path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or single file) of Parquet as a stream of appended files, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))
