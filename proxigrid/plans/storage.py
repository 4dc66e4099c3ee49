"""Where jobs write their tables: a fresh folder under the shared checkpoint dir."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a file that a stream takes up at once: what its state holds grows with them.
DELIVERY_ROWS = 250_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs never fall back to a machine-local folder: on a cluster that would
    lose data with an executor.  Set spark.checkpoint.dir (or call
    SparkContext.setCheckpointDir) before running a job that writes.
    """
    base = None
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        base = None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of one job, never reused."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_versions(spark: SparkSession, path: str, table: str) -> tuple[str | None, str]:
    """The newest version folder under path that holds the whole table (None: no such), and the folder for the next.

    Runs that stopped half way leave a version without the table's success marker; it is passed over.
    """
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
    numbers = sorted(int(n.removeprefix("version-")) for n in names if n.startswith("version-"))
    marker = lambda n: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-{n}/{table}/_SUCCESS")
    newest = next((f"{path}/version-{n}" for n in reversed(numbers) if fs.exists(marker(n))), None)
    return newest, f"{path}/version-{max(numbers, default=0) + 1}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Write a Parquet table.

    With partition columns, rows are first range-partitioned on (partition
    columns, sort columns): each task then holds a contiguous slice of hours
    and keys and writes a few large files, instead of every task writing a
    small file for every hour, and a busy hour is split over tasks by key.
    Rows are sorted within each file so Parquet min/max statistics prune row
    groups for key and time filters.
    """
    order = [*(partition_by or []), *(sort_by or [])]
    if partition_by:
        df = df.repartitionByRange(*order)
    if order:
        df = df.sortWithinPartitions(*order)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_deliveries(rows: DataFrame, time: str, path: str, most_rows: int = DELIVERY_ROWS, least: int = 1) -> None:
    """Write rows to a folder as successive files, earliest first, of about most_rows each at most.

    A stream that takes one file at a time then sees stored rows in the order of their time, so its watermark
    moves on behind them and drops old state, and none is late.  At least `least` files are made if times differ.
    """
    spark, parts = rows.sparkSession, new_work_dir(rows.sparkSession, "by_time")
    files = max(least, -(-rows.count() // most_rows))
    rows.repartitionByRange(files, time).withColumn("delivery", F.spark_partition_id()).write.partitionBy("delivery").parquet(parts)
    written = spark.read.schema("delivery int").parquet(parts).distinct().orderBy("delivery").collect()
    # A stream orders files by the time of writing, so they are written one by one.
    for (number,) in written:
        spark.read.schema(rows.schema).parquet(f"{parts}/delivery={number}").coalesce(1).write.mode("append").parquet(path)
    if not written:
        rows.limit(0).write.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> DataFrame:
    """Write df to a fresh shared folder and return it read back (lineage cut, survives executor loss)."""
    path = new_work_dir(spark, name)
    write_table(df, path, partition_by, sort_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
