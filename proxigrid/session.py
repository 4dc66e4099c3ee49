"""A SparkSession with the settings these jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str, checkpoint_dir: str, master: str | None = None, shuffle_partitions: int | None = None,
                  rocksdb_state: bool = True, extra: dict[str, str] | None = None) -> SparkSession:
    """Session for proxigrid jobs.

    * Adaptive execution with partition coalescing and skew-join splitting, so
      a hot device or crowded corner is split at run time.
    * UTC session time zone (the library itself does not depend on it; this
      only affects how timestamps are displayed and collected).
    * RocksDB state store for the live joins and deduplications, whose state
      grows with the number of open windows.
    * spark.checkpoint.dir: the shared folder where jobs write their tables.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
