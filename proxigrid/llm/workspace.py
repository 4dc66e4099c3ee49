"""Intermediate tables of one run, in the shared folder that the session names."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.plans.storage import new_work_dir

#: For each step: shuffle files go when it ends, and texts reach Python tasks in batches of bounded size.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

#: Stands in for a null document id: such a document comes after all others.
LAST_ID = (1 << 63) - 1


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    before = {k: spark.conf.get(k) for k in _SETTINGS}
    for k, v in _SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


class Workspace:
    """Written tables cut the lineage: a lost executor costs one step, and each step's shuffle files go when it ends."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """Write a table and return it; options are those of Spark's Parquet writer."""
        path = f"{self.root}/{name}"
        with step_settings(self.spark):
            df.write.options(**options).mode("errorifexists").parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace wrote and no later step reads."""
        for name in names:
            self._made.remove(name)
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def document_id(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID))


def identified(docs: DataFrame) -> DataFrame:
    """Columns id, version, text.  The version tells rows apart that share an id but not the text."""
    return docs.select(document_id(docs).alias("id"), F.hash(docs["text"]).alias("version"), docs["text"].alias("text"))
