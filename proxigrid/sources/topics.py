"""Topics behind any Spark source and sink: record folders, or a message broker."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from proxigrid.schemas import TOPIC_RECORD
from proxigrid.sources.tables import stream_path

_FILE_FORMATS = {"parquet", "orc", "json"}


@dataclass(frozen=True)
class Topic:
    """A transport: the name of a Spark format, and its options for writing and for reading.

    Files: Topic("parquet", {"path": folder}).  Kafka: Topic("kafka", {"kafka.bootstrap.servers": hosts,
    "topic": name}, {"subscribe": name, "startingOffsets": "earliest"}), with Spark's Kafka package installed.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


def publish(records: DataFrame, topic: Topic) -> None:
    """Append records (key, value and what else the transport takes) to a topic."""
    records.write.format(topic.format).mode("append").options(**topic.options).save()


def subscribe(spark: SparkSession, topic: Topic) -> DataFrame:
    """A topic's records as a stream: key, value, timestamp, partition, offset (null where files lack them)."""
    reader = spark.readStream.format(topic.format).options(**topic.options).options(**topic.read_options)
    if topic.format in _FILE_FORMATS:
        reader = reader.schema(TOPIC_RECORD)
    return reader.load().select(*TOPIC_RECORD.names)


def record_folder(path: str, files_per_trigger: int | None = None) -> Topic:
    """The topic whose records lie in Parquet files of a folder, or in a single file, to be read."""
    limit = {"maxFilesPerTrigger": str(files_per_trigger)} if files_per_trigger else {}
    return Topic("parquet", {"path": path}, {"path": stream_path(path), **limit})
