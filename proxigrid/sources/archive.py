"""Reading a trip archive laid out as <root>/<device>/Trajectory/<file>.plt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_trajectory_files(spark: SparkSession, root: str, pattern: str = "*/Trajectory/*.plt") -> DataFrame:
    """One row per text line of every trip file: (device_dir, file_name, line_no, line).

    Each file is read whole (trip files are small) and split on LF, so a CRLF
    line keeps its trailing carriage return, as the line table does.  The
    empty piece after a final newline is not a line.
    """
    raw = spark.read.text(f"{root.rstrip('/')}/{pattern}", wholetext=True)
    raw = raw.select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    parts = F.split(F.col("value"), "\n", -1)
    trimmed = F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    pieces = F.split(F.col("path"), "/")
    return raw.select(
        F.element_at(pieces, -3).alias("device_dir"),
        F.element_at(pieces, -1).alias("file_name"),
        F.posexplode(trimmed).alias("line_no", "line"),
    ).select("device_dir", "file_name", F.col("line_no").cast("int").alias("line_no"), "line")
