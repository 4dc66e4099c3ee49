"""A pass-through tap: rows flow on unchanged while Spark reports totals about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str, time_col: str = "event") -> DataFrame:
    """Attach named metrics (rows, greatest event time) to a batch or streaming DataFrame.

    For a stream the values appear per micro-batch in the query's progress
    (`observedMetrics[name]`); the rows themselves are unchanged.
    """
    return df.observe(name, F.count(F.lit(1)).alias("rows"), F.max(time_col).alias("max_event"))


def tap_batch(df: DataFrame, time_col: str = "event") -> tuple[DataFrame, Observation]:
    """Batch form: returns the tapped DataFrame and an Observation whose .get holds the totals after an action."""
    obs = Observation("tap")
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(time_col).alias("max_event")), obs
