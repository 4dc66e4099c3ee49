"""Ordered scans per key that do not put a whole key in one task.

A window function partitioned by device alone sends all of a device's rows to
one task; a device holding a large share of the data would then stall the
job.  These helpers split each key into buckets that follow the scan order
(time buckets, or trip files), run the window function inside each
(key, bucket), and stitch the buckets together with a small per-bucket
summary table: one row per (key, bucket), whose prefix sums give each
bucket's starting offset.  Only that summary is ordered per key.

The bucket column must be non-decreasing along the scan order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _cols(keys: list[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def bucketed_row_number(df: DataFrame, keys: list[str], bucket: Column, order: list[Column], out: str = "seq") -> DataFrame:
    """Row number from 1 within each key, in scan order, computed per (key, bucket)."""
    b = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    local = b.withColumn("_rn", F.row_number().over(w))
    sizes = local.groupBy(*keys, "_b").agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, [*keys, "_b"])
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_b", "_rn", "_off")
    )


def gap_segments(df: DataFrame, keys: list[str], t: str, tiebreak: list[str], gap: int, bucket_width: int,
                 out: str = "segment", exact_step: bool = False) -> DataFrame:
    """Segment number per key: the count of earlier steps whose gap in t exceeds `gap`.

    t is a long (for example epoch microseconds); rows are scanned in (t,
    *tiebreak) order, bucketed by floor(t / bucket_width).  The first row of a
    key has segment 0.  With exact_step, a step breaks unless it equals `gap`.
    """

    def breaks(cur: Column, prev: Column) -> Column:
        step = cur - prev
        return (step != F.lit(gap)) if exact_step else (step > F.lit(gap))

    tb = F.col(t) - F.pmod(F.col(t), F.lit(bucket_width))
    b = df.withColumn("_b", tb)
    w = Window.partitionBy(*keys, "_b").orderBy(F.col(t), *[F.col(c) for c in tiebreak])
    local = b.withColumn("_prev", F.lag(t).over(w))
    local = local.withColumn("_flag", F.coalesce(breaks(F.col(t), F.col("_prev")).cast("long"), F.lit(0)))
    local = local.withColumn("_lc", F.sum("_flag").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stats = local.groupBy(*keys, "_b").agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"), F.sum("_flag").alias("_nf")
    )
    wb = Window.partitionBy(*keys).orderBy("_b")
    stats = stats.withColumn("_prev_last", F.lag("_last").over(wb))
    stats = stats.withColumn(
        "_ff", F.coalesce(breaks(F.col("_first"), F.col("_prev_last")).cast("long"), F.lit(0))
    )
    stats = stats.withColumn(
        "_start",
        F.coalesce(F.sum(F.col("_nf") + F.col("_ff")).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        + F.col("_ff"),
    )
    return (
        local.join(stats.select(*keys, "_b", "_start"), [*keys, "_b"])
        .withColumn(out, (F.col("_start") + F.col("_lc")).cast("int"))
        .drop("_b", "_prev", "_flag", "_lc", "_start")
    )


def bucketed_running_gaps(df: DataFrame, keys: list[str], bucket: str, line: str, value: str, cap: int,
                          out: str = "offset") -> DataFrame:
    """Running sum of min(cap, max(0, value - previous value)) per key, in (bucket, line) order.

    The first row of a key gets 0.  Buckets are scanned independently; the
    steps across bucket boundaries come from the per-bucket summary.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(line)
    step = F.least(F.lit(cap), F.greatest(F.lit(0), F.col(value) - F.lag(value).over(w)))
    local = df.withColumn("_step", F.coalesce(step, F.lit(0)))
    local = local.withColumn("_run", F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stats = local.groupBy(*keys, bucket).agg(
        F.min_by(value, line).alias("_first"), F.max_by(value, line).alias("_last"), F.sum("_step").alias("_sum")
    )
    wb = Window.partitionBy(*keys).orderBy(bucket)
    stats = stats.withColumn(
        "_edge",
        F.coalesce(F.least(F.lit(cap), F.greatest(F.lit(0), F.col("_first") - F.lag("_last").over(wb))), F.lit(0)),
    )
    stats = stats.withColumn(
        "_start",
        F.coalesce(F.sum(F.col("_sum") + F.col("_edge")).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        + F.col("_edge"),
    )
    return (
        local.join(stats.select(*keys, bucket, "_start"), [*keys, bucket])
        .withColumn(out, F.col("_start") + F.col("_run"))
        .drop("_step", "_run", "_start")
    )


def bucketed_prior_max(df: DataFrame, keys: list[str], order: str, bucket_width: int, value: str,
                       out: str = "front") -> DataFrame:
    """Greatest `value` among the key's rows with a smaller `order` (null for the first row).

    Buckets are ranges of `order` of the given width (for example topic
    offsets), so a single busy key still spreads over many tasks.
    """
    b = df.withColumn("_b", F.col(order) - F.pmod(F.col(order), F.lit(bucket_width)))
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_lm", F.max(value).over(w))
    stats = local.groupBy(*keys, "_b").agg(F.max(value).alias("_bm"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(*keys, "_b", F.max("_bm").over(before).alias("_pm"))
    return (
        local.join(stats, [*keys, "_b"])
        .withColumn(out, F.greatest("_pm", "_lm"))
        .drop("_b", "_lm", "_pm")
    )


def dense_ids(df: DataFrame, col: str, out: str = "id", partitions: int | None = None) -> DataFrame:
    """Number the distinct values of a column from 1 in ascending order, without gaps.

    The distinct values are range-partitioned, numbered inside each range, and
    shifted by the sizes of the ranges before it (a table of one row per
    range).  No step sorts all values in one task.  Range borders come from a
    sample, so the ranges are checkpointed and both branches read the same ones.
    """
    distinct = df.select(col).distinct()
    ranged = distinct.repartitionByRange(*([partitions] if partitions else []), col)
    ranged = ranged.withColumn("_p", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_p").orderBy(col)))
    sizes = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return local.join(offsets, "_p").select(col, (F.col("_off") + F.col("_rn")).cast("long").alias(out))


def bucketed_lag(df: DataFrame, keys: list[str], bucket: str, order: str, value: str, out: str = "prev") -> DataFrame:
    """The previous row's `value` within each key in `order` (null for the first row).

    Rows are scanned per (key, bucket); the first row of a bucket takes the
    last value of the nearest earlier bucket from a per-bucket summary.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    local = df.withColumn("_lp", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    stats = local.groupBy(*keys, bucket).agg(F.max_by(value, order).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(bucket)
    stats = stats.select(*keys, bucket, F.lag("_last").over(before).alias("_pb"))
    return (
        local.join(stats, [*keys, bucket])
        .withColumn(out, F.when(F.col("_first"), F.col("_pb")).otherwise(F.col("_lp")))
        .drop("_lp", "_first", "_pb")
    )
