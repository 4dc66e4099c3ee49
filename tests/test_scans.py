"""Bucketed ordered scans equal plain whole-key window functions (property tests)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from proxigrid.operators.ordering import bucketed_prior_max, bucketed_row_number, dense_ids, gap_segments

ROWS = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2000)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, width=st.sampled_from([7, 50, 10_000]))
def test_row_number(spark, rows, width):
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k long, t long, i long")
    got = bucketed_row_number(df, ["k"], F.col("t") - F.pmod("t", F.lit(width)), [F.col("t"), F.col("i")])
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("t", "i")))
    assert sorted(map(tuple, got.select("i", "seq").collect())) == sorted(map(tuple, plain.select("i", "seq").collect()))


@SETTINGS
@given(rows=ROWS, width=st.sampled_from([7, 50, 10_000]), gap=st.integers(0, 120))
def test_gap_segments(spark, rows, width, gap):
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k long, t long, i long")
    got = gap_segments(df, ["k"], "t", ["i"], gap, width)
    w = Window.partitionBy("k").orderBy("t", "i")
    flag = F.coalesce((F.col("t") - F.lag("t").over(w) > gap).cast("int"), F.lit(0))
    plain = df.withColumn("f", flag).withColumn("segment", F.sum("f").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, got.select("i", "segment").collect())) == sorted(
        (r[0], int(r[1])) for r in plain.select("i", "segment").collect()
    )


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 10**6)), min_size=1, max_size=40), width=st.sampled_from([3, 10, 1000]))
def test_prior_max(spark, rows, width):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], "k long, o long, v long")
    got = bucketed_prior_max(df, ["k"], "o", width, "v", "front")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("front", F.max("v").over(w))
    assert sorted(map(tuple, got.select("o", "front").collect())) == sorted(map(tuple, plain.select("o", "front").collect()))


@SETTINGS
@given(values=st.lists(st.text(alphabet="0123456789ab", min_size=1, max_size=4), min_size=1, max_size=30))
def test_dense_ids(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string").repartition(3)
    got = {r["d"]: r["id"] for r in dense_ids(df, "d", partitions=3).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(set(values)))}


@SETTINGS
@given(rows=ROWS, width=st.sampled_from([3, 50, 10_000]))
def test_lag(spark, rows, width):
    from proxigrid.operators.ordering import bucketed_lag

    df = spark.createDataFrame([(k, i, t) for i, (k, t) in enumerate(rows)], "k long, o long, v long")
    df = df.withColumn("b", F.col("o") - F.pmod("o", F.lit(width)))
    got = bucketed_lag(df, ["k"], "b", "o", "v", "prev")
    plain = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    assert sorted(map(tuple, got.select("o", "prev").collect())) == sorted(map(tuple, plain.select("o", "prev").collect()))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.integers(0, 5000)), min_size=1, max_size=40),
       cap=st.sampled_from([0, 10, 900]))
def test_running_gaps(spark, rows, cap):
    from proxigrid.operators.ordering import bucketed_running_gaps

    df = spark.createDataFrame([(k, f, i, v) for i, (k, f, v) in enumerate(rows)], "k long, f long, line long, v long")
    got = bucketed_running_gaps(df, ["k"], "f", "line", "v", cap, "off")
    w = Window.partitionBy("k").orderBy("f", "line")
    step = F.coalesce(F.least(F.lit(cap), F.greatest(F.lit(0), F.col("v") - F.lag("v").over(w))), F.lit(0))
    plain = df.withColumn("s", step).withColumn("off", F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, got.select("line", "off").collect())) == sorted(map(tuple, plain.select("line", "off").collect()))
