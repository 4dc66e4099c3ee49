"""Jobs over logs without rows, and chains longer than any fixed number of rounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from proxigrid.operators.archive import device_id_from_path
from proxigrid.operators.graph import connected_components
from proxigrid.operators.ordering import dense_ids
from proxigrid.schemas import CONTACT, FIX


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges, []).agg(F.count("*"), F.max("component")).first()
    assert tuple(found) == (301, 0)


def test_ids_have_no_gaps_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        names = spark.range(100_000).select(F.format_string("d%07d", "id").alias("name"))
        assert tuple(dense_ids(names, "name").agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()) == (1, 100_000, 100_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_directory_names_that_end_in_a_line_feed_have_no_id(spark):
    rows = spark.createDataFrame([("000042",), ("000042\n",)], "device_dir string")
    assert {r["device_dir"]: r["id"] for r in device_id_from_path(rows).collect()} == {"000042": 42, "000042\n": None}
