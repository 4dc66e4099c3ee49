"""Iterative graph jobs over contacts: connected components and exposure chains.

Both are fixed-point loops driven from the Spark driver.  Each round is a
handful of joins and aggregates over distributed tables; the driver only
asks whether anything changed (a count).  The working tables are
checkpointed to the shared checkpoint folder each round, so lineage stays
short and a lost executor costs one round, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame, group: list[str]) -> DataFrame:
    return edges.select(*group, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(*group, F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame, group: list[str]) -> DataFrame:
    sym = _both_ways(edges, group)
    m = sym.groupBy(*group, "u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return sym.join(m, [*group, "u"]).where(F.col("v") > F.col("u")).select(
        *group, F.col("v").alias("a"), F.col("m").alias("b")
    ).distinct()


def _small_star(edges: DataFrame, group: list[str]) -> DataFrame:
    sym = _both_ways(edges, group).where(F.col("v") < F.col("u"))
    m = sym.groupBy(*group, "u").agg(F.min("v").alias("m"))
    to_min = sym.join(m, [*group, "u"]).select(*group, F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(*group, F.col("u").alias("a"), F.col("m").alias("b"))
    return to_min.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _unsettled(edges: DataFrame, group: list[str]) -> int:
    """Nodes that have a smaller neighbour and more than one neighbour.

    Zero exactly when the edges form stars around each component's minimum.
    """
    sym = _both_ways(edges, group)
    stats = sym.groupBy(*group, "u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("deg"))
    return stats.where((F.col("m") < F.col("u")) & (F.col("deg") > 1)).limit(1).count()


def connected_components(edges: DataFrame, group: list[str]) -> DataFrame:
    """Label every node with the smallest node of its component, per group.

    edges: columns *group, a, b (undirected, a != b).  Alternates the
    large-star and small-star steps of Kiveris et al. (SoCC 2014), which
    converge in O(log^2 n) rounds; at the fixed point each node links directly
    to its component's minimum.  Output: *group, node, component.
    """
    e = edges.select(*group, "a", "b").where(F.col("a") != F.col("b")).distinct().checkpoint()
    settled = False
    while not settled:
        e = _small_star(_large_star(e, group), group).checkpoint()
        settled = _unsettled(e, group) == 0
    sym = _both_ways(e, group)
    return sym.groupBy(*group, F.col("u").alias("node")).agg(F.least(F.col("u"), F.min("v")).alias("component"))


def earliest_arrival(contacts: DataFrame, source: int, start_us: int) -> DataFrame:
    """Earliest time each device can be reached from `source` through time-respecting contacts.

    contacts: (a, b, t_us) usable from a to b at time t_us.  Round h relaxes
    every contact from the devices whose arrival improved in round h - 1, so
    after round h each arrival is the earliest using at most h contacts; the
    round of a device's last improvement is the fewest contacts achieving its
    earliest arrival.  Output: id, t_us, hops.
    """
    spark = contacts.sparkSession
    # Written once to the checkpoint folder: every round scans it instead of
    # re-deriving it from the contact log.
    usable = contacts.where(F.col("t_us") >= F.lit(start_us)).select("a", "b", "t_us").checkpoint()
    best = spark.createDataFrame([(int(source), int(start_us), 0)], "id long, t_us long, hops int").checkpoint()
    frontier = best
    for h in count(1):
        cand = frontier.select(F.col("id").alias("a"), F.col("t_us").alias("ta")).join(usable, "a").where(
            F.col("t_us") >= F.col("ta")
        )
        cand = cand.groupBy(F.col("b").alias("id")).agg(F.min("t_us").alias("t_new"))
        improved = cand.join(best, "id", "left").where(F.col("t_us").isNull() | (F.col("t_new") < F.col("t_us")))
        frontier = improved.select("id", F.col("t_new").alias("t_us"), F.lit(h).alias("hops")).checkpoint()
        if frontier.limit(1).count() == 0:
            break
        best = best.join(frontier.select("id"), "id", "left_anti").unionByName(frontier).checkpoint()
    return best
