"""Hand-built proximity cases: grid adjacency, window boundaries, hash collisions."""

from __future__ import annotations

import pytest

from proxigrid import DEFAULTS
from support import fixes, ms_of

P = (39.9, 116.3)
OX, OY = DEFAULTS.lat_origin, DEFAULTS.lon_origin

CASES = {
    "four_shared_vertices": ([(1, *P, 10), (2, *P, 20)], {149999, 299999}),
    "adjacent_squares_43m": ([(1, 39.89995, 116.3, 10), (2, 39.90034, 116.3, 20)], {149999, 299999}),
    "square_between_23m": ([(1, 39.90014, 116.3, 10), (2, 39.90035, 116.3, 20)], set()),
    "diagonal_neighbours": ([(1, *P, 10), (2, 39.9002, 116.3002, 20)], {149999, 299999}),
    "no_self_contact": ([(1, *P, 10), (1, *P, 20)], set()),
    "adjacent_slots": ([(1, *P, 10), (2, *P, 290)], {299999}),
    "window_end_exclusive": ([(1, *P, 149), (2, *P, 300)], set()),
    "window_start_inclusive": ([(1, *P, 150), (2, *P, 150)], {299999, 449999}),
    "negative_floor": ([(1, 0.00024, 116.3, 10), (2, -0.0001, 116.3, 20)], set()),
    "no_wrap_at_180": ([(1, 39.9, 179.99999, 10), (2, 39.9, -179.99999, 20)], set()),
    "distant_hash_collision": ([(1, *P, 10), (2, 21.6144, 114.9362, 20)], set()),
    "exactly_on_vertex": ([(1, OX, OY, 10), (2, 0.0001, 0.0001, 20)], {149999, 299999}),
}


def _labels(df, a=1, b=2):
    rows = df.collect()
    return {ms_of(r["timestamp"]) for r in rows if (r["id"], r["nearby"]) == (a, b)}, rows


def test_vertex_hash_value(spark):
    from pyspark.sql import functions as F

    from proxigrid.functions.grid import vertex_hash

    df = spark.createDataFrame([(199499, 581499), (108071, 574680)], "x long, y long")
    values = [r[0] for r in df.select(vertex_hash(F.col("x"), F.col("y"))).collect()]
    assert values == [3204780904, 3204780904]


def test_vertex_hash_matches_big_integers(spark):
    import random

    from pyspark.sql import functions as F

    from proxigrid.functions.grid import vertex_hash

    def ref(x, y):
        a, b, c = DEFAULTS.hash_a, DEFAULTS.hash_b, DEFAULTS.hash_c
        t = ((x * a) % 2 ** 64 >> 32) + ((y * b) % 2 ** 64 >> 32) + c
        return t - 2 ** 64 if t >= 2 ** 63 else t

    rnd = random.Random(5)
    pts = [(rnd.randint(-500_000, 500_000), rnd.randint(-1_000_000, 1_000_000)) for _ in range(300)]
    pts += [(0, 0), (-1, -1), (2 ** 31 - 1, -(2 ** 31)), (2 ** 40, -(2 ** 45)), (2 ** 62, -(2 ** 63))]
    df = spark.createDataFrame(pts, "x long, y long")
    got = [r[0] for r in df.select(vertex_hash(F.col("x"), F.col("y"))).collect()]
    assert got == [ref(x, y) for x, y in pts]
