"""Analytics against brute-force computations in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

from proxigrid.functions.timecols import utc_literal
from proxigrid.operators import analytics as AN
from proxigrid.plans.analytics import contact_components, exposure_chains
from proxigrid.sources.tables import read_contact_log, read_fix_log
from support import contacts, ms_of


def _distinct_contacts(spark, data_dir):
    return {(r["id"], r["nearby"], ms_of(r["timestamp"]))
            for r in read_contact_log(spark, data_dir).collect() if r["id"] != r["nearby"]}


def test_components_match_union_find(spark, medium_dir):
    edges = _distinct_contacts(spark, medium_dir)
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, t in edges:
        day = t // 86_400_000
        ra, rb = find((day, a)), find((day, b))
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for members in groups.values():
        smallest = min(m[1] for m in members)
        for day, dev in members:
            expected[(day, dev)] = (smallest, len(members))
    got = {((r["day"].toordinal() - 719163), r["id"]): (r["component"], r["size"])
           for r in contact_components(read_contact_log(spark, medium_dir)).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A path 1-2-...-40 in one day, fed in scrambled order.
    rows = [(i, i + 1, 149999, 1) for i in range(1, 40)][::-1]
    got = contact_components(contacts(spark, rows)).collect()
    assert {r["component"] for r in got} == {1} and {r["size"] for r in got} == {40} and len(got) == 40


def _brute_exposure(edges, source, start):
    """levels[h][v] = earliest arrival at v using at most h contacts; stop at the fixed point."""
    levels = [{source: start}]
    while True:
        prev = levels[-1]
        cur = dict(prev)
        for a, b, t in edges:
            for x, y in ((a, b), (b, a)):
                if t >= start and x in prev and prev[x] <= t and (y not in cur or t < cur[y]):
                    cur[y] = t
        if cur == prev:
            break
        levels.append(cur)
    final = levels[-1]
    return {v: (t, min(h for h, lv in enumerate(levels) if lv.get(v) == t)) for v, t in final.items()}


def test_exposure_chains_match_brute_force(spark, medium_dir):
    edges = _distinct_contacts(spark, medium_dir)
    start = 1709251200000
    expected = _brute_exposure(edges, 42, start)
    got = {r["id"]: (ms_of(r["reached_at"]), r["hops"]) for r in exposure_chains(read_contact_log(spark, medium_dir)).collect()}
    assert got == expected


def test_exposure_prefers_fewest_hops_at_earliest_time(spark):
    # 42 meets 1 at t1; 1 meets 2 at t2; 42 meets 2 at t2 directly: 2 is reached at t2 with 1 hop.
    rows = [(42, 1, 1709251349999, 0), (1, 2, 1709251499999, 0), (42, 2, 1709251499999, 0), (2, 3, 1709251349999, 0)]
    got = {r["id"]: (ms_of(r["reached_at"]), r["hops"]) for r in exposure_chains(contacts(spark, rows)).collect()}
    assert got == {42: (1709251200000, 0), 1: (1709251349999, 1), 2: (1709251499999, 1)}


def test_sketches_within_bounds(spark, medium_dir):
    c = read_contact_log(spark, medium_dir).collect()
    exact = defaultdict(set)
    for r in c:
        if r["id"] != r["nearby"]:
            exact[r["id"]].add(r["nearby"])
    est = {r["id"]: r["neighbours_estimate"] for r in AN.approx_distinct_neighbours(read_contact_log(spark, medium_dir)).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - len(v)) <= max(1.0, 0.05 * len(v))
    f = read_fix_log(spark, medium_dir).collect()
    hours = defaultdict(set)
    for r in f:
        hours[ms_of(r["event"]) // 3_600_000].add(r["id"])
    est = {ms_of(r["hour"]) // 3_600_000: r["devices_estimate"] for r in AN.approx_hourly_devices(read_fix_log(spark, medium_dir)).collect()}
    assert est.keys() == hours.keys()
    for k, v in hours.items():
        assert abs(est[k] - len(v)) <= max(1.0, 0.05 * len(v))


def test_lag_quantiles_rank_bounds(spark, medium_dir):
    rows = read_contact_log(spark, medium_dir).collect()
    lags = defaultdict(list)
    for r in rows:
        t = ms_of(r["timestamp"])
        lags[t // 86_400_000].append(ms_of(r["event"]) - (t + 1))
    got = AN.contact_emission_lag_quantiles(read_contact_log(spark, medium_dir)).collect()
    assert len(got) == len(lags)
    for r in got:
        vals = sorted(lags[r["day"].toordinal() - 719163])
        assert r["rows"] == len(vals)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * len(vals))
            lo, hi = target - 0.01 * len(vals), target + 0.01 * len(vals)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(ranks) <= hi and max(ranks) >= lo


def test_quality_report_counts(spark):
    from proxigrid.schemas import FIX
    from support import at_ms

    nan = float("nan")
    rows = [(1, 1, 1.0, 1.0, 0, at_ms(0)), (1, 1, 1.0, 1.0, 0, at_ms(0)), (1, 1, 1.0, 1.0, 5, at_ms(9)),
            (1, 2, nan, 1.0, 0, at_ms(1)), (1, 2, nan, 1.0, 0, at_ms(1)), (1, 3, 95.0, 1.0, 0, at_ms(10**13))]
    r = AN.fix_log_quality_report(spark.createDataFrame(rows, FIX), utc_literal("2024-03-10 00:00:00")).collect()[0]
    assert (r["rows"], r["distinct_rows"], r["keys"], r["corrected_keys"], r["invalid_rows"], r["future_rows"]) == (6, 4, 3, 1, 3, 1)


def test_episodes_need_exact_steps(spark):
    rows = [(1, 2, t, 0) for t in (149999, 299999, 449999, 749999, 899999)]
    got = sorted((ms_of(r["first_label"]), r["windows"]) for r in AN.contact_episodes(contacts(spark, rows)).collect())
    assert got == [(149999, 3), (749999, 2)]
