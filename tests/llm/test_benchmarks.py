"""Benchmark passages against a direct search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from proxigrid.llm.benchmarks import contamination_job, find_benchmarks, remove_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    windows = {}
    for i, t in items:
        w = words(t)
        for p in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[p:p + window]), set()).add(str(i))
    sizes = {len(w) for w in windows}
    out = {}
    for i, t in docs:
        w, hit, names = words(t), set(), set()
        for n in sizes:
            for p in range(len(w) - n + 1):
                if found := windows.get(tuple(w[p:p + n])):
                    hit |= set(range(p, p + n))
                    names |= found
        out[i] = (len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    return out


def test_equals_definition(spark, documents):
    # Made-up items, some short, repeated or without words; documents quote parts of them.
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("ab cde É fg hi 1 22 ü".split()) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 11, 30]) + 3 * (i > 2))) for i in range(24)] + [(30, None), (31, ""), (32, "a a a a a a a a a a a a")]
    items[0] = (0, "zebra")
    docs = [(0, None), (1, ""), (2, "a " * 300), (3, "ZEBRA!"), (4, "?!")]
    for i in range(5, 60):
        quote = words(items[rng.randrange(24)][1])
        docs.append((i, f"{text(rng.randrange(40))}, {'-'.join(quote[rng.randrange(3):]).upper()}. {text(rng.randrange(9))}"))
    table = spark.createDataFrame([*items, items[5]], "item_id long, text string")
    found = find_benchmarks(spark, documents(docs), table).collect()
    want = expected(docs, items)
    for r in found:
        b = r["benchmarks"]
        assert (b["n_words"], b["n_hit"], len({m["item_id"] for m in b["matches"]})) == want[r["doc_id"]][:3]
        for m in b["matches"]:
            passage = words(r["text"])[m["start"]:m["start"] + m["n_words"]]
            assert f" {' '.join(passage)} " in f" {' '.join(words(dict(items)[int(m['item_id'])]))} "
    kept = {r["doc_id"] for r in remove_contaminated(spark, documents(docs), table).collect()}
    assert kept == {i for i, w in want.items() if not w[-1]}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents([(1, "a b"), (1, "a b"), (None, None)]).withColumnRenamed("lang", "benchmarks")
    assert [r["benchmarks"]["n_hit"] for r in find_benchmarks(spark, docs, none).collect()] == [0, 0, 0]
    assert find_benchmarks(spark, documents([]), none).collect() == []


def test_blocks_do_not_change_results(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    one, many = (sorted(find_benchmarks(spark, docs, items, block_bytes=b).select("doc_id", "benchmarks").collect()) for b in (10**7, 900))
    assert one == many


def test_job(spark, medium_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{medium_dir}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = {r[0]: tuple(r)[1:] for r in contamination_job(spark, medium_dir).collect()}
    assert got == expected(docs, items)
    assert any(w[-1] for w in got.values())
