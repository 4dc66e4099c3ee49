"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from proxigrid.llm.similar import _all_pairs, group_similar, keep_one_of_each, similarity_job


def sets_of(rows, width):
    out = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out[i] = {tuple(w[p:p + width]) for p in range(max(1, len(w) - width + 1))} if w else set()
    return out


def expected(rows, width, percent):
    """doc_id -> (size of its set, smallest id reachable), by comparing all pairs."""
    sets = sets_of(rows, width)
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            low, high = sorted((len(sets[a]), len(sets[b])))
            if low and 100 * low >= percent * high:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (low + high - both):
                    a_, b_ = sorted((top(a), top(b)))
                    group[b_] = a_
    return {i: (len(sets[i]), top(i)) for i in ids}


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: a few originals with chains of edits, so that some pairs lie just at the threshold.
    rng = random.Random(12)
    word = lambda: f"W{rng.randrange(300)}"
    out = [(0, None), (1, ""), (2, "\n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "a " * 500), (7, "a " * 700)]
    common = [word() for _ in range(12)]
    for _ in range(6):
        text = [word() for _ in range(rng.choice([6, 20, 60, 150]))] + common
        for _ in range(30):
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                text = [*text]
                text[rng.randrange(len(text))] = word()
            out.append((len(out), " ".join(text)))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, documents, rows, width, percent):
    docs = documents(rows).withColumnRenamed("lang", "component").withColumnRenamed("source", "set")
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in group_similar(spark, docs, width, percent).collect()}
    assert got == expected(rows, width, percent)


def test_frequent_ngrams_make_no_pairs(spark):
    # made-up sets of 100 n-grams: at 80 %, two must share 89, so a first common one at place 15 comes too late
    at = lambda name, place: (7, name, 100, place, 1, name, [0] * 4)
    lists = spark.createDataFrame([at(1, 15), at(2, 15), at(3, 11), at(4, 11)],
                                  "gram long, set long, size int, place int, shared byte, component long, sketch array<long>")
    assert [tuple(r) for r in _all_pairs(lists, 80).collect()] == [(3, 4)]


def test_one_of_each_stays(spark, documents, rows):
    repeated = [*rows, rows[3], rows[8], (None, "w x y z q"), (None, "other text")]
    kept = [r["doc_id"] for r in keep_one_of_each(spark, documents(repeated)).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({c for _, c in expected(rows, 5, 80).values()})
    assert keep_one_of_each(spark, documents([])).collect() == []


def test_job(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_job(spark, small_dir).collect()}
    assert got == expected(rows, 3, 90)
