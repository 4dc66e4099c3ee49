"""Fingerprints: agreement estimates the generalised Jaccard index of five-word runs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from proxigrid.llm.fingerprints import DIGITS, SAMPLES, fingerprint_texts, likeness, with_fingerprints


def _runs(text):
    words = text.lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(len(words)))


def _jaccard(a, b):
    a, b = _runs(a), _runs(b)
    return sum((a & b).values()) / sum((a | b).values())


def test_agreement_is_the_generalised_jaccard_index(spark, documents):
    # many pairs of each kind, since one fingerprint has few samples
    line = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n))
    kinds = {
        "half": lambda k: (line(k, 60), line(k, 30) + " " + line(-k, 30)),
        "weights": lambda k: ((line(k, 5) + " ") * 12 + line(k, 40), (line(k, 5) + " ") * 3 + line(k, 40)),
        "near copy": lambda k: (line(k, 200), line(k, 190)),
    }
    pairs = [(kind, *make(k)) for kind, make in kinds.items() for k in range(1, 101)]
    rows = documents([(2 * i + j, text) for i, (_, *texts) in enumerate(pairs) for j, text in enumerate(texts)])
    prints = with_fingerprints(rows).select("doc_id", "fingerprint")
    a, b = (prints.where(F.col("doc_id") % 2 == j).select((F.col("doc_id") - j).alias("pair"), F.col("fingerprint").alias(n)) for j, n in enumerate("ab"))
    found = {r["pair"] // 2: r["near"] for r in a.join(b, "pair").select("pair", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    for kind in kinds:
        of_kind = [i for i, p in enumerate(pairs) if p[0] == kind]
        estimated, true = (sum(of(i) for i in of_kind) / len(of_kind) for of in (found.get, lambda i: _jaccard(*pairs[i][1:])))
        assert estimated == pytest.approx(true, abs=0.04), kind


def test_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "One two"), (4, "One two"), (None, "one  TWO"), (5, "x " * 50_000), (6, "three")]
    docs = documents(rows).withColumn("key", F.lit(1)).withColumn("fingerprint", F.lit("old")).withColumn("term", F.lit(2))
    out = with_fingerprints(docs)
    assert sorted(out.columns) == sorted(docs.columns)
    found = [(r["doc_id"], r["fingerprint"]) for r in out.collect()]
    assert len(found) == len(rows) and all(len(f) == DIGITS * SAMPLES for _, f in found)
    prints = {}
    for i, f in found:
        assert prints.setdefault(i, f) == f
    assert prints[1] == prints[2] == prints[3] and prints[4] == prints[None]
    assert len({prints[i] for i in (1, 4, 5, 6)}) == 4
    assert fingerprint_texts(docs.limit(0)).collect() == []
