"""The model is a probability, and predicts held-out text better than word counts do."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from proxigrid.llm.language_model import LogBilinear, score_documents, scoring_job


def expected(rows):
    """doc_id -> (held_out, n_tokens, n_known, train_tokens, base_score)."""
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in rows}
    held = {i: zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    n, v = counts.total(), len(counts)
    base = lambda ws: math.fsum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)
    return {i: (held[i], len(ws), sum(counts[w] > 0 for w in ws), n, base(ws)) for i, ws in tokens.items()}


def check(got, want):
    assert {r["doc_id"] for r in got} == want.keys()
    for r in got:
        assert tuple(r)[1:5] == want[r["doc_id"]][:4]
        assert math.isclose(r["base_score"], want[r["doc_id"]][4], rel_tol=1e-9, abs_tol=1e-9)
        assert r["score"] < 0 and math.isfinite(r["score"])


def test_counts_and_held_out_gain(spark, documents):
    # Made-up text in which each word mostly decides the next one.
    rng = random.Random(3)

    def text():
        words = [rng.randrange(60)]
        for _ in range(rng.randrange(20, 200)):
            words.append((words[-1] * 7 + 1) % 60 if rng.random() < 0.9 else rng.randrange(60))
        return " ".join(f"W{w}" for w in words) + f" only{rng.random()}"

    rows = [(i, text()) for i in range(3000)] + [(3000, None), (3001, ""), (None, "W1 Ünseen")]
    got = score_documents(spark, documents(rows)).collect()
    check(got, expected(rows))
    held = [r for r in got if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    assert gain > 0.3


def test_chances_add_up_to_one():
    model = LogBilinear(np.full(20, 0.05), seed=4)
    model.parts = [p + np.random.default_rng(1).normal(size=p.shape) for p in model.parts]
    one, two, sums = model.tables()
    chances = np.exp(one[:, None, :] + two[None, :, :] - sums[:, :, None])
    assert np.allclose(chances.sum(axis=2), 1, atol=1e-4)


def test_repeated_rows_and_empty_tables(spark, documents):
    assert [r["n_tokens"] for r in score_documents(spark, documents([(1, "a b"), (1, "a b")])).collect()] == [3, 3]
    assert score_documents(spark, documents([])).collect() == []


def test_job(spark, medium_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = scoring_job(spark, medium_dir).collect()
    check(got, expected(rows))
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
