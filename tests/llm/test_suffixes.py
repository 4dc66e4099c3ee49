"""Byte removal against a direct reading of its definition."""

from __future__ import annotations

import hashlib
import random

import pytest

from proxigrid.llm.suffixes import byte_removal_job, remove_repeated_bytes


def expected(rows, width=50):
    """doc_id -> (n_bytes, n_removed, n_spans, kept bytes); ids are unique here."""
    data = {i: (t or "").encode() for i, t in rows}
    first = {}
    for i in sorted(data):
        for p in range(len(data[i]) - width + 1):
            first.setdefault(data[i][p:p + width], i)
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - width + 1):
            if first[d[p:p + width]] < i:
                gone[p:p + width] = b"\1" * width
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g))
    return out


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: pieces of shared passages, some just long enough, joined in new orders, and runs of one letter.
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcé 🙂", k=n))
    passages = [letters(400) for _ in range(4)]
    out = [(0, None), (1, ""), (2, "x" * 49), (3, "x" * 50), (4, "x" * 700), (5, "ab" * 90), (6, "ba" * 90)]
    for i in range(7, 160):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            p, a, n = rng.choice(passages), rng.randrange(380), rng.choice([30, 38, 40, 42, 45, 48, 50, 53, 70, 150])
            parts += [letters(rng.choice([0, 0, 1, 30])), p[a:a + n]]
        out.append((i, "".join(parts)))
    return [*out, (200, out[40][1]), (201, out[40][1])]


def test_equals_definition(spark, documents, rows):
    docs = documents(rows).withColumnRenamed("source", "row").withColumnRenamed("lang", "kept")
    got = {r["row"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeated_bytes(spark, docs).collect()}
    assert got == expected(rows)


def test_repeated_rows_null_ids_and_empty_table(spark, documents):
    text = "".join(chr(97 + i * i % 23) for i in range(60))
    got = remove_repeated_bytes(spark, documents([(5, text), (5, text), (None, text)])).collect()
    assert sorted((r["row"]["doc_id"] or -1, r["n_removed"]) for r in got) == [(-1, 60), (5, 0), (5, 0)]
    assert remove_repeated_bytes(spark, documents([])).collect() == []


def test_job(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (*w[:3], hashlib.sha256(w[3]).hexdigest()) for i, w in expected(rows).items()}
    assert {r["doc_id"]: tuple(r)[1:] for r in byte_removal_job(spark, small_dir).collect()} == want
