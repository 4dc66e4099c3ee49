"""Passage removal against a direct reading of its definition."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from proxigrid.llm.passages import COVER, PERIOD, passage_removal_job, remove_repeated_passages


def expected(rows, width=50):
    """doc_id -> (n_words, n_removed, kept words); ids are unique here."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][p:p + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - width + 1):
            if first[tuple(w[p:p + width])] < i:
                gone |= set(range(p, p + width))
        out[i] = (len(w), len(gone), [x for p, x in enumerate(w) if p not in gone])
    return out


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: shared passages at odd shifts, copies, one word repeated, and odd white space.
    rng = random.Random(5)
    word = lambda: rng.choice(["la", "ô", "bé", "x"]) + str(rng.randrange(400))
    passage = [word() for _ in range(130)]
    out = [(0, None), (1, ""), (2, " \n\t "), (3, " ".join(passage)), (4, "a " * 400), (5, "a\n" * 90 + "b")]
    for i in range(6, 60):
        a, n = rng.randrange(80), rng.choice([48, 49, 50, 51, 60])
        body = [word() for _ in range(rng.randrange(80))] + passage[a:a + n] + [word() for _ in range(rng.randrange(80))]
        out.append((i, rng.choice([" ", "\n", " \x0b", "  "]).join(body)))
    return [*out, (70, out[20][1]), (71, out[20][1]), (72, " ".join(passage[:49]))]


def test_equals_definition(spark, documents, rows):
    docs = documents(rows).withColumnRenamed("source", "passages").withColumnRenamed("lang", "places")
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark, docs).collect()}
    want = expected(rows)
    assert got.keys() == want.keys()
    for i, (n, gone, kept) in want.items():
        assert (got[i]["passages"]["n_words"], got[i]["passages"]["n_removed"]) == (n, gone)
        assert re.findall(r"[^\x20\x09-\x0D]+", got[i]["text"] or "") == kept
        assert gone or got[i]["text"] == dict(rows)[i]


def test_repeated_rows_null_ids_and_empty_table(spark, documents):
    text = " ".join(f"w{i}" for i in range(60))
    got = remove_repeated_passages(spark, documents([(5, text), (5, text), (None, text), (7, "short")])).collect()
    assert sorted((r["doc_id"] or -1, r["passages"]["n_removed"]) for r in got) == [(-1, 60), (5, 0), (5, 0), (7, 0)]
    assert remove_repeated_passages(spark, documents([])).collect() == []


def test_job_digests_kept_words(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = {r[0]: tuple(r)[1:] for r in passage_removal_job(spark, small_dir).collect()}
    assert got == {i: (n, gone, hashlib.sha256(" ".join(kept).encode()).hexdigest()) for i, (n, gone, kept) in expected(rows).items()}
