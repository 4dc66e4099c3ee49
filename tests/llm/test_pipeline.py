"""The stages' decisions take effect, and clean documents pass."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run


def test_planted_cases(spark, documents, scratch):
    # Made-up corpus: clean texts, junk, near copies, a shared passage and a leaked benchmark item.
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    clean = {i: words(120) for i in range(1500)}
    copy, passage, item = [*clean[3]], words(60), words(30)
    copy[50] = "changed"
    rows = {i: " ".join(w) for i, w in clean.items()}
    rows |= {2000 + i: " ".join(f"{w}$$$" for w in words(50)) for i in range(300)}
    rows |= {3000: " ".join(copy), 3001: " ".join([*words(40), *passage]), 3002: " ".join([*passage, *words(40)]), 3003: " ".join([*words(30), *item[5:20]]), 3004: "too short"}
    documents(list(rows.items())).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 2000), 0) for i in rows if i < 3000], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, after = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in STAGES[:-1]:
        path = f"{scratch}/{name.replace(' ', '-')}"
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        result.write.parquet(path)
        docs = spark.read.parquet(path)
        after.append({r["doc_id"]: r["text"] for r in docs.collect()})
    junk, copies, cut, leaks = after
    assert junk.keys() == {*clean, 3000, 3001, 3002, 3003}
    assert copies.keys() == junk.keys() - {3000}
    assert len(cut[3002].split()) == 40 and cut[3001] == rows[3001]
    assert leaks.keys() == copies.keys() - {3003}
    assert all(leaks[i] == rows[i] for i in clean)
    assert {r["doc_id"] for r in run(spark, scratch).collect()} == leaks.keys()


def test_odd_rows(spark, documents, scratch):
    rows = [(None, None), (1, ""), (2, "a b"), (2, "a b"), (None, "word " * 40), (3, " ".join(f"w{i}" for i in range(40)))]
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for table in (rows, []):
        docs = documents(table)
        for _, stage in STAGES:
            docs = stage(spark, docs, scratch)
        assert {r["doc_id"] for r in docs.collect()} == ({3} if table else set())
