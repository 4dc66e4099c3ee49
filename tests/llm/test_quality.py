"""Quality counts against plain Python; cutoffs against the guarantee they give."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from proxigrid.llm.quality import RISK, binomial_tail, measure, quality_job, rate_quality

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = {}
    for r in runs:
        times[r] = times.get(r, 0) + 1
    repeated = {p for i, r in enumerate(runs) if times[r] > 1 for p in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts(spark, documents):
    rng = random.Random(6)
    odd = [None, "", "\n \n", "a " * 50, "x\n\nx\n x\nx", "é# ~🙂 <b>", " a b c d e f g h  a b c d e f g h", "\x0bq\x0c\x00 \xa0"]
    mixed = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(200)]
    texts = dict(enumerate([*odd, *mixed]))
    got = {r["doc_id"]: tuple(r["quality"][c] for c in COUNTS) for r in measure(documents(list(texts.items()))).collect()}
    assert got == {i: expected(t) for i, t in texts.items()}


def test_binomial_tail(spark):
    for k, n, p in [(0, 10, 0.1), (3, 100, 0.05), (4, 20000, 0.001), (90, 100, 0.5), (0, 0, 0.1), (700, 90000, 0.01)]:
        exact = 1.0 if k >= n * p else math.fsum(
            math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p) + (n - j) * math.log1p(-p)) for j in range(k + 1))
        got = spark.range(1).select(binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-7)


def test_cutoffs_keep_good_text(spark, documents):
    # Made-up words; bad documents carry symbols, and one language has too few labels to judge by.
    rng = random.Random(8)
    text = lambda tail: " ".join(f"w{rng.randrange(10**6)}{tail}" for _ in range(30))
    rows = [(i, text("$$$" if i % 5 == 0 else ""), "de" if i < 20 else None if i % 2 else "en") for i in range(6000)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i, *_ in rows] + [(None, 1, 0), (7, None, 0)], "doc_id long, quality int, toxic int")
    docs = documents(rows).withColumnRenamed("source", "quality").withColumnRenamed("n_chars", "rule")
    kept = {r["doc_id"]: r["quality"]["kept"] for r in rate_quality(spark, docs, labels).collect()}
    assert len(kept) == 6000
    assert all(kept[i] for i in range(20))
    assert [kept[i] for i in range(20, 6000)] == [i % 5 > 0 for i in range(20, 6000)]
    assert rate_quality(spark, documents([]), labels).collect() == []
    none = rate_quality(spark, documents(rows[:40]), labels.limit(0))
    assert all(r["quality"]["kept"] for r in none.collect())


def test_some_hundred_labels_are_enough(spark, documents):
    # Made-up words in four languages; bad documents carry symbols or repeat a line, and some good ones repeat a little.
    rng = random.Random(5)
    words = lambda n, tail="": " ".join(f"w{rng.randrange(10**6)}{tail}" for _ in range(n))
    line = lambda n: "\n".join([words(5)] * n)
    kinds = [lambda: words(30, "$"), lambda: f"{words(60)}\n{line(4)}", *[lambda: words(40)] * 7, lambda: f"{words(9)}\n" * 2 + "\n".join(words(9) for _ in range(9))]
    rows = [(i, kinds[i // 4 % 10](), ("de", "en", "es", "fr")[i % 4]) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i // 4 % 10 > 1)) for i, *_ in rows], "doc_id long, quality int")
    kept = {r["doc_id"]: r["quality"]["kept"] for r in rate_quality(spark, documents(rows), labels).collect()}
    assert kept == {i: i // 4 % 10 > 1 for i in range(1200)}


def test_job(spark, medium_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    good = {r["doc_id"] for r in spark.read.parquet(f"{medium_dir}/labels.parquet").where("quality = 1").collect()}
    rows = quality_job(spark, medium_dir).collect()
    assert {r["doc_id"]: tuple(r)[1:-1] for r in rows} == {i: expected(t) for i, t in docs.items()}
    judged = [r["kept"] for r in rows if r["doc_id"] in good and not r["base_failed"]]
    assert judged.count(False) <= RISK * len(judged)
