"""Group spelling variants: rare words one letter away from a far more frequent one.

Words are compared by their letter counts.  One inserted or deleted letter changes these by a squared distance of one, and
one replaced letter by two, so a matrix product of two blocks' letter counts tells which few pairs to compare letter by
letter.  A block holds words that have equally many letters of each of four kinds.  One edit changes at most two of these
numbers by one, so most blocks never meet.  Large blocks are split into parts of bounded size, and each
pair of parts is one row of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.workspace import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word is a run of the letters A-Z and of the characters U+00C0 to U+00FF.
RUN = "[A-Za-zÀ-ÿ]+"
KINDS = [f"kind{k}" for k in range(4)]
#: What one part of a block holds at most, on average: words, and letters.
PART_WORDS, PART_LETTERS = 2048, 1 << 16
#: Pairs of parts that one task compares.
TASK_PAIRS = 32


def count_words(texts: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """word, n: the words of the column `text` and how often they occur overall, A-Z in lower case."""
    words = texts.select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _letters_of_kind(word: Column, kind: int) -> Column:
    letters = "".join(c for c in map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]) if ord(c) % len(KINDS) == kind)
    return F.length(word) - F.length(F.translate(word, letters, ""))


def _steps() -> list[tuple[int, ...]]:
    """How the numbers of letters of each kind change with one edit, each pair of opposite changes once."""
    one = np.eye(len(KINDS), dtype=int)
    replaced = [one[j] - one[i] for i in range(len(KINDS)) for j in range(i + 1, len(KINDS))]
    return [tuple(map(int, step)) for step in [np.zeros(len(KINDS)), *-one, *replaced]]


def _letters(words: pa.Array) -> np.ndarray:
    """Equally long words as a matrix with one character code in each place."""
    return np.array([list(w.encode("latin-1")) for w in words.to_pylist()], np.uint8)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(letters)) * 256, letters.shape[1])
    exact = np.float32 if letters.shape[1] < 2048 else np.float64  # squares of the counts must stay whole numbers
    return np.bincount(rows + letters.ravel(), minlength=len(letters) * 256).reshape(len(letters), 256).astype(exact)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a and of b that differ by exactly one inserted, deleted or replaced letter."""
    if a.shape[1] < b.shape[1]:
        return one_edit_apart(b, a)[::-1]
    counts_a, counts_b = _letter_counts(a), _letter_counts(b)
    used = counts_a.any(0) | counts_b.any(0)
    counts_a, counts_b = counts_a[:, used], counts_b[:, used]
    distance = (counts_a**2).sum(1)[:, None] + (counts_b**2).sum(1) - 2 * (counts_a @ counts_b.T)
    i, j = np.nonzero(distance <= 2)
    if a.shape[1] == b.shape[1]:
        near = (a[i] != b[j]).sum(1) == 1
    else:
        before = np.logical_and.accumulate(a[i, :-1] == b[j], axis=1).sum(1)
        after = np.logical_and.accumulate((a[i, 1:] == b[j])[:, ::-1], axis=1).sum(1)
        near = before + after >= b.shape[1]
    return i[near], j[near]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            (words_a, n_a), (words_b, n_b) = ([batch[f"{what}_{x}"][row].values for what in ("words", "counts")] for x in "ab")
            i, j = one_edit_apart(_letters(words_a), _letters(words_b))
            if batch["same"][row].as_py():
                i, j = i[i < j], j[i < j]
            i, j = pa.array(i), pa.array(j)
            for word, near, n in ((words_a.take(i), words_b.take(j), n_b.take(j)), (words_b.take(j), words_a.take(i), n_a.take(i))):
                yield pa.record_batch({"word": word, "near": near, "near_n": n})


def near_words(work: Workspace, words: DataFrame) -> DataFrame:
    """word, near, near_n: all pairs of words one edit apart, in both directions.  words: distinct `word` and its `n`."""
    blocks = words.select("word", "n", *[_letters_of_kind(F.col("word"), k).alias(kind) for k, kind in enumerate(KINDS)])
    size = F.greatest(F.count("*") / PART_WORDS, F.sum(F.length("word")) / PART_LETTERS)
    sizes = work.save(blocks.groupBy(*KINDS).agg(F.ceil(size).cast("int").alias("n_parts")), "blocks")
    part = F.pmod(F.xxhash64("word"), "n_parts").cast("int").alias("part")
    parts = blocks.join(sizes, KINDS).select(*KINDS, part, F.struct("word", "n").alias("one")).groupBy(*KINDS, "part").agg(F.collect_list("one").alias("all"))
    parts = work.save(parts.select(*KINDS, "part", F.col("all.word").alias("words"), F.col("all.n").alias("counts")), "parts")

    moved = [F.struct(*[(F.col(kind) + by).alias(f"{kind}_b") for kind, by in zip(KINDS, step, strict=True)]) for step in _steps()]
    here = parts.select(*[F.col(c).alias(f"{c}_a") for c in (*KINDS, "part")], F.explode(F.array(*moved)).alias("to")).select("*", "to.*").drop("to")
    there = sizes.select(*[F.col(kind).alias(f"{kind}_b") for kind in KINDS], F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part_b"))
    place = lambda x: F.struct(*[f"{c}_{x}" for c in (*KINDS, "part")])
    block = lambda x: F.struct(*[f"{kind}_{x}" for kind in KINDS])
    pairs = here.join(there, [f"{kind}_b" for kind in KINDS]).where((block("a") != block("b")) | (F.col("part_a") <= F.col("part_b")))
    pairs = work.save(pairs.withColumn("same", place("a") == place("b")), "pairs")
    for x in "ab":
        pairs = pairs.join(parts.select(*[F.col(c).alias(f"{c}_{x}") for c in parts.columns]), [f"{c}_{x}" for c in (*KINDS, "part")])
    # each row is much work for few bytes, so Spark can't tell from their size how many tasks these rows need
    tasks = work.spark.read.parquet(f"{work.root}/pairs").count() // TASK_PAIRS + 1
    pairs = pairs.repartition(tasks, *[f"{c}_{x}" for x in "ab" for c in (*KINDS, "part")])
    found = pairs.select("words_a", "counts_a", "words_b", "counts_b", "same").mapInArrow(_near_words, "word string, near string, near_n long")
    return work.save(found, "near")


def spelling_variants(spark: SparkSession, texts: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near, form_n for all words of the column `text`.

    n_near counts the words one edit away.  form is the most frequent of these (of equals, the first in code-point order) if
    it occurs `times` times as often as the word, else null; form_n is how often.  root follows forms to the last.
    Null and empty texts have no words; rows that repeat count each time; other columns play no role.
    """
    work = Workspace(spark, "spelling")
    words = work.save(count_words(texts, least_letters, least_count), "words")
    near = near_words(work, words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    far = -F.col("best.n") >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(far, F.col("best.near")).alias("form"), F.when(far, -F.col("best.n")).alias("form_n"))
    forms = work.save(forms, "forms")
    work.drop("words", "blocks", "parts", "pairs", "near")
    roots = _roots(work, forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(work: Workspace, links: DataFrame) -> DataFrame:
    """The end of every chain of links; each round doubles the distance that all of them span."""
    step = 0
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = work.save(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots_{step}")
        if step:
            work.drop(f"roots_{step - 1}")
        links, step = ahead.select("word", "root"), step + 1
        if ahead.where("moved").isEmpty():
            return links
