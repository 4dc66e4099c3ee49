"""Mine collocations: phrases of two to four words that occur far more often together than apart.

A phrase can only be frequent if all shorter phrases within it are.  So lengths are mined one after another: a trie of
the frequent phrases of one length goes to all tasks, numpy advances the states of all places in the texts together, and
two matches in a row make a candidate of the next length.  Tasks count these pairs of states, and Spark adds the counts up.

Texts are turned into numbers once: frequent words have one each, and 0 stands for rare words and ends of pieces, which no
frequent phrase contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxigrid.llm.hashing import LOWER, SPACES, Rolling, mix, slices_of, texts_of, words_of
from proxigrid.llm.spelling import LOWER as LOWER_LETTERS
from proxigrid.llm.spelling import UPPER
from proxigrid.llm.tries import Trie, build_trie
from proxigrid.llm.workspace import Workspace
from proxigrid.operators.ordering import dense_ids

LONGEST = 4
#: Characters that end a piece of text; phrases don't cross them.
ENDS = ".,;:!?\n\x0b\x0c\r"
#: Words, and phrases, that tasks receive at a time; more take further passes over the texts.
MOST_WORDS, MOST_PHRASES = 4_000_000, 1_000_000
#: Words that a task looks at together.
STRETCH = 1_000_000

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ENDS]] = True


def _word_keys(texts: pa.Array, langs: pa.Array, words) -> np.ndarray:
    """Hashes of words that differ between languages."""
    langs = texts_of(langs)
    # the languages are mixed once more, or word "en" in language "es" would be word "es" in language "en"
    langs = mix(Rolling(langs.data).slices(langs.offsets[:-1], langs.offsets[1:]))
    return mix(words.hashes + langs[words.text_of()])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = words_of(texts_of(batch["text"]), SPACES | _ENDS)
        yield pa.record_batch({"key": _word_keys(batch["text"], batch["lang"], words).view(np.int64), "id": batch["id"]})


def _numbered(known):
    """Adds to each text's codes those of its words that are in `known`, two arrays of sorted keys and their numbers."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = known.value
        for batch in slices_of(batches):
            texts = texts_of(batch["text"])
            words = words_of(texts, SPACES | _ENDS, LOWER)
            found = _word_keys(batch["text"], batch["lang"], words)
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            # a zero goes between pieces, and between texts
            piece = np.append(0, np.cumsum(_ENDS[texts.data], dtype=np.int64))[words.starts] + words.text_of()
            place = np.arange(len(found)) + np.append(0, np.cumsum(np.diff(piece) > 0))[: len(found)]
            codes = np.zeros(place[-1] + 2 if len(place) else 0, np.int32)
            codes[place] = np.where(keys[at] == found, ids[at], 0)
            first = np.append(place, len(codes))[words.first]
            if batch["codes"].null_count < len(batch):
                codes = np.maximum(codes, batch["codes"].flatten().to_numpy())
            yield pa.record_batch({"lang": batch["lang"], "text": batch["text"], "codes": pa.ListArray.from_arrays(first.astype(np.int32), codes)})

    return numbered


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The codes of many texts at a time; each text's end with a zero."""
    held, size = [], 0
    for batch in batches:
        held.append(batch["codes"].flatten().to_numpy())
        size += len(held[-1])
        if size >= STRETCH:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _candidates(length: int, trie, whole: bool):
    """Counts phrases of `length` words: those whose first words, and last ones, are frequent phrases one word shorter."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = trie and Trie(*trie.value)
        for codes in _stretches(batches):
            codes = np.append(codes, np.zeros(length, np.int32)).astype(np.int64)
            if known is None:
                states = codes
            else:
                at, states = np.flatnonzero(codes[: 1 - length]), np.zeros(len(codes), np.int64)
                now = np.full(len(at), known.root, np.int64)
                for word in range(length - 1):
                    now = known.advance(now, codes[at + word])
                    at, now = at[now > 0], now[now > 0]
                states[at] = now
            last = states[1:] if whole else codes[length - 1:]
            at = np.flatnonzero((states[: len(last)] > 0) & (last > 0))
            _, first, which = np.unique(states[at] << 32 | last[at], return_index=True, return_inverse=True)
            words = codes[at[first][:, None] + np.arange(length)].astype(np.int32)
            words = pa.FixedSizeListArray.from_arrays(words.ravel(), length).cast(pa.list_(pa.int32()))
            yield pa.record_batch({"words": words, "a": np.bincount(which, minlength=len(first)).astype(np.int64)})

    return candidates


def _number_texts(work: Workspace, texts: DataFrame, words: DataFrame) -> DataFrame:
    """codes: each text as numbers.  Every pass fills in the words of one bounded part of the vocabulary."""
    keys = work.save(words.select("lang", F.col("word").alias("text"), "id").mapInArrow(_keys, "key long, id int"), "keys")
    n_words = keys.count()
    coded, before = texts.select("lang", "text", F.lit(None).cast("array<int>").alias("codes")), None
    for part, first in enumerate(range(0, max(n_words, 1), MOST_WORDS)):
        some = keys.where((F.col("id") > first) & (F.col("id") <= first + MOST_WORDS)).toArrow()
        found = np.append(some["key"].to_numpy().view(np.uint64), np.uint64(0)), np.append(some["id"].to_numpy(), 0)
        order = np.argsort(found[0])
        known = work.spark.sparkContext.broadcast((found[0][order], found[1][order]))
        coded = coded.mapInArrow(_numbered(known), "lang string, text string, codes array<int>")
        coded = work.save(coded.select("codes") if first + MOST_WORDS >= n_words else coded, f"codes_{part}")
        known.destroy()
        if before:
            work.drop(before)
        before = f"codes_{part}"
    return coded


def _longer(work: Workspace, codes: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """Frequent phrases of `length` words, from the texts and the frequent phrases one word shorter."""
    if length == 2:  # the words' numbers are their states
        found = codes.mapInArrow(_candidates(2, None, True), "words array<int>, a long")
        return work.save(found.groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= least), "phrases_2")
    parts, tables = shorter.count() // MOST_PHRASES + 1, []
    for part in range(parts):
        some = shorter.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).select("words").toArrow()["words"].combine_chunks()
        trie = build_trie(some.flatten().to_numpy().reshape(-1, length - 1))
        trie = work.spark.sparkContext.broadcast((trie.base, trie.owner, trie.root))
        found = codes.mapInArrow(_candidates(length, trie, parts == 1), "words array<int>, a long")
        tables.append(work.save(found.groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= least), f"phrases_{length}_{part}"))
        trie.destroy()
    found = tables[0]
    for table in tables[1:]:
        found = found.unionAll(table)
    return found


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(20,0)")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """words, a, l, r, score: each phrase at the cut where its parts hold together least."""
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))
    part = lambda words, n: counts.select(F.col("words").alias(words), F.col("a").alias(n))
    cuts = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right")
    scored = cuts.withColumn("l2", _exact("l")).withColumn("r2", _exact("r")).withColumn("a2", _exact("a") * 2_000_000)
    scored = scored.withColumn("score", F.expr("a2 div (l2 + r2)"))
    return scored.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def _parts_of_longer(phrases: DataFrame) -> DataFrame:
    """words, longer: for each phrase within longer ones, how often the most frequent of these occurs."""
    inner = lambda size: F.array(*[F.slice("words", at, length) for length in range(2, size) for at in range(1, size - length + 2)])
    inside = F.when(F.size("words") == 3, inner(3)).when(F.size("words") == 4, inner(4))
    return phrases.select(F.explode(inside).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))


def mine_phrases(spark: SparkSession, docs: DataFrame, least: int = 30, top: int = 2000, cover: int = 80) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has two to four words of one piece of text and occurs a >= `least` times.  Its score is 2,000,000 a / (l + r),
    rounded down, where l and r count its two parts at the cut that gives the lowest score (of equal ones, the first).
    Phrases within a longer one that occurs `cover` % as often or more are left out.  n is the language's number of words.
    Ranks go by score, a, and the phrase's bytes.  A null lang is `und`; null and empty texts have no words;
    rows that repeat count each time.
    """
    work = Workspace(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    each = F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER_LETTERS), F.lit(r"[^ \t.,;:!?\n\x0B\f\r]+"), F.lit(0)))
    counts = work.save(texts.select("lang", each.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("a")), "counts")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = counts.where(F.col("a") >= least).select(F.struct("lang", "word").alias("one"), "a")
    words = frequent.join(dense_ids(frequent, "one"), "one").select("one.*", F.col("id").cast("int").alias("id"), "a")
    words = work.save(words, "words")
    codes = _number_texts(work, texts, words)

    lengths = [words.select(F.array("id").alias("words"), "a")]
    for length in range(2, LONGEST + 1):
        lengths.append(_longer(work, codes, lengths[-1], length, least))
    phrases = lengths[1]
    for more in lengths[2:]:
        phrases = phrases.unionAll(more)
    kept = phrases.join(_parts_of_longer(phrases), "words", "left").where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * cover))
    scored = work.save(_weakest_cuts(kept.select("words", "a"), phrases.unionAll(lengths[0])), "scored")

    spelled = scored.select("*", F.posexplode("words").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("lang", "words", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("each"))
    spelled = spelled.withColumn("phrase", F.array_join("each.word", " "))
    # a language's phrases are ranked in many groups first, so no task has to sort them all
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = spelled.withColumn("group", F.pmod(F.xxhash64("words"), F.lit(64)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in the documents."""
    return mine_phrases(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
