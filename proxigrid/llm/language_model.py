"""Score documents with a log-bilinear language model, trained with noise-contrastive estimation.

The model predicts each word from the two before it.  Frequent words have vectors of their own; all others
share one class, within which a word's chance follows its count in the corpus.  Every task trains on its
own documents, and the weighted mean of the parameters is the model.  As the context enters as a sum of
vectors, the normalising sums of all contexts come from one matrix product, and every token gets a true
probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.hashing import LOWER, Words, slices_of, texts_of, words_of
from proxigrid.llm.workspace import Workspace

CLASSES = 1024
COMMON = 1 << 18
SIZE = 16
NOISE = 64
BATCH = 8192
RATE = 0.05
FOLDS = 10
END = np.uint64(0xE0D)


def held_out(doc_ids: pa.Array) -> np.ndarray:
    """Documents that nothing is learnt from; a null id counts as an empty text."""
    return np.array([zlib.crc32(b"" if i is None else str(i).encode()) % FOLDS == 0 for i in doc_ids.to_pylist()], bool)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text in lower case, each text followed by an end; and where each begins."""
    words: Words = words_of(texts_of(column), fold=LOWER)
    n = len(words.first) - 1
    tokens = np.full(len(words.hashes) + n, END)
    tokens[np.arange(len(words.hashes)) + words.text_of()] = words.hashes
    return tokens, words.first + np.arange(n + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts of the training documents, summed over a few million tokens at a time."""
    waiting: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(waiting or [np.zeros(0, np.uint64)]), return_counts=True)
        waiting.clear()
        return pa.record_batch({"token": tokens.view(np.int64), "n": counts.astype(np.int64)})

    for batch in slices_of(batches):
        tokens, first = tokens_of(batch["text"])
        waiting.append(tokens[np.repeat(~held_out(batch["doc_id"]), np.diff(first))])
        if sum(map(len, waiting)) > 4_000_000:
            yield counted()
    yield counted()


@dataclass
class Vocabulary:
    """Counts of the common tokens, sorted by hash; class 0 is for all that have none of their own."""

    tokens: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    train_tokens: int
    distinct: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (-1: not a common token) and classes."""
        if not len(self.tokens):
            return np.full(len(tokens), -1), np.zeros(len(tokens), int)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        return np.where(known, self.counts[at], -1), np.where(known, self.classes[at], 0)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 chance of a token by its count alone."""
        return np.log10((counts + 0.1) / (self.train_tokens + 0.1 * (self.distinct + 1)))

    def class_chances(self) -> np.ndarray:
        chances = np.zeros(int(self.classes.max(initial=0)) + 1)
        own = self.classes > 0
        chances[self.classes[own]] = 10 ** self.base(self.counts[own])
        chances[0] = 1 - chances.sum()
        return chances


def contexts(classes: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two tokens before each; `start` before a text's first."""
    place = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
    return tuple(np.where(place >= back, np.roll(classes, back), start) for back in (1, 2))


class LogBilinear:
    """Vectors for the two context places and for the predicted class, and a bias for each class."""

    def __init__(self, chances: np.ndarray, seed: int = 0):
        rng, n = np.random.default_rng(seed), len(chances)
        self.noise = np.log(chances)
        self.parts = [rng.normal(0, 0.1, (n + 1, SIZE)), rng.normal(0, 0.1, (n + 1, SIZE)), rng.normal(0, 0.1, (n, SIZE)), self.noise[:, None].copy()]
        self.squares = [np.full(len(p), 1e-2) for p in self.parts]

    def _step(self, part: int, rows: np.ndarray, gradient: np.ndarray) -> None:
        n = len(self.parts[part])
        total = np.stack([np.bincount(rows, column, n) for column in gradient.T], axis=1)
        self.squares[part] += (total**2).mean(axis=1)
        self.parts[part] += RATE * total / np.sqrt(self.squares[part])[:, None]

    def learn(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation: tell each token from NOISE draws of the class frequencies."""
        first, second, vectors, bias = self.parts
        noise = np.minimum(np.searchsorted(np.cumsum(np.exp(self.noise)), rng.random(NOISE)), len(bias) - 1)
        context = first[one] + second[two]
        odds = lambda score, of: 1 / (1 + np.exp(np.clip(-(score + bias[of, 0] - self.noise[of] - np.log(NOISE)), -30, 30)))
        true = 1 - odds((context * vectors[target]).sum(axis=1), target)
        false = -odds(context @ vectors[noise].T, noise)
        back = true[:, None] * vectors[target] + false @ vectors[noise]
        rows = np.concatenate([target, noise])
        forward = np.concatenate([true[:, None] * context, false.T @ context])
        self._step(0, one, back)
        self._step(1, two, back)
        self._step(2, rows, forward)
        self._step(3, rows, np.concatenate([true, false.sum(axis=0)])[:, None])

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each class after each context class, by place, and the logarithm of the sum for each context."""
        first, second, vectors, bias = self.parts
        a, b = first @ vectors.T, second @ vectors.T + bias.T
        high_a, high_b = a.max(axis=1, keepdims=True), b.max(axis=1, keepdims=True)
        sums = np.log(np.exp(a - high_a) @ np.exp(b - high_b).T) + high_a + high_b.T
        return a.astype(np.float32), b.astype(np.float32), sums.astype(np.float32)


def _train(vocabulary):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary.value
        model, rng, seen = LogBilinear(words.class_chances()), np.random.default_rng(TaskContext.get().partitionId()), 0
        for batch in slices_of(batches):
            tokens, first = tokens_of(batch["text"])
            classes = words.look_up(tokens)[1]
            one, two = contexts(classes, first, len(model.noise))
            at = rng.permutation(np.flatnonzero(np.repeat(~held_out(batch["doc_id"]), np.diff(first))))
            for begin in range(0, len(at), BATCH):
                some = at[begin: begin + BATCH]
                model.learn(one[some], two[some], classes[some], rng)
            seen += len(at)
        if seen:
            yield pa.record_batch({"model": pa.array([(np.append(np.concatenate([p.ravel() for p in model.parts]), 1) * seen).tobytes()])})

    return train


def _score(vocabulary, tables):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (one_table, two_table, sums) = vocabulary.value, tables.value
        part, row, rest = TaskContext.get().partitionId(), 0, np.log10(words.class_chances()[0])
        for batch in slices_of(batches):
            tokens, first = tokens_of(batch["text"])
            counts, classes = words.look_up(tokens)
            one, two = contexts(classes, first, len(sums) - 1)
            common = counts >= 0
            base = np.where(common, words.base(np.maximum(counts, 0)), 0)
            chance = (one_table[one, classes] + two_table[two, classes] - sums[one, two]) / np.log(10)
            chance = chance + np.where(classes == 0, base - rest, 0)
            total = lambda x: np.add.reduceat(x, first[:-1]) if len(first) > 1 else x
            rare = np.append(0, np.cumsum(~common))[first]
            yield pa.record_batch({
                "part": np.full(len(batch), part), "row": np.arange(row, row + len(batch)), "doc_id": batch["doc_id"], "held_out": held_out(batch["doc_id"]),
                "n_tokens": np.diff(first), "n_common": total(common.astype(np.int64)), "base": total(base), "chance": total(chance),
                "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~common].view(np.int64)))})
            row += len(batch)

    return score


_SCORED = ("part long, row long, doc_id long, held_out boolean, n_tokens long, n_common long, base double, chance double, rare array<long>")


def score_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The log10 probability of each document, by the model and by word counts alone.

    Nine tenths of the documents, chosen by doc_id, are learnt from; the others are held out.  Tokens are words
    with letters A-Z in lower case, and one end for each text, so a null or empty text is one token.  Columns:
    doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens, base_score, score.
    Counts and training cover all documents; only the COMMON most frequent words are sent to every task, and
    other words find their counts by a join.
    """
    work = Workspace(spark, "language-model")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = work.save(texts.mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = np.array(counts.orderBy(F.desc("n"), "token").limit(COMMON).collect(), np.int64).reshape(-1, 2)
    classes = np.where(np.arange(len(common)) < CLASSES - 1, np.arange(len(common)) + 1, 0)
    order = np.argsort(common[:, 0].view(np.uint64))
    words = Vocabulary(common[order, 0].view(np.uint64), common[order, 1], classes[order], *total)
    vocabulary = spark.sparkContext.broadcast(words)

    model = LogBilinear(words.class_chances())
    sizes = [p.size for p in model.parts]
    trained = work.save(texts.mapInArrow(_train(vocabulary), "model binary"), "models").rdd.map(lambda r: np.frombuffer(r[0]))
    summed = trained.treeAggregate(np.zeros(sum(sizes) + 1), np.add, np.add)
    if summed[-1]:
        model.parts = [p.reshape(old.shape) for p, old in zip(np.split(summed[:-1] / summed[-1], np.cumsum(sizes)[:-1]), model.parts, strict=True)]
    tables = spark.sparkContext.broadcast(model.tables())

    scored = work.save(texts.mapInArrow(_score(vocabulary, tables), _SCORED), "scored")
    each = scored.select("part", "row", F.explode("rare").alias("token")).join(counts, "token", "left")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(words.train_tokens + 0.1 * (words.distinct + 1)))
    rare = each.groupBy("part", "row").agg(F.sum(log).alias("rare_base"), F.count("n").alias("n_rare"))
    found = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rare, ["part", "row"], "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + found("n_rare")).alias("n_known"), F.lit(words.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + found("rare_base")).alias("base_score"), (F.col("chance") + found("rare_base")).alias("score"))


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document."""
    return score_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
