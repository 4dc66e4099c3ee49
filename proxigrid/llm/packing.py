"""Pack tokenised documents into sequences of a fixed length, planned from the histogram of lengths.

Best-fit decreasing needs only how many pieces there are of each length, at most as many numbers as a
sequence has tokens, so one small plan covers a corpus of any size.  It says which ranks within a length
share a stretch of sequences; each piece then finds its slot by joining on its length and rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proxigrid.llm.hashing import slices_of
from proxigrid.llm.workspace import Workspace

CAPACITY = 2048
END = b"\0\0\0\0"
SLOT = "length int, first_rank long, last_rank long, first_sequence long, offset long"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit bytes; each distinct word is encoded once in a task.

    The tokenizer must ignore case, drop white space and split there, and split letters from marks, so that a
    text's ids are those of its words, and a word's are those of its letters and of the mark that ends it.
    It finds its special tokens before it ignores case, so words that may hold one keep theirs.
    """

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer_json), most
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        new = {w for w in words if w not in self}
        if len(self) + len(new) > self.most:
            self.clear()
            new = set(words)
        if new:
            self._learn(new)
        return b"".join(map(self.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        parts = {w: (w[:-1].lower(), w[-1:]) if w[-1:] in b".,!?" and w[-2:-1].isalpha() else (w.lower(),) for w in words}
        together = b" ".join(words).lower()
        parts.update([(w, (w,)) for special in self.special if special in together for w in words if special in w.lower()])
        stems = [s for s in {s for p in parts.values() for s in p} if s not in self]
        encoded = self.tokenizer.encode_batch_fast([s.decode() for s in stems], add_special_tokens=False)
        self.update((s, np.array(e.ids, "<u4").tobytes()) for s, e in zip(stems, encoded, strict=True))
        self.update([(w, b"".join([self[s] for s in p])) for w, p in parts.items() if w not in self])


def _pieces(tokenizer, capacity: int, keep_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ranks, part = WordIds(tokenizer.value), Counter(), TaskContext.get().partitionId()
        for batch in slices_of(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist(), strict=True):
                ids = words.encode(text or b"") + END
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start: 4 * (start + capacity)]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), part, ranks[length], own if keep_ids else None))
                    ranks[length] += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)

    return pieces


_PIECE = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, local_rank long, ids binary"
_NAMES = [c.split()[0] for c in _PIECE.split(", ")]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts: for runs of ranks within a length, the first sequence and the offset.

    Pieces first_rank to last_rank of a length go to consecutive sequences, each at the same offset.
    """
    slots, opened = [], 0
    spaces: list[int] = []  # room left in open sequences, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and how many
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            space = spaces[at] if at < len(spaces) else capacity
            first, there = runs[space].pop() if at < len(spaces) else (opened, left)
            each = space // length
            if left < each:
                each, taken = left, 1
            else:
                taken = min(there, left // each)
            if at == len(spaces):
                opened += taken
            else:
                if taken < there:
                    runs[space].append((first + taken, there - taken))
                if not runs[space]:
                    del spaces[at], runs[space]
            for i in range(each):
                slots.append((length, rank, rank + taken - 1, first, capacity - space + i * length))
                rank += taken
            left -= each * taken
            if rest := space - each * length:
                if rest not in runs:
                    insort(spaces, rest)
                runs.setdefault(rest, []).append((first, taken))
    return slots


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most `capacity` tokens.

    A document is its token ids and then id 0; only longer ones are cut.  Columns: doc_id, piece, start (the
    document's tokens before it), length, ids_crc32, sequence_id, offset, and with keep_ids the ids as
    little-endian 32-bit integers.  Null and empty texts are the one token 0.  Rows that repeat are
    packed as often as they stand there.  tokenizer_path names a file of the tokenizers library; see WordIds.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    work = Workspace(spark, "packing")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = work.save(texts.mapInArrow(_pieces(tokenizer, capacity, keep_ids), _PIECE), "pieces")
    # a piece's rank within its length: those in earlier parts, then those before it in its own
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = work.save(parts.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")), "parts")
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_slots(counts, capacity), SLOT)
    ranked = pieces.join(before.select("length", "part", "before"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("local_rank"))
    placed = ranked.join(plan, (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
    return placed.select("doc_id", "piece", "start", ranked["length"].cast("long").alias("length"), "ids_crc32",
                         (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset", *["ids"] * keep_ids)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
