"""Find benchmark passages in training documents with suffix arrays, and remove the documents that hold them.

Each shard of training text gets an array of its suffixes, sorted by their leading words.  Every
benchmark suffix is looked up there by binary search, which gives all places that share its leading
words; places that continue each other form the longest verbatim matches.  Shards are searched where
they are read, so no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.hashing import LOWER, covered, texts_of, words_of
from proxigrid.llm.rows import with_struct

#: Everything but digits, letters and what is beyond ASCII separates words.
BREAKS = np.ones(256, bool)
BREAKS[0x30:0x3A] = BREAKS[0x61:0x7B] = BREAKS[0x80:] = False

WINDOW = 10

FIELDS = "n_words long, n_hit long, matches array<struct<item_id: string, start: long, n_words: long>>"


@dataclass
class Items:
    """Some benchmark items: the ids of their words in one row, and the windows to look for."""

    names: list[str]
    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    item: np.ndarray


def _items(names: list[str], texts: list[str], window: int) -> Items:
    words = words_of(texts_of(pa.array(texts, pa.large_string())), BREAKS, LOWER)
    vocabulary, coded = np.unique(words.hashes, return_inverse=True)
    item = words.text_of()
    place, sizes = np.arange(len(item)) - words.first[item], np.diff(words.first)[item]
    widths = np.minimum(sizes, window)
    whole = place + widths <= sizes
    return Items(names, vocabulary, coded + 1, np.flatnonzero(whole), widths[whole], item[whole])


def item_blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, read one after another."""
    names, texts, size = [], [], 0
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where("text is not null").distinct()
    for name, text in rows.toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text.encode())
        if size >= block_bytes:
            yield _items(names, texts, window)
            names, texts, size = [], [], 0
    if names:
        yield _items(names, texts, window)


def _keys(words: np.ndarray, at: np.ndarray, widths: np.ndarray | int, depth: int, bits: int, filler: int = 0) -> list[np.ndarray]:
    """The first `depth` words after each place, packed into as few integers as hold them, in order."""
    each = 63 // bits
    padded = np.concatenate([words, np.zeros(depth, words.dtype)])
    keys = []
    for begin in range(0, depth, each):
        key = np.zeros(len(at), np.int64)
        for i in range(begin, begin + each):
            word = np.where(i < widths, padded[at + min(i, depth - 1)], filler) if i < depth else 0
            key = (key << bits) | word
        keys.append(key)
    return keys


def _search(array: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of many keys at once: how many entries come before each (or are equal to it)."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(array[0]))
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for have, want in zip(array, wanted, strict=True):
            less |= equal & (have[middle] < want)
            equal &= have[middle] == want
        right = less | equal if after else less
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def find_items(hashes: np.ndarray, first: np.ndarray, items: Items, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (window of the benchmark, word of the shard) that begin equal passages."""
    code = np.searchsorted(items.vocabulary, hashes)
    code = np.where(items.vocabulary[np.minimum(code, len(items.vocabulary) - 1)] == hashes, code + 1, 0)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    spaced = np.zeros(len(hashes) + len(first), np.int64)  # an unknown word stands between texts
    spaced[np.arange(len(hashes)) + text] = code
    suffixes = np.flatnonzero(spaced)
    bits = int(len(items.vocabulary) + 1).bit_length()
    keys = _keys(spaced, suffixes, window, window, bits)
    order = np.lexsort(keys[::-1])
    keys, suffixes = [k[order] for k in keys], suffixes[order]
    low = _search(keys, _keys(items.words, items.starts, items.widths, window, bits), after=False)
    high = _search(keys, _keys(items.words, items.starts, items.widths, window, bits, (1 << bits) - 1), after=True)
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    place = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]]
    return which, place - np.searchsorted(first[1:] + np.arange(len(first) - 1), place, "left")


def _matcher(blocks: list, window: int):
    def measure():
        def compute(column: pa.Array) -> dict[str, pa.Array]:
            words = words_of(texts_of(column), BREAKS, LOWER)
            n, text_of = len(words.starts), words.text_of()
            hit = np.zeros(n, bool)
            found = []
            for block in blocks:
                items = block.value
                which, place = find_items(words.hashes, words.first, items, window)
                if not len(which):
                    continue
                hit |= covered(place, items.widths[which], n)
                # hits that continue each other, in the item and in the document, are one match
                order = np.lexsort([place, place - items.starts[which], items.item[which]])
                which, place = which[order], place[order]
                shift, item = place - items.starts[which], items.item[which]
                new = np.append(True, (np.diff(place) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0) | (np.diff(text_of[place]) != 0))
                begins = np.flatnonzero(new)
                ends = np.append(begins[1:], len(place)) - 1
                found += zip(text_of[place[begins]].tolist(), [items.names[i] for i in item[begins]], (place[begins] - words.first[text_of[place[begins]]]).tolist(),
                             (place[ends] + items.widths[which[ends]] - place[begins]).tolist(), strict=True)
            found.sort()
            offsets = np.searchsorted([f[0] for f in found], np.arange(len(column) + 1)) if found else np.zeros(len(column) + 1, int)
            values = pa.StructArray.from_arrays([pa.array([f[i + 1] for f in found], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                                ["item_id", "start", "n_words"])
            totals = np.concatenate([[0], np.cumsum(hit)])[words.first]
            return {"n_words": pa.array(np.diff(words.first)), "n_hit": pa.array(np.diff(totals)),
                    "matches": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)}

        return compute

    return measure


def find_benchmarks(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = 4_000_000) -> DataFrame:
    """docs with a struct `benchmarks`: its words, how many lie in benchmark passages, and the longest matches.

    A passage is `window` consecutive words of an item, or all words of a shorter one; letters A-Z match
    in either case.  A match has the item, the document's word it starts at and its length in words.
    Items (item_id, text) are sent to the executors in blocks of `block_bytes`, as many as there are.
    Null texts have no words; an item without an id has the id ''.
    """
    blocks = [spark.sparkContext.broadcast(b) for b in item_blocks(items, window, block_bytes)]
    return with_struct(docs, "benchmarks", FIELDS, _matcher(blocks, window))


def remove_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns; see find_benchmarks()."""
    return find_benchmarks(spark, docs, items, window).where("benchmarks.n_hit = 0").drop("benchmarks")


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and a digest of the items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmarks(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct("benchmarks.matches.item_id"))
    return found.select("doc_id", "benchmarks.n_words", "benchmarks.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("benchmarks.n_hit") > 0).alias("contaminated"))
