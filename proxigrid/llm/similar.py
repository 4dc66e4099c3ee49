"""Group documents that share most of their word n-grams, by a prefix join that adapts to each document.

Two sets with a high Jaccard index share tokens even in short prefixes, if all sets are ordered alike:
here rare n-grams come first.  A document whose prefix still has frequent n-grams, and so many candidates,
gets a longer one, and must then share two, three or more tokens before anything is verified.  How
frequent an n-gram is comes from hashed counters that every document adds to.

Equal sets are one class from the start.  Classes then link to a few hubs each, those they share most tokens
with, so a group of near copies needs a few comparisons for each member.  Only classes that
are still in different groups are compared pair by pair, and no link between groups is lost.

Before two sets are compared, their parity sketches are: each n-gram flips one bit, so sets differ by at least
as many n-grams as their sketches do by bits.  Few pairs that aren't similar pass this test.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxigrid.llm.hashing import LOWER, Rolling, slices_of, texts_of, words_of
from proxigrid.llm.workspace import LAST_ID, Workspace, identified
from proxigrid.operators.graph import connected_components

COUNTERS = 1 << 20
BLOCKS = 64
MOST_SHARED = 4
CANDIDATES = 16
HUBS = 3
SKETCH_WORDS = 16
SHORT_WORDS = 4


def ngram_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, sorted, one after another, and where each text's begin."""
    words = words_of(texts_of(column), fold=LOWER)
    sizes = np.diff(words.first)
    last = words.first[1:] - np.minimum(sizes, width)
    text = words.text_of()
    starts = np.flatnonzero(np.arange(len(text)) <= last[text])
    text = text[starts]
    grams = Rolling(words.hashes).slices(starts, np.minimum(starts + width, words.first[1:][text]))
    order = np.lexsort([grams, text])
    grams, text = grams[order], text[order]
    new = np.append(True, (np.diff(grams) != 0) | (np.diff(text) != 0))[: len(grams)]
    return grams[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def signatures(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    return Rolling(grams).slices(first[:-1], first[1:]).view(np.int64)


def parity_sketches(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, which bits an odd number of its n-grams falls on."""
    bits = np.zeros((len(first) - 1, SKETCH_WORDS), np.uint64)
    text = np.repeat(np.arange(len(bits)), np.diff(first))
    np.bitwise_xor.at(bits, (text, (grams >> np.uint64(38)) % np.uint64(SKETCH_WORDS)), np.uint64(1) << (grams >> np.uint64(32) & np.uint64(63)))
    return bits


def _members(width: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int32)
        for batch in slices_of(batches):
            grams, first = ngram_sets(batch["text"], width)
            counters += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            sizes = np.diff(first)
            yield pa.record_batch({"id": batch["id"], "version": batch["version"], "set": pa.array(signatures(grams, first), mask=sizes == 0),
                                   "size": sizes, "sketch": pa.FixedSizeListArray.from_arrays(parity_sketches(grams, first).view(np.int64).ravel(), SKETCH_WORDS).cast(pa.list_(pa.int64())),
                                   "counters": pa.nulls(len(batch), pa.binary())})
        if counters.any():
            none = pa.nulls(BLOCKS, pa.int64())
            yield pa.record_batch({"id": np.arange(BLOCKS), "version": none.cast(pa.int32()), "set": none, "size": none, "sketch": pa.nulls(BLOCKS, pa.list_(pa.int64())),
                                   "counters": pa.array([block.tobytes() for block in np.split(counters, BLOCKS)])})

    return members


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counters of each block, summed as they arrive."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counters in zip(batch["id"].to_pylist(), batch["counters"], strict=True):
            sums.setdefault(block, np.zeros(COUNTERS // BLOCKS, np.int64))
            sums[block] += np.frombuffer(counters.as_buffer(), np.int32)
    yield pa.record_batch({"id": pa.array(sums, pa.int64()), "counters": pa.array([s.tobytes() for s in sums.values()], pa.binary())})


def count_ngrams(members: DataFrame) -> np.ndarray:
    """How many sets hold an n-gram of each counter.  Blocks are summed in Spark; the driver gets each sum once."""
    sums = members.where("counters is not null").select("id", "counters").repartition("id").mapInArrow(_sums, "id long, counters binary")
    counts = np.zeros((BLOCKS, COUNTERS // BLOCKS), np.int64)
    for block, counters in sums.collect():
        counts[block] = np.frombuffer(counters, np.int64)
    return counts.ravel()


def needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set must share with any set as similar as that."""
    return -(-sizes * percent // 100)


def _prefixes(width: int, percent: int, counters):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counters.value
        for batch in slices_of(batches):
            grams, first = ngram_sets(batch["text"], width)
            sets, sizes = signatures(grams, first), np.diff(first)
            text = np.repeat(np.arange(len(sizes)), sizes)
            cost = counts[(grams % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort([grams, cost, text])
            grams, cost = grams[order], cost[order]
            place = np.arange(len(grams)) - first[text]
            spare, least = sizes - needed(sizes, percent), needed(sizes, percent)
            # a counter holds other n-grams too, as many as the median one
            likely = np.append(0, np.cumsum(np.maximum(cost - np.median(counts) * 1.5, 0)))
            shared = np.ones(len(sizes), np.int64)
            for more in range(1, MOST_SHARED):
                candidates = likely[np.minimum(first[:-1] + spare + more, first[1:])] - likely[first[:-1]]
                shared += (shared == more) & (candidates > CANDIDATES * 4 ** (more - 1)) & (least > more)
            at = np.flatnonzero(place < (spare + shared)[text])
            yield pa.record_batch({"gram": grams[at].view(np.int64), "set": sets[text[at]], "size": sizes[text[at]].astype(np.int32),
                                   "place": place[at].astype(np.int32), "shared": shared[text[at]].astype(np.int8)})

    return prefixes


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            grams, first = ngram_sets(batch["text"], width)
            own = signatures(grams, first) == batch["set"].to_numpy()
            rows = np.flatnonzero(own)
            yield pa.record_batch({"set": batch["set"].take(pa.array(rows)), "grams": pa.array([grams[first[i]:first[i + 1]].tobytes() for i in rows], pa.binary())})

    return sets


def _short_sketch() -> Column:
    """The sketch folded to a quarter: it still differs by no more bits than the sets do by n-grams."""
    fold = lambda i: reduce(Column.bitwiseXOR, [F.get("sketch", j) for j in range(i, SKETCH_WORDS, SHORT_WORDS)])
    return F.array(*[fold(i) for i in range(SHORT_WORDS)]).alias("sketch")


def _may_be_similar(percent: int, words: int = SKETCH_WORDS) -> Column:
    """Whether the sketches of sets a and b leave it open that these are similar."""
    apart = reduce(Column.__add__, [F.bit_count(F.get("sketch_a", i).bitwiseXOR(F.get("sketch_b", i))) for i in range(words)])
    return apart * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["grams_a"], batch["grams_b"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(keep, pa.bool_()))

    return similar


def group_similar(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: id, version, n_shingles, component.

    Two documents are linked if their sets of `width`-word n-grams (letters A-Z in either case) have a
    Jaccard index of `percent` / 100 or more; component is the smallest id that links reach.  A shorter text
    is one n-gram; one without words, or null, is linked with nothing.  Rows that share an id are one
    document.  id and version are those of identified(): a null id comes last.
    """
    work = Workspace(spark, "similar")
    texts = identified(docs)
    members = work.save(texts.mapInArrow(_members(width), "id long, version int, set long, size long, sketch array<long>, counters binary"), "members")
    counters = spark.sparkContext.broadcast(count_ngrams(members))
    classes = members.where("set is not null").groupBy("set").agg(F.min(F.struct("id", "size", "sketch")).alias("one"))
    classes = work.save(classes.select("set", "one.*"), "classes")

    prefixes = texts.mapInArrow(_prefixes(width, percent, counters), "gram long, set long, size int, place int, shared byte")
    prefixes = work.save(prefixes.distinct(), "prefixes")
    lists = work.save(prefixes.join(_several(prefixes, "set"), "gram"), "lists")
    work.drop("prefixes")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        a, b = (classes.select(*[F.col(c).alias(n) for c, n in (("set", x), ("size", f"size_{x}"), ("sketch", f"sketch_{x}"))]) for x in "ab")
        close = work.save(pairs.join(a, "a").join(b, "b").where(_may_be_similar(percent)).select("a", "b"), f"{name}_close")
        used = close.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(classes.select("set", "id"), "set")
        sets = work.save(texts.join(used, "id").mapInArrow(_sets(width), "set long, grams binary"), f"{name}_sets")
        a, b = (sets.select(F.col("set").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
        links = work.save(close.join(a, "a").join(b, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(_similar(percent), "a long, b long"), name)
        work.drop(f"{name}_close", f"{name}_sets")
        return links

    alone = lists.join(classes.select("set", F.col("id").alias("component")), "set")
    near_hubs = verified(_hubs(alone), "to_hubs")
    groups = _groups(work, near_hubs, classes, "first_groups")
    rows = lists.join(groups, "set")
    apart = rows.join(_several(rows, "component"), "gram").join(classes.select("set", _short_sketch()), "set")
    apart = work.save(apart, "apart")
    between = verified(_all_pairs(apart, percent), "between_groups")
    groups = _groups(work, near_hubs.unionByName(between), classes, "groups")
    work.drop("lists", "apart")
    found = members.where("counters is null").drop("sketch").join(groups, "set", "left")
    return found.select("id", "version", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def _several(rows: DataFrame, what: str) -> DataFrame:
    """N-grams that stand in several sets, or groups."""
    return rows.groupBy("gram").agg(F.min(what).alias("low"), F.max(what).alias("high")).where("low < high").select("gram")


def _hubs(lists: DataFrame) -> DataFrame:
    """For each set, the hubs that it shares most n-grams with: one for each of a few ways to pick each list's hub."""
    orders = [F.col("component"), *[F.xxhash64("set", F.lit(i)) for i in range(1, HUBS)]]
    hubs = lists.groupBy("gram").agg(F.array(*[F.min_by("set", F.struct(o, "set")) for o in orders]).alias("hubs"))
    shared = lists.join(hubs, "gram").select("set", F.posexplode("hubs").alias("way", "hub")).where("set != hub")
    best = shared.groupBy("set", "way", "hub").agg(F.count("*").alias("n")).groupBy("set", "way").agg(F.max_by("hub", F.struct("n", "hub")).alias("hub"))
    return best.select(F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b")).distinct()


def _all_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that share as many n-grams of their prefixes as they must.

    A pair's own sizes say how many n-grams it must share in all.  The first few of these come so early in both sets
    that enough others can follow; n-grams further back, the frequent ones, don't count.
    """
    a, b = (lists.select("gram", *[F.col(c).alias(f"{c}_{x}") for c in ("set", "size", "place", "shared", "component", "sketch")]) for x in "ab")
    least = F.least("shared_a", "shared_b")
    follow = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) + least - 1
    early = follow * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent
    pairs = a.join(b, "gram").where("set_a < set_b and component_a != component_b").where(
        (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")) & early & _may_be_similar(percent, SHORT_WORDS))
    return (pairs.groupBy(F.col("set_a").alias("a"), F.col("set_b").alias("b")).agg(F.count("*").alias("n"), F.first(least).alias("least"))
            .where("n >= least").select("a", "b"))


def _groups(work: Workspace, links: DataFrame, classes: DataFrame, name: str) -> DataFrame:
    a, b = (classes.select(F.col("set").alias(x), F.col("id").alias(f"id_{x}")) for x in "ab")
    edges = links.join(a, "a").join(b, "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    found = connected_components(edges, []).select(F.col("node").alias("id"), "component")
    return work.save(classes.join(found, "id", "left").select("set", F.coalesce("component", "id").alias("component")), name)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """docs with one document of each group of similar ones, that with the smallest id; rows that repeat stay once."""
    work = Workspace(spark, "similar-kept")
    kept = work.save(group_similar(spark, docs, width, percent).where("id = component").select("id", "version").distinct(), "kept")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID)).alias("id"), F.hash(docs["text"]).alias("version"))
    once = Window.partitionBy("id", "version").orderBy("id", "version")
    rows = rows.join(kept, ["id", "version"]).withColumn("nth", F.row_number().over(once)).where(f"nth = 1 or id = {LAST_ID}")
    return rows.select("row.*")


def similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its distinct three-word n-grams, and the group it belongs to at a Jaccard index of 0.9."""
    groups = group_similar(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
    plain = lambda c: F.nullif(F.col(c), F.lit(LAST_ID))
    return groups.select(plain("id").alias("doc_id"), "n_shingles", plain("component").alias("component_id"))
