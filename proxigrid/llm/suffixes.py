"""Remove byte strings that repeat across documents, with a distributed array of suffixes.

Suffixes are dealt to buckets by their leading bytes: a sample sets the splitters, so that buckets are alike
in size.  Each bucket sorts its suffixes by hashes of their heads and compares neighbours.  Equal leading bytes never
part, so neighbours across a bucket's border always differ.

Two arrays are built.  The first has only suffixes at places that the text itself marks, about one in
fourteen bytes: every string of `width` bytes holds one.  It shows where text repeats, and which marked
places begin a whole repeated string.  Where two of these follow each other in the same earlier document, all
that lies between repeats as well.  Only around the ends of such runs, and where a repeated text stands first,
does the second array need every suffix.  It is built in PARTS, one after another, to save disk.

Suffixes travel in packed blocks, one for each bucket and batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.hashing import Rolling, Texts, covered, mix, slices_of, texts_of
from proxigrid.llm.workspace import Workspace, document_id, identified

WIDTH = 50
CORE = 24
BUCKET_BYTES = 1 << 26
SAMPLE = 200
PARTS = 3

_PACKED = {"core": np.uint64, "whole": np.uint64, "id": np.int64, "version": np.int32, "place": np.int32}
_BLOCK = "bucket int, " + ", ".join(f"{c} binary" for c in _PACKED)
_FOUND = "id long, version int, places array<int>, first_ids array<long>, first_places array<int>"


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over each `width` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def marked(texts: Texts, bytes_: Rolling, width: int) -> np.ndarray:
    """Places that begin the smallest core, by hash, of some string of `width` bytes.

    The string alone decides, so wherever it stands, the same places in it are marked.
    """
    n, cores = len(texts.data), width - CORE + 1
    if n < width:
        return np.zeros(0, np.int64)
    at = np.arange(n - CORE + 1)
    hashes = bytes_.slices(at, at + CORE)
    least = sliding(hashes, cores, np.minimum)
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
    least[np.arange(len(least)) + width > ends[: len(least)]] = 0
    edge = np.zeros(cores - 1, np.uint64)
    return np.flatnonzero(hashes == sliding(np.concatenate([edge, least, edge]), cores, np.maximum))


def leading(texts: Texts, at: np.ndarray) -> np.ndarray:
    """The first eight bytes of each suffix as a number that sorts like them."""
    key = np.zeros(len(at), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | texts.data[at + i]
    return key


def _blocks(batch: pa.RecordBatch, texts: Texts, at: np.ndarray, core: np.ndarray, whole: np.ndarray, splitters: np.ndarray) -> pa.RecordBatch:
    """The suffixes at some places, one row for each bucket."""
    key = leading(texts, at)
    low, high = (np.searchsorted(splitters, key, side) for side in ("left", "right"))
    # leading bytes so frequent that they fill several buckets are dealt by what follows them
    bucket = low + (core % (high - low + 1).astype(np.uint64)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, at = bucket[order], at[order]
    text = np.searchsorted(texts.offsets, at, "right") - 1
    ids, versions = (batch[c].to_numpy()[text] for c in ("id", "version"))
    place = at - texts.offsets[text] + (batch["start"].to_numpy()[text] if "start" in batch.schema.names else 0)
    columns = {"core": core[order] if core is not whole else core[:0], "whole": whole[order], "id": ids, "version": versions, "place": place.astype(np.int32)}
    begins = np.flatnonzero(np.append(True, np.diff(bucket) != 0)[: len(bucket)])
    ends = np.append(begins, len(bucket))[1:]
    packed = {c: pa.array([v[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], pa.binary()) for c, v in columns.items()}
    return pa.record_batch({"bucket": pa.array(bucket[begins], pa.int32())} | packed)


def _sparse(width: int, splitters):
    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            texts = texts_of(batch["text"])
            bytes_ = Rolling(texts.data)
            at = marked(texts, bytes_, width)
            ends = texts.offsets[np.searchsorted(texts.offsets, at, "right")]
            whole = np.where(at + width <= ends, bytes_.slices(at, np.minimum(at + width, ends)), 0)
            yield _blocks(batch, texts, at, bytes_.slices(at, at + CORE), whole, splitters.value)

    return sparse


def _sample(width: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            texts = texts_of(batch["text"])
            at = marked(texts, Rolling(texts.data), width)
            yield pa.record_batch({"key": leading(texts, at[mix(at.astype(np.uint64)) % np.uint64(SAMPLE) == 0]).view(np.int64)})

    return sample


def _compare(cores: bool):
    """Sort a bucket, and return the suffixes whose first `width` bytes an earlier document has too.

    Each comes with the first place of these bytes.  With `cores`, suffixes that share only their core with
    another document are returned as well, with no first place.
    """

    def compare(table: pa.Table) -> pa.Table:
        s = {c: np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in _PACKED.items()}
        if not cores:
            s["core"] = s["whole"]
        order = np.lexsort([s["place"], s["id"], s["whole"], s["core"]])
        s = {c: v[order] for c, v in s.items()}
        new = np.append(True, (np.diff(s["core"]) != 0) | (np.diff(s["whole"]) != 0))[: len(order)]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        repeated = (s["id"][first] < s["id"]) & (s["whole"] != 0)
        keep = repeated
        if cores:
            begins = np.flatnonzero(np.append(True, np.diff(s["core"]) != 0)[: len(order)])
            low, high = np.minimum.reduceat(s["id"], begins), np.maximum.reduceat(s["id"], begins)
            keep = np.repeat(low < high, np.diff(np.append(begins, len(order))))
        at = np.flatnonzero(keep)
        at = at[np.lexsort([s["place"][at], s["version"][at], s["id"][at]])]
        ids, versions, found = s["id"][at], s["version"][at], repeated[at]
        begins = np.flatnonzero(np.append(True, (np.diff(ids) != 0) | (np.diff(versions) != 0))[: len(at)])
        offsets = pa.array(np.append(begins, len(at)), pa.int32())
        lists = [s["place"][at], np.where(found, s["id"][first[at]], 0), np.where(found, s["place"][first[at]], -1).astype(np.int32)]
        return pa.table([pa.array(ids[begins]), pa.array(versions[begins]), *[pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists]],
                        ["id", "version", "places", "first_ids", "first_places"])

    return compare


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row of each."""
    column = column.fill_null([])
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))


def _stretches(width: int):
    """The stretches of each text in which every string of `width` bytes is to be compared."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            texts = texts_of(batch["text"])
            places, text = _flat(batch["places"])
            first_id, first_place = _flat(batch["first_ids"])[0], _flat(batch["first_places"])[0]
            at = texts.offsets[text] + places
            order = np.argsort(at)
            at, first_id, first_place = at[order], first_id[order], first_place[order]
            near = np.zeros(len(texts.data), bool)
            near[::-1] = covered(len(near) - 1 - at, width - CORE + 1, len(near))
            # between two strings that follow each other in the same earlier document, everything repeats
            joined = np.flatnonzero((first_place[:-1] >= 0) & (first_place[1:] >= 0) & (first_id[:-1] == first_id[1:]) & (np.diff(at) <= width)
                                    & (np.diff(at) == np.diff(first_place)) & (np.diff(text[order]) == 0))
            near[covered(at[joined], at[joined + 1] - at[joined] + 1, len(near))] = False
            near &= np.arange(len(near)) + width <= np.repeat(texts.offsets[1:], np.diff(texts.offsets))
            edges = np.diff(np.concatenate([[0], near.view(np.int8), [0]]))
            begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + width - 1
            data, text = texts.data.tobytes(), np.searchsorted(texts.offsets, begins, "right") - 1
            rows = pa.array(text)
            yield pa.record_batch({"id": batch["id"].take(rows), "version": batch["version"].take(rows), "start": (begins - texts.offsets[text]).astype(np.int32),
                                   "text": pa.array([data[a:b] for a, b in zip(begins, ends, strict=True)], pa.binary())})

    return stretches


def _dense(width: int, splitters, part: int):
    """Every suffix of the stretches that belongs to this part of the array."""

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            texts = texts_of(batch["text"])
            near = np.ones(len(texts.data), bool)
            near[covered(texts.offsets[1:] - width + 1, width - 1, len(near))] = False
            starts = np.flatnonzero(near)
            whole = Rolling(texts.data).slices(starts, starts + width)
            own = whole % np.uint64(PARTS) == part
            yield _blocks(batch, texts, starts[own], own_whole := whole[own], own_whole, splitters.value)

    return dense


def _without(width: int):
    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            texts = texts_of(batch["text"])
            gone = np.zeros(len(texts.data) + 1, bool)
            for column in ("sparse", "dense"):
                places, text = _flat(batch[column])
                gone[:-1] |= covered(texts.offsets[text] + places, width, len(texts.data))
            kept = np.append(0, np.cumsum(~gone[:-1]))[texts.offsets]
            begins = gone[:-1] & ~np.append(False, gone[:-2])
            begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = gone[texts.offsets[:-1][np.diff(texts.offsets) > 0]]
            data = texts.data[~gone[:-1]].tobytes()
            yield pa.record_batch({
                "row": batch["row"], "n_bytes": np.diff(texts.offsets), "n_removed": np.diff(texts.offsets) - np.diff(kept),
                "n_spans": np.diff(np.append(0, np.cumsum(begins))[texts.offsets]),
                "kept": pa.array([data[a:b] for a, b in zip(kept[:-1], kept[1:], strict=True)], pa.binary())})

    return without


def find_splitters(texts: DataFrame, width: int) -> np.ndarray:
    """Leading bytes that part the suffixes into buckets of about BUCKET_BYTES of text each."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(-(-total // BUCKET_BYTES), 8 * texts.sparkSession.sparkContext.defaultParallelism)
    # some hundred keys a bucket, from whole documents, however large the corpus is
    share = min(1.0, 4000 * SAMPLE * buckets / max(total, 1))
    keys = np.array([r[0] for r in texts.sample(share, 7).mapInArrow(_sample(width), "key long").toLocalIterator()], np.int64).view(np.uint64)
    return np.sort(keys)[np.arange(1, buckets) * len(keys) // buckets] if len(keys) else keys


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each document's bytes without strings that a document with a smaller doc_id has too.

    A byte goes if any string of `width` bytes around it also starts in a document with a smaller id; strings
    are judged on the texts as given, in UTF-8.  Returns a struct `row` of the other columns, n_bytes,
    n_removed, n_spans (runs of removed bytes) and the remaining bytes as `kept`, which may part a
    character.  A null text is empty.  A null id counts as the largest; rows that repeat an id are one
    document.
    """
    if width < 2 * CORE:
        raise ValueError(f"strings need {2 * CORE} bytes or more")
    work = Workspace(spark, "suffixes")
    texts = identified(docs)
    splitters = spark.sparkContext.broadcast(find_splitters(texts, width))
    found = texts.mapInArrow(_sparse(width, splitters), _BLOCK).groupBy("bucket").applyInArrow(_compare(True), _FOUND)
    sparse = work.save(_by_document(work.save(found, "marked"), ["places", "first_ids", "first_places"]), "sparse")
    work.drop("marked")
    stretches = texts.join(sparse, ["id", "version"]).mapInArrow(_stretches(width), "id long, version int, start int, text binary")
    stretches = work.save(stretches, "stretches")
    parts = [work.save(stretches.mapInArrow(_dense(width, splitters, i), _BLOCK).groupBy("bucket").applyInArrow(_compare(False), _FOUND), f"part{i}")
             for i in range(PARTS)]
    work.drop("stretches")
    dense = work.save(_by_document(reduce(DataFrame.unionByName, parts), ["places"]).withColumnRenamed("places", "dense"), "dense")
    work.drop(*[f"part{i}" for i in range(PARTS)])

    whole = F.transform(F.filter(F.arrays_zip("places", "first_places"), lambda x: x["first_places"] >= 0), lambda x: x["places"])
    removed = sparse.select("id", "version", whole.alias("sparse")).join(dense, ["id", "version"], "full")
    rows = docs.select(F.struct("*").alias("row"), document_id(docs).alias("id"), F.hash(docs["text"]).alias("version"), docs["text"].alias("text"))
    rows = rows.join(removed, ["id", "version"], "left").select(F.col("row").dropFields("text") if len(docs.columns) > 1 else F.col("row"), "text", "sparse", "dense")
    rows = rows.toDF("row", "text", "sparse", "dense")
    shape = rows.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return rows.mapInArrow(_without(width), shape)


def _by_document(found: DataFrame, columns: list[str]) -> DataFrame:
    """What all buckets found for a document, in one row."""
    lists = found.groupBy("id", "version").agg(F.collect_list(F.struct(*columns)).alias("found"))
    return lists.select("id", "version", *[F.flatten(F.col("found")[c]).alias(c) for c in columns])


def byte_removal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeat a string of an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(spark, docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
