"""Remove passages that repeat across documents, found from anchors at difference-cover positions.

A window is `width` consecutive words.  Every place i in a document belongs to residue i mod PERIOD,
and only windows of `width - PERIOD + 1` words at residues in COVER are hashed.  COVER holds two
residues for every difference, so wherever two documents share a whole window, however it is shifted,
both have an anchor at the same place within it.  About a fifth of the places are hashed in this way.

Anchors that occur in two documents mark the stretches that may repeat.  There each full window is
compared, which extends the anchors to the exact borders of the match.  Unique text never gets so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from proxigrid.llm.hashing import Rolling, Texts, Words, covered, slices_of, string_array, texts_of, words_of
from proxigrid.llm.workspace import Workspace, document_id, identified

#: A perfect difference set: its differences modulo 31 are 1 to 30, once each.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

WIDTH = 50


def _places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its text, its place there, and the words from it to the end of the text."""
    text = words.text_of()
    index = np.arange(len(text))
    return text, index - words.first[text], words.first[text + 1] - index


def _anchors(width: int):
    at_cover = np.isin(np.arange(PERIOD), COVER)
    short = width - PERIOD + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            words = words_of(texts_of(batch["text"]))
            text, place, left = _places(words)
            long = np.diff(words.first) >= width
            at = np.flatnonzero(at_cover[place % PERIOD] & (left >= short) & long[text])
            rows = pa.array(text[at])
            yield pa.record_batch({
                "anchor": Rolling(words.hashes).slices(at, at + short).view(np.int64),
                "id": batch["id"].take(rows), "version": batch["version"].take(rows),
                "place": place[at].astype(np.int32),
            })

    return anchors


def _windows(width: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            words = words_of(texts_of(batch["text"]))
            text, place, left = _places(words)
            places = batch["places"]
            seeds = np.repeat(words.first[:-1], np.diff(places.offsets.to_numpy())) + places.flatten().to_numpy()
            # a window that holds the whole anchor starts at most PERIOD - 1 words before it
            near = np.zeros(len(text), bool)
            near[::-1] = covered(len(text) - 1 - seeds, PERIOD, len(text))
            at = np.flatnonzero(near & (left >= width))
            rows = pa.array(text[at])
            yield pa.record_batch({
                "window": Rolling(words.hashes).slices(at, at + width).view(np.int64),
                "id": batch["id"].take(rows), "version": batch["version"].take(rows),
                "place": place[at].astype(np.int32),
            })

    return windows


def _without(width: int):
    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_of(batches):
            row = dict(zip([f.name for f in batch["row"].type], batch["row"].flatten(), strict=True))
            texts = texts_of(row["text"])
            words = words_of(texts)
            places = batch["places"].fill_null([])
            starts = np.repeat(words.first[:-1], np.diff(places.offsets.to_numpy())) + places.flatten().to_numpy()
            gone = covered(starts, width, len(words.starts))
            totals = np.concatenate([[0], np.cumsum(gone)])
            counts = [np.diff(words.first), totals[words.first[1:]] - totals[words.first[:-1]]]
            if gone.any():
                row["text"] = pc.if_else(row["text"].is_valid(), cut_words(texts, words, gone), None)
            yield pa.record_batch(row | {"passages": pa.StructArray.from_arrays([pa.array(c) for c in counts], ["n_words", "n_removed"])})

    return without


def cut_words(texts: Texts, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without some words; what stood between the others stays."""
    text = words.text_of()
    following = np.minimum(np.append(words.starts[1:], len(texts.data)), texts.offsets[text + 1])
    change = np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(change, words.starts[gone], 1)
    np.add.at(change, following[gone], -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[texts.offsets]
    return string_array(offsets, texts.data[kept])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Each document without the words of passages that a document with a smaller doc_id has too.

    A word goes if any window of `width` words around it also starts in a document with a smaller id;
    windows are judged on the texts as given.  Returns every input row with its columns, `text` without
    those words, and a struct `passages` of n_words and n_removed (a column of that name is replaced).
    Null texts stay null and have no words.  A null id counts as the largest; rows that repeat an id are
    one document and never remove each other's words.
    """
    if width < PERIOD + 1:
        raise ValueError(f"windows need {PERIOD + 1} words or more")
    work = Workspace(spark, "passages")
    texts = identified(docs)
    anchors = texts.mapInArrow(_anchors(width), "anchor long, id long, version int, place int")
    shared = work.save(_in_two(anchors, "anchor").select("anchor"), "shared")
    seeds = work.save(_by_document(anchors.join(shared, "anchor")), "seeds")
    work.drop("shared")
    windows = work.save(texts.join(seeds, ["id", "version"])
                        .mapInArrow(_windows(width), "window long, id long, version int, place int"), "windows")
    work.drop("seeds")
    first = work.save(_in_two(windows, "window"), "first")
    removed = work.save(_by_document(windows.join(first, "window").where("id > first_id")), "removed")
    work.drop("windows", "first")

    docs = docs.drop("passages")
    rows = docs.select(F.struct("*").alias("row"), document_id(docs).alias("id"), F.hash(docs["text"]).alias("version"))
    shape = StructType(docs.schema.fields).add("passages", StructType().add("n_words", "long").add("n_removed", "long"))
    return rows.join(removed, ["id", "version"], "left").select("row", "places").mapInArrow(_without(width), shape)


def _in_two(rows: DataFrame, key: str) -> DataFrame:
    """Keys that occur in two documents at least, with the smallest id."""
    return rows.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")


def _by_document(rows: DataFrame) -> DataFrame:
    """The places of each document in one row, at most one for each of its words."""
    return rows.groupBy("id", "version").agg(F.collect_set("place").alias("places"))


def passage_removal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat a passage of an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_passages(spark, docs)
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return kept.select("doc_id", "passages.n_words", "passages.n_removed",
                       F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))
