"""From raw documents to packed training sequences, in five stages.

Each stage takes the table that the one before it wrote, with the columns of documents, and acts on what it
finds: junk is rejected, one of each group of near copies stays, passages repeated across documents are cut,
documents with benchmark passages go, and the rest is packed.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")    # reads documents, labels and benchmark there

The environment variable TOKENIZER_DIR names the folder of the tokenizer's vocabulary.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.benchmarks import remove_contaminated
from proxigrid.llm.packing import pack_documents
from proxigrid.llm.passages import remove_repeated_passages
from proxigrid.llm.quality import rate_quality
from proxigrid.llm.similar import keep_one_of_each
from proxigrid.llm.workspace import Workspace


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs learnt from the labels."""
    rated = rate_quality(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return rated.where("quality.kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word n-grams."""
    return keep_one_of_each(spark, docs, width=5, percent=80)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has."""
    cut = remove_repeated_passages(spark, docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places in sequences of 2048 tokens for every piece of every document."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_junk),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_passages),
    ("benchmark passages", drop_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder, each written before the next reads it."""
    work, before = Workspace(spark, "pipeline"), None
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name.replace(" ", "_"))
        if before:
            work.drop(before)
        before = name.replace(" ", "_")
    return docs
