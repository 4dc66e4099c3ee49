"""Fingerprint texts by consistent weighted sampling: the share of equal samples estimates how alike texts are.

A text's terms are the runs of up to five words that begin at each of its words, in lower case, and a term weighs
as much as it occurs.  Every sample draws, for each term, two gamma values and a uniform one that depend on the term
alone, and takes the term whose draw is smallest for its weight.  Two texts agree in a sample with a chance that equals
their generalised Jaccard index: the sum over all terms of the smaller weight, divided by that of the larger.

Everything is built of DataFrame functions.  Copies of a text are merged before its words are spread out, so
a text that a third of all rows share is sampled once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
SAMPLES = 32
#: Steps in which the gamma distribution is divided, as a power of two.
STEPS = 10
#: Hex digits that a sample takes in a fingerprint.
DIGITS = 4


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _quantiles(places: np.ndarray) -> np.ndarray:
    """Values of the gamma distribution of shape 2 below which these shares of it lie."""
    x = np.append(0, np.geomspace(1e-5, 50, 100_000))
    return np.interp(places, 1 - (1 + x) * np.exp(-x), x)


def _constants(values: np.ndarray) -> Column:
    """An array that Spark computes once, from one short expression rather than one for each value."""
    return F.from_json(F.lit(str([round(float(v), 4) for v in values])), "array<double>")


def _sample(i: int, term: Column, log_weight: Column, r_values: Column, log_c_values: Column) -> Column:
    """A term's draw in sample i: smaller draws win.  The last bits tell which term it is, and at what weight."""
    draw = F.xxhash64(term, F.lit(i))
    bits = lambda at: F.shiftrightunsigned(draw, at).bitwiseAND((1 << STEPS) - 1).cast("int")
    r, uniform = F.get(r_values, bits(54)), bits(24) / float(1 << STEPS)
    # the larger of two uniform values has the square as its distribution, so small values are told apart finely
    log_c = F.get(log_c_values, F.greatest(bits(44), bits(34)))
    level = F.when(log_weight > 0, F.floor(log_weight / r + uniform)).otherwise(0)  # most terms occur once
    value = log_c - r * (level - uniform + 1)
    return F.shiftleft((value * float(1 << 32)).cast("long"), 4 * DIGITS).bitwiseOR(draw.bitwiseXOR(level).bitwiseAND((1 << 4 * DIGITS) - 1))


def fingerprint_texts(texts: DataFrame) -> DataFrame:
    """One row for each different `text`: key (see text_key) and fingerprint, a string of hex digits.

    Null texts count as empty.  Texts without words are all alike, and unlike any other.
    """
    once = texts.select(F.coalesce("text", F.lit("")).alias("text")).select(text_key(F.col("text")).alias("key"), "text")
    once = once.groupBy("key.a", "key.b").agg(F.first("text").alias("text"))
    words = once.select("a", "b", F.split(F.btrim(F.lower("text"), F.lit(" \t\n\x0b\f\r")), r"\s+").alias("words"))
    after = [F.slice("words", i + 1, F.size("words") + 1).alias(f"w{i}") for i in range(SHINGLE)]
    terms = words.select("a", "b", F.inline(F.arrays_zip(*after))).select("a", "b", F.xxhash64(*[f"w{i}" for i in range(SHINGLE)]).alias("term"))
    weighted = terms.groupBy("a", "b", "term").agg(F.log(F.count("*")).alias("log_weight"))
    steps = (np.arange(1 << STEPS) + 0.5) / (1 << STEPS)
    gammas = _constants(_quantiles(steps)), _constants(np.log(_quantiles(steps**2)))
    samples = [F.min(_sample(i, F.col("term"), F.col("log_weight"), *gammas)).alias(f"s{i}") for i in range(SAMPLES)]
    digits = [F.lpad(F.lower(F.hex(F.col(f"s{i}").bitwiseAND((1 << 4 * DIGITS) - 1))), DIGITS, "0") for i in range(SAMPLES)]
    return weighted.groupBy("a", "b").agg(*samples).select(F.struct("a", "b").alias("key"), F.concat(*digits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree, from 0 to 1."""
    part = lambda c, i: F.substring(c, i * DIGITS + 1, DIGITS)
    return reduce(Column.__add__, [(part(a, i) == part(b, i)).cast("int") for i in range(SAMPLES)]) / float(SAMPLES)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """docs with a column `fingerprint` of their `text`; one that is there already is replaced.  Repeated rows stay."""
    found = fingerprint_texts(docs).select(F.col("key").alias("_text_key"), F.col("fingerprint").alias("_fingerprint"))
    rows = docs.drop("fingerprint").select(F.struct("*").alias("row"), text_key(docs["text"]).alias("_text_key"))
    return rows.join(found, "_text_key").select("row.*", F.col("_fingerprint").alias("fingerprint"))
