"""Find licence notices in documents: MinHash bands of overlapping windows, then exact containment.

A notice of m five-word shingles is looked for in windows of 2c shingles that overlap by half, where c is
the power of two from m on.  So some window holds it whole, and at least MATCH of it makes a known share
of that window.  The number of bands follows from that share: the chance to miss such a window is below
MISS.  A band is the smallest shingle under one permutation.  As permutations map different shingles to
different values, only a window that holds a shingle of the notice can match, and the others are passed over.

Notices of different versions may differ in a single word.  Where a text has the other notice's wording at all
places in which the two differ, it isn't counted as this one.

Everything here is built of DataFrame functions and stays within the row, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.quality import bind

SHINGLE = 5
MATCH = 0.8
MISS = 1e-4



def gnu_notices(title: str, version: str) -> tuple[str, ...]:
    """A line that names the licence, and the usual file headers, with and without leave to use later versions."""
    header = f"free software: you can redistribute it and/or modify it under the terms of the {title}"
    return (f"This work is licensed under the {title}, version {version}",
            f"{header} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
            f"{header} version {version} as published by the Free Software Foundation")


#: One-line notices, file headers and opening sentences of common public licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "GPL-3.0": gnu_notices("GNU General Public License", "3"),
    "GPL-2.0": gnu_notices("GNU General Public License", "2"),
    "LGPL-3.0": gnu_notices("GNU Lesser General Public License", "3"),
    "LGPL-2.1": gnu_notices("GNU Lesser General Public License", "2.1"),
    "LGPL-2.0": gnu_notices("GNU Library General Public License", "2"),
    "AGPL-3.0": gnu_notices("GNU Affero General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words in lower case; a shorter text is one run, an empty one has none."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def runs(words: Column) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))
        return F.when(F.size(words) > 0, each).otherwise(F.array().cast("array<bigint>"))

    return bind(words, runs)


def bands_for(size: int, width: int) -> int:
    """Bands that miss a window with MATCH of a notice's shingles with a chance of at most MISS."""
    shared = math.ceil(MATCH * size)
    return math.ceil(math.log(MISS) / math.log1p(-shared / (width + size - shared)))


def constant(hashes: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{h}L' for h in hashes)})")


def smallest(window: Column, band: Column) -> Column:
    return F.array_min(F.transform(window, lambda s: F.xxhash64(s, band)))


def find_licenses(spark: SparkSession, docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = NOTICES) -> DataFrame:
    """docs with `licenses`, the sorted names of licences found; a column of that name is replaced.

    Each name has one notice or several.  A notice counts as found where a window has 80 % of its shingles or
    more, and doesn't read like another licence's where the two differ.  Null and empty texts have none.  The
    notices become part of the plan, so they should be some hundred at most.
    """
    texts = [(name, text) for name, given in notices.items() for text in ([given] if isinstance(given, str) else given)]
    columns = [shingles(F.lit(text)).alias(str(i)) for i, (_, text) in enumerate(texts)]
    known = [(name, sorted(set(s))) for (name, _), s in zip(texts, spark.range(1).select(*columns).first() if columns else [], strict=True) if s]
    every = sorted({s for _, notice in known for s in notice})
    bands = [_signature(notice) for _, notice in known]
    signatures = spark.range(1).select(*bands).first() if known else []

    def found(text_shingles: Column) -> Column:
        seeds = F.filter(F.transform(text_shingles, lambda s, i: F.when(s.isin(every), i)), lambda i: i.isNotNull())

        def has(name: str, notice: list[int], bands: list[int], seeds: Column) -> Column:
            others = _differences(notice, [other for of, other in known if of != name])
            return F.exists(_windows(seeds, _half(notice)), lambda start: _holds(text_shingles, start, notice, bands) & ~_reads_like(text_shingles, start, notice, others))

        def names(seeds: Column) -> Column:
            each = [F.when(has(name, notice, bands, seeds), name) for (name, notice), bands in zip(known, signatures, strict=True)]
            return F.when(F.size(seeds) > 0, F.array_sort(F.array_distinct(F.array_compact(F.array(*each))))).otherwise(F.array().cast("array<string>"))

        return bind(seeds, names)

    text = F.coalesce(docs["text"], F.lit(""))
    return docs.withColumn("licenses", bind(shingles(text), found) if known else F.array().cast("array<string>"))


def _differences(notice: list[int], others: list[list[int]]) -> list[tuple[list[int], list[int]]]:
    """For each other notice whose text could pass for this one: shingles that only this has, and only the other."""
    pairs = [(sorted(set(notice) - set(other)), sorted(set(other) - set(notice))) for other in others]
    return [(own, foreign) for own, foreign in pairs if own and foreign and len(notice) - len(own) >= math.ceil(MATCH * len(notice))]


def _reads_like(text_shingles: Column, start: Column, notice: list[int], others: list[tuple[list[int], list[int]]]) -> Column:
    """Whether the window and half of one on either side have another notice's shingles and none of this one's own."""
    half = _half(notice)
    begin = F.greatest(start - half, F.lit(0))
    some = lambda part, of: F.arrays_overlap(part, constant(of))

    def like(part: Column) -> Column:
        any_of = F.lit(False)
        for own, foreign in others:
            any_of = any_of | (some(part, foreign) & ~some(part, own))
        return any_of

    return bind(F.slice(text_shingles, begin + 1, start - begin + 3 * half), like) if others else F.lit(False)


def _signature(notice: list[int]) -> Column:
    bands = F.sequence(F.lit(0), F.lit(bands_for(len(notice), 2 * _half(notice)) - 1))
    return F.transform(bands, lambda j: smallest(constant(notice), j))


def _half(notice: list[int]) -> int:
    return 1 << (len(notice) - 1).bit_length()


def _windows(seeds: Column, half: int) -> Column:
    """Starts of the windows that hold any of the places."""
    each = F.transform(seeds, lambda i: F.floor(i / half).cast("int") * half)
    return F.array_distinct(F.concat(each, F.transform(each, lambda i: F.greatest(i - half, F.lit(0)))))


def _holds(text_shingles: Column, start: Column, notice: list[int], bands: list[int]) -> Column:
    def matches(window: Column) -> Column:
        retrieved = F.exists(F.transform(constant(bands), lambda v, j: v == smallest(window, j)), lambda same: same)
        return retrieved & (F.size(F.array_intersect(window, constant(notice))) >= math.ceil(MATCH * len(notice)))

    return bind(F.slice(text_shingles, start + 1, 2 * _half(notice)), matches)


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the licences whose notices it has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(spark, docs).select("doc_id", "licenses", (F.size("licenses") > 0).alias("licensed"))
