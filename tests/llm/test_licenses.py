"""Licence notices against an exact search of every window."""

from __future__ import annotations

import random
import re

from proxigrid.llm.licenses import NOTICES, find_licenses, license_job


def runs(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []


ALL = [(name, text) for name, given in NOTICES.items() for text in ([given] if isinstance(given, str) else given)]


WANTED = [(name, set(runs(text))) for name, text in ALL]


def expected(text):
    found, have = set(), runs(text)
    for name, want in WANTED:
        half = 1 << (len(want) - 1).bit_length()
        for s in range(0, len(have), half):
            if len(want & set(have[s:s + 2 * half])) >= 0.8 * len(want):
                near = set(have[max(0, s - half):s + 3 * half])
                if not any(other != name and want - o and near & want < near & o for other, o in WANTED):
                    found.add(name)
    return sorted(found)


def test_planted_notices(spark, documents):
    # Made-up texts around notices, some with a word changed.
    rng = random.Random(9)
    text = lambda: " ".join(f"w{rng.randrange(999)}" for _ in range(rng.randrange(80)))
    rows, whole = [(0, None), (1, ""), (2, "MIT"), (3, "under the"), (4, "x " * 9000)], {}
    for i in range(5, 200):
        name, notice = rng.choice(ALL)
        words = notice.upper().split(" ")
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        else:
            whole[i] = name
        rows.append((i, f"{text()}\n{' '.join(words)}. {text()}"))
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(spark, documents(rows).withColumnRenamed("lang", "licenses")).collect()}
    assert got == {i: expected(t) for i, t in rows}
    assert all(name in got[i] for i, name in whole.items())


def test_versions_are_told_apart(spark, documents):
    # Made-up words before and after, so that notices lie anywhere in a window.
    line = "This work is licensed under the GNU General Public License, version {}. "
    cases = [(line.format(3), ["GPL-3.0"]), (line.format(2), ["GPL-2.0"]), (line.format(3) + line.format(2), ["GPL-2.0", "GPL-3.0"])]
    cases += [(notice, [name]) for name, notice in ALL]
    rows = [(f"{'before ' * n}{notice} {'after ' * 50}", names) for notice, names in cases for n in range(0, 70, 3)]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(spark, documents([(i, t) for i, (t, _) in enumerate(rows)])).collect()}
    assert got == {i: names for i, (_, names) in enumerate(rows)}


def test_file_headers(spark, documents):
    gpl = """# {0} is free software{1} you can redistribute it and/or modify
        # it under the terms of the GNU {2}General Public License as published by
        # the Free Software Foundation{3} either version {4} of the License, or
        # (at your option) any later version."""
    kernel = """ * This program is free software; you can redistribute it and/or modify it
         * under the terms and conditions of the GNU General Public License,
         * version 2, as published by the Free Software Foundation."""
    cases = [(gpl.format("This program", ":", "", ",", 3), "GPL-3.0"), (gpl.format("This program", ";", "", ";", 2), "GPL-2.0"),
             (gpl.format("Foo", ":", "Lesser ", ",", 3), "LGPL-3.0"), (gpl.format("This library", ";", "Lesser ", ";", 2.1), "LGPL-2.1"),
             (gpl.format("This program", ":", "Affero ", ",", 3), "AGPL-3.0"), (kernel, "GPL-2.0")]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(spark, documents([(i, t) for i, (t, _) in enumerate(cases)])).collect()}
    assert got == {i: [name] for i, (_, name) in enumerate(cases)}


def test_empty(spark, documents):
    assert find_licenses(spark, documents([])).collect() == []
    assert find_licenses(spark, documents([(1, "a")]), {}).first()["licenses"] == []


def test_job(spark, medium_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    got = {r["doc_id"]: r["licenses"] for r in license_job(spark, medium_dir).collect()}
    assert got == {i: expected(t) for i, t in texts.items()}
    assert any(got.values())
