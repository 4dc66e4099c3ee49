"""Spelling variants against a plain search for words one edit apart."""

from __future__ import annotations

import random
import re
from collections import Counter

from proxigrid.llm import spelling
from proxigrid.llm.spelling import spelling_variants


def _near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _expected(texts):
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_matches_plain_search(spark, documents, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 5)  # so that blocks are split
    random.seed(3)
    words = ["".join(random.choices("abé", k=random.randint(6, 9))) for _ in range(150)]
    texts = [" ".join(random.choices(words, weights=[1.1**-i for i in range(150)], k=200)) for _ in range(20)]
    texts += ["Mountain, " * 2000 + "mountin mountin " * 20 + "montin_ montin mountan! mountan ", None, "", "mountaiñ MOUNTAIÑ ÀÀÀÀÀÀÀ ÀÀÀÀÀÀÀ×÷ 漢字漢字漢字漢字"]
    texts += ["k" * 100_000 + " " + "k" * 99_999, "k" * 100_000 + "-" + "k" * 99_999]
    out = spelling_variants(spark, documents(list(enumerate(texts))))
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = [tuple(r) for r in out.collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(texts)


def test_forms_are_followed_to_the_last(spark, documents):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb"]
    text = " ".join(f"{w} " * (2 * 10**i) for i, w in enumerate(chain))
    found = {r["word"]: (r["form"], r["root"]) for r in spelling_variants(spark, documents([(1, text)])).collect()}
    assert found == {w: (chain[i + 1] if i < 3 else None, chain[-1]) for i, w in enumerate(chain)}


def test_empty_table(spark, documents):
    assert spelling_variants(spark, documents([])).collect() == []
