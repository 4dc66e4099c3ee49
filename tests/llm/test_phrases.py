"""Collocations against plain counting, and tries against sets of sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from proxigrid.llm import phrases
from proxigrid.llm.phrases import mine_phrases
from proxigrid.llm.tries import build_trie


def _expected(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in often.items():
            if not any(len(q) > len(p) and 100 * b >= 80 * a and within(p, q) for q, b in often.items()):
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found |= {(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.mark.parametrize("most_words, most_phrases", [(4_000_000, 1_000_000), (7, 5)])
def test_matches_plain_counting(spark, documents, monkeypatch, most_words, most_phrases):
    monkeypatch.setattr(phrases, "MOST_WORDS", most_words)
    monkeypatch.setattr(phrases, "MOST_PHRASES", most_phrases)
    random.seed(5)
    vocabulary = ["en", "es", "New", "york", "city", "of", "the", "straße", "漢字", "x-1", "\x01", "Über"]
    joints = [" ", " ", " ", " \t ", ", ", ".", "\n", "\x0b"]
    some = lambda: "".join(random.choice(vocabulary) + random.choice(joints) for _ in range(150))
    rows = [(i, some(), random.choice(["en", "es", None, ""])) for i in range(40)]
    rows += [(50, None, "en"), (51, "", "fr"), (52, "once only", "fr"), (53, "again and again " * 3000, "en"), (53, "again and again " * 3000, "en")]
    out = mine_phrases(spark, documents(rows), least=6, top=40)
    assert out.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = [tuple(r) for r in out.collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(rows, 6, 40)


def test_nothing_frequent(spark, documents):
    assert mine_phrases(spark, documents([])).collect() == []
    assert mine_phrases(spark, documents([(1, "one two three")])).collect() == []


@pytest.mark.parametrize("numbers", [200, 1 << 24])
def test_trie_holds_its_sequences_alone(numbers):
    random_numbers = np.random.default_rng(1)
    sequences = np.unique(random_numbers.integers(1, numbers, (3000, 2)), axis=0)
    trie = build_trie(sequences)
    asked = np.concatenate([sequences, random_numbers.integers(1, numbers, (3000, 2)), sequences[:, ::-1]])
    states = trie.advance(trie.advance(np.full(len(asked), trie.root), asked[:, 0]), asked[:, 1])
    held = set(map(tuple, sequences.tolist()))
    assert [s > 0 for s in states.tolist()] == [tuple(a) in held for a in asked.tolist()]
    assert len(np.unique(states[: len(sequences)])) == len(sequences)
