"""Packing and token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from proxigrid.llm.packing import pack_documents, packing_job, plan_slots
from proxigrid.llm.token_counts import PrefixCounts, bytes_within, count_tokens, token_count_job, tokens_before

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with unusual characters, white space and strings that the tokenizers treat as special.
ODD = ["", " ", "a  b", "  lead", "trail \n ", "don't we'LL it's", "x y   z\x1cq\x85r", "É é ́a ΣΑΣ ß İ", "12 345\t6", "日本語テキスト",
       "<|endoftext|>a <|endoftext|> b<|startoftext|>", "<|ENDOFTEXT|>a <|EndOfText|> <|endoftext|> B<|startoftext|>C. <|STARTOFTEXT|><|endoftext|>D!",
       "🙂🙂👩‍👩‍👧 !?.. --", "a" * 3000, "\x00\x01", "naïve café " * 700, "aaaa'saaa", "   \n\n  x", "﻿#@!"]


@pytest.fixture(scope="module")
def texts(small_dir):
    import pyarrow.parquet as pq

    rng = random.Random(1)
    mixed = ["".join(rng.choices("ab E'sd1 \n\té!.<|　ñ", k=rng.randrange(60))) for _ in range(400)]
    return [*ODD, *mixed, *pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist(), None]


def check_packing(rows, texts, capacity):
    tokenizer, sequences, pieces = Tokenizer.from_file(WORDS), defaultdict(list), defaultdict(dict)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]][r["piece"]] = r
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        starts = range(0, len(ids), capacity)
        assert [(r["start"], r["length"], r["ids_crc32"]) for _, r in sorted(pieces.pop(i).items())] == \
            [(s, len(ids[s:s + capacity]), zlib.crc32(ids[s:s + capacity].tobytes())) for s in starts]
    assert not pieces
    total = sum(n for places in sequences.values() for _, n in places)
    return len(sequences), -(-total // capacity)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packing_is_exact_and_tight(spark, documents, texts, capacity):
    rows = pack_documents(spark, documents(list(enumerate(texts))).repartition(7), WORDS, capacity).collect()
    used, least = check_packing(rows, texts, capacity)
    assert used <= 1.02 * least + 1


def test_plan_places_every_rank_once():
    rng = random.Random(2)
    for _ in range(60):
        counts = {n: rng.choice([1, 2, 7, 100, 10**9]) for n in rng.sample(range(1, 65), rng.randrange(1, 40))}
        ranks = defaultdict(list)
        for length, first, last, _, offset in plan_slots(counts, 64):
            ranks[length].append((first, last))
            assert 0 <= offset <= 64 - length
        for length, runs in ranks.items():
            end = 0
            for first, last in sorted(runs):
                assert first == end
                end = last + 1
            assert end == counts[length]


def test_packing_repeated_rows_and_empty_table(spark, documents):
    docs = documents([(1, "a b"), (1, "a b"), (None, None)])
    assert sorted((r["doc_id"] or 0, r["length"], r["offset"]) for r in pack_documents(spark, docs, WORDS, keep_ids=True).collect()) == [(0, 1, 6), (1, 3, 0), (1, 3, 3)]
    assert pack_documents(spark, documents([]), WORDS).collect() == []


def test_packing_job(spark, small_dir):
    docs = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    assert sorted(docs) == list(range(len(docs)))
    check_packing(packing_job(spark, small_dir).collect(), [docs[i] for i in range(len(docs))], 2048)


def test_token_counts_equal_the_library(spark, documents, texts):
    tokenizer = Tokenizer.from_file(BYTES)
    docs = documents([(i, t) for i, t in enumerate(texts)]).withColumnRenamed("lang", "tokens")
    got = {r["doc_id"]: r["tokens"]["n_tokens"] for r in count_tokens(spark, docs, BYTES).collect()}
    assert got == {i: len(tokenizer.encode(t or "").ids) for i, t in enumerate(texts)}


def test_every_prefix_of_a_word():
    tokenizer, counts = Tokenizer.from_file(BYTES), PrefixCounts(open(BYTES, encoding="utf-8").read())
    rng = random.Random(4)
    for word in [" internationalisation", *("".join(rng.choices("aeinorstlhdé", k=20)) for _ in range(300))]:
        ends = [len(word[:i].encode()) - 1 for i in range(1, len(word) + 1)]
        assert [counts[word][e] for e in ends] == [len(tokenizer.encode(word[:i]).ids) for i in range(1, len(word) + 1)]


def test_budget_questions(spark, documents):
    docs = count_tokens(spark, documents([(1, "one two three four"), (2, ""), (3, None)]), BYTES, prefixes=True)
    got = docs.select("doc_id", tokens_before(7), tokens_before(99), bytes_within(2), bytes_within(0)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 4, 7, 0), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]


def test_token_count_job(spark, small_dir):
    tokenizer = Tokenizer.from_file(BYTES)
    for r in token_count_job(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").collect():
        n = len(tokenizer.encode(r["text"]).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(r["text"].encode()), n, n > 1024)
