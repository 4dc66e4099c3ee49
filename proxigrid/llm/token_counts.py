"""Exact token counts of texts and of all their prefixes, for byte-level BPE vocabularies.

Byte-pair encoding has a property that makes its prefixes cheap: the encoding of a prefix ends in the one
token whose predecessor, the last token of a shorter prefix, doesn't merge with it.  So one pass over
a word finds the last token and the count of every prefix.  With these stored, questions such as "how many
tokens are the first n bytes" or "how much fits into a budget" need no further encoding.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.rows import with_struct

#: How the vocabulary's texts were split into words before pairs were merged.
WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
        r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

LIMIT = 1024


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounts(dict):
    """For each word: the token count of each of its prefixes, computed at first use."""

    def __init__(self, tokenizer_json: str, most: int = 1_000_000):
        super().__init__()
        file, letters = json.loads(tokenizer_json), byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.most = most
        self.special = [t["content"] for t in file["added_tokens"]]
        #: tokens are numbered by when they arise: single bytes first, then merges in order
        self.number = {bytes([b]): b for b in range(256)}
        self.parts: list[tuple[int, int]] = [(b, b) for b in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for pair in file["model"]["merges"]:
            left, right = map(raw, pair if isinstance(pair, list) else pair.split(" "))
            both = self.number[left], self.number[right]
            self.merged[both] = self.number.setdefault(left + right, len(self.parts))
            self.parts.append(both)
        self.longest = max(map(len, self.number))
        self.apart: dict[tuple[int, int], bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, side by side, encode to just these two.

        They don't if, while both were still being built, the parts that touched would have merged first.
        """
        known = self.apart.get((left, right))
        if known is not None:
            return known
        a, b, done = left, right, len(self.parts)
        while True:
            merge = self.merged.get((a, b))
            if merge is not None and merge < done:
                known = False
                break
            # undo the later of the two merges that made the touching parts
            if a > b:
                if a < 256:
                    known = True
                    break
                done, a = a, self.parts[a][1]
            else:
                if b < 256:
                    known = True
                    break
                done, b = b + 1, self.parts[b][0]
        self.apart[left, right] = known
        return known

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.most:
            self.clear()
            self.apart.clear()
        data = word.encode()
        last, counts = [-1], [0]
        for end in range(1, len(data) + 1):
            for begin in range(max(0, end - self.longest), end):
                token = self.number.get(data[begin:end])
                if token is not None and (not begin or self.stay_apart(last[begin], token)):
                    last.append(token)
                    counts.append(counts[begin] + 1)
                    break
        self[word] = found = tuple(counts[1:])
        return found


def _counter(tokenizer, prefixes: bool):
    def measure():
        counts = PrefixCounts(tokenizer.value)
        words = regex.compile(WORD)
        special = regex.compile("|".join(map(regex.escape, counts.special)) or "(?!)")

        def split(text: str) -> list[tuple[int, ...]]:
            """The prefix counts of each word; special tokens part the text before words do."""
            each, end = [], 0
            for found in special.finditer(text):
                each += [counts[w] for w in words.findall(text[end: found.start()])]
                each.append((1,) * len(found[0].encode()))
                end = found.end()
            return each + [counts[w] for w in words.findall(text[end:] if end else text)]

        def compute(column: pa.Array) -> dict[str, pa.Array]:
            totals, all_prefixes = [], []
            for text in column.to_pylist():
                each = split(text or "")
                totals.append(sum(c[-1] for c in each))
                if prefixes:
                    ends = np.cumsum([0, *(c[-1] for c in each)])[:-1]
                    all_prefixes.append(np.concatenate([[], *each]).astype(np.int32) + np.repeat(ends, [len(c) for c in each]))
            found = {"n_tokens": pa.array(totals, pa.int64())}
            return found | ({"prefixes": pa.array(all_prefixes, pa.list_(pa.int32()))} if prefixes else {})

        return compute

    return measure


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, prefixes: bool = False) -> DataFrame:
    """docs with a struct `tokens` of n_tokens and, on request, `prefixes`: the count after each byte of the text.

    tokenizer_path names a byte-level BPE file of the tokenizers library.  Its special tokens count as one
    where a text has them.  Null and empty texts have no tokens.  A prefix is counted as it is split into
    words in the whole text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    return with_struct(docs, "tokens", "n_tokens long" + ", prefixes array<int>" * prefixes, _counter(tokenizer, prefixes))


def tokens_before(byte: int) -> Column:
    """Tokens of the first `byte` bytes, from the stored prefixes."""
    return F.coalesce(F.get("tokens.prefixes", F.least(F.lit(byte), F.size("tokens.prefixes")) - 1), F.lit(0))


def bytes_within(budget: int) -> Column:
    """Bytes of the longest prefix of at most `budget` tokens, from the stored prefixes."""
    return F.coalesce(F.array_max(F.transform("tokens.prefixes", lambda n, i: F.when(n <= budget, i + 1))), F.lit(0))


def token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, exact tokens, and whether it is over 1024 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "tokens.n_tokens", (F.col("tokens.n_tokens") > LIMIT).alias("over_limit"))
