"""Counting a byte-level BPE tokenizer's tokens with a two-tier lookup.

A byte-level tokenizer splits a text into short pieces (words with their leading
space, numbers, punctuation) and encodes each piece on its own, so a text's
token count is the sum over its pieces. Every task gets a table of the frequent
pieces' token counts; other pieces are encoded where they occur and remembered
by the worker. Pieces are never shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.common import byte_count
from marquee.sources.tables import read_table

# The pattern by which byte-level tokenizers of this family split texts.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class TokenCounter:
    """Token counts of texts; a worker keeps one for all its batches."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int], cache_size: int = 300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent, self.cache_size, self.cache = frequent, cache_size, dict(frequent)
        self.checked: set[str] = set()
        self.odd: set[str] = set()

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def splits_alike(self, text: str) -> bool:
        """False when the text holds a special token, or a character that the
        tokenizer's own splitter classes otherwise (a few of the newest letters)."""
        if any(s in text for s in self.specials):
            return False
        if text.isascii():
            return True
        for c in set(text).difference(self.checked):
            self.checked.add(c)
            own = self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{c}a")
            if len(own) != len(PIECES.findall(f"a{c}a")):
                self.odd.add(c)
        return self.odd.isdisjoint(text)

    def count(self, text: str) -> int:
        if not self.splits_alike(text):
            return self.encoded(text)
        pieces, known = PIECES.findall(text), self.cache
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            if len(known) > self.cache_size + len(self.frequent):
                known = self.cache = dict(self.frequent)
            for piece in set(pieces).difference(known):
                known[piece] = self.encoded(piece)
            return sum(map(known.__getitem__, pieces))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, after checking that its tokens can be counted piece by piece."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    splitter = spec.get("pre_tokenizer") or {}
    if (spec.get("normalizer") or splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True)
            or splitter.get("add_prefix_space")):
        raise ValueError(f"{path} is not a byte-level tokenizer with the usual split pattern")
    return text


def frequent_pieces(docs: DataFrame, tokenizer_json: str, sample_docs: int = 2000, size: int = 30_000) -> dict[str, int]:
    """Token counts of the ``size`` most frequent pieces in a sample of about ``sample_docs`` documents.

    One task counts the sample. The table only saves work: counts are the same with any sample.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                seen.update(PIECES.findall(text))
        counter = TokenCounter(tokenizer_json, {})
        found = [(piece, counter.encoded(piece)) for piece, _ in seen.most_common(size)]
        yield pd.DataFrame(found, columns=["piece", "tokens"])

    sample = docs.select("text").sample(share, 11).limit(sample_docs)
    return {r["piece"]: r["tokens"] for r in sample.mapInPandas(count, "piece string, tokens long").collect()}


def with_token_counts(docs: DataFrame, tokenizer_path: str, column: str = "n_tokens") -> DataFrame:
    """``docs`` with each whole text's number of tokens, as the tokenizer itself gives it.

    No begin, end or padding tokens are added and nothing is cut off. The
    name of a special token inside a text counts as that token. Null counts as
    empty (0 tokens). The driver reads the tokenizer's file and sends its text.
    """
    spec = read_tokenizer(tokenizer_path)
    sent = docs.sparkSession.sparkContext.broadcast((spec, frequent_pieces(docs, spec)))

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*sent.value)
        for batch in texts:
            yield pd.Series([counter.count(t or "") for t in batch], dtype="int64")

    return docs.withColumn(column, tokens("text"))


def count_all_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                     limit: int = 512) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more than ``limit`` tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR unless given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, path).select(
        "doc_id", byte_count().alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
