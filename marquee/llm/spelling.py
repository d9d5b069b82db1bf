"""Grouping spelling variants through pairs of trie nodes.

Words are filed in a trie by their beginnings and in another by their endings. A
node's number is a 64-bit hash of the characters on the way to it, so every task
numbers nodes alike. A word cut in two is then a pair of numbers. Leaving out one
position gives the pair (node before it, node after it): two words that share such a
pair differ in that position at most, and a word that is cut into the same pair with
nothing left out lacks just that one character. Joining the pairs finds all
neighbours; chance hits of the hash are dropped by comparing the words found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import saved
from marquee.llm.hashing import running_sums, stretch_hashes

LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, least_letters: int = 7, held_characters: int = 1 << 23) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``least_letters`` or more.

    Words are runs of Latin letters, with A-Z in lower case. Null texts have
    none. Each task adds up its texts and passes on its counts after every
    ``held_characters`` of text, so what is shuffled follows the vocabulary.
    """
    letters = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, read = Counter(), 0
        for batch in batches:
            for text in batch["text"].array:
                if text is not None:
                    held.update(word.lower() if word.isascii() else word.translate(LOWER) for word in letters.findall(text))
                    read += len(text)
                if read >= held_characters:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held, read = Counter(), 0
        if held:
            yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@F.pandas_udf(T.StructType().add("beginnings", T.ArrayType(T.LongType())).add("endings", T.ArrayType(T.LongType())))
def _trie_nodes(words: pd.Series) -> pd.DataFrame:
    """For every place in a word, the nodes reached by the characters before it and by those after it."""
    rows = []
    for word in words:
        sums = running_sums(np.frombuffer(word.encode("utf-32-le"), np.uint32))
        places, first, last = np.arange(len(sums)), np.zeros(len(sums), int), np.full(len(sums), len(sums) - 1)
        rows.append((stretch_hashes(sums, first, places).view(np.int64), stretch_hashes(sums, places, last).view(np.int64)))
    return pd.DataFrame(rows, columns=["beginnings", "endings"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``id``, ``near`` of words one inserted, deleted or replaced character apart, both ways round.

    ``words`` has ``id`` and ``word``. Words that share a pair of nodes differ in
    one letter, so there are at most as many as the alphabet has letters, and no
    group grows with the vocabulary.
    """
    nodes = saved(words.select("id", _trie_nodes("word").alias("n")).select("id", "n.*"), "trie-nodes")
    cuts = nodes.select("id", "endings", F.posexplode("beginnings").alias("place", "before"))
    gaps = saved(cuts.where(F.col("place") < F.size("endings") - 1).select(
        "before", F.expr("endings[place + 1]").alias("after"), "id"), "one-left-out")
    whole = cuts.select("before", F.expr("endings[place]").alias("after"), F.col("id").alias("near"))
    replaced = gaps.join(gaps.withColumnRenamed("id", "near"), ["before", "after"]).where("id != near").select("id", "near")
    deleted = gaps.join(whole, ["before", "after"]).select("id", "near").distinct()
    pairs = replaced.union(deleted).union(deleted.select("near", "id"))
    named = pairs.join(words.select("id", "word"), "id").join(words.select(F.col("id").alias("near"), F.col("word").alias("other")), "near")
    return named.where(F.levenshtein("word", "other", 1) == 1).select("id", "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the steps from ``word`` to ``form`` end.

    Each round doubles the steps taken, until no word moves. Counts grow with
    every step, so chains are short and never run in circles.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word with the common word that it is probably a variant of.

    ``counts`` has distinct words and ``n``. Returns ``word``, ``n``, ``n_near``
    (words one character away), ``form`` (the most frequent of them, ties in
    code-point order, if at least ``ratio`` times as frequent as the word, else
    null), ``form_n`` and ``root`` (the end of the chain of forms, or the word
    itself). Null words are left out; an empty table gives an empty one.
    """
    words = saved(counts.where("word is not null").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "word-counts")
    near = near_words(words).join(words.select(F.col("id").alias("near"), F.col("word").alias("other"), F.col("n").alias("uses")), "near")
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("uses")).alias("rank"), "other")).alias("best"))
    most = -F.col("best.rank")
    common = most >= ratio * F.col("n")
    rated = saved(words.join(best, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.other")).alias("form"),
        F.when(common, most).alias("form_n")), "word-forms")
    roots = last_forms(rated.where("form is not null"))
    return rated.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_words(docs: DataFrame, least_letters: int = 7, least_uses: int = 2) -> DataFrame:
    """The spelling variants among all words of the documents that have ``least_letters`` and occur ``least_uses`` times."""
    return spelling_variants(word_counts(docs, least_letters).where(F.col("n") >= least_uses))
