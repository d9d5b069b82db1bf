"""Finding catalogue titles inside other texts, such as chat questions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.blocks import block_count, paired_blocks
from marquee.session import checkpoint_root

# Titles are looked up at each place of a text by this many first characters.
BEGINNING = 3
# What one task holds at most: some 10 MB of text and 30 MB of titles.
CHARACTERS_PER_BLOCK = 1 << 23
TITLES_PER_BLOCK = 262_144
# Shorter tables of texts are still cut into about this many blocks, to occupy a cluster.
LEAST_BLOCKS = 32
LEAST_BLOCK_CHARACTERS = 1 << 19


def comparable(title: Column) -> Column:
    """A title in lower case without the spaces at either end."""
    return F.trim(F.lower(title))


def title_lengths(titles: Iterable[str]) -> dict[int, dict[str, set[int]]]:
    """How long the titles are that begin alike: the lengths by beginning, by the beginning's own length."""
    lengths = defaultdict(lambda: defaultdict(set))
    for title in titles:
        beginning = title[:BEGINNING]
        lengths[len(beginning)][beginning].add(len(title))
    return lengths


def held_titles(text: str, titles: set[str], lengths: dict[int, dict[str, set[int]]]) -> list[str]:
    """The ``titles`` that occur anywhere in ``text``; ``lengths`` are their :func:`title_lengths`."""
    likely = set()
    for size, by_beginning in lengths.items():
        for at in range(len(text)):
            if (beginning := text[at : at + size]) in by_beginning:
                likely.update(text[at : at + length] for length in by_beginning[beginning])
    return sorted(likely & titles)


def titles_in_texts(titles: DataFrame, texts: DataFrame, titles_per_block: int = TITLES_PER_BLOCK,
                    characters_per_block: int = CHARACTERS_PER_BLOCK) -> DataFrame:
    """Every ``text`` with every ``title`` that occurs anywhere in it.

    Both tables hold distinct values. They are cut into blocks, and each pair of
    blocks is searched in one task that goes through its texts once, whatever the
    number of titles. So only whole texts and titles are shuffled, and a common
    word costs no more than a rare one. Null and empty titles occur nowhere.
    """
    checkpoint_root(texts.sparkSession)
    texts = texts.where("text is not null").select("text").checkpoint(eager=True)
    titles = titles.where(F.length("title") > 0).select("title").checkpoint(eager=True)
    characters, n_titles = texts.agg(F.sum(F.length("text"))).first()[0] or 0, titles.count()
    characters_per_block = min(characters_per_block, max(LEAST_BLOCK_CHARACTERS, math.ceil(characters / LEAST_BLOCKS)))
    sides = paired_blocks(texts, ["text"], characters_per_block, titles, ["title"], titles_per_block, characters, n_titles)
    # More partitions than block pairs, so that few tasks get two of them.
    pairs = block_count(characters, characters_per_block) * block_count(n_titles, titles_per_block)
    searched, looked_up = (side.repartition(4 * pairs, "_lb", "_rb").groupBy("_lb", "_rb") for side in sides)

    def search(texts: pa.Table, titles: pa.Table) -> pa.Table:
        known = set(titles["title"].to_pylist())
        lengths = title_lengths(known)
        found = [(text, held) for text in texts["text"].to_pylist() if (held := held_titles(text, known, lengths))]
        return pa.table({"text": pa.array([text for text, _ in found], pa.string()),
                         "titles": pa.array([held for _, held in found], pa.list_(pa.string()))})

    found = searched.cogroup(looked_up).applyInArrow(search, "text string, titles array<string>")
    return found.select("text", F.explode("titles").alias("title"))


def longest_title(found: DataFrame) -> DataFrame:
    """For each ``text`` the longest of its titles, the earliest of equally long ones."""
    best = F.min(F.struct((-F.length("title")).alias("length"), F.expr("instr(text, title)").alias("place"), "title"))
    return found.groupBy("text").agg(best.alias("best")).select("text", "best.title")


def standing_titles(text: str, titles: Sequence[str]) -> list[str]:
    """The ``titles`` that stand in ``text`` as words of their own.

    No letter or decimal digit of any script may touch a title, and a title
    that stands only inside longer ones does not count.
    """
    spans = []
    for title in titles:
        start = text.find(title)
        while start >= 0:
            end = start + len(title)
            if not any(c.isalpha() or c.isdecimal() for c in text[max(start - 1, 0) : start] + text[end : end + 1]):
                spans.append((start, -end, title))
            start = text.find(title, start + 1)
    found, reached = set(), 0
    for _, end, title in sorted(spans):
        if -end > reached:
            found.add(title)
            reached = -end
    return sorted(found)


def titles_standing_in_texts(titles: DataFrame, texts: DataFrame) -> DataFrame:
    """Every ``text`` with every ``title`` that stands in it as words of its own, outside longer titles.

    Both tables hold distinct values. What one row gathers is bounded by the text itself.
    """
    @F.pandas_udf("array<string>")
    def standing(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, held in batches:
            yield pd.Series([standing_titles(t, h) for t, h in zip(text, held)], dtype=object)

    held = titles_in_texts(titles, texts).groupBy("text").agg(F.collect_list("title").alias("titles"))
    return held.select("text", F.explode(standing("text", "titles")).alias("title"))
