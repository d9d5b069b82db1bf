"""Removing passages that occur more than once, anywhere in the corpus.

Every 200-byte string is filed under its anchor: the 64-byte stretch inside it
with the smallest hash. Equal strings have equal anchors at the same offset, and
neighbouring strings mostly share one, so they are judged in runs: one row for
about 70 bytes is shuffled instead of one for every byte. A run has a core, the
bytes that all its strings hold, and surroundings, the bytes that any of them
holds. Where the core occurs once, no string of the run repeats; where the
surroundings repeat, all of them do. Only runs between the two, near the edges of
repeated passages, are cut into ever shorter runs, and at last into single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import probably_among, saved
from marquee.llm.hashing import mixed, running_sums, stretch_hashes
from marquee.sources.tables import read_table

SPAN, GRAM = 200, 64
# The most strings in a run, from the first pass over the texts to the last.
RUN_STRINGS = (SPAN - GRAM + 1, 16, 4, 1)
PLACE_BITS = 31  # no text is longer


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring keys, from minima up to and from block borders."""
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchor_places(sums: np.ndarray) -> np.ndarray:
    """Where the anchor of every string starts, from the text's running sums."""
    places = np.arange(len(sums) - GRAM)
    names = stretch_hashes(sums, places, places + GRAM)
    keys = (names & ~np.uint64((1 << PLACE_BITS) - 1)) | places.astype(np.uint64)
    return (window_minima(keys, SPAN - GRAM + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)


def run_starts(anchor: np.ndarray, strings: int) -> np.ndarray:
    """The first string of every run: runs end where the anchor changes, and at
    multiples of ``strings`` counted back from the anchor, so that equal strings
    have the same place in their runs."""
    part = (anchor - np.arange(len(anchor))) // strings
    return np.concatenate(([0], np.flatnonzero((np.diff(anchor) != 0) | (np.diff(part) != 0)) + 1))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def packed(parts: Iterator[dict[str, np.ndarray]], rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """The rows found in many documents, in frames of at least ``rows`` rows: a frame for each document would cost more than its search."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part["first"])
        if count >= rows:
            yield pd.DataFrame({name: np.concatenate([p[name] for p in held]) for name in part})
            held, count = [], 0
    if held:
        yield pd.DataFrame({name: np.concatenate([p[name] for p in held]) for name in held[0]})


def string_runs(pieces: DataFrame, strings: int) -> DataFrame:
    """Runs of up to ``strings`` strings: ``name`` (hash of the core), ``around`` (hash of the
    surroundings), and where they are: ``row`` and ``at`` of the piece, ``first`` and ``last`` string.

    ``pieces`` holds bytes of the texts: ``row`` names the text, ``at`` the place in it where ``body`` begins.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for row, at, body in zip(batch["row"], batch["at"], batch["body"]):
                data = np.frombuffer(body, np.uint8)
                if len(data) < SPAN:
                    continue
                sums = running_sums(data)
                anchor = anchor_places(sums)
                first = run_starts(anchor, strings)
                last = np.concatenate((first[1:], [len(anchor)])) - 1
                offset = anchor[first] - first
                core = first + offset % strings
                name = stretch_hashes(sums, core, core - strings + 1 + SPAN) + (offset // strings).astype(np.uint64)
                around = mixed(stretch_hashes(sums, first, last + SPAN) + offset.astype(np.uint64))
                yield {"name": name.view(np.int64), "around": around.view(np.int64), "row": np.full(len(first), row),
                       "at": np.full(len(first), at), "first": first + at, "last": last + at}

    return pieces.select("row", "at", "body").mapInPandas(
        lambda batches: packed(read(batches)), "name long, around long, row long, at int, first int, last int")


def cut_out(pieces: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of each of the ``runs``, as pieces of their own."""
    asked = runs.select("row", "at", "first", "last")
    start, size = F.col("first") - F.col("at") + 1, F.col("last") - F.col("first") + SPAN
    return probably_among(pieces, "row", asked).join(asked, ["row", "at"]).select(
        "row", F.col("first").alias("at"), F.substring("body", start, size).alias("body"))


def judged(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs that repeat as a whole, and the first strings of those to cut further.

    Of runs with equal surroundings, one stands for all when they are cut. Rows
    are counted with partial sums, and semi-joins, whose crowded partitions
    Spark splits, bring the counts back: a passage that a third of all
    documents share never meets in one task.
    """
    runs = saved(runs, "string-runs")
    cores = saved(runs.groupBy("name").count().where("count > 1").select("name"), "repeated-cores")
    filed = probably_among(runs, "name", cores)
    one = F.struct("row", "at", "first", "last")
    kinds = saved(filed.groupBy("around").agg(F.count("*").alias("size"), F.min("name").alias("name"), F.min(one).alias("one")),
                  "run-kinds")
    repeated = kinds.where("size > 1").select("around")
    whole = probably_among(filed, "around", repeated).join(repeated, "around", "left_semi")
    varied = kinds.groupBy("name").count().where("count > 1").select("name")
    return whole.select("row", "first", "last"), kinds.join(varied, "name", "left_semi").select("one.*")


@F.pandas_udf(T.StructType().add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType())
              .add("kept", T.BinaryType()).add("kept_sha256", T.StringType()))
def _cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, firsts, lasts in batches:
        rows = []
        for text, first, last in zip(texts, firsts, lasts):
            data, edges = _bytes(text), None
            if first is not None and len(first):
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, np.asarray(last) + SPAN, -1)
            gone = np.cumsum(edges[:-1]) > 0 if edges is not None else np.zeros(len(data), bool)
            kept = data[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text when every byte in a repeated 200-byte string goes.

    A string is repeated when it also starts anywhere else, in the same or
    another document; strings never run across documents. Returns one row per
    row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed), ``kept`` (UTF-8 bytes left) and ``kept_sha256``. Null texts are
    empty. Rows may share an id or lack one: a row is known by a hash of id
    and text, and equal rows repeat each other.

    Texts are searched once. Runs that stay in doubt are cut out of them, and
    only these short pieces are searched again, so the work follows the corpus
    and the edges of its repeated passages.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    pieces = keyed.select("row", F.lit(0).alias("at"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    whole, doubtful = judged(string_runs(pieces, RUN_STRINGS[0]))
    for strings in RUN_STRINGS[1:]:
        pieces = saved(cut_out(pieces, saved(doubtful, "doubtful-runs")), "doubtful-pieces")
        more, doubtful = judged(string_runs(pieces, strings))
        whole = whole.union(more)
    spans = whole.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    cut = keyed.join(spans, "row", "left").select("doc_id", _cut("text", F.col("spans.first"), F.col("spans.last")).alias("c"))
    return cut.select("doc_id", "c.*")


def cut_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the hash of what is left."""
    return without_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
