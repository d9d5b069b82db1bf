"""Near-duplicate documents by DartMinHash signatures.

Each distinct run of five words is an element with a weight. Hashed darts arrive
over time in the region an element's weight spans; every signature coordinate
keeps the earliest dart that falls to it. Two texts agree in a coordinate with
a chance equal to their weighted Jaccard similarity. Signatures are cut into
bands, texts that share a band are compared in full, and links make groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import probably_among, saved
from marquee.llm.components import connected_components
from marquee.llm.hashing import NOT_BLANK, mixed, word_hashes
from marquee.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 6
# Buckets up to this many classes have all their pairs compared.
SMALL_BUCKET = 8
ROUNDING = 1e-6  # covers rounding in bounds on whole numbers


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's distinct runs of five words (lower case); a shorter text is one run."""
    words = word_hashes(text.lower(), NOT_BLANK)
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(runs)]
    return np.unique(mixed(runs))


def uniform(h: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((h >> np.uint64(11)).astype(float) + 1) / 2.0**53


def dart_signature(elements: np.ndarray, weights: np.ndarray | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """The hash of the earliest dart in each of ``size`` coordinates.

    An element of weight ``w`` spans ``ceil(w)`` unit strips, the last one cut
    to the rest. In each strip darts arrive at exponential gaps drawn from its
    hash, so texts that share an element see the same darts there. Waiting
    ``(log(size) + 3) * size / total weight`` reaches nearly every coordinate
    with few darts; when one is still empty, the wait is doubled.
    """
    if weights is None:
        strips, room = elements, np.ones(len(elements))
    else:
        counts = np.ceil(weights).astype(int)
        index = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        strips = mixed(np.repeat(elements, counts) + index.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        room = np.minimum(1.0, np.repeat(weights, counts) - index)
    wait = (np.log(size) + 3) * size / max(room.sum(), 1e-9)
    while True:
        found, live, space, clock = [], strips, room, np.zeros(len(strips))
        while len(live):
            live = mixed(live + np.uint64(0xA0761D6478BD642F))
            clock = clock - np.log(uniform(live))
            soon = clock <= wait
            live, clock, space = live[soon], clock[soon], space[soon]
            inside = uniform(mixed(live ^ np.uint64(0xE7037ED1A0B428DB))) <= space
            found.append((clock[inside], live[inside]))
        times, darts = (np.concatenate(x) for x in zip(*found))
        late_first = np.argsort(-times, kind="stable")
        darts = darts[late_first]
        signature = np.zeros(size, np.uint64)
        signature[(mixed(darts) % np.uint64(size)).astype(int)] = darts
        if signature.all():
            return signature
        wait *= 2


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of the signature."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


@F.pandas_udf(T.StructType().add("print", T.LongType()).add("bands", T.ArrayType(T.LongType())))
def _signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch:
            found = shingles(text or "")
            rows.append((int(mixed(found).sum(dtype=np.uint64).view(np.int64)), band_keys(dart_signature(found)).view(np.int64))
                        if len(found) else (None, None))
        yield pd.DataFrame(rows, columns=["print", "bands"]).astype({"print": "Int64"})


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _shingle_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([np.unique(shingles(t or "").astype(np.uint32)).view(np.int32) for t in batch])


def run_sets(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``runs``, the set of word runs, of the documents whose ``doc_id`` is asked for, and of few others."""
    return saved(probably_among(docs.select("doc_id", "text"), "doc_id", asked)
                 .select("doc_id", _shingle_set("text").alias("runs")).dropDuplicates(["doc_id"]), "near-sets")


def similar_pairs(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose sets of word runs are similar enough."""
    pairs = saved(pairs.distinct(), "near-pairs")
    asked = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    return similar_sets(pairs, run_sets(docs, asked), similarity)


def similar_sets(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets have a Jaccard similarity of ``similarity`` or more."""
    both = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("left")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("right")), "b")
    )
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(shared >= similarity * (F.size("left") + F.size("right") - shared)).select("a", "b")


def links_between_parts(parts: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """All similar pairs ``a``, ``b`` of documents in different parts; ``parts`` has ``doc_id`` and ``part``.

    Word runs are put in one order for all texts: first those that only one part
    holds, then from rare to common. From the first run that two texts share, both
    must have at least as many runs left as similar texts of their sizes share. So
    only a text's first runs are matched, and no similar pair is missed. Texts of
    one template differ in these first runs and hardly ever meet.
    """
    sets = run_sets(docs, parts.select("doc_id"))
    rows = parts.join(sets, "doc_id").select("doc_id", "part", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    shared = rows.groupBy("run").agg(F.count("*").alias("held"), F.min("part").alias("main"), F.max("part").alias("other"))
    common_first = Window.partitionBy("doc_id").orderBy(F.desc("held"), "run")
    filed = rows.join(shared.where("main != other"), "run").select(
        "doc_id", "size", "run", "part", (F.col("part") == F.col("main")).alias("in_main"), F.row_number().over(common_first).alias("left"))
    long = saved(filed.where(F.col("left") >= similarity * F.col("size") - ROUNDING), "first-runs")
    least = similarity / (1 + similarity)
    short = long.where(F.col("left") >= 2 * least * F.col("size") - ROUNDING)
    short = short.select("run", *(F.col(c).alias(f"short_{c}") for c in ("doc_id", "size", "part", "in_main", "left")))
    fits = (
        (F.col("short_part") != F.col("part")) & (F.col("short_size") <= F.col("size"))
        & (F.least("left", "short_left") >= least * (F.col("size") + F.col("short_size")) - ROUNDING)
    )
    # Rows of a run's main part, often a large group, are never matched with each other.
    met = long.where("not in_main").join(short, "run").where(fits).unionByName(
        long.where("in_main").join(short.where("not short_in_main"), "run").where(fits))
    pairs = met.select(F.least("doc_id", "short_doc_id").alias("a"), F.greatest("doc_id", "short_doc_id").alias("b"))
    return similar_sets(pairs.distinct(), sets, similarity)


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``similarity`` or more over runs of five words.

    Returns one row per document: ``doc_id``, ``component_id`` (smallest id of
    its group) and ``kept`` (it is that document). Texts without words, and
    rows without an id, are groups of their own. Rows that share an id share a group.

    Two texts at 0.8 share one of the 24 bands with a chance of 99.9%. Texts
    with equal runs are one class from the start. In each bucket every class
    is compared with the one of smallest id. Classes that this leaves in
    different groups are compared again: all with all in buckets of up to
    eight, and with two more members, drawn anew in each band, in larger ones.
    So large groups never yield all their pairs. Where a larger bucket still
    holds several groups, all similar pairs between them are searched for.
    """
    signed = saved(docs.select("doc_id", _signed("text").alias("s")).select("doc_id", "s.*"), "signatures")
    known = signed.where("doc_id is not null and print is not null")
    classes = known.groupBy("print").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    classes = saved(classes.select("print", "first.*"), "text-classes")
    slots = classes.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "key"))
    buckets = slots.groupBy("band", "key").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    members = saved(slots.join(buckets, ["band", "key"]), "buckets")
    links = saved(similar_pairs(members.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")),
                                docs, similarity), "near-links")
    groups = connected_components(links)
    placed = (
        members.where("size > 2").join(groups, F.col("id") == F.col("node"), "left")
        .select("band", "key", "id", "size", F.coalesce("component_id", "id").alias("part"))
    )
    turn = F.struct(F.xxhash64("band", "id").alias("turn"), F.col("id").alias("b"), F.col("part").alias("other"))
    second = placed.groupBy("band", "key").agg(F.min(turn).alias("m"), F.max(turn).alias("n"))
    crowded = placed.where(F.col("size") > SMALL_BUCKET).join(second, ["band", "key"]).select(
        "id", "part", F.explode(F.array("m", "n")).alias("s")).select("id", "part", "s.b", "s.other")
    small = placed.where(F.col("size") <= SMALL_BUCKET)
    every = small.join(small.select("band", "key", F.col("id").alias("b"), F.col("part").alias("other")), ["band", "key"])
    missing = (
        every.where("id < b").select("id", "part", "b", "other").union(crowded).where("part != other")
        .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
    )
    links = saved(links.union(similar_pairs(missing, docs, similarity)), "near-links")
    groups = connected_components(links)
    crowds = members.where(F.col("size") > SMALL_BUCKET).join(groups, F.col("id") == F.col("node"), "left").select(
        "band", "key", F.col("id").alias("doc_id"), F.coalesce("component_id", "id").alias("part"))
    split = crowds.groupBy("band", "key").agg(F.min("part").alias("m"), F.max("part").alias("n")).where("m != n")
    parts = saved(crowds.join(split, ["band", "key"], "left_semi").select("doc_id", "part").distinct(), "split-crowds")
    if not parts.isEmpty():
        groups = connected_components(links.union(links_between_parts(parts, docs, similarity)))
    named = known.join(classes.select("print", F.col("doc_id").alias("node")), "print").join(groups, "node", "left")
    named = named.groupBy("doc_id").agg(F.min(F.coalesce("component_id", "node")).alias("component_id"))
    rest = signed.where("doc_id is null or print is null").select("doc_id", F.col("doc_id").alias("component_id"))
    return named.unionByName(rest).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents, one of each group of near duplicates (the one of smallest id)."""
    gone = near_duplicates(docs, similarity).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def group_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
