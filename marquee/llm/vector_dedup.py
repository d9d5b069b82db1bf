"""Near-duplicate vectors through product quantisation.

Vectors lie in the inverted list of their nearest coarse centre, stored as codes
of the residual in several subspaces. A vector looks through every list that can
hold one within the wanted angle, sums table look-ups to estimate distances from
the codes, and computes exact cosines only where the estimate leaves a chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import saved
from marquee.llm.components import connected_components
from marquee.sources.tables import read_table

SLACK = 1e-5  # covers rounding in bounds on distances
FOUND = "id long, links long, root long"


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T)


def centres(points: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Lloyd's k-means; a centre that loses all points stays where it is."""
    rng = np.random.default_rng(seed)
    middle = points[rng.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        owner = squared_distances(points, middle).argmin(1)
        size = np.bincount(owner, minlength=len(middle))
        total = np.zeros_like(middle)
        np.add.at(total, owner, points)
        middle[size > 0] = total[size > 0] / size[size > 0, None]
    return middle


@dataclass
class VectorIndex:
    """Coarse centres and, for each subspace, the code words of residuals."""

    coarse: np.ndarray
    words: np.ndarray  # subspace, word, dimension within the subspace
    reach: float
    spread: float = 3.5

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors cut into subspaces, padded with zeros to equal width."""
        spaces, _, width = self.words.shape
        padded = np.zeros((len(vectors), spaces * width))
        padded[:, : vectors.shape[1]] = vectors
        return padded.reshape(len(vectors), spaces, width)

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """List, codes, coding error and lists to look through, for each unit vector.

        A vector within ``reach`` of another can lie beyond the plane halfway
        between two centres only if that plane is near. The step between them
        has no preferred direction, so across a given plane it measures about
        ``reach / sqrt(dimensions)``; lists behind planes more than ``spread``
        times that away are left out.
        """
        far = squared_distances(unit, self.coarse)
        own = far.argmin(1)
        apart = np.sqrt(squared_distances(self.coarse, self.coarse))[own]
        across = self.reach * min(1.0, self.spread / unit.shape[1] ** 0.5) + SLACK
        probes = far - far[np.arange(len(own)), own][:, None] <= 2 * across * apart + SLACK
        residual = self.parts(unit - self.coarse[own])
        codes = np.stack([squared_distances(residual[:, s], w).argmin(1) for s, w in enumerate(self.words)], 1)
        coded = self.words[np.arange(len(self.words)), codes]
        error = np.sqrt(((residual - coded) ** 2).sum((1, 2)))
        return own, codes.astype(np.uint8), error, [np.flatnonzero(p) for p in probes]

    def near(self, unit: np.ndarray, cell: int, codes: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector and a coded vector of the list that may be within reach."""
        residual = self.parts(unit - self.coarse[cell])
        total = np.zeros((len(unit), len(codes)))
        for s, words in enumerate(self.words):
            total += squared_distances(residual[:, s], words)[:, codes[:, s]]
        return np.nonzero(np.sqrt(total) <= self.reach + error + SLACK)


def fit_index(vectors: DataFrame, cosine: float, sample_rows: int = 20_000, spaces: int = 8) -> VectorIndex:
    """Fit centres and code words on at most ``sample_rows`` vectors."""
    rows = vectors.count()
    share = min(1.0, 1.1 * sample_rows / max(1, rows))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("id", "unit")
    taken = sample.limit(sample_rows).toPandas().sort_values("id")
    points = np.stack(taken["unit"].to_numpy())
    coarse = centres(points, min(len(points), max(1, int(rows**0.5)), max(1, sample_rows // 10)))
    residual = points - coarse[squared_distances(points, coarse).argmin(1)]
    width = -(-points.shape[1] // spaces)
    index = VectorIndex(coarse, np.zeros((spaces, 1, width)), float(np.sqrt(2 - 2 * cosine)))
    cut = index.parts(residual)
    index.words = np.stack([centres(cut[:, s], min(len(points), 256)) for s in range(spaces)])
    return index


def linked(index: VectorIndex, cosine: float, block: pd.DataFrame) -> pd.DataFrame:
    """Links within one block of seekers and coded vectors of a list.

    Returns how many vectors each seeker links with, copies counted, and joins
    all linked vectors to the smallest id of their chain in this block, so that
    dense groups give one row per vector and not one per pair.
    """
    asks, held = block[block["asks"]], block[~block["asks"]]
    if asks.empty or held.empty:
        return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    x, y = np.stack(asks["unit"].to_numpy()), np.stack(held["unit"].to_numpy())
    codes = np.frombuffer(b"".join(held["codes"]), np.uint8).reshape(len(held), -1)
    i, j = index.near(x, int(block["cell"].iloc[0]), codes, held["error"].to_numpy())
    a, b, copies = asks["id"].to_numpy(), held["id"].to_numpy(), held["copies"].to_numpy()
    close = np.concatenate([(x[i[k : k + 100_000]] * y[j[k : k + 100_000]]).sum(1) >= cosine
                            for k in range(0, len(i), 100_000)] or [np.zeros(0, bool)]) & (a[i] != b[j])
    i, j = i[close], j[close]
    names, at = np.unique(np.concatenate((a[i], b[j])), return_inverse=True)
    left, right = at[: len(i)], at[len(i) :]
    root, before = np.arange(len(names)), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, left, before[right])
        np.minimum.at(root, right, before[left])
        root = root[root]
    links = np.zeros(len(names), np.int64)
    np.add.at(links, left, copies[j])
    return pd.DataFrame({"id": names, "links": links, "root": names[root]})


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, block_rows: int = 2000) -> DataFrame:
    """Links between all vectors whose cosine (double precision) is ``cosine`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per vector:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (it is that vector).

    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing. Vectors link only with others of their length; each length has an
    index of its own. Equal vectors are searched once and count as that many.
    Lists and seekers are compared in blocks of at most ``block_rows`` each,
    whatever a list's size.
    """
    numbers = F.transform("embedding", lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda a, v: a + v * v))
    sound = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (norm > 0)
    keyed = vectors.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"),
                           F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2"))
    usable = F.col("sound") & F.col("vec_id").isNotNull()
    answers = keyed.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    lengths = keyed.where(usable).select(F.size("embedding").alias("n")).distinct().collect()
    for n in sorted(row["n"] for row in lengths):
        answers = answers.unionByName(links_of_one_length(keyed.where(usable & (F.size("embedding") == n)), cosine, block_rows))
    return answers.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def links_of_one_length(keyed: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of sound vectors of equal length, with their hashes ``k1`` and ``k2``."""
    numbers = F.transform("embedding", lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda a, v: a + v * v))
    distinct = keyed.groupBy("k1", "k2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = saved(distinct.select("k1", "k2", "id", "copies", F.transform(numbers, lambda v: v / norm).alias("unit")),
                     "vectors")
    index = fit_index(distinct, cosine)
    sent = keyed.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("cell int, codes binary, error double, probes array<int>")
    def coded(unit: pd.Series) -> pd.DataFrame:
        cell, codes, error, probes = sent.value.encode(np.stack(unit.to_numpy()))
        return pd.DataFrame({"cell": cell, "codes": [c.tobytes() for c in codes], "error": error, "probes": probes})

    listed = saved(distinct.select("id", "copies", "unit", coded("unit").alias("c")).select("id", "copies", "unit", "c.*"),
                   "coded-vectors")
    seekers = listed.select("id", F.explode("probes").alias("cell"))
    held = listed.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("lists"))
    asked = seekers.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("turns"))
    blocks = F.broadcast(held.join(asked, "cell"))  # one row for each coarse centre

    def block(count: str):
        return F.pmod(F.xxhash64("id", F.lit(7)), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    stored = listed.join(blocks, "cell").select(
        "cell", block("lists").alias("list"), every("turns").alias("turn"), F.lit(False).alias("asks"), "id", "copies",
        "unit", "codes", "error")
    asking = listed.select("id", "copies", "unit", F.explode("probes").alias("cell")).join(blocks, "cell").select(
        "cell", every("lists").alias("list"), block("turns").alias("turn"), F.lit(True).alias("asks"), "id", "copies",
        "unit", F.lit(None).cast("binary").alias("codes"), F.lit(0.0).alias("error"))
    found = saved(stored.unionByName(asking).groupBy("cell", "list", "turn")
                  .applyInPandas(lambda rows: linked(sent.value, cosine, rows), FOUND), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (
        distinct.select("k1", "k2", "id", "copies").join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"))
    )
    return keyed.select("vec_id", "k1", "k2").join(named, ["k1", "k2"]).drop("k1", "k2")


def link_all_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates, its group, and whether it stays."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
