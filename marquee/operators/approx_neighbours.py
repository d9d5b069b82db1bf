"""Approximate k-nearest-neighbour search with an inverted-file index.

Documents are clustered into ``lists`` coarse cells with Spark ML k-means;
each query is scored only against the documents of its ``probes`` nearest
cells (more when those hold fewer than ``k`` documents), so the work is
about ``probes / lists`` of an exact search. Distances are exact for every
document scored, and ranks follow them. Only the centroids and the
per-cell document counts reach the driver (``lists`` rows, bounded by
construction). A crowded cell is split into blocks of bounded size before
scoring, so no task holds more than one block of queries and documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql import types as T

from marquee.session import checkpoint_root
from marquee.operators.neighbours import (
    DEFAULT_K,
    DOCUMENTS_PER_BLOCK,
    QUERIES_PER_BLOCK,
    attach_documents,
    best_candidates,
    numbered_documents,
    rank_neighbours,
    score_groups,
    search_distinct,
)

# Fraction of cells each query probes; about the fraction of exact work done.
PROBE_FRACTION = 0.35
KMEANS_ITERATIONS = 5
MOST_CELLS = 256
# Documents that the cells are fitted on.
TRAINING_ROWS = 50_000
SEED = 7


def cell_count(documents: int) -> int:
    """About the square root of the document count, from 1 to ``MOST_CELLS``.

    Each query is copied once for every cell it probes, so more cells would let
    that grow faster than the queries.
    """
    return max(1, min(MOST_CELLS, round(math.sqrt(documents))))


def train_cells(docs: DataFrame, lists: int, documents: int):
    """A k-means model fitted on about ``TRAINING_ROWS`` of the ``documents`` vectors at most; all are then indexed."""
    drawn = docs.where(F.pmod(F.xxhash64("_doc"), F.lit(max(1, documents // TRAINING_ROWS))) == 0)
    features = drawn.select(array_to_vector("embedding").alias("features"))
    return KMeans(k=lists, seed=SEED, maxIter=KMEANS_ITERATIONS, featuresCol="features", initMode="random",
                  predictionCol="cell").fit(features)


def assign_cells(docs: DataFrame, model) -> DataFrame:
    """Add ``cell``: the nearest centroid of each document, computed in the JVM."""
    with_features = docs.withColumn("features", array_to_vector("embedding"))
    return model.transform(with_features).drop("features").withColumn("cell", F.col("cell").cast("int"))


def _nearest_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    d = (vectors ** 2).sum(1)[:, None] + (centroids ** 2).sum(1)[None, :] - 2 * vectors @ centroids.T
    return np.argsort(d, axis=1, kind="stable")


def probe_cells(queries: DataFrame, centroids: np.ndarray, sizes: np.ndarray, probes: int, k: int) -> DataFrame:
    """One row per (query, probed cell): the ``probes`` nearest cells, extended
    in distance order until they hold at least ``k`` documents.

    A scalar pandas UDF returns only the array of cells per query; the fan-out
    to one row per cell is a JVM ``explode``, so vectors never make a round
    trip through Python.
    """

    @pandas_udf("array<int>")
    def nearest(embeddings: pd.Series) -> pd.Series:
        if embeddings.empty:
            return pd.Series([], dtype=object)
        order = _nearest_cells(np.stack(embeddings).astype(np.float64), centroids)
        reach = np.cumsum(sizes[order], axis=1)
        need = np.minimum(k, reach[:, -1])[:, None]
        counts = np.maximum(probes, (reach < need).sum(axis=1) + 1)
        return pd.Series([order[i, :c].astype("int32") for i, c in enumerate(counts)])

    return queries.withColumn("cell", F.explode(nearest(F.col("embedding"))))


def approx_knn(queries: DataFrame, query_key: Sequence[str], docs: DataFrame, carry: Sequence[str] = (),
               k: int = DEFAULT_K, probe_fraction: float = PROBE_FRACTION,
               queries_per_block: int = QUERIES_PER_BLOCK,
               documents_per_block: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """Up to ``k`` approximate nearest documents per query, ranked 1..k. Equal query vectors are searched once.

    Returns the query key, ``movie_id``, ``content``, the ``carry`` columns,
    ``distance`` (exact for every document returned) and ``rank``.
    """
    return search_distinct(queries, query_key, lambda distinct: probe_index(
        distinct, ["_query"], docs, carry, k, probe_fraction, queries_per_block, documents_per_block))


def probe_index(queries: DataFrame, query_key: Sequence[str], docs: DataFrame, carry: Sequence[str], k: int,
                probe_fraction: float, queries_per_block: int, documents_per_block: int) -> DataFrame:
    """Index ``docs`` and search the probed cells for every row of ``queries``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    qcols = list(query_key)
    q_fields = [queries.schema[c] for c in qcols]
    numbered = numbered_documents(docs, carry)
    n_docs = numbered.count()
    if n_docs == 0:
        empty = T.StructType(q_fields + [numbered.schema[c] for c in ("movie_id", "content", *carry)]
                             + [T.StructField("distance", T.DoubleType())])
        return rank_neighbours(spark.createDataFrame([], empty), qcols, k)
    model = train_cells(numbered, cell_count(n_docs), n_docs)
    centroids = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    placed = assign_cells(numbered.select("_doc", "movie_id", "embedding"), model).checkpoint(eager=True)
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for r in placed.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    probes = max(1, int(math.ceil(probe_fraction * len(centroids))))
    probed = probe_cells(queries, centroids, sizes, probes, k).checkpoint(eager=True)

    # Per-cell block counts (one row per cell, the root of the documents, so the
    # broadcast is bounded) let a crowded cell be scored in bounded pieces.
    query_load = {r["cell"]: r["count"] for r in probed.groupBy("cell").count().collect()}
    block_rows = [(c, max(1, math.ceil(query_load.get(c, 0) / queries_per_block)),
                   max(1, math.ceil(int(n) / documents_per_block))) for c, n in enumerate(sizes)]

    def blocks():
        return F.broadcast(spark.createDataFrame(block_rows, "cell int, _q_blocks int, _d_blocks int"))

    q_tagged = (
        probed.join(blocks(), "cell")
        .withColumn("_qb", F.pmod(F.xxhash64(*qcols), F.col("_q_blocks")).cast("int"))
        .withColumn("_db", F.explode(F.sequence(F.lit(0), F.col("_d_blocks") - 1)))
        .drop("_q_blocks", "_d_blocks")
    )
    d_tagged = (
        placed.join(blocks(), "cell")
        .withColumn("_db", F.pmod(F.xxhash64("_doc"), F.col("_d_blocks")).cast("int"))
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_q_blocks") - 1)))
        .drop("_q_blocks", "_d_blocks")
    )
    candidates = score_groups(q_tagged, d_tagged, ["cell", "_qb", "_db"], qcols, q_fields, k)
    return rank_neighbours(attach_documents(best_candidates(candidates, qcols, k), numbered, carry), qcols, k)
