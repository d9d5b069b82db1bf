"""Exact k-nearest-neighbour search between query vectors and document vectors.

Distances are squared Euclidean, computed in double and rounded to 6
decimals before ranking; ties go to the smaller ``movie_id``, then the
smaller ``content``. Equal query vectors are searched once. Queries and
documents are cut into hash blocks (see :mod:`marquee.operators.blocks`). Every
row is copied once for each block of the other side, so there are no more blocks
than memory and the work ask for. Only document ids, movie ids and vectors are
copied. Each block pair is scored in one Arrow task with numpy and yields only
its top ``k`` per query (plus documents tied on distance and movie id). The best
of all blocks are picked before content and metadata join back onto them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.blocks import block_count, paired_blocks
from marquee.session import checkpoint_root

DEFAULT_K = 5
DISTANCE_DECIMALS = 6
# At 64 dimensions a full block of vectors takes 64 MB.
QUERIES_PER_BLOCK = 262_144
DOCUMENTS_PER_BLOCK = 262_144
# Smaller tables still make about this many pairs of blocks, to occupy a cluster,
# unless a pair would then have fewer distances than this, a second's work or so.
LEAST_PAIRS = 32
LEAST_PAIR_DISTANCES = 1 << 27
# Queries and documents compared at once inside a task (bounds the temporary distances).
QUERY_CHUNK = 1024
DOCUMENT_CHUNK = 4096
# Pairs measured exactly at once.
PAIR_CHUNK = 1 << 17


def pair_distances(queries: np.ndarray, docs: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of queries ``i`` and documents ``j`` in double, rounded to 6 decimals."""
    found = [np.zeros(0)]
    for at in range(0, len(i), PAIR_CHUNK):
        diff = queries[i[at:at + PAIR_CHUNK]].astype(np.float64) - docs[j[at:at + PAIR_CHUNK]]
        found.append(np.round(np.einsum("ij,ij->i", diff, diff), DISTANCE_DECIMALS))
    return np.concatenate(found)


def best_of_each(rows: np.ndarray, distances: np.ndarray, movie_ids: np.ndarray, k: int) -> np.ndarray:
    """Positions, in order of row, of each row's ``k`` best by distance and movie id and of all tied with the last on both."""
    order = np.lexsort((movie_ids, distances, rows))
    rows, distances, movie_ids = rows[order], distances[order], movie_ids[order]
    first = np.searchsorted(rows, rows)
    last = np.minimum(first + k - 1, len(rows) - 1)
    tied = (distances == distances[last]) & (movie_ids == movie_ids[last])
    return order[(np.arange(len(rows)) - first < k) | tied]


def nearest(queries: np.ndarray, docs: np.ndarray, movie_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best documents as positions of query and document and their exact distance.

    A matrix product in single precision estimates all distances, less the
    query's own square. Only documents that may be among the ``k`` best so far
    are measured exactly.
    """
    squares = np.einsum("ij,ij->i", docs, docs)
    longest = float(np.sqrt(squares.max(initial=0)))
    sides = np.column_stack((docs, squares))
    found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for start in range(0, len(queries), QUERY_CHUNK):
        q = queries[start:start + QUERY_CHUNK]
        own = (q.astype(np.float64) ** 2).sum(1)
        # More than rounding can change a distance, and than both estimates can be off.
        slack = 2e-6 + 2.0 ** -22 * (q.shape[1] + 3) * longest * (np.sqrt(own) + longest)
        other = np.column_stack((-2 * q, np.ones(len(q), np.float32)))
        row, doc, distance = found[0]
        for at in range(0, len(docs), DOCUMENT_CHUNK):
            rough = other @ sides[at:at + DOCUMENT_CHUNK].T
            if at == 0:
                bound = np.partition(rough, min(k, rough.shape[1]) - 1, axis=1)[:, min(k, rough.shape[1]) - 1]
            i, j = np.nonzero(rough <= (bound + slack).astype(np.float32)[:, None])
            if at and not len(i):
                continue
            row, doc = np.concatenate((row, i)), np.concatenate((doc, j + at))
            distance = np.concatenate((distance, pair_distances(q, docs, i, j + at)))
            best = best_of_each(row, distance, movie_ids[doc], k)
            row, doc, distance = row[best], doc[best], distance[best]
            first = np.searchsorted(row, np.arange(len(q)))
            full = np.searchsorted(row, np.arange(len(q)), "right") - first >= k
            bound = np.where(full, distance[np.minimum(first + k - 1, len(row) - 1)] - own, np.inf)
        found.append((row + start, doc, distance))
    return tuple(np.concatenate(part) for part in zip(*found))


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row for each vector, in single precision."""
    values = np.concatenate([np.zeros(0, np.float32)] + [c.flatten().to_numpy(zero_copy_only=False) for c in vectors.chunks])
    return values.astype(np.float32, copy=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.float32)


CANDIDATE_FIELDS = [T.StructField("_doc", T.LongType()), T.StructField("movie_id", T.IntegerType()),
                    T.StructField("distance", T.DoubleType())]


def score_groups(q_tagged: DataFrame, d_tagged: DataFrame, keys: Sequence[str], qcols: Sequence[str],
                 q_fields: Sequence[T.StructField], k: int) -> DataFrame:
    """Cogroup query and document blocks on ``keys`` and keep, per query, its
    best documents of each group as ``(query key, _doc, movie_id, distance)``."""
    qcols = list(qcols)
    schema = T.StructType(list(q_fields) + CANDIDATE_FIELDS)

    def score(q: pa.Table, d: pa.Table) -> pa.Table:
        row, doc, distance = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        if len(q) and len(d):
            row, doc, distance = nearest(as_matrix(q["embedding"]), as_matrix(d["embedding"]), d["movie_id"].to_numpy(), k)
        picked = d.select(["_doc", "movie_id"]).take(pa.array(doc))
        columns = {c: q[c].take(pa.array(row)) for c in qcols}
        return pa.table({**columns, "_doc": picked["_doc"], "movie_id": picked["movie_id"], "distance": distance})

    return q_tagged.groupBy(*keys).cogroup(d_tagged.groupBy(*keys)).applyInArrow(score, schema)


def best_candidates(candidates: DataFrame, query_key: Sequence[str], k: int) -> DataFrame:
    """Each query's ``k`` best by distance and movie id, and all tied with the last on both."""
    order = Window.partitionBy(*query_key).orderBy("distance", "movie_id")
    return candidates.withColumn("_place", F.rank().over(order)).where(F.col("_place") <= k).drop("_place")


def numbered_documents(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Documents with a ``_doc`` id, materialised in the shared checkpoint folder
    so the id is stable for every later use."""
    checkpoint_root(docs.sparkSession)
    return docs.select("movie_id", "content", *carry, "embedding").withColumn(
        "_doc", F.monotonically_increasing_id()).checkpoint(eager=True)


def attach_documents(candidates: DataFrame, numbered: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Join content and ``carry`` fields back onto candidates by document id."""
    return candidates.join(numbered.select("_doc", "content", *carry), "_doc").drop("_doc")


def block_sizes(n_queries: int, n_docs: int, queries_per_block: int, documents_per_block: int) -> tuple[int, int]:
    """Queries and documents in a block, at most the given numbers, so that the fewest rows are copied."""
    pairs = min(LEAST_PAIRS, math.ceil(n_queries * n_docs / LEAST_PAIR_DISTANCES))
    least_q, least_d = block_count(n_queries, queries_per_block), block_count(n_docs, documents_per_block)

    def document_blocks(query_blocks: int) -> int:
        return max(least_d, math.ceil(pairs / query_blocks))

    query_blocks = min(range(least_q, max(least_q, pairs) + 1),
                       key=lambda blocks: blocks * n_docs + document_blocks(blocks) * n_queries)
    return max(1, math.ceil(n_queries / query_blocks)), max(1, math.ceil(n_docs / document_blocks(query_blocks)))


def knn_candidates(queries: DataFrame, query_key: Sequence[str], docs: DataFrame,
                   carry: Sequence[str] = (), k: int = DEFAULT_K,
                   queries_per_block: int = QUERIES_PER_BLOCK,
                   documents_per_block: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """The ``k`` best documents (plus exact ties) of every query,
    with ``movie_id``, ``content``, the ``carry`` columns and ``distance``.

    Only ids, movie ids and vectors are replicated across blocks; content and
    metadata join back once, onto the few candidates.
    """
    checkpoint_root(queries.sparkSession)
    qcols = list(query_key)
    # Both sides are materialised once in the shared checkpoint folder: block
    # sizing counts them and scoring reads them without re-embedding, and the
    # lineage stays short if an executor is lost.
    q_side = queries.select(*qcols, "embedding").checkpoint(eager=True)
    numbered = numbered_documents(docs, carry)
    n_queries, n_docs = q_side.count(), numbered.count()
    queries_per_block, documents_per_block = block_sizes(n_queries, n_docs, queries_per_block, documents_per_block)
    q_tagged, d_tagged = paired_blocks(
        q_side, qcols, queries_per_block,
        numbered.select("_doc", "movie_id", "embedding"), ["_doc"], documents_per_block, n_queries, n_docs,
    )
    # More partitions than block pairs, so that few tasks get two of these heavy groups.
    pairs = block_count(n_queries, queries_per_block) * block_count(n_docs, documents_per_block)
    q_tagged, d_tagged = (side.repartition(4 * pairs, "_lb", "_rb") for side in (q_tagged, d_tagged))
    cands = score_groups(q_tagged, d_tagged, ["_lb", "_rb"], qcols, [queries.schema[c] for c in qcols], k)
    return attach_documents(best_candidates(cands, qcols, k), numbered, carry)


def rank_neighbours(candidates: DataFrame, query_key: Sequence[str], k: int = DEFAULT_K) -> DataFrame:
    """Keep the ``k`` best candidates per query and number them ``rank`` 1..k."""
    w = Window.partitionBy(*query_key).orderBy(
        F.col("distance").asc(), F.col("movie_id").asc(), F.col("content").asc()
    )
    return candidates.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def search_distinct(queries: DataFrame, query_key: Sequence[str], search: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``search`` finds for each distinct query vector, numbered ``_query``, given to every query that has it."""
    checkpoint_root(queries.sparkSession)
    asked = queries.select(*query_key, "embedding").checkpoint(eager=True)
    distinct = asked.select("embedding").distinct().withColumn("_query", F.monotonically_increasing_id()).checkpoint(eager=True)
    return asked.join(distinct, "embedding").drop("embedding").join(search(distinct), "_query").drop("_query")


def exact_knn(queries: DataFrame, query_key: Sequence[str], docs: DataFrame,
              carry: Sequence[str] = (), k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` nearest documents of every query, ranked 1..k."""
    return search_distinct(queries, query_key, lambda distinct: rank_neighbours(
        knn_candidates(distinct, ["_query"], docs, carry, k), ["_query"], k))
