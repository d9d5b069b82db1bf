"""Question answering up to the prompt: retrieve ranked sources, cite the first few."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.documents import embed_text
from marquee.operators.neighbours import DEFAULT_K, exact_knn

SOURCE_FIELDS = ["title", "rating", "rating_label", "popularity_tier"]
CITED_SOURCES = 3


def retrieve(questions: DataFrame, vectors: DataFrame, key: Sequence[str] = ("conv_id", "turn"),
             text: str = "question", k: int = DEFAULT_K, encoder=None) -> DataFrame:
    """The ``k`` nearest documents of every question, with content and metadata fields.

    ``questions`` holds ``key`` columns and the ``text`` column; ``vectors`` is
    the vector table (``movie_id, content, metadata, embedding``). Questions
    are embedded with the same encoder as the documents (``encoder=None`` is
    the lexical default). Rank, id and distance come with the document's
    content and the metadata fields of that very document.
    """
    q = embed_text(questions.select(*key, text), text, encoder=encoder).select(*key, "embedding")
    d = vectors.select("movie_id", "content", "embedding", *[F.col("metadata")[f].alias(f) for f in SOURCE_FIELDS])
    return exact_knn(q, list(key), d, carry=SOURCE_FIELDS, k=k)


def source_citations(hits: DataFrame, n: int = CITED_SOURCES, key: Sequence[str] = ("conv_id", "turn")) -> DataFrame:
    """The first ``n`` retrieved sources per question, numbered from 1."""
    return hits.where(F.col("rank") <= n).select(
        *key, F.col("rank").alias("citation"), "movie_id", "title", "rating", "popularity_tier"
    )
