"""Movie documents: five labelled lines of text plus metadata, for retrieval."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.encoder import lexical_embedding
from marquee.functions.text import iso_date, number_or_unknown, overview_text, text_or_unknown


def document_text(df: DataFrame) -> F.Column:
    """Title, overview, release date, rating with label, popularity with tier.

    Lines are joined by one newline, without indentation. A null or empty
    overview reads ``No overview available``; other nulls read ``unknown``.
    Numbers print as the shortest text of their single-precision value.
    """
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Title: "), text_or_unknown(F.col("title"))),
        F.concat(F.lit("Overview: "), overview_text(F.col("overview"))),
        F.concat(F.lit("Release Date: "), text_or_unknown(iso_date(F.col("release_date")))),
        F.concat(F.lit("Rating: "), number_or_unknown(F.col("rating")), F.lit("/10 ("),
                 text_or_unknown(F.col("rating_label")), F.lit(")")),
        F.concat(F.lit("Popularity: "), number_or_unknown(F.col("popularity")), F.lit(" ("),
                 text_or_unknown(F.col("popularity_tier")), F.lit(")")),
    )


def document_metadata() -> F.Column:
    """Fields kept beside the text: no overview, no vote count."""
    return F.struct(
        F.col("movie_id").cast("int").alias("movie_id"),
        F.col("title"),
        iso_date(F.col("release_date")).alias("release_date"),
        F.col("rating").cast("double").alias("rating"),
        F.col("popularity").cast("double").alias("popularity"),
        F.col("rating_label"),
        F.col("popularity_tier"),
    )


def movie_documents(movies: DataFrame) -> DataFrame:
    """One document per distinct warehouse row: ``(movie_id, content, metadata)``.

    Exact copies of a row are removed with a partial-aggregated distinct.
    """
    distinct = movies.select(
        "movie_id", "title", "overview", "release_date", "popularity", "rating",
        "rating_count", "popularity_tier", "rating_label",
    ).distinct()
    return distinct.select(
        F.col("movie_id").cast("int").alias("movie_id"),
        document_text(distinct).alias("content"),
        document_metadata().alias("metadata"),
    )


def embed_text(df: DataFrame, column: str, output: str = "embedding", encoder=None) -> DataFrame:
    """Add one vector per text of ``column``.

    The default is the built-in lexical encoder, evaluated in the JVM. A
    supplied ``encoder`` (a function from a pandas Series of texts to a
    Series of float lists, such as a learned model) runs in an Arrow-batched
    iterator pandas UDF.
    """
    if encoder is None:
        return df.withColumn(output, lexical_embedding(F.col(column)))

    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield encoder(texts)

    return df.withColumn(output, encode(F.col(column)))
