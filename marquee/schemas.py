"""Schemas shared by the jobs: raw records, curated and warehouse movies, vectors."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one movie object as the feed and the topic carry it.
RAW_MOVIE_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
]
RAW_MOVIE = T.StructType(RAW_MOVIE_FIELDS)
RAW_MOVIE_COLUMNS = [f.name for f in RAW_MOVIE_FIELDS]

# The warehouse movie table: nine columns, no genres.
WAREHOUSE_MOVIE = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("popularity_tier", T.StringType()),
    T.StructField("rating_label", T.StringType()),
])
WAREHOUSE_COLUMNS = [f.name for f in WAREHOUSE_MOVIE.fields]

MOVIE_GENRE = T.StructType([T.StructField("movie_id", T.IntegerType()), T.StructField("genre_id", T.LongType())])

# Topic message layout (a Kafka record without headers).
MESSAGE = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

DOCUMENT_METADATA = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("rating_label", T.StringType()),
    T.StructField("popularity_tier", T.StringType()),
])

VECTOR_TABLE = T.StructType([
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("content", T.StringType()),
    T.StructField("metadata", DOCUMENT_METADATA),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("encoder", T.StringType()),
    T.StructField("reused", T.BooleanType()),
])
