"""Which results of a title search its client went on to open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def searches_before_lookups(searches: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each lookup (``ts, request_id, movie_id``) with its client's last ``search`` before it.

    ``searches`` holds ``request_id, term, limit``, ``lookups`` holds
    ``request_id, movie_id``, and both ``client, ts``. A client's requests
    follow each other by ``ts``, then ``request_id``. Lookups without an earlier
    search, and requests without a client, are left out.

    The requests are laid out in that order over even partitions, so a very
    active client may fill many. Each partition looks for the search among its
    own rows; one row per client and partition carries the last search on.
    """
    checkpoint_root(searches.sparkSession)
    asked = searches.select("client", "ts", "request_id", F.lit(None).cast("long").alias("movie_id"),
                            F.struct("ts", "request_id", "term", "limit").alias("search"))
    opened = lookups.select("client", "ts", "request_id", F.col("movie_id").cast("long").alias("movie_id"),
                            F.lit(None).cast(asked.schema["search"].dataType).alias("search"))
    laid = asked.unionByName(opened).where("client is not null").repartitionByRange("client", "ts", "request_id")
    laid = laid.withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    here = Window.partitionBy("client", "part").orderBy("ts", "request_id")
    earlier = Window.partitionBy("client").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = laid.groupBy("client", "part").agg(F.max("search").alias("last")).select(
        "client", "part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = laid.withColumn("own", F.last("search", ignorenulls=True).over(here)).where("movie_id is not null")
    return found.join(carried, ["client", "part"]).select(
        "ts", "request_id", "movie_id", F.coalesce("own", "carried").alias("search")).where("search is not null")


def search_clicks(searches: DataFrame, lookups: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per search: its ``results``, distinct movies clicked, and the first click's movie and rank.

    A lookup is a click if its client's last search returned the movie.
    ``matches`` holds the best movies of each term (``term, movie_id, rank``);
    a search returns those up to its ``limit``. A movie listed more than once
    counts at its best rank. See ``searches_before_lookups`` for the other tables.
    """
    ranks = matches.groupBy("term", F.col("movie_id").cast("long").alias("movie_id")).agg(F.min("rank").alias("rank"))
    listed = matches.groupBy("term").agg(F.max("rank").alias("listed"))
    opened = searches_before_lookups(searches, lookups).select(
        "ts", "request_id", "movie_id", F.col("search.request_id").alias("search_id"), "search.term", "search.limit")
    clicks = (
        opened.join(ranks, ["term", "movie_id"]).where(F.col("rank") <= F.col("limit"))
        .groupBy("search_id", "movie_id", "rank").agg(F.min(F.struct("ts", "request_id")).alias("at"))
        .groupBy(F.col("search_id").alias("request_id"))
        .agg(F.count("*").alias("clicks"), F.min_by(F.struct("movie_id", "rank"), "at").alias("first"))
    )
    return searches.where("client is not null").join(listed, "term", "left").join(clicks, "request_id", "left").select(
        "request_id", "term", F.least("limit", F.coalesce("listed", F.lit(0))).cast("int").alias("results"),
        F.coalesce("clicks", F.lit(0)).cast("int").alias("clicks"),
        F.col("first.movie_id").cast("int").alias("movie_id"), F.col("first.rank").cast("int").alias("rank"))


def search_quality(clicks: DataFrame) -> DataFrame:
    """For each term: its searches, the share with a click, and the mean reciprocal rank of first clicks (0 without one)."""
    return clicks.groupBy("term").agg(
        F.count("*").alias("searches"), F.avg((F.col("clicks") > 0).cast("double")).alias("clicked"),
        F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("mean_reciprocal_rank"))
