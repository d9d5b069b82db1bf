"""Catalogue queries over the warehouse table ``catalog_movies``."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import clicks, views
from marquee.operators.blocks import paired_blocks
from marquee.operators.quality import quality_report
from marquee.operators.requests import movie_lookups, title_searches
from marquee.schemas import WAREHOUSE_COLUMNS
from marquee.session import checkpoint_root, work_path
from marquee.sources.tables import read_table

log = logging.getLogger(__name__)

# Rows per block when every logged search term is matched against every title.
TERMS_PER_BLOCK = 1024
TITLES_PER_BLOCK = 16384


def catalog_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``catalog_movies`` table."""
    return cat.lower_columns(read_table(spark, tables_dir, "catalog_movies"))


def api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``api_requests`` table."""
    return read_table(spark, tables_dir, "api_requests")


def list_movies_page(spark: SparkSession, tables_dir: str, skip: int = 0, limit: int = 10) -> DataFrame:
    """One page of the warehouse movies by descending popularity."""
    return cat.list_movies(catalog_movies(spark, tables_dir), skip=skip, limit=limit)


def top_rated_movies(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The highest-rated movies among those with more than 1000 votes."""
    return cat.top_rated(catalog_movies(spark, tables_dir), limit=limit)


def movie_by_id(spark: SparkSession, tables_dir: str, movie_id: int = 53548) -> DataFrame:
    """Look up one movie; an unknown id gives no rows."""
    return cat.movie_by_id(catalog_movies(spark, tables_dir), movie_id)


def replay_movie_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged movie-by-id request answered against the warehouse table.

    The table is first reduced to one row per id (partial aggregation), then
    joined to the requests. Requests concentrate on a few ids; adaptive
    execution splits the skewed join partition instead of one task taking it.
    """
    movies = catalog_movies(spark, tables_dir)
    one_per_id = movies.groupBy(F.col("movie_id").cast("bigint").alias("movie_id")).agg(
        F.any_value(F.struct("title", "rating", "popularity")).alias("m")
    )
    lookups = movie_lookups(api_requests(spark, tables_dir))
    joined = lookups.join(one_per_id, on="movie_id", how="left")
    return joined.select(
        "request_id",
        "movie_id",
        F.col("m").isNotNull().alias("found"),
        F.col("m.title").alias("title"),
        F.col("m.rating").cast("double").alias("rating"),
        F.col("m.popularity").cast("double").alias("popularity"),
    )


def search_titles(spark: SparkSession, tables_dir: str, term: str = "the", limit: int = 10) -> DataFrame:
    """The most popular movies whose title contains ``term``."""
    return cat.search_titles(catalog_movies(spark, tables_dir), term, limit)


def _trigrams(text: Column) -> Column:
    """Every run of three characters of ``text``."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(0))),
                       lambda i: F.substr(text, i, F.lit(3)))


def _rarest_trigram(terms: DataFrame, title_grams: DataFrame) -> DataFrame:
    """For terms with a literal run of three or more characters: the least
    frequent of their trigrams among titles (``term, gram``).

    A title matching ``%term%`` contains every literal fragment of the term,
    so it contains every trigram of it; any one of them is an exact filter.
    A trigram no title has means the term matches nothing.
    """
    fragments = F.split(F.upper(F.col("term")), "[%_]")
    grams = terms.select("term", F.explode(F.flatten(F.transform(
        F.filter(fragments, lambda f: F.length(f) >= 3), _trigrams))).alias("gram"))
    frequency = title_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("titles"))
    rated = grams.join(frequency, "gram", "left").fillna(0, ["titles"])
    return rated.groupBy("term").agg(F.min_by("gram", F.struct("titles", "gram")).alias("gram"))


def matching_titles(terms: DataFrame, movies: DataFrame) -> DataFrame:
    """Each distinct ``term`` with every distinct ``title`` it matches.

    Terms with a literal run of three characters join titles on their rarest
    trigram (an exact prefilter) and are then checked with the pattern, so
    work follows the candidates, not terms x titles. Shorter terms (such as
    ``%`` or ``a_b``), which may match most titles anyway, are paired with
    titles block by block with bounded work per task.
    """
    titles = movies.where(F.col("title").isNotNull()).select("title").distinct()
    title_grams = titles.select("title", F.explode(F.array_distinct(_trigrams(F.upper("title")))).alias("gram"))
    keyed = _rarest_trigram(terms, title_grams)
    matches = cat.title_matches(F.col("title"), F.col("term"))
    indexed = keyed.join(title_grams, "gram").where(matches).select("term", "title")
    short = terms.join(keyed.select("term"), "term", "left_anti").checkpoint(eager=True)
    t, m = paired_blocks(short, ["term"], TERMS_PER_BLOCK, titles, ["title"], TITLES_PER_BLOCK)
    return indexed.unionByName(t.join(m, ["_lb", "_rb"]).where(matches).select("term", "title"))


def term_matches(terms: DataFrame, movies: DataFrame, per_term: int = cat.MAX_TOP_K) -> DataFrame:
    """For each distinct ``term``, its ``per_term`` best movies in search order.

    Only titles take part in the search; the other columns are joined onto the
    matches. A partial per-term limit runs before the shuffle that ranks them.
    """
    found = matching_titles(terms, movies).join(movies.select(*WAREHOUSE_COLUMNS), "title")
    ranked = found.select("term", *WAREHOUSE_COLUMNS).withColumn(
        "rank", F.row_number().over(Window.partitionBy("term").orderBy(*cat.response_order("popularity")))
    )
    return ranked.where(F.col("rank") <= per_term)


def replay_title_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged title search answered against the warehouse table."""
    searches = title_searches(api_requests(spark, tables_dir))
    checkpoint_root(spark)
    terms = searches.select("term").distinct().checkpoint(eager=True)
    matches = term_matches(terms, catalog_movies(spark, tables_dir))
    answered = searches.join(matches, on="term").where(F.col("rank") <= F.col("limit"))
    return answered.select(
        "request_id", "term", F.col("rank").cast("int"), "movie_id", "title",
        F.col("popularity").cast("double"),
    )


def catalog_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics response over the whole warehouse table."""
    return cat.catalog_stats(catalog_movies(spark, tables_dir))


def catalog_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three catalogue gauges over the whole warehouse table."""
    return cat.catalog_gauges(catalog_movies(spark, tables_dir))


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven quality checks on the warehouse table as it stands."""
    return quality_report(catalog_movies(spark, tables_dir), stage="warehouse")


def also_viewed_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every movie looked up, up to five others that the same clients looked up."""
    known = catalog_movies(spark, tables_dir).select(F.col("movie_id").cast("int").alias("movie_id")).distinct()
    lookups = movie_lookups(api_requests(spark, tables_dir), keep=("client_ip",))
    return views.also_viewed(lookups.join(known, "movie_id", "left_semi").select(
        F.col("client_ip").alias("client"), F.col("movie_id").cast("int").alias("movie_id")))


def search_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged title search with the results that its client went on to open.

    Saves the searches, share clicked and mean reciprocal rank of each term
    under the work folder, and logs where, with the share over all searches.
    """
    requests = api_requests(spark, tables_dir).withColumnRenamed("client_ip", "client").where("client IS NOT NULL")
    searches = title_searches(requests, keep=("client", "ts"))
    checkpoint_root(spark)
    terms = searches.select("term").distinct().checkpoint(eager=True)
    matches = term_matches(terms, catalog_movies(spark, tables_dir)).select("term", "movie_id", "rank").checkpoint(eager=True)
    found = clicks.search_clicks(searches, movie_lookups(requests, keep=("client", "ts")), matches).checkpoint(eager=True)
    report = work_path(spark, "search_quality")
    clicks.search_quality(found).write.parquet(report)
    log.info("searches with a click: %s; by term in %s", found.agg(F.avg((F.col("clicks") > 0).cast("double"))).first()[0], report)
    return found


def search_zero_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged title searches whose term matches no title: term, requests, last seen.

    Gaps in the catalogue that users look for. Terms are matched against every
    title block by block as in the search replay; only the distinct terms are
    compared, and the per-term request counts are partial-aggregated.
    """
    searches = title_searches(api_requests(spark, tables_dir), keep=("ts",))
    checkpoint_root(spark)
    terms = searches.select("term").distinct().checkpoint(eager=True)
    matched = matching_titles(terms, catalog_movies(spark, tables_dir)).select("term").distinct()
    unmatched = searches.join(matched, "term", "left_anti")
    return unmatched.groupBy("term").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max(F.col("ts").cast("timestamp")).alias("last_seen"),
    )
