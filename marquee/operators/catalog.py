"""Catalogue queries over the warehouse movie table.

Listing, lookup, top-rated and title search return the API's movie response
shape. Sorted queries break ties deterministically: nulls last, then
ascending ``movie_id``, then the remaining columns ascending. Top-k queries
plan as ``TakeOrderedAndProject``: each task keeps only its best
``skip + limit`` rows, so cost grows with the page depth, not the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import iso_date
from marquee.schemas import WAREHOUSE_COLUMNS

RESPONSE_COLUMNS = [
    "movie_id", "title", "overview", "release_date", "popularity", "rating",
    "rating_count", "genre_ids", "popularity_tier", "rating_label",
]

# Fixed placeholder of the statistics response: the table holds no genres.
TOP_GENRE_PLACEHOLDER = "Action"

# Bounds of the paging and top-k parameters.
MAX_PAGE_SIZE = 100
MAX_TOP_K = 50
# Vote count a movie must exceed to be ranked among the top rated.
TOP_RATED_MIN_VOTES = 1000
# Rating from which a movie counts as highly rated.
HIGH_RATING = 8.0


def check_range(name: str, value, lo: int, hi: int | None = None) -> None:
    """Raise ``ValueError`` unless ``value`` is an int within ``lo..hi``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < lo or (hi is not None and value > hi):
        bound = f"{lo}..{hi}" if hi is not None else f">= {lo}"
        raise ValueError(f"{name} must be an integer {bound}, got {value!r}")


def lower_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (warehouse tables may be upper-case)."""
    return df.toDF(*[c.lower() for c in df.columns])


def movie_response(df: DataFrame, *leading: str) -> DataFrame:
    """Shape rows as the movie response: ISO date text, ``genre_ids`` always null.

    ``leading`` columns (such as ``rank``) are kept in front.
    """
    return df.select(
        *leading,
        F.col("movie_id").cast("int").alias("movie_id"),
        "title",
        "overview",
        iso_date(F.col("release_date")).alias("release_date"),
        F.col("popularity").cast("double").alias("popularity"),
        F.col("rating").cast("double").alias("rating"),
        F.col("rating_count").cast("int").alias("rating_count"),
        F.lit(None).cast("string").alias("genre_ids"),
        "popularity_tier",
        "rating_label",
    )


def response_order(primary: str) -> list[Column]:
    """``primary`` descending (nulls last), then every other column ascending."""
    rest = [c for c in WAREHOUSE_COLUMNS if c not in (primary, "movie_id")]
    return [F.col(primary).desc_nulls_last(), F.col("movie_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]


def ranked_page(df: DataFrame, order: list[Column], skip: int, limit: int) -> DataFrame:
    """Rows ``skip+1 .. skip+limit`` of ``df`` in ``order``, ``rank`` being the position."""
    page = df.select(*WAREHOUSE_COLUMNS).orderBy(*order)
    if skip:
        page = page.offset(skip)
    page = page.limit(limit)
    rank = (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("int").alias("rank")
    return movie_response(page.select(rank, *WAREHOUSE_COLUMNS), "rank")


def list_movies(df: DataFrame, skip: int = 0, limit: int = 10) -> DataFrame:
    """One page of movies by descending popularity."""
    check_range("skip", skip, 0)
    check_range("limit", limit, 1, MAX_PAGE_SIZE)
    return ranked_page(df, response_order("popularity"), skip, limit)


def movie_by_id(df: DataFrame, movie_id: int) -> DataFrame:
    """At most one row with this id; an unknown id gives no rows."""
    return movie_response(df.where(F.col("movie_id") == F.lit(movie_id)).limit(1))


def top_rated(df: DataFrame, limit: int = 10, min_votes: int = TOP_RATED_MIN_VOTES) -> DataFrame:
    """Highest ratings among movies with strictly more than ``min_votes`` votes."""
    check_range("limit", limit, 1, MAX_TOP_K)
    return ranked_page(df.where(F.col("rating_count") > F.lit(min_votes)), response_order("rating"), 0, limit)


def like_pattern(term: Column) -> Column:
    """LIKE pattern matching ``term`` anywhere: ``%`` and ``_`` stay wildcards,
    every other character, backslash included, is literal."""
    return F.concat(F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def title_matches(title: Column, term: Column) -> Column:
    """Case-insensitive substring match of ``term`` (with wildcards) in ``title``.

    Both sides use the same full Unicode upper-casing; null titles never match.
    """
    return F.like(F.upper(title), F.upper(like_pattern(term)))


def check_term(term) -> None:
    if not isinstance(term, str) or term == "":
        raise ValueError("term must be a non-empty string")


def search_titles(df: DataFrame, term: str, limit: int = 10) -> DataFrame:
    """Titles containing ``term`` (case-insensitive, wildcards), most popular first."""
    check_term(term)
    check_range("limit", limit, 1, MAX_TOP_K)
    hits = df.where(title_matches(F.col("title"), F.lit(term)))
    return ranked_page(hits, response_order("popularity"), 0, limit)


def total_movies() -> Column:
    """Rows, not distinct ids."""
    return F.count(F.lit(1)).alias("total_movies")


def average_rating(digits: int | None = None) -> Column:
    """Mean of non-null ratings; rounded half away from zero when ``digits`` is given."""
    mean = F.avg(F.col("rating").cast("double"))
    return (mean if digits is None else F.round(mean, digits)).alias("avg_rating")


def latest_release() -> Column:
    """Greatest release date as ``yyyy-MM-dd`` text; future dates count."""
    return iso_date(F.max("release_date")).alias("latest_release")


def high_rated_count(threshold: float = HIGH_RATING) -> Column:
    """Rows rated ``threshold`` or more, with no vote minimum."""
    return F.count_if(F.col("rating") >= F.lit(threshold)).cast("bigint").alias("high_rated_movies")


def catalog_stats(df: DataFrame, digits: int = 2) -> DataFrame:
    """One row: row count, mean rating rounded half away from zero, the genre
    placeholder and the latest release date as text. An empty table gives
    ``0, null, 'Action', null``."""
    return df.agg(total_movies(), average_rating(digits), F.lit(TOP_GENRE_PLACEHOLDER).alias("top_genre"),
                  latest_release())


def catalog_gauges(df: DataFrame, high_rating: float = HIGH_RATING) -> DataFrame:
    """One row: row count, unrounded mean rating and rows rated ``high_rating`` or more."""
    return df.agg(total_movies(), average_rating(), high_rated_count(high_rating))


def top_genre(curated: DataFrame) -> DataFrame:
    """The most frequent genre id (lowest id on ties) as text, and its count.

    Counts are partial-aggregated per genre before the shuffle, so a genre
    carried by most movies costs nothing extra. With no genres the single row
    is ``(null, 0)``.
    """
    counts = (
        curated.select(F.explode("genre_ids").alias("genre"))
        .where(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movies"))
    )
    best = counts.agg(F.max(F.struct(F.col("movies"), (-F.col("genre")).alias("neg_genre"))).alias("b"))
    return best.select(
        (-F.col("b.neg_genre")).cast("string").alias("top_genre"),
        F.coalesce(F.col("b.movies"), F.lit(0)).cast("bigint").alias("movies"),
    )
