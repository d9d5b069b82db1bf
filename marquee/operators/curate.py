"""Curation of raw movie records: conform, filter, parse dates, deduplicate, label.

Every step is a lazy ``DataFrame -> DataFrame`` function, so the chain can be
written with ``DataFrame.transform`` and Catalyst sees one plan: filters are
pushed to the scan and only the needed raw columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.labels import popularity_tier, rating_label

CONFORMED_COLUMNS = [
    "movie_id", "title", "overview", "release_date", "popularity", "rating",
    "rating_count", "genre_ids",
]


INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def rejection() -> Column:
    """Why curation would stop at a raw record, or null when it would not: an id
    or vote count beyond 32 bits, or a date text that is no date in a record
    that passes the filters."""
    valid = F.col("title").isNotNull() & (F.col("release_date") != "")
    return (
        F.when(~F.col("id").between(INT_MIN, INT_MAX), "id_out_of_range")
        .when(~F.col("vote_count").between(INT_MIN, INT_MAX), "vote_count_out_of_range")
        .when(valid & parsed_date(F.col("release_date")).isNull(), "invalid_release_date")
    )


def checked_int(value: Column, name: str) -> Column:
    """``value`` as a 32-bit integer; a value outside that range fails the job
    (whatever the session's ANSI setting). Null stays null."""
    fits = value.isNull() | value.between(INT_MIN, INT_MAX)
    return F.when(fits, value.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} out of 32-bit range: "), value.cast("string")))
    ).cast("int")


def conform_movies(raw: DataFrame, carry: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Keep eight raw fields, rename three and cast four.

    ``id`` and ``vote_count`` become 32-bit integers (out-of-range values make
    the job fail under ANSI casts), popularity and ``vote_average`` are rounded
    to single precision. The columns in ``carry`` stay when present, so that
    deduplication can keep the latest version.
    """
    cols = [
        checked_int(F.col("id"), "id").alias("movie_id"),
        F.col("title"),
        F.col("overview"),
        F.col("release_date"),
        F.col("popularity").cast("float").alias("popularity"),
        F.col("vote_average").cast("float").alias("rating"),
        checked_int(F.col("vote_count"), "vote_count").alias("rating_count"),
        F.col("genre_ids"),
    ]
    cols += [F.col(c) for c in carry if c in raw.columns and c not in CONFORMED_COLUMNS]
    return raw.select(*cols)


def require_title(df: DataFrame) -> DataFrame:
    """Drop rows whose title is null; an empty title is kept."""
    return df.where(F.col("title").isNotNull())


def require_release_date(df: DataFrame) -> DataFrame:
    """Drop rows whose date text is null or empty; spaces are not trimmed."""
    return df.where(F.col("release_date") != F.lit(""))


def filter_valid_movies(df: DataFrame) -> DataFrame:
    return df.transform(require_title).transform(require_release_date)


# Four-digit year, two-digit month and day.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parsed_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, other text as null."""
    return F.when(text.rlike(DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_release_date(df: DataFrame, strict: bool = True) -> DataFrame:
    """Turn ``yyyy-MM-dd`` text into a date.

    Strict (the default) fails the job on text that is not such a date;
    lenient keeps the row with a null date.
    """
    text = F.col("release_date")
    parsed = parsed_date(text)
    if strict:
        parsed = F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("release_date is not a yyyy-MM-dd date: "), text))
        ).cast("date")
    return df.withColumn("release_date", parsed)


def dedup_movies(df: DataFrame, order_by: Sequence[str] = ("ingest_seq",), key: str | Sequence[str] = "movie_id") -> DataFrame:
    """One row per ``key``, a column or several (nulls form one group): the row greatest in ``order_by``.

    Written as a ``max_by`` aggregation rather than a window: partial
    aggregation collapses every key inside each map task before the shuffle,
    so a key holding a large share of the rows costs no more than any other.
    """
    cols = df.columns
    order = F.struct(*[F.col(c) for c in order_by]) if len(order_by) > 1 else F.col(order_by[0])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_best")
    return df.groupBy(*([key] if isinstance(key, str) else key)).agg(best).select("_best.*")


def label_movies(df: DataFrame) -> DataFrame:
    """Add ``popularity_tier`` and ``rating_label`` from the single-precision values."""
    return df.withColumn("popularity_tier", popularity_tier(F.col("popularity"))).withColumn(
        "rating_label", rating_label(F.col("rating"))
    )


def curated_movies(raw: DataFrame, strict_dates: bool = True, order_by: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """The curated rows, before any gate: conform, filter, parse, dedup, label.

    The filters run before deduplication, so an invalid later copy can never
    displace a valid earlier one. The ordering columns are dropped at the
    end; one that ``raw`` lacks is an error.
    """
    absent = [c for c in order_by if c not in raw.columns]
    if absent:
        raise ValueError(f"cannot tell versions apart: no column {', '.join(absent)}")
    df = (
        conform_movies(raw, carry=order_by)
        .transform(filter_valid_movies)
        .transform(lambda d: parse_release_date(d, strict=strict_dates))
    )
    df = dedup_movies(df, order_by=order_by)
    df = df.drop(*[c for c in order_by if c not in CONFORMED_COLUMNS])
    return label_movies(df)


def warehouse_projection(curated: DataFrame, upper_case: bool = True) -> DataFrame:
    """Shape curated rows into the nine warehouse columns.

    ``genre_ids`` is dropped; single-precision popularity and rating are widened
    exactly to double. Names are upper-cased unless ``upper_case`` is False.
    """
    df = curated.select(
        F.col("movie_id").cast("int"),
        "title",
        "overview",
        F.col("release_date").cast("date"),
        F.col("popularity").cast("double"),
        F.col("rating").cast("double"),
        F.col("rating_count").cast("int"),
        "popularity_tier",
        "rating_label",
    )
    if upper_case:
        df = df.toDF(*[c.upper() for c in df.columns])
    return df


def version_drift(raw: DataFrame) -> DataFrame:
    """Per movie id, how its valid landed versions drifted from first to latest.

    Valid means a title and non-empty date text. Versions are distinct
    ``ingest_seq`` values (exact copies count once); first and latest are by
    ``ingest_seq``. One ``min_by``/``max_by`` aggregation with partial
    aggregation, so an id with a large share of the rows is cheap.
    """
    valid = raw.where(F.col("title").isNotNull() & (F.col("release_date") != ""))
    first = F.min("ingest_seq")
    last = F.max("ingest_seq")
    return valid.groupBy(F.col("id").alias("movie_id")).agg(
        F.count_distinct("ingest_seq").alias("versions"),
        first.alias("first_seq"),
        last.alias("last_seq"),
        (F.max_by("popularity", "ingest_seq") - F.min_by("popularity", "ingest_seq")).alias("popularity_change"),
        (F.max_by("vote_average", "ingest_seq") - F.min_by("vote_average", "ingest_seq")).alias("rating_change"),
        (F.max_by("vote_count", "ingest_seq") - F.min_by("vote_count", "ingest_seq")).alias("vote_count_change"),
    )
