"""Small hand-built inputs for unit tests."""

from __future__ import annotations

import datetime as dt
import uuid

RAW_SCHEMA = (
    "id bigint, title string, overview string, release_date string, popularity double, "
    "vote_average double, vote_count bigint, genre_ids array<bigint>, ingest_seq bigint"
)
RAW_COLUMNS = ["id", "title", "overview", "release_date", "popularity", "vote_average", "vote_count",
               "genre_ids", "ingest_seq"]
# A made-up movie record for the tests; rows vary single fields of it.
BASE_RAW = {
    "id": 1, "title": "Harbor Lights", "overview": "A pilot comes home.", "release_date": "2020-02-29",
    "popularity": 50.0, "vote_average": 8.5, "vote_count": 1001, "genre_ids": [18, 12], "ingest_seq": 1,
}

MOVIE_SCHEMA = (
    "movie_id int, title string, overview string, release_date date, popularity double, rating double, "
    "rating_count int, popularity_tier string, rating_label string"
)
BASE_MOVIE = {
    "movie_id": 1, "title": "Harbor Lights", "overview": "A pilot comes home.",
    "release_date": dt.date(2020, 2, 29), "popularity": 50.0, "rating": 8.5, "rating_count": 1001,
    "popularity_tier": "Medium", "rating_label": "Excellent",
}
MOVIE_COLUMNS = list(BASE_MOVIE)


def raw_rows(spark, *changes):
    rows = [{**BASE_RAW, **c} for c in changes]
    return spark.createDataFrame([tuple(r[k] for k in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def movie_rows(spark, *changes):
    rows = [{**BASE_MOVIE, **c} for c in changes]
    return spark.createDataFrame([tuple(r[k] for k in MOVIE_COLUMNS) for r in rows], MOVIE_SCHEMA)


def new_table() -> str:
    """A warehouse table name that no other test uses."""
    return f"movies_{uuid.uuid4().hex[:12]}"
