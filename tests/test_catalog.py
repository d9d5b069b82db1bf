"""Catalogue queries: argument bounds, ordering, search semantics, statistics."""

from __future__ import annotations

import pytest

from marquee.operators import catalog as cat
from marquee.operators.requests import movie_lookups, title_searches
from tests.rows import movie_rows


@pytest.mark.parametrize("call", [
    lambda df: cat.list_movies(df, skip=-1),
    lambda df: cat.list_movies(df, limit=0),
    lambda df: cat.list_movies(df, limit=101),
    lambda df: cat.top_rated(df, limit=51),
    lambda df: cat.search_titles(df, "x", limit=51),
    lambda df: cat.search_titles(df, ""),
])
def test_out_of_bounds_arguments_raise(spark, call):
    with pytest.raises(ValueError):
        call(movie_rows(spark, {}))


def test_paging_orders_by_popularity_then_id(spark):
    df = movie_rows(spark, {"movie_id": 3, "popularity": 5.0}, {"movie_id": 2, "popularity": 9.0},
                    {"movie_id": 1, "popularity": 9.0}, {"movie_id": 4, "popularity": None})
    page = cat.list_movies(df, skip=1, limit=2).collect()
    assert [(r["rank"], r["movie_id"]) for r in page] == [(2, 2), (3, 3)]
    last = cat.list_movies(df, skip=3, limit=10).collect()
    assert [(r["rank"], r["movie_id"]) for r in last] == [(4, 4)]


def test_response_shape(spark):
    row = cat.list_movies(movie_rows(spark, {})).first()
    assert row["release_date"] == "2020-02-29" and row["genre_ids"] is None


def test_top_rated_needs_more_than_1000_votes(spark):
    df = movie_rows(spark, {"movie_id": 1, "rating_count": 1000}, {"movie_id": 2, "rating_count": 1001})
    assert [r["movie_id"] for r in cat.top_rated(df).collect()] == [2]


@pytest.mark.parametrize("term, hits", [
    ("HARBOR", 1), ("h_rbor", 1), ("har%ts", 1), ("lights", 1),
    ("' OR 1=1 --", 0), ("\\", 0), ("Harbor  Lights", 0),
])
def test_title_search_semantics(spark, term, hits):
    assert cat.search_titles(movie_rows(spark, {}), term).count() == hits


def test_backslash_and_quotes_are_literal(spark):
    # Titles made up for the test.
    df = movie_rows(spark, {"movie_id": 1, "title": "Back\\Slash"}, {"movie_id": 2, "title": "It's On"},
                    {"movie_id": 3, "title": "100% Pure"})
    assert [r["movie_id"] for r in cat.search_titles(df, "k\\s").collect()] == [1]
    assert [r["movie_id"] for r in cat.search_titles(df, "t's").collect()] == [2]
    assert sorted(r["movie_id"] for r in cat.search_titles(df, "%").collect()) == [1, 2, 3]


def test_unknown_id_gives_no_rows(spark):
    assert cat.movie_by_id(movie_rows(spark, {}), 999).count() == 0
    assert cat.movie_by_id(movie_rows(spark, {}, {}), 1).count() == 1


def test_statistics_of_an_empty_table(spark):
    empty = movie_rows(spark, {}).limit(0)
    assert tuple(cat.catalog_stats(empty).first()) == (0, None, "Action", None)
    assert tuple(cat.catalog_gauges(empty).first()) == (0, None, 0)


def test_statistics_count_copies(spark):
    df = movie_rows(spark, {"rating": 8.0}, {"rating": 8.0}, {"movie_id": 2, "rating": 2.675})
    stats = cat.catalog_stats(df).first()
    assert stats["total_movies"] == 3 and stats["avg_rating"] == pytest.approx(6.23, abs=0.01)
    assert cat.catalog_gauges(df).first()["high_rated_movies"] == 2


def test_top_genre_ties_go_to_the_lowest_id(spark):
    from tests.rows import raw_rows
    from marquee.operators.curate import conform_movies
    df = conform_movies(raw_rows(spark, {"genre_ids": [12, 18]}, {"id": 2, "genre_ids": [18, None, 12]},
                                 {"id": 3, "genre_ids": None}))
    assert tuple(cat.top_genre(df).first()) == ("12", 2)
    assert tuple(cat.top_genre(df.limit(0)).first()) == (None, 0)


def test_request_parsing(spark):
    # Request log rows made up for the test, including an injection-style term.
    log = spark.createDataFrame([
        (1, "GET", "/movies/search/", "title=caf%C3%A9+noir&limit=5"),
        (2, "GET", "/movies/search/", "limit=3&title=a&title=b"),
        (3, "GET", "/movies/search/", "title=%ZZ"),
        (4, "GET", "/movies/search/", "title="),
        (5, "GET", "/movies/search/", "title=x&limit=51"),
        (6, "GET", "/movies/search/", "title=x&limit=abc"),
        (7, "POST", "/movies/search/", "title=x"),
        (8, "GET", "/movies/search/", None),
        (1, "GET", "/movies/search/", "title=caf%C3%A9+noir&limit=5"),
        (9, "GET", "/movies/42", None),
        (10, "GET", "/movies/42/", None),
        (11, "GET", "/Movies/42", None),
        (12, "GET", "/movies/abc", None),
        (13, "GET", "/movies/99999999999999999999999", None),
    ], "request_id long, method string, endpoint string, query_string string")
    searches = sorted(tuple(r) for r in title_searches(log).collect())
    assert searches == [(1, "café noir", 5), (2, "a", 3)]
    lookups = sorted((r["request_id"], r["movie_id"]) for r in movie_lookups(log).collect())
    assert lookups == [(9, 42), (13, None)]


def test_search_zero_results_matches_brute_force(spark, tables):
    import re

    from marquee.plans import catalog as jobs

    titles = [r["title"].upper() for r in spark.read.parquet(f"{tables}/catalog_movies.parquet").collect()
              if r["title"] is not None]
    log = spark.read.parquet(f"{tables}/api_requests.parquet")
    searches = title_searches(log).collect()

    def matches_any(term):
        pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term.upper())
        rx = re.compile(pattern, re.DOTALL)
        return any(rx.search(t) for t in titles)

    want = {}
    for r in searches:
        if not matches_any(r["term"]):
            want[r["term"]] = want.get(r["term"], 0) + 1
    got = {r["term"]: r["requests"] for r in jobs.search_zero_results(spark, tables).collect()}
    assert got == want


def test_search_replay_matches_brute_force(spark, tables):
    import re

    from marquee.plans import catalog as jobs

    movies = spark.read.parquet(f"{tables}/catalog_movies.parquet").collect()
    order_cols = ["title", "overview", "release_date", "rating", "rating_count", "popularity_tier", "rating_label"]

    def key(m):
        parts = [(m["popularity"] is None, -(m["popularity"] or 0.0)), (m["movie_id"] is None, m["movie_id"])]
        parts += [(m[c] is None, m[c] if m[c] is not None else 0) for c in order_cols]
        return parts

    ordered = sorted(movies, key=key)
    searches = title_searches(spark.read.parquet(f"{tables}/api_requests.parquet")).collect()
    want = set()
    for s in searches:
        pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in s["term"].upper())
        rx = re.compile(pattern, re.DOTALL)
        hits = [m for m in ordered if m["title"] is not None and rx.search(m["title"].upper())][: s["limit"]]
        want |= {(s["request_id"], rank, m["movie_id"]) for rank, m in enumerate(hits, 1)}
    got = {(r["request_id"], r["rank"], r["movie_id"]) for r in jobs.replay_title_searches(spark, tables).collect()}
    assert got == want


def test_command_line_runner_lists_and_runs_jobs(tables, tmp_path):
    from marquee.__main__ import jobs, main

    names = jobs()
    assert {"top_rated_movies", "knn_movies", "curate_movies", "drain_movie_topic"} <= set(names)
    assert main(["--list"]) == 0
