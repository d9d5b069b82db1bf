"""Jobs without reference SQL, checked on the sf0.01 tables against brute force
or an exact round trip."""

from __future__ import annotations

import numpy as np

from marquee.operators.requests import movie_lookups
from marquee.plans import catalog, retrieval, streams


def test_lookup_replay_matches_brute_force(spark, tables):
    movies = {}
    for r in spark.read.parquet(f"{tables}/catalog_movies.parquet").collect():
        movies.setdefault(r["movie_id"], []).append((r["title"], r["rating"], r["popularity"]))
    lookups = {r["request_id"]: r["movie_id"] for r in movie_lookups(
        spark.read.parquet(f"{tables}/api_requests.parquet")).collect()}
    got = {r["request_id"]: r for r in catalog.replay_movie_lookups(spark, tables).collect()}
    assert set(got) == set(lookups)
    for rid, mid in lookups.items():
        row = got[rid]
        assert row["movie_id"] == mid
        assert row["found"] == (mid in movies)
        if row["found"]:
            assert (row["title"], row["rating"], row["popularity"]) in movies[mid]
        else:
            assert row["title"] is None and row["rating"] is None


def test_movie_by_id_returns_one_matching_row(spark, tables):
    row = catalog.movie_by_id(spark, tables).collect()
    assert len(row) <= 1
    if row:
        ids = {r["movie_id"] for r in spark.read.parquet(f"{tables}/catalog_movies.parquet").collect()}
        assert row[0]["movie_id"] in ids


def _brute_force_top5(spark, tables):
    q = retrieval.embed_questions(spark, tables).collect()
    d = retrieval.embed_movie_documents(spark, tables).collect()
    qm = np.array([r["embedding"] for r in q], dtype=np.float64)
    dm = np.array([r["embedding"] for r in d], dtype=np.float64)
    want = {}
    for i, r in enumerate(q):
        dist = np.round(((dm - qm[i]) ** 2).sum(1), 6)
        order = sorted(range(len(d)), key=lambda j: (dist[j], d[j]["movie_id"], d[j]["content"]))[:5]
        want[(r["conv_id"], r["turn"])] = [(d[j]["movie_id"], dist[j]) for j in order]
    return want


def test_knn_movies_matches_numpy_on_real_vectors(spark, tables):
    want = _brute_force_top5(spark, tables)
    got = {}
    for r in retrieval.knn_movies(spark, tables).collect():
        got.setdefault((r["conv_id"], r["turn"]), []).append((r["rank"], r["movie_id"], r["distance"]))
    assert set(got) == set(want)
    for key, rows in got.items():
        ranked = [(m, d) for _, m, d in sorted(rows)]
        assert [m for m, _ in ranked] == [m for m, _ in want[key]]
        assert np.allclose([d for _, d in ranked], [d for _, d in want[key]], atol=1e-9)


def test_approximate_knn_recall(spark, tables):
    want = _brute_force_top5(spark, tables)
    hits = total = 0
    counts = {}
    for r in retrieval.approx_knn_movies(spark, tables).collect():
        key = (r["conv_id"], r["turn"])
        counts[key] = counts.get(key, 0) + 1
        fifth = want[key][-1][1]
        hits += r["movie_id"] in {m for m, _ in want[key]} or r["distance"] <= fifth
    total = sum(len(v) for v in want.values())
    assert counts == {k: len(v) for k, v in want.items()}
    assert hits / total >= 0.9


def test_parameterised_catalogue_jobs(spark, tables):
    known = spark.read.parquet(f"{tables}/catalog_movies.parquet").select("movie_id", "title").first()
    rows = catalog.movie_by_id(spark, tables, movie_id=known["movie_id"]).collect()
    assert len(rows) == 1 and rows[0]["movie_id"] == known["movie_id"]
    assert catalog.movie_by_id(spark, tables, movie_id=-1).count() == 0
    hits = catalog.search_titles(spark, tables, term=known["title"], limit=50).collect()
    assert known["movie_id"] in {r["movie_id"] for r in hits}
    page = catalog.list_movies_page(spark, tables, skip=5, limit=3).collect()
    assert [r["rank"] for r in page] == [6, 7, 8]
