"""Property checks against plain-Python brute force on random small tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.operators import curate
from marquee.operators.quality import quality_report
from tests.rows import raw_rows

rows_strategy = st.lists(
    st.fixed_dictionaries({
        "id": st.one_of(st.none(), st.integers(1, 6)),
        "title": st.sampled_from([None, "", "A", "b"]),
        "release_date": st.sampled_from([None, "", "2020-01-01", "1999-12-31"]),
        "vote_average": st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 5.5, 10.0, 10.5])),
        "popularity": st.sampled_from([-0.5, 0.0, 49.75, 100.0]),
        "vote_count": st.integers(-1, 3),
    }),
    min_size=0, max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_dedup_keeps_the_latest_valid_row_per_id(spark, rows):
    rows = [{**r, "ingest_seq": i} for i, r in enumerate(rows)]
    df = raw_rows(spark, *rows) if rows else raw_rows(spark, {}).limit(0)
    got = {r["movie_id"]: r["ingest_seq"] for r in curate.dedup_movies(
        curate.parse_release_date(curate.filter_valid_movies(curate.conform_movies(df)))).collect()}
    want = {}
    for r in rows:
        if r["title"] is not None and r["release_date"] not in (None, ""):
            want[r["id"]] = max(want.get(r["id"], -1), r["ingest_seq"])
    assert got == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_quality_counts_match_brute_force(spark, rows):
    rows = [{**r, "ingest_seq": i} for i, r in enumerate(rows)]
    df = curate.conform_movies(raw_rows(spark, *rows) if rows else raw_rows(spark, {}).limit(0))
    report = {r["check_name"]: r["violations"] for r in quality_report(df.repartition(3), "t").collect()}
    ids = [r["id"] for r in rows]
    assert report["row_count"] == (1 if not rows else 0)
    assert report["null_movie_id"] == sum(i is None for i in ids)
    assert report["unique_movie_id"] == sum(1 for k in set(ids) if ids.count(k) > 1)
    assert report["rating_range"] == sum(1 for r in rows if r["vote_average"] is not None
                                         and not 0 <= r["vote_average"] <= 10)
    assert report["popularity_non_negative"] == sum(1 for r in rows if r["popularity"] < 0)
    assert report["rating_count_non_negative"] == sum(1 for r in rows if r["vote_count"] < 0)
