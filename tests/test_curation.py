"""Curation steps and the quality gate on hand-built raw records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import curate
from marquee.operators.quality import QualityGateError, quality_report
from marquee.plans.curation import run_curation
from tests.rows import raw_rows


def curated(df):
    return curate.curated_movies(df)


def labels(spark, field, values, label_col):
    df = raw_rows(spark, *[{field: v, "id": i} for i, v in enumerate(values)])
    rows = curate.label_movies(curate.conform_movies(df)).orderBy("movie_id").collect()
    return [r[label_col] for r in rows]


def test_popularity_tiers(spark):
    got = labels(spark, "popularity", [100.0, 99.75, 50.0, 49.75, 0.0, None, 99.999999], "popularity_tier")
    assert got == ["High", "Medium", "Medium", "Low", "Low", "Low", "High"]


def test_rating_labels(spark):
    got = labels(spark, "vote_average", [10.0, 8.0, 7.875, 6.0, 4.0, 3.875, 0.0, None, 7.9999999], "rating_label")
    assert got == ["Excellent", "Excellent", "Good", "Good", "Average", "Poor", "Poor", "Poor", "Excellent"]


def test_nan_takes_the_top_label(spark):
    got = labels(spark, "vote_average", [float("nan")], "rating_label")
    assert got == ["Excellent"]


def test_conform_rounds_to_single_precision(spark):
    row = curate.conform_movies(raw_rows(spark, {"vote_average": 8.2})).first()
    assert row["rating"] == pytest.approx(8.199999809265137, abs=0)


def test_title_and_date_filters(spark):
    df = raw_rows(
        spark,
        {"id": 1, "title": None},
        {"id": 2, "title": ""},
        {"id": 3, "release_date": None},
        {"id": 4, "release_date": ""},
        {"id": 5, "release_date": " "},
    )
    kept = sorted(r["movie_id"] for r in curate.filter_valid_movies(curate.conform_movies(df)).collect())
    assert kept == [2, 5]


@pytest.mark.parametrize("text", ["2024-13-45", "2024-1-5", " "])
def test_strict_dates_fail_the_job(spark, text):
    df = curate.parse_release_date(curate.conform_movies(raw_rows(spark, {"release_date": text})))
    with pytest.raises(Exception):
        df.collect()


def test_lenient_dates_keep_the_row(spark):
    df = curate.parse_release_date(curate.conform_movies(raw_rows(spark, {"release_date": "2024-1-5"})), strict=False)
    assert [r["release_date"] for r in df.collect()] == [None]


def test_id_overflow_fails_the_job(spark):
    with pytest.raises(Exception):
        curate.conform_movies(raw_rows(spark, {"id": 3_000_000_000})).collect()


def test_latest_version_wins(spark):
    df = raw_rows(
        spark,
        {"ingest_seq": 1, "popularity": 10.0},
        {"ingest_seq": 3, "popularity": 30.0},
        {"ingest_seq": 2, "popularity": 20.0},
    )
    rows = curated(df).collect()
    assert len(rows) == 1 and rows[0]["popularity"] == 30.0


def test_invalid_later_copy_never_displaces_a_valid_one(spark):
    df = raw_rows(spark, {"ingest_seq": 1, "title": "Kept"}, {"ingest_seq": 2, "title": None})
    assert [r["title"] for r in curated(df).collect()] == ["Kept"]


def test_null_ids_form_one_group_and_fail_the_gate(spark):
    df = raw_rows(spark, {"id": None, "ingest_seq": 1}, {"id": None, "ingest_seq": 2})
    rows = curated(df).collect()
    assert len(rows) == 1
    report = {r["check_name"]: r for r in quality_report(curated(df), "transformed").collect()}
    assert report["null_movie_id"]["status"] == "fail"


def test_quality_checks_count_violations(spark):
    df = raw_rows(
        spark,
        {"id": 1}, {"id": 1}, {"id": 1},
        {"id": 2, "vote_average": 10.5},
        {"id": 3, "vote_average": -1.0},
        {"id": 4, "popularity": -1.0},
        {"id": 5, "vote_count": -1},
        {"id": 6, "vote_average": None, "popularity": 0.0},
    )
    report = {r["check_name"]: r for r in quality_report(curate.conform_movies(df), "conformed").collect()}
    assert report["row_count"]["violations"] == 0
    assert report["unique_movie_id"]["violations"] == 1
    assert report["rating_range"]["violations"] == 2
    assert report["popularity_non_negative"]["violations"] == 1
    assert report["rating_count_non_negative"]["violations"] == 1
    assert report["null_title"]["status"] == "pass"


def test_raw_names_skip_checks_and_names_match_case_insensitively(spark):
    raw = raw_rows(spark, {})
    report = {r["check_name"]: r["status"] for r in quality_report(raw, "raw").collect()}
    assert report == {
        "row_count": "pass", "null_movie_id": "skipped", "null_title": "pass", "rating_range": "skipped",
        "popularity_non_negative": "pass", "unique_movie_id": "skipped", "rating_count_non_negative": "skipped",
    }
    upper = curate.conform_movies(raw).toDF(*[c.upper() for c in curate.conform_movies(raw).columns])
    statuses = {r["status"] for r in quality_report(upper, "warehouse").collect()}
    assert statuses == {"pass"}


def test_empty_table_fails_row_count(spark):
    empty = curate.conform_movies(raw_rows(spark, {}).limit(0))
    report = {r["check_name"]: r for r in quality_report(empty, "transformed", with_passed=True).collect()}
    assert report["row_count"]["violations"] == 1 and report["row_count"]["passed"] is False


def test_failed_gate_writes_nothing_and_keeps_the_old_snapshot(spark, scratch):
    out = f"{scratch}/curated"
    good, _ = run_curation(raw_rows(spark, {}), out)
    assert good.count() == 1
    with pytest.raises(QualityGateError) as err:
        run_curation(raw_rows(spark, {"vote_count": -1}), out)
    assert any(r["status"] == "fail" for r in err.value.report)
    assert spark.read.parquet(out).where(F.col("rating_count") == 1001).count() == 1


def test_output_path_must_differ_from_input(spark, scratch):
    with pytest.raises(ValueError):
        run_curation(raw_rows(spark, {}), f"{scratch}/x", input_path=f"{scratch}/x/")


def test_failures_do_not_depend_on_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            curate.conform_movies(raw_rows(spark, {"id": 3_000_000_000})).collect()
        with pytest.raises(Exception):
            curate.parse_release_date(curate.conform_movies(raw_rows(spark, {"release_date": "2024-1-5"}))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_single_checks(spark):
    from marquee.operators import quality

    df = curate.conform_movies(raw_rows(spark, {"id": 1}, {"id": 1}, {"id": 2, "vote_average": 11.0, "title": None}))
    assert [tuple(r) for r in quality.check_unique_key(df).collect()] == [("raw", "unique_movie_id", "movie_id", 1, "fail")]
    assert {r["check_name"]: r["violations"] for r in quality.check_not_null(df).collect()} == {
        "null_movie_id": 0, "null_title": 1}
    assert quality.check_rating_range(df, lo=0, hi=12).first()["status"] == "pass"
    assert quality.check_not_empty(df.limit(0)).first()["violations"] == 1
    assert quality.check_popularity(df).first()["status"] == "pass"
    assert quality.check_rating_count(df.drop("rating_count")).first()["status"] == "skipped"


def test_versions_follow_any_named_column_and_need_it(spark):
    import pytest

    from marquee.operators.curate import curated_movies
    from tests.rows import raw_rows

    rows = raw_rows(spark, {"title": "Old", "ingest_seq": 9}, {"title": "New", "ingest_seq": 1})
    rows = rows.selectExpr("*", "-ingest_seq AS fetched_at")
    assert [r["title"] for r in curated_movies(rows, order_by=["fetched_at"]).collect()] == ["New"]
    with pytest.raises(ValueError):
        curated_movies(rows.drop("fetched_at"), order_by=["fetched_at"])
