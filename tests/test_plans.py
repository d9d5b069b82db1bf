"""Physical plans: top-k stays a per-task top-k, the quality report scans once,
filters reach the scan, and the default encoder stays in the JVM."""

from __future__ import annotations

import contextlib
import io

from marquee.operators.quality import quality_report
from marquee.plans import catalog, curation, retrieval


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_queries_plan_as_take_ordered(spark, tables):
    for df in (catalog.top_rated_movies(spark, tables), catalog.list_movies_page(spark, tables, skip=20)):
        text = plan(df)
        assert "TakeOrderedAndProject" in text
        assert "Exchange" not in text.split("\n\n(1)")[0]


def test_filters_and_columns_reach_the_scan(spark, tables):
    text = plan(catalog.top_rated_movies(spark, tables))
    assert "GreaterThan(rating_count,1000)" in text
    text = plan(catalog.catalog_stats(spark, tables))
    assert "ReadSchema: struct<release_date:date,rating:double>" in text


def test_quality_report_scans_once(spark, tables):
    tree = plan(quality_report(curation.conform_movies(spark, tables), "conformed")).split("\n\n(1)")[0]
    assert tree.count("Scan parquet") == 1


def test_default_encoder_has_no_python_udf(spark, tables):
    text = plan(retrieval.embed_movie_documents(spark, tables))
    assert "Python" not in text and "ArrowEval" not in text
