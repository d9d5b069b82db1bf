"""Reference SQL (DuckDB dialect) stating what some jobs return, over tables
registered as views under their own names. Used to check the jobs."""

from __future__ import annotations

from importlib import resources

# Job name -> SQL file beside the jobs. Streaming jobs share the SQL of the
# batch result they must equal once the whole table has been read.
SQL_FILES = {
    "conform_movies": "conform_movies.sql",
    "parse_release_dates": "parse_release_dates.sql",
    "dedup_movies": "dedup_movies.sql",
    "label_movies": "label_movies.sql",
    "raw_quality_report": "raw_quality_report.sql",
    "curated_quality_report": "curated_quality_report.sql",
    "top_genre": "top_genre.sql",
    "list_movies_page": "list_movies_page.sql",
    "catalog_stats": "catalog_stats.sql",
    "catalog_gauges": "catalog_gauges.sql",
    "live_catalog_gauges": "catalog_gauges.sql",
    "catalog_quality_report": "catalog_quality_report.sql",
    "request_counts": "request_counts.sql",
    "streaming_request_counts": "request_counts.sql",
    "request_duration_histogram": "request_duration_histogram.sql",
    "streaming_request_histogram": "request_duration_histogram.sql",
    "run_counters": "run_counters.sql",
    "chat_history": "chat_history.sql",
    "movie_documents": "movie_documents.sql",
    "summary_prompts": "summary_prompts.sql",
    "movie_version_drift": "movie_version_drift.sql",
    "reconcile_catalog": "reconcile_catalog.sql",
    "also_viewed_movies": "also_viewed_movies.sql",
    "trending_movies": "trending_movies.sql",
}


def reference_sql(name: str) -> str:
    return resources.files("marquee.plans").joinpath(SQL_FILES[name]).read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in SQL_FILES}
