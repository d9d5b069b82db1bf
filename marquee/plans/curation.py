"""Curation jobs over the landed raw movie records."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import curate
from marquee.operators.catalog import lower_columns
from marquee.operators.catalog import top_genre as top_genre_of
from marquee.operators.quality import REPORT_SCHEMA, QualityGateError, quality_gate, quality_report
from marquee.operators.reconcile import reconcile
from marquee.session import checkpoint_root, same_location, work_path
from marquee.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def raw_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``raw_movies`` table."""
    return read_table(spark, tables_dir, "raw_movies")


def conform_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records kept, renamed and cast to the curated schema."""
    return curate.conform_movies(raw_movies(spark, tables_dir))


def filter_valid_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed records with a title and a non-empty release date."""
    return curate.filter_valid_movies(conform_movies(spark, tables_dir))


def parse_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with their release date parsed strictly."""
    return curate.parse_release_date(filter_valid_movies(spark, tables_dir))


def dedup_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid version of each movie."""
    return curate.dedup_movies(parse_release_dates(spark, tables_dir))


def label_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conformed record with its popularity tier and rating label."""
    return curate.label_movies(conform_movies(spark, tables_dir)).select(
        "movie_id", "ingest_seq", "popularity", "rating", "popularity_tier", "rating_label"
    )


def curated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated rows (one per movie) before gate and write."""
    return curate.curated_movies(raw_movies(spark, tables_dir))


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven checks on the raw records under their raw names.

    Failures are logged as warnings and never stop the job; the report rows
    are returned.
    """
    rows = quality_gate(raw_movies(spark, tables_dir), stage="raw", raise_on_fail=False)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def curated_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven checks on the curated rows, with the overall ``passed`` flag."""
    return quality_report(curated_rows(spark, tables_dir), stage="transformed", with_passed=True)


def top_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent genre id among curated movies."""
    return top_genre_of(curated_rows(spark, tables_dir))


def warehouse_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated movies in the nine upper-case warehouse columns."""
    return curate.warehouse_projection(curated_rows(spark, tables_dir))


def run_curation(raw: DataFrame, output_path: str, input_path: str | None = None,
                 order_by=("ingest_seq",), record: Callable[[list], None] | None = None) -> tuple[DataFrame, list]:
    """Curate ``raw`` and overwrite the Parquet snapshot at ``output_path``.

    Raw checks only warn. The curated rows are checkpointed to the shared
    checkpoint folder first, so the gate and the write see exactly the same
    rows and a lost executor never forces a re-pick. If a curated check fails
    nothing is written: the previous snapshot stays and ``QualityGateError``
    carries the report. ``record`` is given the rows of each report, raw and
    curated, before a failed check stops the run. Returns the written
    snapshot, read back, and the curated report rows.
    """
    spark = raw.sparkSession
    if input_path is not None and same_location(input_path, output_path):
        raise ValueError("output path must differ from the input path")
    record = record or (lambda rows: None)
    record(quality_gate(raw, stage="raw", raise_on_fail=False))
    checkpoint_root(spark)
    curated = curate.curated_movies(raw, order_by=order_by).checkpoint(eager=True)
    report = quality_gate(curated, stage="transformed", raise_on_fail=False)
    record(report)
    if any(row["status"] == "fail" for row in report):
        raise QualityGateError("transformed", report)
    curated.write.mode("overwrite").parquet(output_path)
    return raw.sparkSession.read.parquet(output_path), report


def curate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily curation of ``raw_movies`` into a fresh curated snapshot."""
    out = work_path(spark, "curated_movies")
    written, _ = run_curation(raw_movies(spark, tables_dir), out, input_path=table_path(tables_dir, "raw_movies"))
    return written


def reconcile_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie that is missing from the warehouse table, stale, duplicated or unknown there."""
    latest = curate.warehouse_projection(curated_rows(spark, tables_dir), upper_case=False)
    return reconcile(latest, lower_columns(read_table(spark, tables_dir, "catalog_movies")))


def movie_version_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each movie's popularity, rating and votes moved between its first and
    latest valid landed versions, for spotting feed anomalies."""
    return curate.version_drift(raw_movies(spark, tables_dir))
