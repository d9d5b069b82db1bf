"""Loading curated movies into the warehouse table.

Each job takes the folder of source tables and the name of the warehouse table;
the batch is today's curated movies in the warehouse projection. It is read
from the snapshot that passed the quality gate; when a check fails, nothing is loaded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import curate
from marquee.operators.catalog import lower_columns
from marquee.plans import curation
from marquee.schemas import MOVIE_GENRE
from marquee.sources import warehouse

log = logging.getLogger(__name__)


def curated_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's batch: curated ``raw_movies`` in the nine warehouse columns."""
    return curate.warehouse_projection(curation.curate_movies(spark, tables_dir))


def append_catalog(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Bulk-append today's batch to the table (no merge); returns the whole table."""
    appended = warehouse.append_rows(curated_batch(spark, tables_dir), table)
    log.info("appended %d rows to %s", appended, table)
    return lower_columns(warehouse.read_warehouse(spark, table))


def load_catalog_skip_existing(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Append only movies whose id is not yet in the table; returns the rows appended."""
    fresh, appended = warehouse.append_new_keys(curated_batch(spark, tables_dir), table)
    log.info("appended %d new movies to %s", appended, table)
    return lower_columns(fresh)


def upsert_catalog(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Merge today's batch by id: replace rows of batch ids, insert new ids."""
    return lower_columns(warehouse.upsert_rows(curated_batch(spark, tables_dir), table))


def replace_genres(curated: DataFrame, table: str) -> DataFrame:
    """Give every movie of the batch exactly its present genres in ``table``; others keep theirs.

    A movie whose list is empty or null by now has no rows left.
    """
    genres = curated.select("movie_id", F.explode("genre_ids").alias("genre_id")).where("genre_id is not null").distinct()
    return warehouse.replace_matching(genres, table, curated.select("movie_id"), "movie_id", MOVIE_GENRE)


def load_movie_genres(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Load the genres of today's curated movies into the genre table; returns the table."""
    return replace_genres(curation.curate_movies(spark, tables_dir), table)
