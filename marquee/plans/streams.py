"""Streaming jobs over the catalogue's tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.catalog import lower_columns
from marquee.session import work_path
from marquee.sources.tables import read_table
from marquee.streaming import drain
from marquee.streaming import metrics as live
from marquee.streaming.sources import table_files, table_stream, topic_stream


def drain_movie_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the movie topic from the earliest offset into a raw JSON Lines snapshot."""
    messages = topic_stream(spark, **table_files(spark, tables_dir, "movie_messages"))
    landed = drain.drain_topic(messages, work_path(spark, "raw_snapshot"), work_path(spark, "drain_checkpoint"))
    return landed.drop("msg_ts")


def live_catalog_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three catalogue gauges kept current over the growing warehouse table."""
    movies = table_stream(spark, tables_dir, "catalog_movies")
    return live.live_gauges(movies, work_path(spark, "gauges"), work_path(spark, "gauges_checkpoint"))


def streaming_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counts per path and method over the request log read as a stream."""
    log = table_stream(spark, tables_dir, "api_requests")
    return live.request_counts(log, work_path(spark, "request_counts"), work_path(spark, "request_counts_checkpoint"))


def streaming_request_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request-duration histogram over the request log read as a stream."""
    log = table_stream(spark, tables_dir, "api_requests")
    return live.request_histogram(log, work_path(spark, "request_histogram"),
                                  work_path(spark, "request_histogram_checkpoint"))


def trending_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten movies of each week whose lookups rose most, over the request log read as a stream."""
    log = table_stream(spark, tables_dir, "api_requests")
    movies = lower_columns(read_table(spark, tables_dir, "catalog_movies"))
    return live.weekly_chart(log, movies, work_path(spark, "trending"), work_path(spark, "trending_checkpoint"))
