"""Metric jobs over the API request log and the scheduler's task log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import metrics
from marquee.sources.tables import read_table


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API requests per literal URL path and method."""
    return metrics.request_counts(read_table(spark, tables_dir, "api_requests"))


def request_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request-duration histogram over the whole log."""
    return metrics.request_duration_histogram(read_table(spark, tables_dir, "api_requests"))


def request_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p95 and p99 request durations."""
    return metrics.request_latency_quantiles(read_table(spark, tables_dir, "api_requests"))


def run_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled runs and logged data-quality results by status."""
    return metrics.run_counters(read_table(spark, tables_dir, "task_runs"))


def route_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and p50/p90/p95/p99 durations per route and method."""
    return metrics.route_latency_quantiles(read_table(spark, tables_dir, "api_requests"))
