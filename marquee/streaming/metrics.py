"""Metrics kept current over growing tables read as streams.

Each trigger writes the complete result to a folder of its own, named for the
batch, through ``foreachBatch``. Readers take the newest finished folder alone, so
reading costs the same however long a job has run. A batch that is run again
replaces its own folder and nothing else changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import metrics as m
from marquee.operators.requests import movie_lookups
from marquee.operators.views import rising_movies
from marquee.session import list_subdirectories, path_exists

DEFAULT_REFRESH = "60 seconds"


def _run(result: DataFrame, out_path: str, checkpoint_path: str, once: bool,
         refresh: str = DEFAULT_REFRESH, finish: Callable[[DataFrame], DataFrame] = lambda totals: totals) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{out_path}/{batch_id:012d}")

    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=refresh)
    query = writer.start()
    if once:
        query.awaitTermination()
    else:
        # Keep refreshing in the background; return once what is already
        # there has been processed, so a current result exists.
        query.processAllAvailable()


def latest_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """The result of the newest finished batch."""
    for name in sorted(list_subdirectories(spark, out_path), reverse=True):
        if path_exists(spark, f"{out_path}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{out_path}/{name}")
    raise FileNotFoundError(f"no finished batch under {out_path}")


def live_gauges(movies: DataFrame, out_path: str, checkpoint_path: str, once: bool = True) -> DataFrame:
    """The three catalogue gauges over an append-only table read as a stream.

    State is the one-row aggregate; each refresh emits it complete. Valid
    only while the table grows by appends.
    """
    _run(cat.catalog_gauges(movies), out_path, checkpoint_path, once)
    return latest_rows(movies.sparkSession, out_path)


def request_counts(log: DataFrame, out_path: str, checkpoint_path: str, once: bool = True) -> DataFrame:
    """Requests per path and method over the log read as a stream.

    State holds the request ids already seen (so a resent copy arriving at any
    time is not counted again) and the count per group.
    """
    seen_once = log.select("request_id", "endpoint", "method").dropDuplicates(["request_id"])
    counts = seen_once.groupBy("endpoint", "method").agg(F.count(F.lit(1)).alias("requests"))
    _run(counts, out_path, checkpoint_path, once)
    return latest_rows(log.sparkSession, out_path)


def request_histogram(log: DataFrame, out_path: str, checkpoint_path: str, once: bool = True,
                      bounds=m.DURATION_BOUNDS) -> DataFrame:
    """The request-duration histogram over the log read as a stream, each request once."""
    seen_once = log.select("request_id", "duration_s").dropDuplicates(["request_id"])
    _run(m.histogram_totals(seen_once, bounds), out_path, checkpoint_path, once)
    return m.histogram_rows(latest_rows(log.sparkSession, out_path), bounds)


def weekly_chart(log: DataFrame, movies: DataFrame, out_path: str, checkpoint_path: str, once: bool = True) -> DataFrame:
    """The chart of rising movies of every week over the request log read as a stream.

    State holds the request ids already seen and the lookups of each movie and
    week, however late they arrive. Each trigger charts them anew and writes the
    charts alone. Lookups of ids that ``movies`` lacks do not count.
    """
    week = F.trunc(F.col("ts").cast("date"), "week")
    lookups = movie_lookups(log, keep=("ts",)).groupBy(week.alias("week"), "movie_id").agg(F.count("*").alias("lookups"))
    known = movies.select(F.col("movie_id").cast("int").alias("movie_id")).distinct()
    _run(lookups, out_path, checkpoint_path, once, finish=lambda totals: rising_movies(
        totals.where("movie_id <= 2147483647").withColumn("movie_id", F.col("movie_id").cast("int")).join(known, "movie_id", "left_semi")))
    return latest_rows(log.sparkSession, out_path)
