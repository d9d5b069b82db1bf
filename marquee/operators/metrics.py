"""Request and pipeline metrics: counters, the latency histogram and quantiles.

Every request metric first keeps one row per ``request_id`` (resent copies of
a request are exact copies), then aggregates with map-side partial
aggregation, so hot paths and hot methods never concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.requests import distinct_requests

# Default upper bounds (seconds) of the request-duration histogram buckets;
# a final +Inf bucket is always added.
DURATION_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]

# Percentiles reported for latency dashboards.
LATENCY_QUANTILES = [0.5, 0.9, 0.95, 0.99]
# Accuracy of percentile_approx: rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10000

QUALITY_STATUSES = ["pass", "fail", "skipped"]


def request_counts(log: DataFrame) -> DataFrame:
    """Requests per literal path and method, each request counted once."""
    return (
        distinct_requests(log.select("request_id", "endpoint", "method"))
        .groupBy("endpoint", "method")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def histogram_totals(requests: DataFrame, bounds=DURATION_BOUNDS) -> DataFrame:
    """One row: ``b0..bN`` cumulative counts, ``total_count`` and ``total_sum``.

    A single global aggregate with partial aggregation per task.
    """
    return requests.agg(
        *[F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)],
        F.count(F.lit(1)).alias("total_count"),
        F.coalesce(F.sum("duration_s"), F.lit(0.0)).alias("total_sum"),
    )


def histogram_rows(totals: DataFrame, bounds=DURATION_BOUNDS) -> DataFrame:
    """Turn the one-row totals into one row per upper bound ``le`` (+Inf last)."""
    buckets = [
        F.struct(F.lit(float(b)).alias("le"), F.col(f"b{i}").cast("bigint").alias("cumulative"))
        for i, b in enumerate(bounds)
    ]
    buckets.append(F.struct(F.lit(float("inf")).alias("le"), F.col("total_count").cast("bigint").alias("cumulative")))
    return totals.select(
        F.inline(F.array(*buckets)),
        F.col("total_count").cast("bigint").alias("total_count"),
        F.col("total_sum").cast("double").alias("total_sum"),
    )


def request_duration_histogram(log: DataFrame, bounds=DURATION_BOUNDS) -> DataFrame:
    """Cumulative ``<= le`` bucket counts, total count and sum of seconds."""
    requests = distinct_requests(log.select("request_id", "duration_s"))
    return histogram_rows(histogram_totals(requests, bounds), bounds)


def request_latency_quantiles(log: DataFrame, quantiles=LATENCY_QUANTILES,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate duration percentiles; each value is an observed duration.

    ``percentile_approx`` merges fixed-size sketches per task, so memory stays
    bounded however many requests there are.
    """
    requests = distinct_requests(log.select("request_id", "duration_s"))
    values = requests.agg(
        F.percentile_approx("duration_s", list(quantiles), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("duration_s"))
    return values.select(F.inline(pairs)).select(
        F.col("q").cast("double"), F.col("duration_s").cast("double")
    )


def run_counters(task_runs: DataFrame) -> DataFrame:
    """``pipeline_runs`` (distinct runs) and data-quality check results by status.

    Statuses are counted inside each row's ``checks`` list, then summed: no
    explode, one global aggregate. Every status gets a row, zero included.
    """
    per_status = [
        F.coalesce(
            F.sum(F.size(F.filter(F.coalesce(F.col("checks"), F.array()), lambda c: c["status"] == F.lit(s)))),
            F.lit(0),
        ).cast("bigint").alias(s)
        for s in QUALITY_STATUSES
    ]
    totals = task_runs.agg(F.count_distinct("run_id").alias("runs"), *per_status)
    rows = [F.struct(F.lit("pipeline_runs").alias("counter"), F.lit(None).cast("string").alias("status"),
                     F.col("runs").cast("bigint").alias("value"))]
    rows += [F.struct(F.lit("data_quality_checks").alias("counter"), F.lit(s).alias("status"),
                      F.col(s).alias("value")) for s in QUALITY_STATUSES]
    return totals.select(F.inline(F.array(*rows)))


# Literal paths folded into routes for latency dashboards: one movie lookup route.
ROUTE_PATTERNS = [(r"^/movies/[0-9]+$", "/movies/{id}")]


def route(endpoint) -> F.Column:
    """The route of a literal path: ``/movies/<digits>`` becomes ``/movies/{id}``."""
    expr = endpoint
    for pattern, name in ROUTE_PATTERNS:
        expr = F.when(endpoint.rlike(pattern), F.lit(name)).otherwise(expr)
    return expr


def route_latency_quantiles(log: DataFrame, quantiles=LATENCY_QUANTILES,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per route and method: requests and approximate duration percentiles.

    Each request id counts once; ``percentile_approx`` keeps a bounded sketch
    per group and task, so a route with most of the traffic costs no more memory.
    """
    requests = distinct_requests(log.select("request_id", "endpoint", "method", "duration_s"))
    grouped = requests.groupBy(route(F.col("endpoint")).alias("route"), "method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_s", list(quantiles), accuracy).alias("v"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return grouped.select("route", "method", "requests",
                          *[F.col("v")[i].cast("double").alias(n) for i, n in enumerate(names)])
