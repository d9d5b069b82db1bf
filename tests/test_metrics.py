"""Request metrics over the sf0.01 request log, checked against brute force."""

from __future__ import annotations

import math

from marquee.plans import metrics as jobs


def test_latency_quantiles_are_observed_values_within_rank_error(spark, tables):
    log = spark.read.parquet(f"{tables}/api_requests.parquet").dropDuplicates(["request_id"])
    durations = sorted(r["duration_s"] for r in log.select("duration_s").collect())
    n = len(durations)
    for row in jobs.request_latency_quantiles(spark, tables).collect():
        q = row["q"]
        lo = min(max(math.floor((q - 0.01) * n), 1), n)
        hi = min(max(math.ceil((q + 0.01) * n), 1), n)
        assert durations[lo - 1] <= row["duration_s"] <= durations[hi - 1]
        assert row["duration_s"] in durations


def test_histogram_never_decreases(spark, tables):
    rows = jobs.request_duration_histogram(spark, tables).orderBy("le").collect()
    counts = [r["cumulative"] for r in rows]
    assert counts == sorted(counts) and counts[-1] == rows[0]["total_count"]


def test_route_latency_quantiles_within_rank_error(spark, tables):
    log = spark.read.parquet(f"{tables}/api_requests.parquet").dropDuplicates(["request_id"]).collect()
    groups = {}
    for r in log:
        route = "/movies/{id}" if r["endpoint"].startswith("/movies/") and r["endpoint"][8:].isascii() \
            and r["endpoint"][8:].isdigit() else r["endpoint"]
        groups.setdefault((route, r["method"]), []).append(r["duration_s"])
    rows = jobs.route_latency_quantiles(spark, tables).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[(row["route"], row["method"])])
        n = len(values)
        assert row["requests"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.95, "p95"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= row[col] <= values[hi - 1]
