"""Parsing of the API request log into replayable lookups and searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.urls import first_param, form_decode
from marquee.operators.catalog import MAX_TOP_K

LOOKUP_PATH = r"^/movies/[0-9]+\z"
LOOKUP_PREFIX = "/movies/"
SEARCH_PATH = "/movies/search/"
DEFAULT_SEARCH_LIMIT = 10


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id``: resent copies of a request are exact copies."""
    return log.dropDuplicates(["request_id"])


def movie_lookups(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """GET requests for ``/movies/<ASCII digits>``: ``(request_id, movie_id)`` and the columns in ``keep``.

    Paths such as ``/movies/abc``, ``/Movies/5`` or ``/movies/5/`` are not
    lookups. Digits beyond the 64-bit range give a null id, which is never found.
    """
    hits = log.where((F.col("method") == "GET") & F.col("endpoint").rlike(LOOKUP_PATH))
    return distinct_requests(hits.select("request_id", "endpoint", *keep)).select(
        "request_id",
        F.expr("try_cast(substr(endpoint, 9) AS BIGINT)").alias("movie_id"),
        *keep,
    )


def title_searches(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid logged title searches: ``(request_id, term, limit)`` and the columns in ``keep``.

    ``term`` is the first ``title`` parameter, form-decoded; ``limit`` the
    first ``limit`` parameter (default 10). Requests with a missing or empty
    term, a malformed escape or a limit outside 1..50 are dropped.
    """
    hits = log.where(
        (F.col("method") == "GET") & (F.col("endpoint") == SEARCH_PATH) & F.col("query_string").isNotNull()
    )
    hits = distinct_requests(hits.select("request_id", "query_string", *keep))
    raw_limit = form_decode(first_param(F.col("query_string"), "limit"))
    limit = F.when(raw_limit.isNull() & first_param(F.col("query_string"), "limit").isNull(), F.lit(DEFAULT_SEARCH_LIMIT)).otherwise(
        F.when(raw_limit.rlike(r"^[0-9]{1,9}\z"), raw_limit.cast("int"))
    )
    parsed = hits.select(
        "request_id",
        form_decode(first_param(F.col("query_string"), "title")).alias("term"),
        limit.alias("limit"),
        *keep,
    )
    return parsed.where(
        F.col("term").isNotNull() & (F.col("term") != "") & F.col("limit").between(1, MAX_TOP_K)
    )
