"""The default lexical text encoder, as pure column expressions.

Text is lower-cased, split into maximal runs of Unicode letters or digits,
each token is hashed to one of ``dims`` buckets (the first 8 hex digits of
its MD5, read as an unsigned number, modulo ``dims``), tokens are counted per
bucket and the counts are divided by their Euclidean length. Text without
tokens gives a zero vector. It is lexical, not semantic: texts that share
words are close.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENCODER_NAME = "lexical-md5-64"
DIMENSIONS = 64
TOKEN_PATTERN = r"([\p{L}\p{N}]+)"


def token_buckets(text: Column, dims: int = DIMENSIONS) -> Column:
    """Array of bucket numbers, one per token of ``text``."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 1)
    return F.transform(
        tokens,
        lambda t: (F.conv(F.substr(F.md5(t), F.lit(1), F.lit(8)), 16, 10).cast("bigint") % dims).cast("int"),
    )


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable
    (the optimizer does not share sub-expressions inside lambdas)."""
    return F.get(F.transform(F.array(value), body), 0)


def _bucket_counts(sorted_buckets: Column, dims: int) -> Column:
    """Occurrences of each bucket 0..dims-1 in a sorted array, by its first
    and last positions (native scans, no per-token lambda)."""
    def count(b: Column) -> Column:
        first = F.array_position(sorted_buckets, b)
        last_from_end = F.array_position(F.reverse(sorted_buckets), b)
        return F.when(first == 0, F.lit(0.0)).otherwise(
            (F.size(sorted_buckets) - last_from_end - first + 2).cast("double")
        )

    return F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), count)


def _normalised(counts: Column) -> Column:
    """Counts divided by their Euclidean length (computed once per vector)."""
    norm = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * c))
    return _bind(norm, lambda n: F.transform(
        counts, lambda c: F.when(n > 0, c / n).otherwise(F.lit(0.0)).cast("float")))


def lexical_embedding(text: Column, dims: int = DIMENSIONS) -> Column:
    """``array<float>`` of length ``dims``: normalised token counts per bucket.

    Tokens are hashed once; the bucket array is sorted once and counted per
    bucket with native position scans.
    """
    counts = _bind(F.array_sort(token_buckets(text, dims)), lambda b: _bucket_counts(b, dims))
    return _bind(counts, _normalised)
