"""Threshold labels for popularity and rating."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Popularity tiers: lower bound (inclusive) and label, highest first.
POPULARITY_TIERS = [(100.0, "High"), (50.0, "Medium")]
POPULARITY_DEFAULT = "Low"

# Rating labels: lower bound (inclusive) and label, highest first.
RATING_LABELS = [(8.0, "Excellent"), (6.0, "Good"), (4.0, "Average")]
RATING_DEFAULT = "Poor"


def threshold_label(value: Column, thresholds: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose inclusive lower bound ``value`` reaches; ``default`` otherwise.

    Nulls fall through to the default. NaN compares above every number in
    Spark, so it takes the top label.
    """
    expr = None
    for bound, label in thresholds:
        cond = value >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def popularity_tier(popularity: Column) -> Column:
    return threshold_label(popularity, POPULARITY_TIERS, POPULARITY_DEFAULT)


def rating_label(rating: Column) -> Column:
    return threshold_label(rating, RATING_LABELS, RATING_DEFAULT)
