"""Data-quality checks, computed in one scan and reported as a table.

The default report runs seven checks, always in this order:

=========================  ==============  =====================================
check_name                 column_name     violation
=========================  ==============  =====================================
row_count                  (none)          1 when the table is empty
null_movie_id              movie_id        null ids
null_title                 title           null titles (empty is not null)
rating_range               rating          below 0 or above 10 (null passes)
popularity_non_negative    popularity      below 0
unique_movie_id            movie_id        distinct ids (null too) on >1 row
rating_count_non_negative  rating_count    below 0
=========================  ==============  =====================================

A check whose column is absent is reported ``skipped`` with null violations.
Column names match case-insensitively. Each ``check_*`` function reports one
kind of check on its own; ``quality_report`` runs any list of them in a
single scan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["stage", "check_name", "column_name", "violations", "status"]
REPORT_SCHEMA = "stage string, check_name string, column_name string, violations bigint, status string"


@dataclass(frozen=True)
class Check:
    """One check: ``kind`` is not_empty, not_null, range, at_least or unique."""

    name: str
    column: str | None
    kind: str
    lo: float | None = None
    hi: float | None = None


def not_empty() -> Check:
    return Check("row_count", None, "not_empty")


def not_null(column: str) -> Check:
    return Check(f"null_{column}", column, "not_null")


def in_range(column: str, lo: float, hi: float, name: str | None = None) -> Check:
    """Values below ``lo`` or above ``hi`` violate (both bounds valid; null and NaN
    follow Spark's ordering: null passes, NaN is above every number)."""
    return Check(name or f"{column}_range", column, "range", lo, hi)


def at_least(column: str, lo: float, name: str | None = None) -> Check:
    return Check(name or f"{column}_at_least", column, "at_least", lo)


def unique(column: str) -> Check:
    """Counts distinct values (null included) held by more than one row."""
    return Check(f"unique_{column}", column, "unique")


DEFAULT_CHECKS = [
    not_empty(),
    not_null("movie_id"),
    not_null("title"),
    in_range("rating", 0, 10, "rating_range"),
    at_least("popularity", 0, "popularity_non_negative"),
    unique("movie_id"),
    at_least("rating_count", 0, "rating_count_non_negative"),
]


class QualityGateError(RuntimeError):
    """Raised when a gate fails; ``report`` holds the report rows."""

    def __init__(self, stage: str, report: list):
        self.stage = stage
        self.report = report
        failed = [r["check_name"] for r in report if r["status"] == "fail"]
        super().__init__(f"quality checks failed at stage {stage!r}: {', '.join(failed)}")


def _resolve(df: DataFrame, name: str | None) -> str | None:
    if name is None:
        return None
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def _flag(check: Check, column: str) -> Column:
    c = F.col(column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "range":
        return (c < F.lit(check.lo)) | (c > F.lit(check.hi))
    if check.kind == "at_least":
        return c < F.lit(check.lo)
    raise ValueError(f"no row flag for {check.kind}")


def quality_report(df: DataFrame, stage: str = "raw", checks: Sequence[Check] = DEFAULT_CHECKS,
                   with_passed: bool = False, groups: DataFrame | None = None) -> DataFrame:
    """Report rows ``(stage, check_name, column_name, violations, status)``, one per check.

    One scan of ``df``. With a uniqueness check, rows are first counted per
    key with every other check riding along; partial aggregation folds each
    key inside the map tasks, so the shuffle carries at most one row per key
    and task and a hot key is cheap. A single global aggregate follows.
    ``with_passed`` adds ``passed``: true only when every check passes.

    ``groups`` lists distinct values of one or more columns of ``df``, such as
    run ids: then each of them has a report of its own, one without rows too.
    """
    by = groups.columns if groups is not None else []
    columns = {ch.name: _resolve(df, ch.column) for ch in checks}
    flags = {ch.name: _flag(ch, columns[ch.name]) for ch in checks
             if ch.kind in ("not_null", "range", "at_least") and columns[ch.name]}
    keys = {columns[ch.name] for ch in checks if ch.kind == "unique" and columns[ch.name]}
    if len(keys) > 1:
        raise ValueError("one report checks uniqueness of at most one column")
    if keys:
        key = keys.pop()
        per_key = df.groupBy(*by, F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(e).alias(n) for n, e in flags.items()]
        )
        totals = per_key.groupBy(*by).agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
            F.count_if(F.col("_rows") > 1).alias("_repeats"),
            *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in flags],
        )
    else:
        totals = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(e).alias(n) for n, e in flags.items()])
    if by:
        totals = groups.join(totals, by, "left").fillna(0, [c for c in totals.columns if c not in by])

    entries = []
    for ch in checks:
        if ch.kind == "not_empty":
            v = F.when(F.col("_rows") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        elif ch.kind == "unique" and columns[ch.name]:
            v = F.col("_repeats").cast("bigint")
        elif ch.name in flags:
            v = F.col(ch.name).cast("bigint")
        else:
            v = F.lit(None).cast("bigint")
        status = F.when(v.isNull(), "skipped").when(v > 0, "fail").otherwise("pass")
        entries.append(F.struct(
            F.lit(stage).alias("stage"),
            F.lit(ch.name).alias("check_name"),
            F.lit(ch.column).cast("string").alias("column_name"),
            v.alias("violations"),
            status.alias("status"),
        ))
    if not with_passed:
        return totals.select(*by, F.inline(F.array(*entries)))
    statuses = F.array(*[e.getField("status") for e in entries])
    passed = F.forall(statuses, lambda s: s == F.lit("pass"))
    return totals.select(*by, F.inline(F.array(*entries)), passed.alias("passed"))


def check_not_empty(df: DataFrame, stage: str = "raw") -> DataFrame:
    return quality_report(df, stage, [not_empty()])


def check_not_null(df: DataFrame, cols: Sequence[str] = ("movie_id", "title"), stage: str = "raw") -> DataFrame:
    return quality_report(df, stage, [not_null(c) for c in cols])


def check_rating_range(df: DataFrame, lo: float = 0, hi: float = 10, stage: str = "raw") -> DataFrame:
    return quality_report(df, stage, [in_range("rating", lo, hi, "rating_range")])


def check_popularity(df: DataFrame, stage: str = "raw") -> DataFrame:
    """Negative popularity violates; zero passes."""
    return quality_report(df, stage, [at_least("popularity", 0, "popularity_non_negative")])


def check_unique_key(df: DataFrame, key: str = "movie_id", stage: str = "raw") -> DataFrame:
    return quality_report(df, stage, [unique(key)])


def check_rating_count(df: DataFrame, stage: str = "raw") -> DataFrame:
    return quality_report(df, stage, [at_least("rating_count", 0, "rating_count_non_negative")])


def quality_gate(df: DataFrame, stage: str, raise_on_fail: bool, checks: Sequence[Check] = DEFAULT_CHECKS) -> list:
    """Run the report, log failures, and raise ``QualityGateError`` when asked to.

    Only the report rows reach the driver. Returns them.
    """
    rows = [r.asDict() for r in quality_report(df, stage, checks).collect()]
    failed = [r for r in rows if r["status"] == "fail"]
    for r in failed:
        log.warning("quality check %s failed at stage %s: %s violations", r["check_name"], stage, r["violations"])
    if failed and raise_on_fail:
        raise QualityGateError(stage, rows)
    return rows
