"""Comparing the warehouse table with what it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.schemas import WAREHOUSE_COLUMNS


def reconcile(latest: DataFrame, table: DataFrame) -> DataFrame:
    """Every movie whose rows in ``table`` are not exactly its one row in ``latest``.

    Both have the warehouse columns. Returns ``movie_id``, ``issue``,
    ``warehouse_rows`` and ``changed``. The issue is ``missing`` (no row in the
    table), ``unlanded`` (none in ``latest``), ``stale`` (no row equals the
    latest; ``changed`` lists the columns whose latest value no row holds) or
    ``duplicated`` (rows besides the right one). Nulls are equal, and so are NaNs.

    Copies are folded into counts before the join, so a movie loaded very often
    costs no more than another.
    """
    values = [c for c in WAREHOUSE_COLUMNS if c != "movie_id"]
    kinds = table.groupBy(*WAREHOUSE_COLUMNS).agg(F.count("*").alias("copies"))
    wanted = latest.select(F.col("movie_id").alias("wanted_id"), F.struct(*values).alias("wanted"))
    joined = kinds.join(wanted, F.col("movie_id").eqNullSafe(F.col("wanted_id")), "full")
    equal = {c: F.col(c).eqNullSafe(F.col("wanted")[c]) for c in values}
    all_equal = F.lit(True)
    for same in equal.values():
        all_equal = all_equal & same
    found = joined.groupBy(F.coalesce("movie_id", "wanted_id").alias("movie_id")).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("warehouse_rows"), F.max(F.col("wanted").isNotNull()).alias("landed"),
        F.max(all_equal).alias("current"), *[F.max(same).alias(f"_{c}") for c, same in equal.items()])
    issue = (
        F.when(F.col("warehouse_rows") == 0, "missing").when(~F.col("landed"), "unlanded")
        .when(~F.col("current"), "stale").when(F.col("warehouse_rows") > 1, "duplicated")
    )
    changed = F.filter(F.array(*[F.when(~F.col(f"_{c}"), c) for c in values]), lambda c: c.isNotNull())
    return found.withColumn("issue", issue).where("issue is not null").select(
        "movie_id", "issue", "warehouse_rows", F.when(F.col("issue") == "stale", changed).alias("changed"))
