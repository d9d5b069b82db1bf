"""The versions of each movie with their periods of validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

VERSION_VALUES = ["title", "overview", "release_date", "popularity_tier", "rating_label"]


def version_history(records: DataFrame, order_by: Sequence[str], key: str = "movie_id",
                    values: Sequence[str] = tuple(VERSION_VALUES)) -> DataFrame:
    """One row per run of consecutive records with equal ``values``.

    Records of a ``key`` follow each other by ``order_by``, whose first column
    is their time. Returns ``key``, ``version`` (from 1), ``valid_from``,
    ``valid_to`` (null for the last), the values and ``records``.

    The records are laid out in that order over even partitions, so those of
    one key may fill many. Each partition finds its own runs; then one row per
    key and partition is enough to number the runs and to join those that go on
    from one partition to the next.
    """
    checkpoint_root(records.sparkSession)
    value = F.struct(*values)
    laid = records.select(key, *order_by, value.alias("value")).repartitionByRange(key, *order_by)
    laid = laid.withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    here = Window.partitionBy(key, "part").orderBy(*order_by)
    change = ~F.col("value").eqNullSafe(F.lag("value").over(here))
    runs = (
        laid.withColumn("change", change.cast("int")).withColumn("run", F.sum("change").over(here))
        .groupBy(key, "part", "run")
        .agg(F.min(order_by[0]).alias("valid_from"), F.count("*").alias("records"), F.first("value").alias("value"))
        .checkpoint(eager=True)
    )
    parts = runs.groupBy(key, "part").agg(F.max("run").alias("runs"), F.min_by("value", "run").alias("first"),
                                          F.max_by("value", "run").alias("last"))
    line = Window.partitionBy(key).orderBy("part")
    goes_on = F.coalesce(F.col("first").eqNullSafe(F.lag("last").over(line)), F.lit(False)).cast("int")
    before = F.sum("runs").over(line) - F.col("runs") - F.sum("goes_on").over(line)
    numbered = runs.join(parts.withColumn("goes_on", goes_on).select(key, "part", before.alias("before")), [key, "part"])
    versions = numbered.groupBy(key, (F.col("run") + F.col("before")).cast("int").alias("version")).agg(
        F.min("valid_from").alias("valid_from"), F.sum("records").alias("records"), F.first("value").alias("value"))
    following = versions.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [key, "version"], "left").select(key, "version", "valid_from", "valid_to", "value.*", "records")


def valid_at(history: DataFrame, moment: Column) -> DataFrame:
    """The versions that held at ``moment``: at most one for each movie."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
