"""The saved movie vector table: Parquet with content, metadata, embedding and encoder.

A table counts as complete only when its write committed (Spark's
``_SUCCESS`` marker exists). Every row records the encoder's name, so
vectors from another encoder are rejected instead of silently compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import path_exists

VECTOR_COLUMNS = ["movie_id", "content", "metadata", "embedding", "encoder"]


class EncoderMismatchError(ValueError):
    """The saved vectors were made by another encoder."""


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a committed write exists at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def save_vectors(vectors: DataFrame, path: str) -> DataFrame:
    """Overwrite the vector table at ``path``; returns it read back."""
    vectors.select(*VECTOR_COLUMNS).write.mode("overwrite").parquet(path)
    return vectors.sparkSession.read.parquet(path)


def load_vectors(spark: SparkSession, path: str, encoder: str) -> DataFrame:
    """The saved table, after checking that it was built by ``encoder``."""
    table = spark.read.parquet(path)
    found = table.select("encoder").where(F.col("encoder").isNotNull()).limit(1).collect()
    if found and found[0]["encoder"] != encoder:
        raise EncoderMismatchError(f"vectors at {path} were built by {found[0]['encoder']!r}, not {encoder!r}")
    return table
