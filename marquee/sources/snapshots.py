"""Raw and curated snapshots on shared storage.

Raw snapshots are JSON Lines so that they split across tasks; a single JSON
array (one object per element) can still be read with ``multiline=True``.
The raw schema is always supplied: inference would cost a pass over the data
and yields no columns for an empty array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.schemas import RAW_MOVIE_FIELDS

RAW_SNAPSHOT = T.StructType(RAW_MOVIE_FIELDS + [T.StructField("ingest_seq", T.LongType())])


def write_raw_json(records: DataFrame, path: str) -> None:
    """Replace the raw snapshot with every record, duplicates included."""
    records.write.mode("overwrite").json(path)


def read_raw_json(spark: SparkSession, path: str, multiline: bool = False,
                  schema: T.StructType = RAW_SNAPSHOT) -> DataFrame:
    """Raw records with the raw schema; ``multiline`` reads one top-level JSON array."""
    return spark.read.schema(schema).json(path, multiLine=multiline)


def write_curated(curated: DataFrame, path: str) -> None:
    """Overwrite the curated snapshot as unpartitioned Parquet."""
    curated.write.mode("overwrite").parquet(path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
