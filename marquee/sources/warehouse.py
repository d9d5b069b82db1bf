"""The warehouse movie table: an ordinary Spark table in the session's catalogue.

Any Spark SQL client of that catalogue can read it. Appends insert into it. A merge
writes the whole new contents to a folder of their own and then points the table
there, in one step of the catalogue: a failed merge leaves the table as it was, and
queries already running go on reading the old files. Old folders are left in place.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import WAREHOUSE_MOVIE


def ensure_table(spark: SparkSession, table: str, schema: T.StructType = WAREHOUSE_MOVIE, location: str | None = None) -> None:
    """Create an empty ``table`` if none has that name; existing rows are kept.

    Its files lie at ``location``, or else where the catalogue keeps its tables.
    """
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)


def read_warehouse(spark: SparkSession, table: str) -> DataFrame:
    """The table as it stands."""
    return spark.table(table)


def conform_to_table(batch: DataFrame, schema: T.StructType = WAREHOUSE_MOVIE) -> DataFrame:
    """Select the table's columns from ``batch`` by case-insensitive name, cast to its types."""
    by_lower = {c.lower(): c for c in batch.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"batch lacks columns {missing}")
    return batch.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_rows(batch: DataFrame, table: str, schema: T.StructType = WAREHOUSE_MOVIE) -> int:
    """Append every batch row (no merge, no dedup) and return how many were written.

    Creates the table when it does not exist yet.
    """
    ensure_table(batch.sparkSession, table, schema)
    counted = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    conform_to_table(batch, schema).observe(counted, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return int(counted.get["rows"])


def append_new_keys(batch: DataFrame, table: str, key: str = "movie_id",
                    schema: T.StructType = WAREHOUSE_MOVIE) -> tuple[DataFrame, int]:
    """Append only batch rows whose ``key`` is absent from the table.

    Existing keys are reduced to distinct values (partial aggregation) before
    the anti join. The new rows are checkpointed first, so the rows returned
    are exactly the rows appended even after the table has grown.
    """
    spark = batch.sparkSession
    ensure_table(spark, table, schema)
    existing = read_warehouse(spark, table).select(key).distinct()
    fresh = conform_to_table(batch, schema).join(existing, on=key, how="left_anti").checkpoint(eager=True)
    return fresh, append_rows(fresh, table, schema)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's files."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def replace_rows(rows: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Give ``table`` the contents ``rows``, which may be read from the table itself; returns the table.

    The rows are written beside the present files first; readers see either
    all old or all new rows.
    """
    spark = rows.sparkSession
    ensure_table(spark, table, schema or rows.schema)
    first = re.sub(r"-merged-[0-9a-f]{12}$", "", table_location(spark, table).rstrip("/"))
    beside = f"{first}-merged-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(beside)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{beside}'")
    return spark.table(table)


def upsert_rows(batch: DataFrame, table: str, key: str = "movie_id",
                schema: T.StructType = WAREHOUSE_MOVIE) -> DataFrame:
    """Replace every row whose ``key`` is in ``batch`` by the batch row; insert new keys.

    Other rows stay as they are, copies included. Returns the new table.
    """
    return replace_matching(conform_to_table(batch, schema), table, batch.select(key), key, schema)


def replace_matching(batch: DataFrame, table: str, keys: DataFrame, key: str, schema: T.StructType) -> DataFrame:
    """Replace the rows of all ``keys`` by those of ``batch``, which may have none or several for a key."""
    spark = batch.sparkSession
    ensure_table(spark, table, schema)
    kept = read_warehouse(spark, table).join(keys.select(key).distinct(), on=key, how="left_anti")
    return replace_rows(kept.select(*schema.names).unionByName(batch), table)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """A warehouse table held in a database, read in parallel slices of
    ``partition_column`` (an integer key such as the movie id) when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
