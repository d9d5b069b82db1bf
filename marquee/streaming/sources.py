"""Streaming sources: a Kafka topic, or a folder of Parquet files standing in for one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import is_folder
from marquee.sources.tables import table_path


def topic_stream(spark: SparkSession, kafka_options: dict | None = None, folder: str | None = None,
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages from the earliest offset as ``msg_partition, msg_offset, msg_ts, msg_key, value``.

    With ``kafka_options`` the topic is read from the broker; otherwise from
    ``folder`` (optionally only files matching ``glob``), whose files hold the
    same columns.
    """
    if kafka_options:
        raw = (
            spark.readStream.format("kafka").options(**kafka_options)
            .option("startingOffsets", "earliest").load()
        )
        return raw.select(
            F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"), "value",
        )
    return file_stream(spark, folder, glob, max_files_per_trigger).withColumn(
        "msg_ts", F.col("msg_ts").cast("timestamp")
    )


def file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` (matching ``glob``) as a stream.

    The schema is taken from the files present now, so the stream starts with
    the table's own types.
    """
    batch = spark.read
    stream = spark.readStream
    if glob:
        batch = batch.option("pathGlobFilter", glob)
        stream = stream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    schema = batch.parquet(folder).schema
    return stream.schema(schema).parquet(folder)


def table_files(spark: SparkSession, tables_dir: str, name: str) -> dict[str, str]:
    """The ``folder`` and ``glob`` that find the files of table ``name``.

    A table is a folder of files, as Spark writes it, or one file beside other tables.
    """
    path = table_path(tables_dir, name)
    return {"folder": path} if is_folder(spark, path) else {"folder": tables_dir, "glob": f"{name}.parquet"}


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Appended files of table ``name`` in ``tables_dir`` as a stream."""
    return file_stream(spark, **table_files(spark, tables_dir, name))
