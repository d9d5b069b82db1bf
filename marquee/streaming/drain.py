"""Draining the movie topic into a raw JSON Lines snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.schemas import RAW_MOVIE_FIELDS
from marquee.sources.messages import decode_messages, ingest_seq

# Message times keep their microseconds in the snapshot.
TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
     T.StructField("msg_ts", T.TimestampType())]
    + RAW_MOVIE_FIELDS
    + [T.StructField("corrupt", T.StringType()), T.StructField("ingest_seq", T.LongType())]
)


def drain_topic(messages: DataFrame, snapshot_path: str, checkpoint_path: str) -> DataFrame:
    """Land every message of the ``messages`` stream as one JSON line, then stop.

    Runs with an ``availableNow`` trigger: everything present at the start is
    consumed and the query ends. The file sink and checkpoint make it
    exactly-once: restarting on the same checkpoint adds nothing twice, and a
    new checkpoint with a new snapshot path replays the whole topic.
    ``ingest_seq`` grows with the offset within a partition and is unique.
    Returns the snapshot, read back.
    """
    decoded = decode_messages(messages)
    landed = decoded.withColumn("ingest_seq", ingest_seq(decoded["msg_partition"], decoded["msg_offset"]))
    query = (
        landed.writeStream.format("json").options(**TIME_FORMAT)
        .option("path", snapshot_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_snapshot(messages.sparkSession, snapshot_path)


def read_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The landed raw records, with the explicit schema (no inference pass)."""
    return spark.read.schema(SNAPSHOT_SCHEMA).options(**TIME_FORMAT).json(snapshot_path)
