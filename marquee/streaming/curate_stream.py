"""Continuous curation of topic messages into the warehouse table.

One stateful aggregation keeps, per movie id, the latest valid version seen
so far (greatest ``msg_ts``, then ``msg_partition``, then ``msg_offset``), so
a late message can never replace a newer one whatever the micro-batch
boundaries. Each trigger emits only the ids it touched; ``foreachBatch``
curates those rows, reports their quality and merges them into the table
by id. Messages that cannot be decoded, and records that curation would stop at or
that have no id, go to a quarantine folder with a reason, through a file sink.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import curate
from marquee.operators.quality import REPORT_SCHEMA, quality_gate
from marquee.schemas import RAW_MOVIE_COLUMNS
from marquee.sources import warehouse
from marquee.sources.messages import decode_messages, message_text, undecodable_reason

log = logging.getLogger(__name__)

VERSION_ORDER = ["msg_ts", "msg_partition", "msg_offset"]


def set_aside(messages: DataFrame) -> DataFrame:
    """Messages that can never become a movie row, with their text and the reason.

    Records without a title or date are no such case: the feed sends them in
    the ordinary course, and curation drops them.
    """
    decoded = decode_messages(messages, keep=(*VERSION_ORDER, "value"))
    valid = F.col("title").isNotNull() & (F.col("release_date") != "")
    reason = F.when(F.col("corrupt").isNotNull(), undecodable_reason(F.col("value"))).otherwise(
        F.coalesce(curate.rejection(), F.when(valid & F.col("id").isNull(), "no_id")))
    return decoded.select(*VERSION_ORDER, message_text(F.col("value")).alias("payload"), reason.alias("reason")).where(
        "reason is not null")


def latest_versions(messages: DataFrame) -> DataFrame:
    """Per movie id, the latest valid decoded record (a stateful aggregation)."""
    decoded = decode_messages(messages)
    valid = decoded.where(
        F.col("corrupt").isNull() & F.col("title").isNotNull() & (F.col("release_date") != "")
        & F.col("id").isNotNull() & curate.rejection().isNull()
    )
    record = F.struct(*[F.col(c) for c in RAW_MOVIE_COLUMNS])
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return valid.groupBy("id").agg(F.max_by(record, version).alias("latest")).select("latest.*")


def curate_batch(records: DataFrame) -> DataFrame:
    """Raw records (one per id) to warehouse rows: conform, parse date, label, widen."""
    conformed = curate.parse_release_date(curate.filter_valid_movies(curate.conform_movies(records)))
    return curate.warehouse_projection(curate.label_movies(conformed), upper_case=False)


def stream_into_table(messages: DataFrame, table: str, quarantine_path: str, checkpoint_path: str,
                      once: bool = True, refresh: str = "60 seconds", reports_path: str | None = None) -> DataFrame:
    """Run the curation stream against ``table``; returns the table afterwards.

    ``checkpoint_path`` holds two query checkpoints (merge and quarantine).
    Each micro-batch's quality report is logged and written under its batch id
    in ``reports_path`` (by default beside the checkpoints). A replayed
    micro-batch re-applies the same latest versions, so restarts never
    duplicate rows.
    """
    reports = reports_path or f"{checkpoint_path}/quality_reports"
    spark = messages.sparkSession
    warehouse.ensure_table(spark, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = curate_batch(batch).persist()
        if rows.isEmpty():
            rows.unpersist()
            return
        report = quality_gate(rows, stage="stream", raise_on_fail=False)
        spark.createDataFrame(report, REPORT_SCHEMA).write.mode("overwrite").parquet(f"{reports}/batch_id={batch_id}")
        warehouse.upsert_rows(rows, table)
        rows.unpersist()

    merge_writer = (
        latest_versions(messages).writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint_path}/merge")
    )
    quarantine_writer = (
        set_aside(messages).writeStream.format("parquet").option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
    )
    trigger = {"availableNow": True} if once else {"processingTime": refresh}
    queries = [w.trigger(**trigger).start() for w in (merge_writer, quarantine_writer)]
    for q in queries:
        if once:
            q.awaitTermination()
        else:
            q.processAllAvailable()
    return warehouse.read_warehouse(spark, table)
