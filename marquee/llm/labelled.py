"""A bounded sample of labelled documents to fit text classifiers on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of ids that classifiers never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents that are not held out.

    The ids are drawn from ``labels`` by hash, so the same tables give the same
    sample. Only these few ids are sent to the tasks that read the documents.
    Ids and labels that are null are left out.
    """
    ids = (
        labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
        .where(~held_out("labelled_id") & F.col("label").isNotNull())
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows)
    )
    return (
        docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("labelled_id"))
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")
    )


def unlabelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents that have no label, drawn by hash, as :func:`labelled_sample` gives them, with label 0."""
    known = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("labelled_id")).distinct()
    ids = (
        docs.select("doc_id").join(known, F.col("doc_id") == F.col("labelled_id"), "left_anti").where("doc_id is not null")
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select(F.col("doc_id").alias("drawn_id"))
    )
    return (
        docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("drawn_id"))
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(0).alias("label"))
    )


def collect_features(sample: DataFrame, features: Callable[[str], np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The sample's sparse features and labels, computed by the executors.

    What reaches the driver is bounded by the sample's size.
    """
    @F.udf("binary")
    def packed(text):
        return features(text).astype(np.int32).tobytes()

    rows = sample.select("doc_id", packed("text").alias("slots"), "label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"]))
    return [np.frombuffer(r["slots"], np.int32) for r in rows], np.array([r["label"] for r in rows], float)
