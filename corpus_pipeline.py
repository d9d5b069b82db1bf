"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept. All but the last return the columns of ``docs``. Stages cope with
null and empty texts and keep extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, minhash_dedup, mixing, piece_encoding, quality
from marquee.llm.common import saved
from marquee.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from ``labels``, rejects."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group at a similarity of 0.8 or more."""
    return minhash_dedup.without_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat whole documents until sources stand in their target weights."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids in place of its text."""
    encoded = piece_encoding.encode_texts(docs, piece_encoding.default_model())
    return encoded.withColumn("n_pieces", F.size("pieces")).drop("text")


STAGES = [
    ("quality", keep_good_texts),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_by_source),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
