"""Text expressions and storage shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import work_path

# Blank characters: space and the ASCII controls from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def whole_text(text: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column = "text") -> Column:
    """How many runs of non-blank characters the text holds (0 when null)."""
    return F.regexp_count(whole_text(text), F.lit(WORDS)).cast("long")


def byte_count(text: str | Column = "text") -> Column:
    """The text's length in UTF-8 bytes (0 when null)."""
    return F.octet_length(whole_text(text)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps read the written rows: they are computed once, keep their
    values when an executor is lost, and give the optimiser true sizes.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def probably_among(df: DataFrame, key: str, keys: DataFrame, most_bits: int = 1 << 29) -> DataFrame:
    """The rows of ``df`` whose ``key`` occurs in ``keys``, and few others.

    The keys go to the tasks as a bitmap, so wide rows are filtered where they
    are read and never shuffled. It has about 16 bits for each of the ``keys``,
    which are counted, and at most ``most_bits`` (64 MB); past 30 million keys
    more and more other rows pass, so callers still join with the keys.
    """
    bits = min(most_bits, 1 << max(15, (16 * keys.count()).bit_length()))
    slot = F.pmod(F.xxhash64(key), F.lit(bits)).alias("bitmap_slot")
    pages = keys.select(slot).groupBy(F.bitmap_bucket_number("bitmap_slot").alias("bitmap_page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bitmap_slot")).alias("bitmap_marks"))
    byte = F.conv(F.hex(F.substring("bitmap_marks", (F.bitmap_bit_position("bitmap_slot") / 8).cast("int") + 1, F.lit(1))), 16, 10)
    here = F.bitmap_bucket_number("bitmap_slot") == F.col("bitmap_page")
    return (
        df.select(*df.columns, slot).join(F.broadcast(pages), here)
        .where(F.getbit(byte.cast("int"), (F.bitmap_bit_position("bitmap_slot") % 8).cast("int")) == 1).select(*df.columns)
    )
