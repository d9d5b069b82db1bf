"""Exact deduplication by progressive refinement.

Texts are first told apart by length and by a hash of their first characters.
Only texts that still share both with another are read and hashed in full, and
only their hashes are grouped. Which groups survive is kept in a bitmap of fixed
size, so the second reading needs no shuffle of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import BLANKS, saved, whole_text
from marquee.sources.tables import read_table


def even_blanks(text: str | Column = "text") -> Column:
    """The text with every run of blanks as one space (null as empty)."""
    return F.regexp_replace(whole_text(text), BLANKS, " ")


def duplicate_texts(docs: DataFrame, prefix_chars: int = 64, filter_bits: int = 1 << 25,
                    digest_all: bool = False) -> DataFrame:
    """Which documents have equal texts, and which of them stays.

    Texts are equal when they are identical with runs of blanks read as one
    space; null is an empty text. Returns one row per document: ``doc_id``,
    ``keep_id`` (smallest id with that text), ``group_size``, ``kept``, and
    ``digest``, the text's SHA-256 (null for texts told apart earlier, unless
    ``digest_all``).

    Rows that repeat both id and text become one row and count in
    ``group_size``. Rows without an id never stay in place of one with an id.

    The bitmap has ``filter_bits`` bits (4 MB by default) whatever the table's
    size; when it fills up, more texts are hashed in full and nothing else
    changes. Groups are counted with partial sums, and rows meet their
    group's result in a join whose crowded partitions Spark splits.
    """
    texts = docs.select("doc_id", even_blanks().alias("even"))
    likeness = F.xxhash64(F.length("even"), F.xxhash64(F.substring("even", 1, prefix_chars)))
    bitmap = (
        texts.select(likeness.alias("likeness")).groupBy("likeness").count().where("count > 1")
        .select(F.pmod("likeness", F.lit(filter_bits)).alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("page"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    byte = F.conv(F.hex(F.substring("bits", (F.bitmap_bit_position("slot") / 8).cast("int") + 1, F.lit(1))), 16, 10)
    shared = F.coalesce(F.getbit(byte.cast("int"), (F.bitmap_bit_position("slot") % 8).cast("int")) == 1, F.lit(False))
    digest = F.unhex(F.sha2(F.col("even"), 256))
    hashed = (
        texts.withColumn("slot", F.pmod(likeness, F.lit(filter_bits)))
        .join(F.broadcast(bitmap), F.bitmap_bucket_number("slot") == F.col("page"), "left")
        .select("doc_id", shared.alias("shared"), "even")
        .select("doc_id", "shared", (digest if digest_all else F.when(F.col("shared"), digest)).alias("digest"))
    )
    hashed = saved(hashed, "text-digests")
    one = F.lit(1).cast("long")
    alone = hashed.where("not shared").select("doc_id", F.col("doc_id").alias("keep_id"), one.alias("group_size"),
                                              F.lit(True).alias("kept"), "digest")
    members = hashed.where("shared").groupBy("digest", "doc_id").agg(F.count("*").alias("rows"))
    groups = members.groupBy(F.col("digest").alias("of")).agg(F.min("doc_id").alias("keep_id"),
                                                               F.sum("rows").alias("group_size"))
    grouped = members.join(groups, F.col("digest") == F.col("of")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
    return alone.unionByName(grouped)


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, one for each text.

    A row that repeats both id and text of another goes too. Rows without an
    id cannot be told apart and all stay.
    """
    found = duplicate_texts(docs)
    stays = found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.max("group_size").alias("size"))
    gone = stays.where("not kept").select("doc_id")
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti")
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text and the text's SHA-256."""
    found = duplicate_texts(read_table(spark, tables_dir, "documents"), digest_all=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
