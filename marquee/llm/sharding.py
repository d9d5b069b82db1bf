"""Sharding through fixed virtual slots.

Documents are hashed into thousands of slots. A small versioned table maps
slots to shards; balancing or changing the number of shards edits that table
and moves whole slots, so that most documents stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import byte_count, saved, whole_text
from marquee.session import work_path
from marquee.sources.tables import read_table

# A slot that outgrows its share of a shard is split into this many parts.
PARTS = 64
# Copies of a text stay together until they would fill a shard to this much of an even share.
FULL = 1.25


def slot_sizes(rows: DataFrame, shards: int) -> DataFrame:
    """Bytes and rows of every slot: ``slot``, ``part``, ``bytes``, ``rows``.

    ``rows`` has ``slot``, ``part`` and ``size``. Slots larger than an even shard,
    such as that of a text with very many copies, are listed part by part
    (``part`` 0 and up); all others are whole (``part`` -1).
    """
    fine = rows.groupBy("slot", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    whole = Window.partitionBy("slot")
    even = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    split = F.sum("bytes").over(whole) > even
    return (
        fine.withColumn("part", F.when(split, F.col("part")).otherwise(-1))
        .groupBy("slot", "part").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    )


def balance_slots(sizes: DataFrame, shards: int, slot_map: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``version``, ``slot``, ``part``, ``shard``, ``bytes``, ``rows``.

    Slots stay in their shard of ``slot_map`` while that shard exists and holds
    no more than an even share; the rest, and new slots, go one by one, largest
    first, to the shard with the fewest bytes. The map is one bounded row set
    (a few thousand slots), which this walks in a single expression.
    """
    if slot_map is None:
        old = sizes.withColumn("shard", F.lit(None).cast("int")).withColumn("version", F.lit(0))
    else:
        placed = slot_map.select("slot", "part", "shard", "version")
        old = sizes.join(placed, ["slot", "part"], "left")
    filled = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot", "part")
    even = F.sum("bytes").over(Window.partitionBy()) / shards
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(filled) <= F.col("even"))
    old = old.withColumn("even", even).withColumn("stays", F.coalesce(stays, F.lit(False)))
    version = F.max(F.coalesce("version", F.lit(0))) + 1
    held = F.expr("filter(slots, s -> s.stays)")
    start = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.struct(
        F.aggregate(F.filter(held, lambda s: s["shard"] == k), F.lit(0).cast("long"), lambda a, s: a + s["bytes"])
        .alias("bytes"), k.alias("shard")))
    empty = F.array().cast("array<int>")
    loose = F.expr("reverse(array_sort(filter(slots, s -> not s.stays)))")

    def place(state, slot):
        least = F.element_at(state["loads"], 1)
        grown = F.struct((least["bytes"] + slot["bytes"]).alias("bytes"), least["shard"].alias("shard"))
        others = F.slice(state["loads"], 2, max(1, shards))
        return F.struct(F.array_sort(F.concat(others, F.array(grown))).alias("loads"),
                        F.array_append(state["chosen"], least["shard"]).alias("chosen"))

    slot = F.struct("bytes", "slot", "part", "rows", "stays", "shard")
    chosen = F.aggregate("loose", F.struct(F.array_sort("start").alias("loads"), empty.alias("chosen")), place,
                         lambda state: state["chosen"])
    moved = F.zip_with("loose", "chosen", lambda s, k: F.struct(
        s["bytes"].alias("bytes"), s["slot"].alias("slot"), s["part"].alias("part"), s["rows"].alias("rows"),
        s["stays"].alias("stays"), k.alias("shard")))
    return (
        old.agg(F.collect_list(slot).alias("slots"), version.alias("version"))
        .select("version", held.alias("held"), loose.alias("loose"), start.alias("start"))
        .withColumn("chosen", chosen)
        .select("version", F.explode(F.concat("held", moved)).alias("s"))
        .select("version", "s.slot", "s.part", "s.shard", "s.bytes", "s.rows")
    )


def save_slot_map(slot_map: DataFrame, path: str) -> DataFrame:
    """Add a version of the map to the versions under ``path`` and read it back."""
    version = slot_map.agg(F.max("version")).first()[0] or 1
    folder = f"{path.rstrip('/')}/v{version}"
    slot_map.write.parquet(folder)
    return slot_map.sparkSession.read.parquet(folder)


def shard_documents(docs: DataFrame, map_path: str, shards: int = 40, slots: int = 4096,
                    slot_map: DataFrame | None = None) -> DataFrame:
    """Every document's shard and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``,
    ``shard``, ``place`` (0 and up within the shard, without gaps),
    ``virtual_slot`` and ``map_version``. Shards hold nearly equal bytes.
    Copies of a text share a slot and a shard. Only a text whose copies
    together take more than ``FULL`` times an even shard is spread, by id;
    other texts in its slot stay whole. Null texts count as
    empty. Repeated rows have places of their own.

    ``slot_map`` is an earlier version to edit. Texts are read once; ids and
    sizes are shuffled by slot, never by shard, so tasks stay small. The map
    sent to all executors has at most ``slots`` rows and twice ``PARTS`` more
    for each of at most ``shards`` split slots.
    """
    rows = saved(docs.select(
        "doc_id", (byte_count() + 16).alias("size"), F.crc32(whole_text()).alias("text_crc32"),
        F.xxhash64(whole_text()).alias("text_hash")), "sharded-rows")
    even = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    # Fewer texts than shards can be that large.
    large = rows.groupBy("text_hash").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > FULL * even).select(
        F.col("text_hash").alias("large_text"))
    by_id = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(PARTS)) + PARTS
    by_text = F.pmod(F.xxhash64("text_hash"), F.lit(PARTS))
    rows = rows.join(F.broadcast(large), F.col("text_hash") == F.col("large_text"), "left").select(
        "doc_id", "size", "text_crc32", F.pmod("text_hash", F.lit(slots)).cast("int").alias("slot"),
        F.when(F.col("large_text").isNotNull(), by_id).otherwise(by_text).cast("int").alias("part"))
    placed = save_slot_map(balance_slots(slot_sizes(rows, shards), shards, slot_map), map_path)
    before = Window.partitionBy("shard").orderBy("slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    lookup = placed.select(
        "version", "shard", F.col("slot").alias("in_slot"), F.col("part").alias("in_part"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    found = (F.col("slot") == F.col("in_slot")) & ((F.col("in_part") == -1) | (F.col("part") == F.col("in_part")))
    line = Window.partitionBy("in_slot", "in_part").orderBy("doc_id", "text_crc32", "size")
    return rows.join(F.broadcast(lookup), found).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.row_number().over(line) - 1).alias("place"),
        F.col("slot").alias("virtual_slot"), F.col("version").alias("map_version"))


def shard_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    sharded = shard_documents(read_table(spark, tables_dir, "documents"), work_path(spark, "slot-map"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
