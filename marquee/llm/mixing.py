"""Mixing sources to target weights with equal-token blocks.

Documents are dealt into shards. In each shard, a source's documents are laid
end to end in a seeded order and cut into blocks of equally many words. Each
shard's blocks are then apportioned to the sources by highest quotients
(Sainte-Lague: a source holding ``k`` blocks bids ``weight / (2k + 1)`` for the
next one), which gives whole-number quotas, and a seeded permutation picks that
many blocks, some of them twice when a source is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import saved, word_count
from marquee.sources.tables import read_table

# Multipliers of the block permutation; the first ones that share no factor
# with the number of blocks are used.
PRIMES = (7919, 15485863, 32452843, 49979687, 67867967, 86028121, 104395301, 122949823)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Words wanted from every source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in
    code-point order (null last) take ``weights`` in turn and share ``share``
    times all words. A source gives at most ``max_repeats`` times its size;
    what it cannot give goes to the others by weight. The common level that
    results is the largest of ``(wanted - full sources) / (their remaining
    weight)`` as sources fill up in order of size per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    most = F.col("source_size") * float(max_repeats)
    wanted = F.sum("source_size").over(everything) * float(share)
    full = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", most)
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", (wanted - full) / rest)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def block_quotas(wishes: DataFrame) -> DataFrame:
    """Whole numbers of blocks per shard and source, by highest quotients.

    ``wishes`` has one row per ``shard`` and ``source`` with the fractional
    number of blocks ``wish``. The shard gives out ``round(sum of wishes)``
    blocks. With ``S`` sources every source is sure of all but about
    ``wish * S / total`` of its blocks, so only those few contested blocks
    are compared, never all blocks.

    A column ``shift`` (between -0.5 and 0.5) moves the point from which a
    source's fraction of a block is rounded up, so that what it loses by
    rounding in one shard can come back in another.
    """
    wishes = wishes if "shift" in wishes.columns else wishes.withColumn("shift", F.lit(0.0))
    shard = Window.partitionBy("shard")
    spread = F.count("*").over(shard)
    per_block = F.col("wish") / F.col("total")
    sure = F.greatest(F.lit(0), F.ceil(per_block * (F.col("blocks") - spread) - 1))
    possible = F.greatest(F.col("sure"), F.floor(per_block * (F.col("blocks") + spread) + 1)) + 1
    bounded = (
        wishes.withColumn("total", F.sum("wish").over(shard)).where("total > 0")
        .withColumn("blocks", F.round("total").cast("long"))
        .withColumn("sure", sure.cast("long")).withColumn("possible", possible.cast("long"))
        .withColumn("open", F.col("blocks") - F.sum("sure").over(shard))
    )
    bids = bounded.withColumn("block", F.explode(F.sequence(F.col("sure") + 1, F.col("possible"))))
    best = Window.partitionBy("shard").orderBy(F.desc("bid"), F.xxhash64("shard", "source"), F.col("source").asc_nulls_last(), "block")
    won = (
        bids.withColumn("bid", F.col("wish") / (2 * (F.col("block") + F.col("shift")) - 1))
        .withColumn("won", (F.row_number().over(best) <= F.col("open")) & (F.col("bid") > 0))
    )
    return won.groupBy("shard", "source").agg((F.max("sure") + F.sum(F.col("won").cast("long"))).alias("quota"))


def _times(block: Column, seed: int) -> Column:
    """How often the mix takes a block: the quota goes round all blocks, and a
    seeded permutation says which blocks have one more turn."""
    multipliers = F.filter(F.array(*[F.lit(p) for p in PRIMES]), lambda p: F.col("blocks") % p != 0)
    pick = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.lit(3)).cast("int") + 1
    start = F.pmod(F.xxhash64("shard", "source", F.lit(seed)), F.col("blocks"))
    turn = (block * F.element_at(multipliers, pick) + start) % F.col("blocks")
    return F.floor(F.col("quota") / F.col("blocks")) + (turn < F.col("quota") % F.col("blocks")).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 128, shard_rows: int = 5_000, seed: int = 17) -> DataFrame:
    """What a mix of the documents takes from each of them.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted from its source), ``taken``
    (words taken, repeats counted; blocks may begin or end inside a document)
    and ``copies`` (turns of the block that holds its first word, for mixes
    that keep documents whole).

    A null source is a source of its own and comes last; a null or empty text
    has no words and gives none; repeated rows count as documents of their
    own; the same rows and seed always give the same mix. Only ids, sources
    and sizes are shuffled, and a source's documents are spread over all
    shards of about ``shard_rows`` documents, so a dominant source is no
    larger in any task than its share of one shard.
    """
    sizes = saved(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    shards = max(1, -(-sizes.count() // shard_rows))
    dealt = sizes.withColumn("place", F.xxhash64("doc_id", "size", F.lit(seed)))
    dealt = dealt.withColumn("shard", F.pmod(F.shiftright("place", 20), F.lit(shards)))
    stock = dealt.groupBy("shard", "source").agg(F.sum("size").alias("words"))
    targets = source_targets(stock.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_repeats)
    shelf = (
        stock.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("words") / block_words)).cast("long"))
        .withColumn("wish", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("blocks"))
                    .otherwise(0.0))
    )
    shelf = saved(shelf, "mix-shelf")
    # The fraction of a block that a source is owed from earlier shards counts in the next one. There is one row
    # for each shard and source here, whatever the number of documents.
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    owed = F.coalesce(F.sum("wish").over(earlier), F.lit(0.0)) + F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    whole = F.col("wish") == F.round("wish")  # nothing to round, such as where a source gives all it may
    shift = F.when(whole, 0.0).otherwise(F.greatest(0.5 - F.pmod(owed, F.lit(1.0)), F.lit(-0.499999)))
    quotas = block_quotas(shelf.select("shard", "source", "wish", shift.alias("shift"))).select(
        F.col("shard").alias("in_shard"), F.col("source").alias("name"), "quota")
    plan = (
        shelf.join(quotas, (F.col("shard") == F.col("in_shard")) & F.col("source").eqNullSafe(F.col("name")), "left")
        .select(F.col("shard").alias("in_shard"), F.col("source").alias("name"), "words", "blocks", "source_size",
                "target", F.least(F.coalesce("quota", F.lit(0)), F.col("blocks") * max_repeats).alias("quota"))
    )
    line = Window.partitionBy("shard", "source").orderBy("place", "doc_id", "size")
    laid = dealt.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    placed = laid.join(plan, (F.col("shard") == F.col("in_shard")) & F.col("source").eqNullSafe(F.col("name")))

    def block_of(word: Column) -> Column:
        """The block holding a word: block ``b`` starts at word ``b * words / blocks``, rounded down."""
        return F.least(F.expr("blocks - 1"), F.call_function("div", (word + 1) * F.col("blocks") - 1,
                                                              F.greatest("words", F.lit(1))))

    def cut(block: Column) -> Column:
        return F.call_function("div", block * F.col("words"), F.col("blocks"))

    start = F.col("end") - F.col("size")
    pieces = F.transform(
        F.sequence(block_of(start), block_of(F.greatest(start, F.col("end") - 1))),
        lambda b: (F.least("end", cut(b + 1)) - F.greatest(start, cut(b))) * _times(b, seed))
    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.aggregate(pieces, F.lit(0).cast("long"), lambda a, b: a + b))
        .otherwise(F.lit(0).cast("long")).alias("taken"),
        _times(block_of(start), seed).alias("copies"),
    )


def mixed_documents(docs: DataFrame, **mix) -> DataFrame:
    """The documents of a mix, whole: each row as often as ``copies`` says.

    Takes the parameters of :func:`mix_sources`. Documents without an id
    cannot be told apart and pass once.
    """
    copies = mix_sources(docs, **mix).groupBy(F.col("doc_id").alias("mix_id")).agg(F.min("copies").alias("mix_copies"))
    turns = F.coalesce("mix_copies", F.lit(1))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return (
        whole.join(copies, F.col("doc.doc_id") == F.col("mix_id"), "left").where(turns > 0)
        .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), turns.cast("long"))).alias("turn")).select("doc.*")
    )


def mix_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix at weights 3, 1, 2 and 150% of all words takes from each document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
