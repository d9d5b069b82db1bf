"""Finding benchmark passages in training texts by a prefix-filtered set join.

A benchmark item is cut into windows of ten words, a window into shingles of
neighbouring words. A text that holds a window holds all its shingles, so it is
enough to look for the one that is rarest in the corpus. Where that one occurs, its
position says where the window would begin; windows that would not fit are dropped
and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import probably_among, saved, whole_text
from marquee.sources.tables import read_table

# Words are runs of ASCII letters and digits and of any non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str | Column = "text") -> Column:
    """The text's words with A-Z in lower case; none for a null text."""
    return F.array_remove(F.split(F.translate(whole_text(text), UPPER, LOWER), SEPARATORS), "")


def _shingles(words: str, width: int) -> Column:
    """A hash of every ``width`` neighbouring words, in order."""
    last = F.size(words) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(width))))


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id`` and ``words`` of every window; an item shorter than a window is one as a whole."""
    items = benchmark.select("item_id", words_of().alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - window, F.lit(0)))
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i + 1, F.lit(window)))).alias("words"))


def shingle_places(docs: DataFrame, shingles: DataFrame, width: int) -> DataFrame:
    """Where the documents hold one of the ``shingles``: ``key``, ``n_words``, ``place`` and ``name``.

    The shingles of a benchmark are few, so Spark sends them to the tasks that
    read the texts; should they outgrow its limit, it joins by shuffle.
    """
    placed = docs.select("key", words_of().alias("words")).select(
        "key", F.size("words").alias("n_words"), F.posexplode(_shingles("words", width)).alias("place", "name"))
    return placed.join(shingles, "name", "left_semi")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 5) -> DataFrame:
    """How many words of each document lie in windows of benchmark items, and of which items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside an occurrence of a window), ``item_ids`` (as
    strings, sorted) and ``contaminated``.

    Null and empty texts have no words. Equal rows have equal results. An item
    without an id marks words but is not listed; items that share an id are one
    item. With an empty benchmark nothing is hit.

    Texts are never shuffled but for those that hold a candidate. A passage that
    many documents and items share is counted with partial sums, and its items
    are listed once for all documents with the same windows.
    """
    keyed = docs.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    of_items = saved(item_windows(benchmark, window), "item-windows")
    windows = saved(of_items.select("words").distinct().withColumn("window_id", F.monotonically_increasing_id()), "windows")
    width = F.least(F.size("words"), F.lit(shingle))
    parts = windows.select("window_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("offset"),
                           width.alias("width"))
    parts = saved(parts.select("window_id", "offset", "width", F.xxhash64(F.slice("words", F.col("offset") + 1, F.col("width")))
                               .alias("name")), "window-shingles")
    # At most ``shingle`` different widths: only items shorter than a shingle add others.
    places = None
    for row in parts.select("width").distinct().orderBy("width").collect():
        names = parts.where(F.col("width") == row["width"]).select("name").distinct()
        more = shingle_places(keyed, names, row["width"])
        places = more if places is None else places.unionByName(more)
    if places is None:
        return keyed.select("doc_id", F.regexp_count(whole_text(), F.lit(WORDS)).cast("long").alias("n_words"),
                            F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"),
                            F.lit(False).alias("contaminated"))
    places = saved(places, "shingle-places")
    counts = places.groupBy("name").agg(F.count("*").alias("count"))
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "name", "offset")
    rarest = parts.join(counts, "name", "left").groupBy("window_id").agg(F.min(rarity).alias("r")).where("r.count > 0")
    asked = rarest.join(windows, "window_id").select("r.name", "r.offset", "window_id", F.col("words").alias("wanted"))
    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.size("wanted") <= F.col("n_words"))
    candidates = saved(
        places.join(asked, "name").where(fits).groupBy("key").agg(
            F.collect_set(F.struct(start.alias("start"), "window_id", "wanted")).alias("asks")), "window-candidates")
    read = probably_among(keyed, "key", candidates).join(candidates, "key").select("key", "asks", words_of().alias("words"))
    # Handed over as an array, the words are cut out once for all windows of a text.
    right = F.transform(F.array("words"), lambda words: F.filter(
        "asks", lambda a: F.slice(words, a["start"] + 1, F.size(a["wanted"])) == a["wanted"]))
    found = read.select("key", right[0].alias("found"))
    covered = F.flatten(F.transform("found", lambda a: F.sequence(a["start"], a["start"] + F.size(a["wanted"]) - 1)))
    hits = saved(found.select("key", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                              F.array_sort(F.array_distinct("found.window_id")).alias("window_ids"))
                 .dropDuplicates(["key"]), "benchmark-hits").where("n_hit > 0")
    named = of_items.join(windows, "words").select("window_id", F.col("item_id").cast("string").alias("item_id")).distinct()
    listed = (
        hits.select("window_ids").distinct().select("window_ids", F.explode("window_ids").alias("window_id"))
        .join(named, "window_id").groupBy("window_ids").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    hits = hits.join(listed, "window_ids").drop("window_ids")
    counted = keyed.select("doc_id", "key", F.regexp_count(whole_text(), F.lit(WORDS)).cast("long").alias("n_words"))
    return counted.join(hits, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"))


def mark_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in ``benchmark``, with a digest of the items it holds."""
    found = contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
