"""Which movies the same clients look up."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

# A client's movies are paired in blocks of about this many.
MOVIES_PER_BLOCK = 1000
# Pairs of movies that one task counts, at about 100 bytes each.
PAIRS_PER_TASK = 1 << 20


def shared_viewers(views: DataFrame, block_movies: int = MOVIES_PER_BLOCK, task_pairs: int = PAIRS_PER_TASK) -> DataFrame:
    """For movies ``a`` < ``b``: ``shared``, the clients that viewed both.

    ``views`` has distinct ``client`` and ``movie_id``. A client with very many
    movies is cut into blocks, and each pair of blocks is joined apart from the
    others, so that no client fills a task. The number of tasks follows the
    number of pairs, which may grow with the square of the views.
    """
    movies = views.groupBy("client").agg(F.count("*").alias("movies"))
    pairs = movies.agg(F.sum(F.col("movies").cast("double") * (F.col("movies") - 1) / 2)).first()[0] or 0
    tasks = math.ceil(pairs / task_pairs) or 1
    blocks = movies.select("client", F.ceil(F.col("movies") / block_movies).cast("int").alias("blocks"))
    dealt = views.join(blocks, "client").withColumn("block", F.pmod(F.xxhash64("movie_id"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("client", F.col("movie_id").alias("a"), F.col("block").alias("i"), every.alias("j"))
    right = dealt.select("client", F.col("movie_id").alias("b"), every.alias("i"), F.col("block").alias("j"))
    left, right = (side.repartition(tasks, "client", "i", "j") for side in (left, right))
    both = left.join(right, ["client", "i", "j"]).where("a < b").select("a", "b")
    return both.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count("*").alias("shared"))


def viewer_sets(views: DataFrame, least_clients: int) -> DataFrame:
    """Each movie with at least ``least_clients``, their number ``clients``, and ``first_id``, the smallest id with the same clients.

    ``views`` has distinct ``client`` and ``movie_id``. Sets of clients are told
    apart by their size and 128 bits of hashes, so that none is held in one row.
    """
    same = ["clients", "hash", "other_hash"]
    sets = views.groupBy("movie_id").agg(
        F.count("*").alias("clients"), F.bit_xor(F.xxhash64("client")).alias("hash"),
        F.bit_xor(F.xxhash64(F.lit(1), "client")).alias("other_hash")).where(F.col("clients") >= least_clients)
    return sets.join(sets.groupBy(*same).agg(F.min("movie_id").alias("first_id")), same).select("movie_id", "clients", "first_id")


def also_viewed(views: DataFrame, most: int = 5, least_shared: int = 2, block_movies: int = MOVIES_PER_BLOCK) -> DataFrame:
    """For each movie the ``most`` others that share the greatest part of its viewers.

    ``views`` has ``client`` and ``movie_id``; repeats and nulls count nothing.
    The score is the cosine between both movies' sets of clients, rounded to 6
    decimals; ties go to more shared clients, then to the smaller id. Others
    that share fewer than ``least_shared`` clients are chance and left out.

    Movies with the same clients have the same scores. Only the first of them is
    paired, and movies with fewer than ``least_shared`` clients not at all.
    """
    checkpoint_root(views.sparkSession)
    views = views.where("client is not null and movie_id is not null").select("client", "movie_id").distinct().checkpoint(eager=True)
    movies = viewer_sets(views, least_shared).checkpoint(eager=True)
    firsts = movies.where("movie_id = first_id").select("first_id", "clients")
    paired = views.join(firsts.select(F.col("first_id").alias("movie_id")), "movie_id").checkpoint(eager=True)
    pairs = shared_viewers(paired, block_movies).where(F.col("shared") >= least_shared)
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("first_id"), F.col("b").alias("other_first"), "shared"),
                                         F.struct(F.col("b").alias("first_id"), F.col("a").alias("other_first"), "shared"))))
    within = firsts.select("first_id", F.col("first_id").alias("other_first"), F.col("clients").alias("shared"))
    scored = both.unionByName(within).join(firsts, "first_id").join(firsts.toDF("other_first", "others"), "other_first").withColumn(
        "score", F.round(F.col("shared") / F.sqrt(F.col("clients").cast("double") * F.col("others")), 6))

    def best(rows: DataFrame, key: str, n: int, *order) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= n)

    # One more than asked for, since a movie is among those with its own clients.
    score = [F.desc("score"), F.desc("shared")]
    sets = best(scored, "first_id", most + 1, *score, "other_first").select("first_id", "other_first", "shared", "score")
    listed = best(movies, "first_id", most + 1, "movie_id").select(F.col("first_id").alias("other_first"), F.col("movie_id").alias("other_id"))
    others = best(sets.join(listed, "other_first"), "first_id", most + 1, *score, "other_id").drop("other_first", "rank")
    ranked = best(movies.join(others, "first_id").where("movie_id != other_id"), "movie_id", most, *score, "other_id")
    return ranked.select("movie_id", F.col("rank").cast("int"), "other_id", "shared", "score")


def rising_movies(lookups: DataFrame, most: int = 10) -> DataFrame:
    """For each ``week`` the ``most`` movies whose lookups rose most over the week before.

    ``lookups`` holds one row per ``week`` (its Monday) and ``movie_id``. Only
    movies that rose are listed; ties go to more lookups, then to the smaller id.
    """
    days = F.datediff("week", F.lit("1970-01-05").cast("date"))
    week_before = Window.partitionBy("movie_id").orderBy("day").rangeBetween(-7, -7)
    chart = Window.partitionBy("week").orderBy(F.desc("rise"), F.desc("lookups"), "movie_id")
    return (
        lookups.withColumn("day", days)
        .withColumn("rise", F.col("lookups") - F.coalesce(F.sum("lookups").over(week_before), F.lit(0)))
        .where("rise > 0").withColumn("rank", F.row_number().over(chart)).where(F.col("rank") <= most)
        .select("week", "rank", "movie_id", "lookups", "rise")
    )
