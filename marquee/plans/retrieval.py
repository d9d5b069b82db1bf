"""Retrieval jobs: chat history, movie documents and vectors, nearest
neighbours, sources, citations and prompts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.encoder import ENCODER_NAME
from marquee.operators import approx_neighbours, conversation, documents, neighbours, prompts
from marquee.operators.latent import fit_latent_encoder
from marquee.operators.retrieve import CITED_SOURCES, SOURCE_FIELDS, retrieve
from marquee.operators.retrieve import source_citations as cite
from marquee.operators.catalog import lower_columns
from marquee.operators.titles import comparable, longest_title, titles_in_texts, titles_standing_in_texts
from marquee.session import checkpoint_root, work_path
from marquee.sources import vectors as vector_store
from marquee.sources import warehouse
from marquee.sources.tables import read_table

log = logging.getLogger(__name__)


def chat_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``chat_turns`` table."""
    return read_table(spark, tables_dir, "chat_turns")


def catalog_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``catalog_movies`` table."""
    return lower_columns(read_table(spark, tables_dir, "catalog_movies"))


def chat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat question with the answered pairs of its session since the last reset."""
    return conversation.chat_history(chat_turns(spark, tables_dir))


def embed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat question with its lexical vector."""
    return documents.embed_text(conversation.questions(chat_turns(spark, tables_dir)), "question")


def movie_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One five-line document with metadata per distinct warehouse row."""
    return documents.movie_documents(catalog_movies(spark, tables_dir))


def embed_movie_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie document with its 64-dimension lexical vector."""
    docs = movie_documents(spark, tables_dir)
    return documents.embed_text(docs, "content").select("movie_id", "content", "embedding")


def semantic_embed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie document with a vector whose meaning is learnt from the catalogue's own texts."""
    docs = movie_documents(spark, tables_dir).select("movie_id", "content")
    return documents.embed_text(docs, "content", encoder=fit_latent_encoder(docs, "content"))


def movie_vectors(movies: DataFrame) -> DataFrame:
    """Documents, vectors and the encoder name: the rows of the vector table."""
    docs = documents.embed_text(documents.movie_documents(movies), "content")
    return docs.withColumn("encoder", F.lit(ENCODER_NAME)).select(*vector_store.VECTOR_COLUMNS)


def build_vectors(movies: DataFrame, path: str) -> DataFrame:
    """Full rebuild of the vector table at ``path``; returns it read back."""
    return vector_store.save_vectors(movie_vectors(movies), path)


def load_or_build(movies: DataFrame, path: str, encoder: str = ENCODER_NAME) -> DataFrame:
    """Reuse a complete table at ``path`` (however stale), else build and save it."""
    spark = movies.sparkSession
    if vector_store.is_complete(spark, path):
        return vector_store.load_vectors(spark, path, encoder)
    return build_vectors(movies, path)


def refresh_vectors(movies: DataFrame, table: str, encoder=None, encoder_name: str = ENCODER_NAME) -> DataFrame:
    """Bring the vector table up to date with ``movies``, encoding only new texts, each once.

    Vectors of texts that the table holds are taken over if they come from the
    same encoder; all else is today's, and documents of movies that are gone go
    too. ``reused`` tells the two kinds apart. The table changes in one step,
    when everything is encoded; an absent one is created. Returns the table.
    """
    spark = movies.sparkSession
    checkpoint_root(spark)
    docs = documents.movie_documents(movies).checkpoint(eager=True)
    contents = docs.select("content").distinct()
    known = spark.createDataFrame([], "content string, embedding array<float>")
    if spark.catalog.tableExists(table):
        saved = spark.table(table)
        known = saved.where(F.col("encoder") == encoder_name).groupBy("content").agg(F.any_value("embedding").alias("embedding"))
        removed = saved.select("content").distinct().join(contents, "content", "left_anti").count()
    else:
        removed = 0
    kept = known.join(contents, "content", "left_semi").withColumn("reused", F.lit(True))
    new = documents.embed_text(contents.join(known, "content", "left_anti"), "content", encoder=encoder)
    vectors = kept.unionByName(new.withColumn("reused", F.lit(False))).checkpoint(eager=True)
    counts = {r["reused"]: r["count"] for r in vectors.groupBy("reused").count().collect()}
    log.info("movie vectors: %d texts encoded, %d reused, %d removed", counts.get(False, 0), counts.get(True, 0), removed)
    rows = docs.join(vectors, "content").withColumn("encoder", F.lit(encoder_name))
    return warehouse.replace_rows(rows.select(*vector_store.VECTOR_COLUMNS, "reused"), table)


def build_movie_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and save the movie vector table from the warehouse table."""
    return build_vectors(catalog_movies(spark, tables_dir), work_path(spark, "movie_vectors"))


def load_or_build_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up: reuse the saved vector table if complete, otherwise build it."""
    return load_or_build(catalog_movies(spark, tables_dir), work_path(spark, "movie_vectors"))


def _question_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.embed_text(conversation.questions(chat_turns(spark, tables_dir)), "question")


def _document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = movie_vectors(catalog_movies(spark, tables_dir))
    return docs.select("movie_id", "content", "embedding", *[F.col("metadata")[f].alias(f) for f in SOURCE_FIELDS])


def ranked_sources(spark: SparkSession, tables_dir: str, k: int = neighbours.DEFAULT_K) -> DataFrame:
    """The k nearest documents of every question, with content and metadata fields."""
    questions = conversation.questions(chat_turns(spark, tables_dir))
    return retrieve(questions, movie_vectors(catalog_movies(spark, tables_dir)), k=k)


def knn_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every chat question, the five nearest movie documents by exact distance."""
    return ranked_sources(spark, tables_dir).select("conv_id", "turn", "rank", "movie_id", "distance")


def approx_knn_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every chat question, approximately the five nearest movie documents
    (inverted-file search over k-means cells), with exact distances."""
    found = approx_neighbours.approx_knn(
        _question_vectors(spark, tables_dir), ["conv_id", "turn"], _document_vectors(spark, tables_dir),
    )
    return found.select("conv_id", "turn", "rank", "movie_id", "distance")


def retrieve_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five ranked source documents with text and metadata, for every question."""
    return ranked_sources(spark, tables_dir).select(
        "conv_id", "turn", "rank", "movie_id", "distance", "content", *SOURCE_FIELDS
    )


def source_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three sources per question, numbered as shown beside an answer."""
    return cite(ranked_sources(spark, tables_dir), CITED_SOURCES)


def catalogue_titles(movies: DataFrame) -> DataFrame:
    """Each distinct ``title`` as compared with other texts, and ``movies``, its distinct ids."""
    return movies.select(comparable(F.col("title")).alias("title"), "movie_id").where("title != ''").groupBy("title").agg(
        F.count_distinct("movie_id").alias("movies"))


def with_source_ranks(named: DataFrame, sources: DataFrame, titles: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``title`` with the title's ``movies`` and its best ``rank`` among the question's sources."""
    ranks = sources.groupBy("conv_id", "turn", comparable(F.col("title")).alias("title")).agg(F.min("rank").alias("rank"))
    return named.join(titles, "title").join(ranks, ["conv_id", "turn", "title"], "left").select(
        "conv_id", "turn", "title", "movies", "rank")


def named_title_ranks(questions: DataFrame, sources: DataFrame, movies: DataFrame) -> DataFrame:
    """For each question that names a catalogue title, where that title stands among its sources.

    A question names the longest title in it. Returns ``conv_id``, ``turn``,
    ``title``, ``movies`` (distinct ids with that title) and ``rank`` (null
    when no source has it).
    """
    titles = catalogue_titles(movies)
    asked = questions.select("conv_id", "turn", F.lower("question").alias("text"))
    named = longest_title(titles_in_texts(titles.select("title"), asked.select("text").distinct()))
    return with_source_ranks(asked.join(named, "text"), sources, titles)


def answer_title_ranks(answers: DataFrame, sources: DataFrame, movies: DataFrame) -> DataFrame:
    """For each catalogue title that an answer names, where it stands among the question's sources.

    Titles count where they stand as words of their own and outside longer
    titles. The columns are those of ``named_title_ranks``.
    """
    titles = catalogue_titles(movies)
    given = answers.select("conv_id", "turn", F.lower("answer").alias("text"))
    named = titles_standing_in_texts(titles.select("title"), given.select("text").distinct())
    return with_source_ranks(given.join(named, "text"), sources, titles)


def share_outside_sources(answers: DataFrame, ranks: DataFrame) -> DataFrame:
    """``answers``, those ``naming`` a movie, and the share of all that name one ``outside`` their sources."""
    strays = ranks.groupBy("conv_id", "turn").agg(F.max(F.col("rank").isNull().cast("int")).alias("stray"))
    return answers.join(strays, ["conv_id", "turn"], "left").agg(
        F.count("*").alias("answers"), F.count("stray").alias("naming"), F.avg(F.coalesce("stray", F.lit(0))).alias("outside"))


def retrieval_quality(ranks: DataFrame) -> DataFrame:
    """Over questions that name a title: how many, the share found among the sources, and the mean reciprocal rank."""
    return ranks.agg(F.count("*").alias("questions"), F.avg(F.col("rank").isNotNull().cast("double")).alias("found"),
                     F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("mean_reciprocal_rank"))


def evaluate_retrieval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every chat question that names a title, its rank among the retrieved sources; logs the overall quality."""
    questions = conversation.questions(chat_turns(spark, tables_dir))
    ranks = named_title_ranks(questions, ranked_sources(spark, tables_dir), catalog_movies(spark, tables_dir)).checkpoint(eager=True)
    log.info("retrieval quality: %s", retrieval_quality(ranks).first())
    return ranks


def audit_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue title that a recorded answer names, and its rank among the question's sources; logs the share of
    answers that name a movie outside their sources."""
    given = conversation.answers(chat_turns(spark, tables_dir))
    ranks = answer_title_ranks(given, ranked_sources(spark, tables_dir), catalog_movies(spark, tables_dir)).checkpoint(eager=True)
    log.info("answers naming movies outside their sources: %s", share_outside_sources(given, ranks).first())
    return ranks


def answer_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer prompt of every chat question: context, history and question."""
    history = chat_history(spark, tables_dir)
    sources = ranked_sources(spark, tables_dir).select("conv_id", "turn", "rank", "content")
    return prompts.answer_prompts(history, sources)


def summary_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One movie-summary prompt per distinct warehouse row."""
    return prompts.summary_prompts(catalog_movies(spark, tables_dir))
