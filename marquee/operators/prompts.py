"""Prompt assembly for answering chat questions and summarising movies.

The templates are our own wording. Slot values are inserted verbatim and
each exactly once, so equal slot values always give equal prompts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import iso_date, number_or_unknown, overview_text, text_or_unknown

# Answer prompt: fixed text around three slots, in this order:
# retrieved context, chat history, question.
ANSWER_PREAMBLE = (
    "You are a movie assistant answering from a catalogue of movies.\n"
    "Each movie lists its title, overview, release date, rating out of 10 with a label "
    "(Excellent, Good, Average or Poor) and popularity with a tier (High, Medium or Low).\n"
    "Use only the movies below; say so when they do not hold the answer.\n\n"
    "Movies:\n"
)
ANSWER_BEFORE_HISTORY = "\n\nConversation so far:\n"
ANSWER_BEFORE_QUESTION = "\n\nQuestion: "
ANSWER_CLOSING = "\n\nAnswer:"

# Summary prompt: fixed text around seven slots.
SUMMARY_PARTS = [
    "Someone is choosing a film for tonight. In at most three sentences, tell them what \"",
    "\" is like. It opened on ",
    ". Audiences call it ",
    " with a score of ",
    ", and interest in it is ",
    " at an index of ",
    ". This is the plot to draw on:\n",
    "\nLeave out the ending.",
]

CONTEXT_SEPARATOR = "\n\n"


def answer_prompts(history: DataFrame, sources: DataFrame) -> DataFrame:
    """One prompt per question of ``history`` from its ranked ``sources``.

    ``history``: ``conv_id, turn, question, history``; ``sources``:
    ``conv_id, turn, rank, content``. Context is the sources' contents in rank
    order separated by a blank line; ``sources`` counts them. Each question
    holds at most k sources, so the per-question list is bounded.
    """
    context = sources.groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_list(F.struct("rank", "content"))).alias("_docs")
    )
    joined = history.join(context, on=["conv_id", "turn"], how="left")
    docs = F.coalesce(F.col("_docs"), F.array())
    context_text = F.array_join(F.transform(docs, lambda d: d["content"]), CONTEXT_SEPARATOR)
    prompt = F.concat(
        F.lit(ANSWER_PREAMBLE), context_text,
        F.lit(ANSWER_BEFORE_HISTORY), F.col("history"),
        F.lit(ANSWER_BEFORE_QUESTION), F.col("question"),
        F.lit(ANSWER_CLOSING),
    )
    return joined.select("conv_id", F.col("turn").cast("int"), prompt.alias("prompt"),
                         F.size(docs).cast("int").alias("sources"))


def summary_prompts(movies: DataFrame) -> DataFrame:
    """One summary prompt per distinct warehouse row."""
    distinct = movies.select(
        "movie_id", "title", "overview", "release_date", "popularity", "rating",
        "rating_count", "popularity_tier", "rating_label",
    ).distinct()
    slots = [
        text_or_unknown(F.col("title")),
        text_or_unknown(iso_date(F.col("release_date"))),
        text_or_unknown(F.col("rating_label")),
        number_or_unknown(F.col("rating")),
        text_or_unknown(F.col("popularity_tier")),
        number_or_unknown(F.col("popularity")),
        overview_text(F.col("overview")),
    ]
    pieces = []
    for part, slot in zip(SUMMARY_PARTS, slots):
        pieces += [F.lit(part), slot]
    pieces.append(F.lit(SUMMARY_PARTS[-1]))
    return distinct.select(F.col("movie_id").cast("int"), F.concat(*pieces).alias("prompt"))
