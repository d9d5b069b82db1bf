"""Chat sessions: questions, their answers and the history each one sees.

A session is ``conv_id``; turns are ordered by ``turn``. System turns are
ignored. A user turn whose text, lower-cased, is exactly ``reset`` clears the
history; any other user turn with text is a question, answered by the next
turn when that turn is the assistant's. Each question sees the answered
questions of its session since the last reset, as ``Human:``/``Assistant:``
pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESET_COMMAND = "reset"


def _session_turns(turns: DataFrame) -> DataFrame:
    """Distinct non-system turns with ``is_reset``, ``is_question``, ``answer`` and ``epoch``.

    Copies of a turn share ``(conv_id, turn)``, so one is kept per key.
    """
    w = Window.partitionBy("conv_id").orderBy("turn")
    kept = turns.where(F.col("role") != "system").dropDuplicates(["conv_id", "turn"])
    is_user = F.col("role") == "user"
    is_reset = is_user & (F.lower(F.col("text")) == F.lit(RESET_COMMAND))
    return (
        kept.select("conv_id", "turn", "role", "text")
        .withColumn("is_reset", F.coalesce(is_reset, F.lit(False)))
        .withColumn("is_question", is_user & F.col("text").isNotNull() & ~F.col("is_reset"))
        .withColumn(
            "answer",
            F.when(F.lead("role").over(w) == "assistant", F.lead("text").over(w)),
        )
        .withColumn("epoch", F.sum(F.col("is_reset").cast("int")).over(w))
    )


def questions(turns: DataFrame) -> DataFrame:
    """Every question: ``(conv_id, turn, question)``."""
    return _session_turns(turns).where("is_question").select(
        "conv_id", F.col("turn").cast("int"), F.col("text").alias("question")
    )


def answers(turns: DataFrame) -> DataFrame:
    """Every question that has an answer with text: ``(conv_id, turn, answer)``, with the question's turn."""
    return _session_turns(turns).where("is_question AND answer IS NOT NULL").select(
        "conv_id", F.col("turn").cast("int"), "answer"
    )


def chat_history(turns: DataFrame) -> DataFrame:
    """For every question, the earlier answered pairs since the last reset.

    ``history`` joins ``Human: {question}\\nAssistant: {answer}`` pairs with a
    newline (empty when none); ``pairs`` counts them. The running frame is
    per (session, reset epoch), so a reset also starts a fresh window
    partition.
    """
    qs = _session_turns(turns).where("is_question")
    pair = F.when(
        F.col("answer").isNotNull(),
        F.concat(F.lit("Human: "), F.col("text"), F.lit("\nAssistant: "), F.col("answer")),
    )
    earlier = (
        Window.partitionBy("conv_id", "epoch").orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    listed = qs.withColumn("_pairs", F.collect_list(pair).over(earlier))
    return listed.select(
        "conv_id",
        F.col("turn").cast("int"),
        F.col("text").alias("question"),
        F.array_join("_pairs", "\n").alias("history"),
        F.size("_pairs").cast("int").alias("pairs"),
    )
