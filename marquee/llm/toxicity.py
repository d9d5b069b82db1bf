"""Severity of toxic language by cumulative-link ordinal regression.

The chance that a text's severity exceeds grade ``k`` is a logistic function of
``w . x - threshold[k]``: all grades share the weights ``w`` of the text's words
and differ only in their thresholds. The severity reported is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.hashing import word_hashes
from marquee.llm.labelled import collect_features, labelled_sample, unlabelled_sample
from marquee.sources.tables import read_table

SLOT_BITS = 22
# Insults are often inflected or built on, so words also count by their first bytes.
BEGINNINGS = (4, 5, 6, 7, 8)
GRADES = 3


def text_words(text: str) -> np.ndarray:
    """Slots of the text's distinct words and word beginnings, lower-cased and without punctuation."""
    slots = (word_hashes(text.lower(), beginnings=BEGINNINGS) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return np.unique(slots)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SeverityModel:
    """Word weights shared by all grades, and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: pd.Series) -> np.ndarray:
        """Expected grade of each text, from 0 (harmless) to the number of thresholds."""
        levels = np.array([self.weights[text_words(t or "")].sum(dtype=float) for t in texts], float)
        return sigmoid(levels[:, None] - self.thresholds).sum(1)


def telling_words(rows: list[np.ndarray], toxic: np.ndarray, ratio: float = 20.0) -> np.ndarray:
    """Slots that toxic texts hold ``ratio`` times as often as harmless texts do.

    Two toxic texts must hold them (one, if there is only one): most words of a
    single text tell nothing, and would take weight from those that do.
    """
    size = 1 << SLOT_BITS
    held = [np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == side] or [np.zeros(0, int)]),
                        minlength=size) for side in (True, False)]
    return (held[0] >= min(2, toxic.sum())) & (held[0] / toxic.sum() > ratio * (held[1] + 0.5) / (~toxic).sum())


def words_in_company(rows: list[np.ndarray], toxic: np.ndarray, others: list[np.ndarray], starts: int = 30,
                     ratios: tuple[float, ...] = (10.0, 20.0, 20.0)) -> np.ndarray:
    """Slots of telling words found with the help of ``others``, texts without a label.

    A few labels cannot tell an insult from any other rare word, but insults keep
    company. From each of the likeliest words, the texts that hold it are taken for
    toxic too, the words those hold far more often than the rest take its place, and so on.
    Of the sets of words that this ends in, the one that fits the labels best counts.
    None does if :func:`telling_words`, which needs labels only, fits them as well.
    """
    found, alone = np.zeros(1 << SLOT_BITS, bool), telling_words(rows, toxic)
    if not others:
        return found
    held = np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t]), minlength=1 << SLOT_BITS)
    texts, marked = [r[held[r] >= 2] for r in rows + others], np.concatenate((toxic, np.zeros(len(others), bool)))
    columns, places = np.concatenate(texts), np.zeros(1 << SLOT_BITS, np.int32)
    names = np.flatnonzero(np.bincount(columns, minlength=1 << SLOT_BITS))
    places[names] = np.arange(len(names))
    columns, owners = places[columns], np.repeat(np.arange(len(texts), dtype=np.int32), [len(r) for r in texts])
    free = np.arange(len(texts)) >= len(rows)
    total, held = np.bincount(columns, minlength=len(names)), held[names]
    share, usual = np.minimum(held / toxic.sum(), 1 - 1e-9), (total + 1) / (len(texts) + 2)
    surprise = held * np.log(share / usual) + (toxic.sum() - held) * np.log((1 - share) / (1 - usual))
    likely = np.flatnonzero((share > usual) & (total >= 2 * held))
    hit = np.array([alone[r].any() for r in rows])
    best = hit[toxic].mean() - hit[~toxic].mean()
    for start in likely[np.argsort(-surprise[likely], kind="stable")[:starts]]:
        words = np.arange(len(names)) == start
        for ratio in ratios:
            taken = marked | (free & np.isin(np.arange(len(texts)), owners[words[columns]]))
            inside = np.bincount(columns[taken[owners]], minlength=len(names))
            words = (inside >= 0.12 * taken.sum()) & (
                inside / taken.sum() > ratio * (total - inside + 0.5) / max(1, len(texts) - taken.sum()))
        hit = np.isin(np.arange(len(texts)), owners[words[columns]])
        fit = hit[marked].mean() - 2 * hit[~marked].mean() - hit[~marked & ~free].mean()
        if fit > best:
            best, found = fit, np.isin(np.arange(1 << SLOT_BITS), names[words])
    return found


def severity_grades(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades to learn from labels that only say toxic or not.

    Harmless texts have grade 0. Toxic texts are cut into equal thirds by how
    many different telling words they hold. ``rows`` holds telling words only.
    """
    found = np.array([len(r) for r in rows])
    cuts = np.quantile(found[toxic], [k / GRADES for k in range(1, GRADES)])
    return np.where(toxic, 1 + (found[:, None] > cuts).sum(1), 0)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, penalty: float = 1e-4, rounds: int = 500) -> SeverityModel:
    """Penalised maximum likelihood by accelerated gradient steps on word weights and thresholds."""
    size, n = 1 << SLOT_BITS, len(rows)
    names, columns = np.unique(np.concatenate(rows), return_inverse=True)
    owners = np.repeat(np.arange(n), [len(r) for r in rows])
    above = grades[:, None] > np.arange(GRADES)
    reach = np.ones(len(names))
    for _ in range(20):  # the largest curvature, which bounds the step
        reach = np.bincount(columns, np.bincount(owners, reach[columns], n)[owners], len(names)) / n
        curve = np.linalg.norm(reach)
        reach = reach / curve
    step = 1 / (GRADES / 4 * (curve + 1) + penalty)
    weights = look = np.zeros(len(names))
    thresholds = hold = np.log((1 - above.mean(0) + 1 / n) / (above.mean(0) + 1 / n))
    for k in range(rounds):
        wrong = (sigmoid(np.bincount(owners, look[columns], n)[:, None] - hold) - above) / n
        new = look - step * (np.bincount(columns, wrong.sum(1)[owners], len(names)) + penalty * look)
        bars = np.maximum.accumulate(hold + step * wrong.sum(0))
        look, weights = new + k / (k + 3) * (new - weights), new
        hold, thresholds = bars + k / (k + 3) * (bars - thresholds), bars
    full = np.zeros(size, np.float32)
    full[names] = weights
    return SeverityModel(full, thresholds)


def fit_texts(rows: list[np.ndarray], toxic: np.ndarray, others: list[np.ndarray]) -> SeverityModel:
    """Fit on the words of labelled texts and of ``others``, which have no label.

    The others serve only where they help to find the telling words; those that hold one then count as toxic.
    """
    harmless = SeverityModel(np.zeros(1 << SLOT_BITS, np.float32), np.full(GRADES, 30.0))
    if not toxic.any() or toxic.all():
        return harmless
    telling = words_in_company(rows, toxic, others)
    if telling.any():
        rows, toxic = rows + others, np.concatenate((toxic, [telling[r].any() for r in others]))
    else:
        telling = telling_words(rows, toxic)
    if not telling.any():
        return harmless
    rows = [r[telling[r]] for r in rows]
    return fit_ordinal(rows, severity_grades(rows, toxic))


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> SeverityModel:
    """Fit on at most ``sample_rows`` labelled documents (``labels.toxic``) and as many that have no label.

    With no labels, or labels of one kind only, every text counts as harmless.
    """
    rows, marks = collect_features(labelled_sample(docs, labels, "toxic", sample_rows), text_words)
    others = collect_features(unlabelled_sample(docs, labels, "toxic", sample_rows), text_words)[0] if len(rows) else []
    return fit_texts(rows, marks > 0, others)


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (expected grade, 0 to 3), ``grade`` (nearest whole grade) and ``toxic``.

    As labels say only toxic or not, grades stand for how many different insults a text holds.

    Whole texts are scored where they are; null and empty texts are harmless.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def severity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(sent.value.severity(batch))

    return (
        docs.withColumn("severity", F.when(F.length(F.coalesce("text", F.lit(""))) > 0, severity("text")).otherwise(0.0))
        .withColumn("grade", F.round("severity").cast("int")).withColumn("toxic", F.col("severity") >= 0.5)
    )


def grade_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's severity of toxic language, learnt from ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return with_severity(docs, model).select("doc_id", "severity", "grade", "toxic")
