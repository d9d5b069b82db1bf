"""Text quality by naive Bayes support vectors.

Each text is the set of its n-grams. Indicators are scaled by the log ratio of
how often good and bad texts hold the n-gram, and a linear hinge-loss model over
the scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import free_name
from marquee.llm.hashing import NOT_BLANK, distinct, mixed, word_hashes
from marquee.llm.labelled import collect_features, held_out, labelled_sample
from marquee.sources.tables import read_table

SLOT_BITS = 18
GRAM_BYTES = (3, 5)


def text_grams(text: str, seen: np.ndarray | None = None) -> np.ndarray:
    """Slots of the text's distinct n-grams.

    These are runs of 3 and of 5 bytes, and runs of 6 words told only by whether
    each is new, repeats the word before it, or repeats one of the three before that.
    """
    seen = np.zeros(1 << SLOT_BITS, np.int32) if seen is None else seen
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    found = []
    for n in GRAM_BYTES:
        grams = np.full(max(0, len(data) - n + 1), n, np.uint64)
        for k in range(n):
            grams = (grams << np.uint64(8)) | data[k : k + len(grams)]
        found.append(grams)
    words = word_hashes(text, NOT_BLANK)
    if len(words) > 10:
        marks = np.zeros(len(words), np.uint64)
        for back in (4, 3, 2, 1):
            marks[back:][words[back:] == words[:-back]] = 1 + (back > 1)
        grams = np.zeros(len(words) - 5, np.uint64)
        for k in range(6):
            grams = grams * np.uint64(3) + marks[k : k + len(grams)]
        found.append(grams)
    return distinct((mixed(np.concatenate(found)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), seen)


@dataclass
class QualityModel:
    """Weights of the n-gram slots, and the curve from margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """The probability that each text is good."""
        seen = np.zeros(1 << SLOT_BITS, np.int32)
        margins = np.array([self.margin(text_grams(t or "", seen)) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum(dtype=float)) / max(1.0, len(grams)) ** 0.5 + self.bias


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much more often good texts hold each slot than bad ones, as a smoothed log ratio.

    Each row holds distinct slots.
    """
    counts = {side: np.ones(1 << SLOT_BITS) for side in (True, False)}
    for slots, side in zip(rows, good):
        counts[bool(side)][slots] += 1
    return np.log(counts[True] / counts[True].sum()) - np.log(counts[False] / counts[False].sum())


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, good: np.ndarray, cost: float = 1.0, rounds: int = 12,
              seed: int = 5) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the squared hinge loss.

    Row ``i`` has the values ``scale[slots] / sqrt(len(slots))`` and a constant
    1 for the bias. Each step solves for one row's dual variable and keeps the
    weights in step with it. Values are worked out when a row's turn comes:
    those of all rows would take more memory than the slots.
    """
    def values(slots: np.ndarray) -> np.ndarray:
        return scale[slots] / max(1.0, len(slots)) ** 0.5

    signs = np.where(good, 1.0, -1.0)
    ridge = 0.5 / (cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9)))
    curve = np.array([v @ v + 1.0 for v in map(values, rows)]) + ridge
    duals, weights, bias = np.zeros(len(rows)), np.zeros(len(scale)), 0.0
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            row = values(rows[i])
            slack = signs[i] * (weights[rows[i]] @ row + bias) - 1 + ridge[i] * duals[i]
            new = max(0.0, duals[i] - slack / curve[i])
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[rows[i]] += step * row
                bias += step
                duals[i] = new
    return weights * scale, bias


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the margins, by Newton's method."""
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, at = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - wanted) + 1e-3 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        at = np.clip(at, [0.1, -20], [50, 20])
    return float(at[0]), float(at[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents (``labels.quality`` 1 is good).

    A fifth of the sample sets the curve from margins to probabilities. With
    no labels, or labels of one kind only, every text scores that kind's share.
    """
    rows, marks = collect_features(labelled_sample(docs, labels, "quality", sample_rows), text_grams)
    good = marks > 0
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(rows) + 2)
        return QualityModel(np.zeros(1 << SLOT_BITS, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    apart = np.arange(len(rows)) % 5 == 0
    if good[apart].all() or not good[apart].any():
        apart = np.ones(len(rows), bool)
    fitted = np.ones(len(rows), bool) if apart.all() else ~apart
    part = [r for r, use in zip(rows, fitted) if use]
    weights, bias = fit_hinge(part, log_count_ratios(part, good[fitted]), good[fitted])
    model = QualityModel(weights.astype(np.float32), bias, 1.0, 0.0)
    margins = np.array([model.margin(r) for r, use in zip(rows, apart) if use])
    model.slope, model.shift = fit_curve(margins, good[apart])
    return model


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good.

    Whole texts are scored, in their own partitions; null counts as empty, and
    empty texts get a score too.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(sent.value.scores(batch))

    return docs.withColumn(column, score("text"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality score reaches the threshold."""
    score = free_name(docs, "quality_score")
    scored = score_quality(docs, fit_quality(docs, labels), score)
    return scored.where(F.col(score) >= threshold).select(*docs.columns)


def score_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from ``labels``, and whether it was held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
