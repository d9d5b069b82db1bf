"""A text encoder learnt from a table of texts.

Words are weighted by how few texts hold them. The encoder keeps the directions
along which the weighted words of the texts vary most (a truncated singular value
decomposition), so that words used together lie close and words that all texts
share count for nothing.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

WORD = re.compile(r"[^\W_]+")
SLOTS = 1 << 14  # words are hashed to this many slots, which bounds the model
CHUNK = 1000  # texts multiplied at a time


def word_slots(text: str | None) -> list[int]:
    """The slots of the text's distinct words, in order."""
    return sorted({zlib.crc32(word.encode()) % SLOTS for word in WORD.findall((text or "").lower())})


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows divided by their length; zero rows stay zero."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


@dataclass
class LatentEncoder:
    """Encodes a Series of texts as unit vectors; ``axes`` holds one weighted row per word slot.

    Texts without a known word, null ones too, give a zero vector.
    """

    axes: np.ndarray

    def __call__(self, texts: pd.Series) -> pd.Series:
        rows = np.array([self.axes[word_slots(t)].sum(0) for t in texts]).reshape(len(texts), -1)
        return pd.Series(list(unit_rows(rows).astype(np.float32)), dtype=object)


def spread_along(texts: DataFrame, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """``A'A axes``, where ``A`` has a unit row of word weights for each text.

    Each task sums its own texts' share and emits one row per word slot; Spark
    adds these up. ``texts`` holds ``slots``, none of them empty.
    """
    sent = texts.sparkSession.sparkContext.broadcast((weights, axes))

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, axes = sent.value
        total = np.zeros_like(axes)
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                slots = batch["slots"].iloc[at : at + CHUNK]
                size = slots.str.len().to_numpy()
                columns, starts = np.concatenate(slots.to_numpy()), np.cumsum(size) - size
                value = weights[columns]
                value = value / np.repeat(np.sqrt(np.add.reduceat(value**2, starts)) + 1e-12, size)
                along = np.add.reduceat(value[:, None] * axes[columns], starts)
                order = np.argsort(columns, kind="stable")
                names, first = np.unique(columns[order], return_index=True)
                total[names] += np.add.reduceat((value[:, None] * np.repeat(along, size, 0))[order], first)
        used = np.flatnonzero(total.any(1))
        yield pd.DataFrame({"slot": used, "share": list(total[used])})

    parts = texts.mapInPandas(shares, "slot int, share array<double>").withColumn("share", array_to_vector("share"))
    result = np.zeros_like(axes)
    for row in parts.groupBy("slot").agg(vector_to_array(Summarizer.sum(F.col("share"))).alias("share")).collect():
        result[row["slot"]] = row["share"]
    return result


def fit_latent_encoder(texts: DataFrame, column: str, dims: int = 128, rounds: int = 3, seed: int = 7) -> LatentEncoder:
    """Learn an encoder of ``dims`` dimensions from all texts of ``column`` by randomised subspace iteration.

    Every round reads the texts' word slots once. The driver holds only matrices
    of ``SLOTS`` by ``dims``, however many texts there are.
    """
    checkpoint_root(texts.sparkSession)

    @F.pandas_udf("array<int>")
    def slots(batch: pd.Series) -> pd.Series:
        return batch.map(word_slots)

    coded = texts.where(F.col(column).isNotNull()).select(slots(column).alias("slots")).where("size(slots) > 0").checkpoint(eager=True)
    held = coded.select(F.explode("slots").alias("slot")).groupBy("slot").count().collect()
    weights, count = np.zeros(SLOTS), coded.count()
    for row in held:
        weights[row["slot"]] = np.log(count / row["count"])
    axes = np.random.default_rng(seed).standard_normal((SLOTS, dims + 10))
    axes[weights == 0] = 0
    for _ in range(rounds):
        axes = np.linalg.qr(spread_along(coded, weights, axes))[0]
    size, turn = np.linalg.eigh(axes.T @ spread_along(coded, weights, axes))
    kept = np.argsort(-size)[:dims]
    return LatentEncoder((weights[:, None] * (axes @ turn[:, kept]) * (size[kept] > 1e-9)).astype(np.float32))
