"""Hard negatives for contrastive training, found through zone maps of vector blocks.

Vectors are stored in blocks along a Hilbert curve, so that a block holds neighbours.
Beside each block stand the least and greatest value of every dimension. Interval
arithmetic on them bounds the scores that an anchor can reach in the block, and only
blocks whose bounds meet one of the anchor's score windows are read for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import saved

BLOCK = ("block long, ids binary, labels binary, vectors binary, low binary, high binary, "
         "first_label long, last_label long")
FOUND = "anchor_id long, slot int, other_id long, score long"
MOST = float(1 << 62)  # scores beyond this count as this


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of every row of ``cells``, whose numbers have ``bits`` bits each.

    Seen from the coarsest bit down, each half-cube turns or mirrors the curve
    inside it; undoing these turns leaves a Gray code, whose rank is the place.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for i in range(len(x)):
            mirrored = (x[i] >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(mirrored, lower, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, 0)
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = (place << 1) | ((row >> bit) & 1)
    return place


@dataclass
class Curve:
    """The dimensions that a Hilbert curve runs through, and the cuts between its cells."""

    dimensions: np.ndarray
    cuts: np.ndarray
    bits: int = 7

    def places(self, vectors: np.ndarray) -> np.ndarray:
        cells = [np.searchsorted(cut, vectors[:, d]) for d, cut in zip(self.dimensions, self.cuts)]
        return hilbert_places(np.stack(cells, 1), self.bits)


def fit_curve(rows: DataFrame, width: int, sample_rows: int = 20_000, dimensions: int = 8) -> Curve:
    """Choose the dimensions of greatest spread and even cells on at most ``sample_rows`` vectors.

    The sample decides only which vectors become neighbours, never a result.
    """
    share = min(1.0, 1.1 * sample_rows / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").limit(sample_rows)
    points = matrix(drawn.toPandas()["vector"], width)
    if not len(points):
        points = np.zeros((1, width))
    widest = np.argsort(-points.std(0), kind="stable")[:dimensions]
    steps = np.arange(1, 1 << Curve.bits) / (1 << Curve.bits)
    return Curve(widest, np.quantile(points[:, widest], steps, axis=0).T)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def packed(x: np.ndarray) -> bytes:
    """The numbers in single precision, or in double if that would change one."""
    short = x.astype(np.float32)
    return (short if (short == x).all() else x).tobytes()


def unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    kind = np.float32 if len(data) == 4 * rows * width else np.float64
    return np.frombuffer(data, kind).reshape(rows, width).astype(np.float64)


def vector_blocks(rows: DataFrame, curve: Curve, width: int, block_rows: int) -> DataFrame:
    """``rows`` in blocks of up to ``block_rows`` along the labels and the curve, each with its zone map."""
    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        return pd.Series(curve.places(matrix(vectors, width)))

    def pack(held: pd.DataFrame, number: int) -> dict:
        held = held.sort_values("vec_id")
        x = matrix(held["vector"], width)
        return {"block": (TaskContext.get().partitionId() << 32) + number, "ids": held["vec_id"].to_numpy(np.int64).tobytes(),
                "labels": held["label"].to_numpy(np.int64).tobytes(), "vectors": packed(x), "low": x.min(0).tobytes(),
                "high": x.max(0).tobytes(), "first_label": held["label"].min(), "last_label": held["label"].max()}

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, number = None, 0
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while len(held) >= block_rows:
                yield pd.DataFrame([pack(held[:block_rows], number)])
                held, number = held[block_rows:], number + 1
        if held is not None and len(held):
            yield pd.DataFrame([pack(held, number)])

    line = rows.withColumn("place", place("vector")).repartitionByRange("label", "place", "vec_id")
    return line.sortWithinPartitions("label", "place", "vec_id").select("vec_id", "label", "vector").mapInPandas(blocks, BLOCK)


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, without rounding."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * x.shape[1] < 2.0**53:
        return x @ y.T
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(x) @ whole(y).T, -int(MOST), int(MOST)).astype(np.int64)


def best_rows(found: pd.DataFrame, take: int) -> pd.DataFrame:
    ranked = found.sort_values(["anchor_id", "slot", "score", "other_id"], ascending=[True, True, False, True])
    return ranked.groupby(["anchor_id", "slot"]).head(take)


def best_in_windows(anchors: DataFrame, blocks: DataFrame, width: int, same_label: bool, take: int,
                    zones_per_task: int = 512) -> DataFrame:
    """For each anchor and score window, the ``take`` best vectors of its own label, or of other labels.

    ``anchors`` are blocks too, with ``lows`` and ``highs``: the bounds of each
    anchor's windows. All anchors are held against the zone maps, in chunks; a
    block then meets the groups of anchors that have a window within its bounds.
    Each task passes on only its best rows.
    """
    def windows(row, count: int) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.frombuffer(data, np.int64).reshape(count, -1) for data in (row.lows, row.highs))

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                label = np.frombuffer(row.labels, np.int64)[:, None]
                x = unpacked(row.vectors, len(label), width)
                low, high = (np.stack([np.frombuffer(z[side], np.float64) for z in row.zones]) for side in ("low", "high"))
                first, last = (np.array([z[side] for z in row.zones]) for side in ("first_label", "last_label"))
                up, down = np.maximum(x, 0), np.minimum(x, 0)
                most, least = up @ high.T + down @ low.T, up @ low.T + down @ high.T
                slack = 1e-9 * (np.abs(most) + np.abs(least)) + 1e-3
                asked = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
                met = np.zeros_like(asked)
                for floor, ceiling in zip(*(w.T[:, :, None] for w in windows(row, len(label)))):
                    met |= (floor <= ceiling) & (most + slack >= floor) & (least - slack <= ceiling)
                wanted = np.flatnonzero((asked & met).any(0))
                yield pd.DataFrame({"anchors": np.full(len(wanted), row.block), "block": [row.zones[i]["block"] for i in wanted]})

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            for row in batch.itertuples():
                ids, label = (np.frombuffer(data, np.int64) for data in (row.anchor_ids, row.anchor_labels))
                others, their = (np.frombuffer(data, np.int64) for data in (row.ids, row.labels))
                score = products(unpacked(row.anchor_vectors, len(ids), width), unpacked(row.vectors, len(others), width))
                allowed = (label[:, None] == their) == same_label
                allowed &= ids[:, None] != others
                for slot, (floor, ceiling) in enumerate(zip(*(w.T[:, :, None] for w in windows(row, len(ids))))):
                    open_ = allowed & (score >= floor) & (score <= ceiling)
                    ranked = np.where(open_, score, -np.inf)
                    for _ in range(take):  # the first of equal scores has the smallest id
                        best = ranked.argmax(1)
                        at = np.flatnonzero(ranked[np.arange(len(ids)), best] > -np.inf)
                        held.append(pd.DataFrame({"anchor_id": ids[at], "slot": slot, "other_id": others[best[at]],
                                                  "score": score[at, best[at]].astype(np.int64)}))
                        ranked[at, best[at]] = -np.inf
                held = [best_rows(pd.concat(held), take)]
        yield from held

    chunks = max(1, -(-blocks.count() // zones_per_task))
    zones = blocks.select(F.pmod(F.xxhash64("block"), F.lit(chunks)).alias("chunk"),
                          F.struct("block", "low", "high", "first_label", "last_label").alias("zone"))
    zones = zones.groupBy("chunk").agg(F.collect_list("zone").alias("zones"))
    asking = anchors.select("block", "labels", "vectors", "lows", "highs",
                            F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<long>")).alias("chunk"))
    pairs = saved(asking.join(zones, "chunk").drop("chunk").mapInPandas(needed, "anchors long, block long"), "blocks-to-read")
    groups = anchors.select(F.col("block").alias("anchors"), F.col("ids").alias("anchor_ids"), F.col("labels").alias("anchor_labels"),
                            F.col("vectors").alias("anchor_vectors"), "lows", "highs")
    read = pairs.join(blocks.select("block", "ids", "labels", "vectors"), "block").join(groups, "anchors")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id"))
    return read.mapInPandas(scored, FOUND).withColumn("rank", rank).where(F.col("rank") <= take)


def with_windows(anchors: DataFrame, windows: DataFrame | None, slots: int) -> DataFrame:
    """Anchor blocks with the bounds of ``slots`` windows for each anchor.

    ``windows`` has ``anchor_id``, ``slot``, ``floor`` and ``ceiling``; without
    it every score is allowed. Windows that an anchor lacks are empty.
    """
    if windows is None:
        @F.pandas_udf("lows binary, highs binary")
        def everything(ids: pd.Series) -> pd.DataFrame:
            ends = [np.full(len(i) // 8, int(MOST)) for i in ids]
            return pd.DataFrame({"lows": [(-e).tobytes() for e in ends], "highs": [e.tobytes() for e in ends]})

        return anchors.withColumn("w", everything("ids")).select("*", "w.*").drop("w")

    @F.pandas_udf("array<long>")
    def listed(ids: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(i, np.int64) for i in ids])

    @F.pandas_udf("lows binary, highs binary")
    def filled(ids: pd.Series, found: pd.Series) -> pd.DataFrame:
        lows, highs = [], []
        for block, rows in zip(ids, found):
            place = {int(v): i for i, v in enumerate(np.frombuffer(block, np.int64))}
            low, high = np.ones((len(place), slots), np.int64), np.zeros((len(place), slots), np.int64)
            for row in rows:
                at = place[row["anchor_id"]], row["slot"]
                low[at], high[at] = row["floor"], row["ceiling"]
            lows.append(low.tobytes())
            highs.append(high.tobytes())
        return pd.DataFrame({"lows": lows, "highs": highs})

    owners = anchors.select("block", F.explode(listed("ids")).alias("anchor_id"))
    grouped = owners.join(windows, "anchor_id").groupBy("block").agg(
        F.collect_list(F.struct("anchor_id", "slot", "floor", "ceiling")).alias("found"))
    return anchors.join(grouped, "block").withColumn("w", filled("ids", "found")).select("*", "w.*").drop("w", "found")


def hard_negatives(vectors: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3, scale: int = 256,
                   least_percent: int = 50, most_percent: int = 95, block_rows: int = 2048, anchor_rows: int = 512) -> DataFrame:
    """For anchors and their positives, the closest vectors of other labels that are not suspiciously close.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Each number becomes
    ``floor(scale * number)`` and scores are whole inner products. Anchors are
    the ids that ``anchor_every`` divides; an anchor's positives are its best
    other vectors with its label; the negatives of a positive are the best of
    other labels whose score is ``least_percent`` to ``most_percent`` of the
    positive's. Equal scores are ranked by id. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without an id or label, and vectors that are null, empty or hold null or
    non-finite numbers, take no part. Of rows that share an id, the one with
    the smallest label and then vector counts. Shorter vectors count as if
    they ended in zeros. An empty table, or a single label, gives no rows.
    """
    sound = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform("embedding", lambda v: F.rint(F.call_function("floor", v.cast("double") * scale).cast("double")))
    rows = vectors.where(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    rows = saved(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole-vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    curve = fit_curve(rows, width)
    blocks = saved(vector_blocks(rows, curve, width, block_rows), "vector-blocks")
    anchors = saved(vector_blocks(rows.where(F.col("vec_id") % anchor_every == 0), curve, width, anchor_rows), "anchor-blocks")
    close = saved(best_in_windows(with_windows(anchors, None, 1), blocks, width, True, positives), "positives")
    score = F.col("score")
    windows = close.select("anchor_id", (F.col("rank") - 1).alias("slot"),
                           F.call_function("ceil", score.cast("decimal(20,0)") * least_percent / 100).cast("long").alias("floor"),
                           F.call_function("floor", score.cast("decimal(20,0)") * most_percent / 100).cast("long").alias("ceiling"))
    found = best_in_windows(with_windows(anchors, windows, positives), blocks, width, False, negatives)
    wanted = close.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("other_id").alias("positive_id"),
                          F.col("score").alias("positive_score"))
    return found.join(wanted, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
