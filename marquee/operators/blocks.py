"""Bounded block pairing for exact all-candidates work.

Some questions need every (left, right) combination examined, such as a
substring pattern against every title or a query vector against every
document. The two sides are cut into hash blocks of bounded size; each left
row is replicated once per right block and each right row once per left
block, and an equi-join on the block pair gives every pair of blocks to one
task. Work per task is bounded by the block sizes, the shuffle carries
``left * right_blocks + right * left_blocks`` rows, and the caller emits only
what survives its condition or its top-k, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_count(rows: int, block_rows: int) -> int:
    return max(1, math.ceil(rows / block_rows))


def with_block(df: DataFrame, name: str, blocks: int, key: Sequence[str]) -> DataFrame:
    """Add ``name``: a hash block in ``0..blocks-1`` from the ``key`` columns."""
    return df.withColumn(name, F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(blocks)).cast("int"))


def replicated(df: DataFrame, name: str, blocks: int) -> DataFrame:
    """One copy of every row per block number ``0..blocks-1`` in column ``name``."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def paired_blocks(left: DataFrame, left_key: Sequence[str], left_block_rows: int,
                  right: DataFrame, right_key: Sequence[str], right_block_rows: int,
                  left_rows: int | None = None, right_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides tagged with ``_lb`` and ``_rb`` so that joining on them pairs blocks."""
    n_left = left.count() if left_rows is None else left_rows
    n_right = right.count() if right_rows is None else right_rows
    lb = block_count(n_left, left_block_rows)
    rb = block_count(n_right, right_block_rows)
    left_tagged = replicated(with_block(left, "_lb", lb, left_key), "_rb", rb)
    right_tagged = replicated(with_block(right, "_rb", rb, right_key), "_lb", lb)
    return left_tagged, right_tagged
