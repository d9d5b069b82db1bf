"""Hashing all words or byte strings of a text at once, with numpy.

A text's bytes are summed with powers of an odd multiplier (modulo 2^64).
Differences of those running sums, shifted back by the inverse power, give the
hash of any stretch of the text without reading it again.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def _letters() -> np.ndarray:
    """1 for bytes that belong to words: ASCII letters and digits, and all non-ASCII bytes."""
    return np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def _blanks() -> np.ndarray:
    """1 for all bytes but space and the controls from tab to carriage return."""
    return np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])


LETTERS, NOT_BLANK = _letters(), _blanks()


@functools.lru_cache(maxsize=3)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = [np.full(size + 1, x, np.uint64) for x in (BASE, INVERSE)]
    for step in steps:
        step[0] = 1
    return tuple(np.multiply.accumulate(step) for step in steps)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``size + 1`` of each."""
    return _powers(max(1 << 17, 1 << max(0, size).bit_length()))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums over all prefixes of the bytes, for :func:`stretch_hashes`."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes between each start and end."""
    _, down = powers(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str, belongs: np.ndarray = LETTERS, beginnings: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of every word, in order; ``belongs`` says which bytes are part of words.

    ``beginnings`` adds, after the words, the first so many bytes of each longer word.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.concatenate(([False], belongs[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends, sums = edges[::2], edges[1::2], running_sums(data)
    found = [stretch_hashes(sums, starts, ends)]
    for size in beginnings:
        longer = starts[ends - starts > size]
        found.append(stretch_hashes(sums, longer, longer + size) ^ np.uint64(size))
    return np.concatenate(found)


def distinct(slots: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The slots without repeats. ``seen`` is scratch space that covers all slots."""
    order = np.arange(len(slots), dtype=seen.dtype)
    seen[slots] = order
    return slots[seen[slots] == order]
