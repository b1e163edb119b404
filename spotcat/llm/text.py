"""Vectorised text helpers that run inside Spark tasks.

A batch of texts becomes one array of code points, so that splitting, hashing
and counting are a few numpy passes whatever the lengths of the texts. Work
arrays hold about ``GROUP`` characters, or one text where that is longer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

GROUP = 1 << 19

#: Odd 64-bit multipliers of the hashes below.
MIX, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@lru_cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache
def word_characters() -> np.ndarray:
    """For each code point, whether it is a letter, digit or combining mark inside a word."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def in_groups(texts: Iterable[str | None], size: int = GROUP) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Whole texts in groups of about ``size`` characters, each with the rows they come from.

    A text is never cut, so no result depends on ``size``: a longer one is a group of its own. A null text
    counts as an empty one. Every row occurs once, in order.
    """
    first, held, total = 0, [], 0
    for row, text in enumerate(texts):
        if held and total + len(text or "") > size:
            yield np.arange(first, row), held
            first, held, total = row, [], 0
        held.append(text or "")
        total += len(held[-1])
    if held:
        yield np.arange(first, first + len(held)), held


def code_points(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all parts, a line feed before each and after the last; and where each part starts."""
    joined = "\n".join(["", *parts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return codes, np.cumsum(lengths + 1) - lengths


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= STEP
    x ^= x >> np.uint64(32)
    x *= MIX
    x ^= x >> np.uint64(29)
    return x


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the stretches that begin at ``starts``."""
    return np.add.reduceat(values, starts) if len(starts) else np.zeros(0, values.dtype)


def words(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the parts (letters and digits, any case), and the part it is in."""
    codes, starts = code_points([part.lower() for part in parts])
    inside = word_characters()[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(codes), dtype=np.int64)[inside] - np.repeat(begin, end - begin)
    powers = np.multiply.accumulate(np.full(int((end - begin).max()), STEP))
    terms = (codes[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mixed(sums(terms, np.cumsum(end - begin) - (end - begin))), np.searchsorted(starts, begin, "right") - 1
