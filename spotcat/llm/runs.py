"""Periodic runs: stretches of a text in which the same words come round again and again.

A stretch of length L with period q holds two copies of its first L - q words,
q words apart, that differ in the word before and the word after. So runs are
the pairs of equal passages that can't be extended and lie close together.
These are found on the suffixes of a text in word order: neighbours share a
known number of words, which nests the suffixes into intervals. From the
longest shared passage down, intervals are joined, each with its positions
classed by the word to their left, and only close positions of different
classes pair up. Passages too short for any run are never looked at.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotcat.llm.text import MIX, STEP, mixed

#: A run has at least this many words, and at least three periods.
LENGTH, PERIODS = 24, 3
#: Words that both copies in a run share at least: two thirds of its length.
SHARED = LENGTH - LENGTH // PERIODS
#: Words of texts that are looked at together.
BATCH = 1 << 18


def repeats_passage(names: np.ndarray, texts: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` texts, whether any ``SHARED`` consecutive words occur in it twice.

    ``names`` are the hashes of all words, text by text, and ``texts`` the text of each.
    """
    passage, reach = mixed(names) ^ mixed(texts.astype(np.uint64) + MIX), 1
    while reach < SHARED:
        step = min(reach, SHARED - reach)
        passage = mixed(passage[:-step] * STEP + passage[step:])
        reach += step
    whole = texts[: len(passage)] == texts[SHARED - 1 :]
    passage, owner = passage[whole], texts[: len(passage)][whole]
    ordered = np.sort(passage)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found = np.zeros(size, bool)
    if len(twice):
        found[owner[twice[np.minimum(np.searchsorted(twice, passage), len(twice) - 1)] == passage]] = True
    return found


def suffix_order(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a list of words in order, and how many words each shares with the one before.

    Ranks of passages of 1, 2, 4, ... words are built from each other; passages beyond the end are unlike all others.
    """
    ranks = [np.unique(names, return_inverse=True)[1].astype(np.int64)]
    while (highest := int(ranks[-1].max())) + 1 < len(names):
        ahead = np.zeros(len(names), np.int64)
        step = 1 << (len(ranks) - 1)
        ahead[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (highest + 2) + ahead, return_inverse=True)[1].astype(np.int64))
    order = np.argsort(ranks[-1])
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(names), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(left, right) + (1 << level) <= len(names)
        same = inside & (ranks[level][np.minimum(left, len(names) - 1)] == ranks[level][np.minimum(right, len(names) - 1)])
        for side in (left, right, shared[1:]):
            side[same] += 1 << level
    return order, shared


def runs(names: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of a list of words, by start and period."""
    order, shared = suffix_order(names)
    before = np.append(-1, np.unique(names, return_inverse=True)[1][:-1]).tolist()
    found: dict[tuple[int, int], int] = {}

    def joined(one: list[int], other: list[int], common: int) -> list[int]:
        """Both intervals' positions; of each from the smaller one, its neighbours in the larger one are tried."""
        large, small = (one, other) if len(one) >= len(other) else (other, one)
        for position in small:
            at = bisect(large, position)
            for near in large[max(at - 1, 0) : at + 1]:
                period, start = abs(position - near), min(position, near)
                if (PERIODS - 1) * period <= common and common + period >= LENGTH and before[position] != before[near]:
                    key = (start, common + period)
                    found[key] = min(period, found.get(key, period))
        for position in small:
            insort(large, position)
        return large

    open_intervals: list[tuple[int, list[int]]] = []
    for position, common in zip(order.tolist(), np.append(shared[1:], 0).tolist(), strict=True):
        if not open_intervals and common < SHARED:
            continue
        interval = [position]
        while open_intervals and open_intervals[-1][0] >= common:
            deeper, held = open_intervals.pop()
            interval = joined(held, interval, deeper)
        if common >= SHARED:
            open_intervals.append((common, interval))
    return sorted((start, length, period) for (start, length), period in found.items())


def in_batches(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of whole texts, about ``BATCH`` words at a time; only white space of ASCII parts words."""
    held: list[list[bytes]] = []
    for text in texts:
        held.append((text or "").encode().split())
        if sum(map(len, held)) > BATCH:
            yield held
            held = []
    yield held


def runs_and_rest(text: Column) -> Column:
    """``struct<runs: array<struct<start, length, period>>, rest: string>`` of each whole text.

    ``start`` counts words from 0. A run's ``period`` is the smallest; no neighbouring word extends it. ``rest``
    is the text with one blank between words, of each run only the first period. A null text counts as empty.
    """

    def shortened(words: list[bytes], found: list[tuple[int, int, int]]) -> str:
        kept = np.ones(len(words), bool)
        for start, length, period in found:
            kept[start + period : start + length] = False
        return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)]).decode()

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, rest string")
    def told(texts: pd.Series) -> pd.DataFrame:
        every, rest = [], []
        for batch in in_batches(texts):
            names = [np.fromiter(map(hash, words), np.int64, len(words)) for words in batch]
            owner = np.repeat(np.arange(len(batch)), [len(x) for x in names])
            possible = repeats_passage(np.concatenate(names), owner, len(batch)) if len(owner) >= LENGTH else np.zeros(len(batch), bool)
            for words, name, some in zip(batch, names, possible, strict=True):
                found = runs(name) if some else []
                every.append([{"start": start, "length": length, "period": period} for start, length, period in found])
                rest.append(shortened(words, found))
        return pd.DataFrame({"runs": every, "rest": rest})

    return told.asNondeterministic()(text)


def strongest(runs: Column) -> Column:
    """The run with the most periods; of several, the one that starts first, then the one with the smallest period."""

    def better(best: Column, run: Column) -> Column:
        one, other = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(best.isNull() | (one > other), run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs`` its number of runs, the strongest one, and digests of all runs and of the text without repeats.

    Rows are judged one by one, so repeated rows and null keys are kept; a null or empty text has no runs.
    """
    told = docs.select(F.col(key).alias("key"), runs_and_rest(F.col(text)).alias("told")).select("key", "told.*", strongest(F.col("told.runs")).alias("top"))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return told.select(
        F.col("key").alias(key), F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("rest", 256).alias("collapsed_sha256"),
    )
