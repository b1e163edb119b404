"""Packing of tokenised documents into training sequences of fixed capacity.

Only lengths matter for a packing, and there are no more lengths than the
capacity. So the packing is planned on the histogram of lengths, as groups of
equally filled sequences: pieces above a third of the capacity meet at most in
pairs, found by greedy matching from the longest; shorter ones go where they
fit best. Every piece then finds its place from its length and its rank among
the pieces of that length, whatever the number of documents.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spotcat.session import materialize

#: Latin letters, digits and ASCII signs but the apostrophe, and how they are split: letters, single digits, signs.
PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile(r"[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+")
#: The start of special tokens, and control characters that Python takes for white space and tokenizers do not.
UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")


class WordEncoder(dict):
    """Token ids of white-space separated words, packed as 32-bit integers and remembered.

    For tokenizers that drop white space, so that words are encoded apart from each other.
    """

    def __init__(self, path: str, most: int = 800_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.most = most
        # Bytes as the printable characters that byte-level vocabularies write for them.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.apart = self.whole("Ab, né") == self.whole("Ab,") + self.whole("né")
        self.quick = all(self.whole(word) == self.plain(word) for word in ("The", "Ännchen,", "été.", "a1-22", "(ÿß)!!"))

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def plain(self, word: str) -> bytes:
        """The ids of a word whose split is known, from the merges alone."""
        parts = PARTS.findall(word.lower())
        if parts != [word]:
            return b"".join([self.get(part) or self.learned(part, self.plain(part)) for part in parts])
        tokens = self.tokenizer.model.tokenize(word if word.isascii() else "".join([self.letters[b] for b in word.encode()]))
        return array("I", [token.id for token in tokens]).tobytes()

    def learned(self, word: str, ids: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        return self.learned(word, self.plain(word) if self.quick and PLAIN.fullmatch(word) else self.whole(word))

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, the same as the tokenizer's own."""
        if not self.apart or any(sign in text for sign in UNUSUAL):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text", end: int = 0) -> DataFrame:
    """``key, piece, start, length, ids`` for all documents, each closed with the id ``end``.

    Only documents longer than ``capacity`` are cut, into pieces of that many tokens and a last one
    of what remains. ``ids`` are packed as little-endian 32-bit integers. A null text counts as empty.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        close, width = array("I", [end]).tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for owner, text in zip(batch["key"], batch["text"], strict=True):
                ids = encoder.encode(text or "") + close
                rows += [(owner, i, i * capacity, len(part) // 4, part) for i, part in enumerate(ids[at : at + width] for at in range(0, len(ids), width))]
                if len(rows) >= 4096:
                    yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])
                    rows = []
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    wanted = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return wanted.mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


#: ``count`` equal sequences with free room ``gap``; ``content`` has a length and how often it occurs, in order.
Group = tuple[int, int, tuple[tuple[int, int], ...]]


def matched(lengths: dict[int, int], capacity: int) -> list[Group]:
    """Sequences for pieces above a third of the capacity: each takes the longest partner that fits, if any."""
    left, order, groups = dict(lengths), sorted(lengths), []
    while order:
        longest = order[-1]
        at = bisect_left(order, capacity - longest + 1) - 1
        if at >= 0 and order[at] == longest and left[longest] == 1:
            at -= 1
        if at < 0:
            groups.append((left[longest], capacity - longest, ((longest, 1),)))
            left[longest] = 0
        elif order[at] == longest:
            groups.append((left[longest] // 2, capacity - 2 * longest, ((longest, 2),)))
            left[longest] %= 2
        else:
            partner = order[at]
            n = min(left[longest], left[partner])
            groups.append((n, capacity - longest - partner, ((longest, 1), (partner, 1))))
            left[longest] -= n
            left[partner] -= n
            if not left[partner]:
                order.pop(at)
        if not left[longest]:
            order.pop()
    return groups


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[Group]:
    """The packing of so many pieces of each length, as groups of equal sequences."""
    groups = [(gap, count, content) for count, gap, content in matched({x: n for x, n in lengths.items() if 3 * x > capacity}, capacity)]
    groups.sort()
    for length in sorted((x for x in lengths if 3 * x <= capacity), reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(groups, (length,))
            if at == len(groups):
                groups.append((capacity, -(-left // (capacity // length)), ()))
            gap, count, content = groups.pop(at)
            times = min(gap // length, left)
            filled = min(count, left // times)
            left -= filled * times
            insort(groups, (gap - times * length, filled, (*content, (length, times))))
            if count > filled:
                insort(groups, (gap, count - filled, content))
    return [(count, gap, content) for gap, count, content in groups]


def places(groups: list[Group]) -> np.ndarray:
    """Where the pieces of each length go: rows ``length, first rank, sequence, offset, times``, ordered."""
    rows, taken, sequence = [], {}, 0
    for count, _, content in groups:
        offset = 0
        for length, times in content:
            rows.append((length, taken.get(length, 0), sequence, offset, times))
            taken[length] = taken.get(length, 0) + count * times
            offset += length * times
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, order: list[str], length: str = "length", share: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of ``capacity`` as the matching finds.

    ``order`` names columns that tell pieces apart. Lengths are from 1 to ``capacity``. Pieces of one
    length are ranked in slices of about ``share``, so a length that many pieces have is no bottleneck.
    ``pieces`` is read several times; store it first if it is costly to compute.
    """
    slices = pieces.count() // share + 16
    sliced = pieces.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    counts = sliced.groupBy(F.col(length).alias("__length"), "__slice").count()
    before = F.sum("count").over(Window.partitionBy("__length").orderBy("__slice")) - F.col("count")
    offsets = materialize(counts.select("__length", "__slice", "count", before.alias("__before")), "lengths")
    lengths = {row["__length"]: row["n"] for row in offsets.groupBy("__length").agg(F.sum("count").alias("n")).collect()}
    table = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(lengths, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = table.value
        at = np.searchsorted(rows[:, 0] << 40 | rows[:, 1], size.to_numpy(np.int64) << 40 | rank.to_numpy(np.int64), "right") - 1
        over = rank.to_numpy(np.int64) - rows[at, 1]
        return pd.DataFrame({"sequence_id": rows[at, 2] + over // rows[at, 4], "offset": rows[at, 3] + over % rows[at, 4] * rows[at, 0]})

    window = Window.partitionBy(length, "__slice").orderBy(*order)
    ranked = sliced.withColumn("__rank", F.row_number().over(window) - 1)
    joined = ranked.join(offsets.drop("count").withColumnRenamed("__slice", "__same"), (F.col(length) == F.col("__length")) & (F.col("__slice") == F.col("__same")))
    found = joined.withColumn("__place", placed(F.col(length), F.col("__rank") + F.col("__before")))
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    return found.select(*kept, "__place.sequence_id", "__place.offset")
