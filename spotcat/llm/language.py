"""Language identification with n-gram filters that answer for all languages at once.

Learning counts letter trigrams per language over all given texts. A trigram
belongs to each language in which it is about as frequent as where it is most
frequent. The sets are kept as one bit-sliced Bloom filter: each slot is a
bitmask with a bit per language, and the AND of a trigram's slots gives all
languages that contain it. A text's trigrams are counted per language bit,
the counts are corrected for the filter's false positives, and the language
with the most trigrams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotcat.llm.text import code_points, in_groups, letters, mixed, sums

UNDETERMINED = "und"
HASHES = 3
#: The filter has at least 2 ** LEAST_BITS slots.
LEAST_BITS = 18


def trigrams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed trigrams around each letter of the parts, and how many each part has.

    Letters are lower-cased and all else counts as a blank, so word starts and ends take part.
    """
    codes, starts = code_points([part.lower() for part in parts])
    known = letters()[codes]
    kept = np.where(known, codes, 0).astype(np.int64)
    middle = known[1:-1]
    packed = (kept[:-2] << 42 | kept[1:-1] << 21 | kept[2:])[middle]
    return packed, sums(np.append(middle, False).astype(np.int64), starts - 1)


def slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    """The filter slots of each trigram, one array per hash function."""
    spread = mixed(grams)
    first, step = spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32) | np.uint64(1)
    return [(first + np.uint64(i) * step & np.uint64((1 << bits) - 1)).astype(np.int64) for i in range(HASHES)]


def filter_bits(grams: int, wrong: float) -> int:
    """The binary logarithm of the slots with which a language of so many trigrams has ``wrong`` false positives at most."""
    needed = -HASHES * grams / np.log1p(-(wrong ** (1 / HASHES)))
    return max(LEAST_BITS, int(np.ceil(np.log2(max(needed, 1)))))


def count_trigrams(docs: DataFrame, language: str, text: str, most: int = 1 << 20) -> DataFrame:
    """Trigram counts per language: ``language, gram, n``, counted in each task before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(name: str) -> tuple[np.ndarray, np.ndarray]:
            grams, place = np.unique(np.concatenate([g for g, _ in held[name]]), return_inverse=True)
            return grams, np.bincount(place, np.concatenate([n for _, n in held[name]])).astype(np.int64)

        def rows(name: str) -> pd.DataFrame:
            grams, n = merged(name)
            return pd.DataFrame({"language": name, "gram": grams, "n": n})

        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                for _, parts in in_groups(texts):
                    held.setdefault(name, []).append(np.unique(trigrams(parts)[0], return_counts=True))
                    if len(held[name]) >= 16:
                        held[name] = [merged(name)]
                        if len(held[name][0][0]) > most:
                            yield rows(name)
                            del held[name]
        for name in held:
            yield rows(name)

    told = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    partial = told.mapInPandas(count, "language string, gram long, n long")
    return partial.groupBy("language", "gram").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageFilter:
    """Languages in bit order, and for each 64 of them the slots' bitmasks."""

    languages: list[str]
    masks: np.ndarray
    bits: int

    def false_positives(self) -> np.ndarray:
        """For each language, the chance that a foreign trigram passes its slice of the filter."""
        full = [np.mean(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(full) ** HASHES

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the corrected number of trigrams, and per text the number of all."""
        found = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for rows, parts in in_groups(texts):
            grams, n = trigrams(parts)
            if not len(grams):
                continue
            begin = np.cumsum(n) - n
            some = n > 0
            np.add.at(total, rows, n)
            places = slots(grams, self.bits)
            for word, table in enumerate(self.masks):
                held = table[places[0]]
                for place in places[1:]:
                    held &= table[place]
                for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                    bit = (held >> np.uint64(i % 64) & np.uint64(1)).astype(np.int32)
                    np.add.at(found[:, i], rows[some], sums(bit, begin[some]))
        wrong = np.minimum(self.false_positives(), 0.999)
        return np.maximum(found - wrong * total[:, None], 0) / (1 - wrong), total

    def decide(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred``; ``score``: how clearly the winner's count beats the runner-up's (0.5: a tie); ``known``: whether it has any."""
        found, total = self.counts(texts)
        order = np.argsort(-found, axis=1, kind="stable")[:, :2]
        first = np.take_along_axis(found, order[:, :1], 1)[:, 0]
        second = np.take_along_axis(found, order[:, 1:], 1)[:, 0] if len(self.languages) > 1 else np.zeros(len(found))
        score = 1 / (1 + np.exp(-(first - second) / np.sqrt(first + second + 1)))
        names = np.array(self.languages, object)[order[:, 0]]
        return pd.DataFrame({"lang_pred": np.where(total > 0, names, UNDETERMINED), "score": np.where(total > 0, score, 0.0), "known": first > 0})


def learn_languages(docs: DataFrame, language: str = "lang", text: str = "text", wrong: float = 0.01, share: float = 0.3, least: int = 3) -> LanguageFilter:
    """Learn the filter from all texts of known language; rows with a null in either column are skipped.

    A trigram counts for a language when it occurs ``least`` times there, at ``share`` or more of its
    highest relative frequency in any language. The filter grows with the language that has the most
    trigrams, so that a foreign one passes with a chance of ``wrong`` at most. Only the filled slots
    reach the driver. Without any usable row the filter knows no language.
    """
    counts = count_trigrams(docs, language, text).persist()
    totals = {row["language"]: row["n"] for row in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    names = sorted(totals)
    bits = LEAST_BITS
    masks = np.zeros((max(1, -(-len(names) // 64)), 1 << bits), np.uint64)
    if names:
        place = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, i)])
        total = F.create_map(*[F.lit(x) for name in names for x in (name, totals[name])])
        rated = counts.where(F.col("n") >= least).select("gram", place[F.col("language")].alias("i"), (F.col("n") / total[F.col("language")]).alias("rate"))
        best = rated.groupBy("gram").agg(F.max("rate").alias("best"), F.collect_list(F.struct("i", "rate")).alias("all"))
        owned = best.select("gram", F.explode("all").alias("one"), "best").where(F.col("one.rate") >= share * F.col("best")).select("gram", "one.i").persist()
        bits = filter_bits(owned.groupBy("i").count().agg(F.max("count")).first()[0] or 0, wrong)
        masks = np.zeros((len(masks), 1 << bits), np.uint64)

        def to_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for place in slots(batch["gram"].to_numpy(), bits):
                    yield pd.DataFrame({"word": batch["i"] // 64, "slot": place, "bit": np.left_shift(np.int64(1), batch["i"] % 64)})

        filled = owned.mapInPandas(to_slots, "word int, slot long, bit long")
        table = filled.groupBy("word", "slot").agg(F.bit_or("bit").alias("mask")).toArrow()
        masks[table["word"].to_numpy(), table["slot"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
        owned.unpersist()
    counts.unpersist()
    return LanguageFilter(names, masks, bits)


def identify_language(docs: DataFrame, text: str, model: LanguageFilter) -> Column:
    """A column expression for ``struct<lang_pred, score, known>`` of each whole text of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model
    knows no language. Letters that no language has give a tie (0.5) and the first language's name,
    and are not ``known``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, known boolean")
    def identified(texts: pd.Series) -> pd.DataFrame:
        if not shared.value.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "known": False})
        return shared.value.decide(list(texts))

    return identified.asNondeterministic()(F.col(text))
