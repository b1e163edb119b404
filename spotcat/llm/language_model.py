"""Selection of documents by the cross-entropy difference of two language models.

One model is counted on target texts, the other on the whole corpus. Both are
word bigram models with the same smoothing over one vocabulary, so their
losses can be compared token by token. A document whose words the target model
expects better than the background model scores above zero.

All counts are exact. The most frequent words, a fixed number, and the counts
of their pairs are sent to every task. Every other word goes once to the bucket
of its hash, with its neighbours: there all its occurrences meet, so that it is
counted and scored in one exchange, and no table of pairs is ever stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotcat.llm.text import in_groups, words
from spotcat.session import materialize

#: Weight of the word's own frequency in that of a pair, and the count added to every word.
PRIOR, ADDED = 4.0, 0.5
#: Words whose counts and pairs every task knows. Any other word is at most one in so many of the corpus.
FREQUENT = 1024
#: Words of the corpus for each bucket; a task holds the rarer ones of one bucket at a time.
BUCKET = 1 << 22
#: Words that a task holds before it passes them or their counts on.
HELD = 1 << 20
#: What follows a word: nothing, or a word that is not frequent.
END, RARE = -1, -2


def tokens(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word of the parts and of the word before (0 at the start), and the word's part."""
    hashes, places = words(parts)
    before = np.zeros_like(hashes)
    inside = np.flatnonzero(places[1:] == places[:-1]) + 1
    before[inside] = hashes[inside - 1]
    return before.view(np.int64), hashes.view(np.int64), places


def count_words(texts: DataFrame) -> DataFrame:
    """Exact counts ``word, target, background`` of all words in ``text``; a true ``target`` marks target texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"word": np.zeros(0, np.int64), "target": 0, "background": 0})
        for batch in batches:
            marked = batch["target"].to_numpy(np.int64)
            for rows, parts in in_groups(batch["text"]):
                _, word, places = tokens(parts)
                found, place = np.unique(word, return_inverse=True)
                target = np.bincount(place, marked[rows][places], len(found)).astype(np.int64)
                new = pd.DataFrame({"word": found, "target": target, "background": np.bincount(place, minlength=len(found))})
                held = pd.concat([held, new]).groupby("word", as_index=False).sum()
                if len(held) > HELD:
                    yield held
                    held = held[:0]
        yield held

    return texts.mapInPandas(counted, "word long, target long, background long").groupBy("word").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


@dataclass(frozen=True)
class Frequent:
    """The most frequent words in order of hash; counts of theirs and of their pairs, and sizes, for target and background."""

    words: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    totals: np.ndarray
    vocabulary: int

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each frequent word, ``RARE`` for others."""
        if not len(self.words):
            return np.full(len(hashes), RARE)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, RARE)

    def share(self, counts: np.ndarray, model: int) -> np.ndarray:
        """Smoothed frequency of words that a model counted so many times."""
        return (counts + ADDED) / (self.totals[model] + ADDED * self.vocabulary)


def frequent_words(texts: DataFrame, most: int = FREQUENT) -> Frequent:
    """The ``most`` frequent words of ``text`` and the exact counts of all pairs of them."""
    single = materialize(count_words(texts), "words")
    sums = single.agg(F.count("*"), *[F.coalesce(F.sum(c), F.lit(0)) for c in ("target", "background")]).first()
    top = single.orderBy(F.desc("background"), "word").limit(most).toPandas().sort_values("word")
    size = len(top)
    known = Frequent(top["word"].to_numpy(np.int64), top[["target", "background"]].to_numpy(np.int64).T, np.zeros((2, 0, 0)), np.array(sums[1:]), sums[0])

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((2, size * size), np.int64)
        for batch in batches:
            marked = batch["target"].to_numpy(bool)
            for rows, parts in in_groups(batch["text"]):
                before, word, places = tokens(parts)
                first, second = known.place(before), known.place(word)
                met = (first >= 0) & (second >= 0) & (before != 0)
                pair, target = first[met] * size + second[met], marked[rows][places][met]
                both += np.bincount(pair[target], minlength=size * size), np.bincount(pair, minlength=size * size)
        found = np.flatnonzero(both[1])
        yield pd.DataFrame({"pair": found, "target": both[0][found], "background": both[1][found]})

    pairs = np.zeros((2, size * size))
    if size:
        found = texts.mapInPandas(counted, "pair long, target long, background long").groupBy("pair").agg(F.sum("target"), F.sum("background")).toPandas().to_numpy(np.int64)
        pairs[:, found[:, 0]] = found[:, 1:].T
    return Frequent(known.words, known.counts, pairs.reshape(2, size, size), known.totals, known.vocabulary)


def score_frequent(known: Frequent, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores what the frequent words decide and deals the other words, packed, to their buckets."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            size, marked = len(batch), batch["target"].to_numpy(zero_copy_only=False)
            count, loss, held = np.zeros(size, np.int64), np.zeros((2, size)), []
            for rows, parts in in_groups(batch["text"].to_pylist()):
                before, word, places = tokens(parts)
                row, start = rows[places], before == 0
                last, this = np.where(start, END, known.place(before)), known.place(word)
                count += np.bincount(row, minlength=size)
                clear, pair = last != RARE, (last != RARE) & (this >= 0)
                for model in (0, 1):
                    context = np.where(start, 0, known.counts[model][last]) if len(known.words) else np.zeros(len(word))
                    loss[model] += np.bincount(row[clear], np.log(context[clear] + PRIOR), size)
                    if pair.any():
                        joint = np.where(start[pair], 0, known.pairs[model][last[pair], this[pair]])
                        own = known.share(known.counts[model][this[pair]], model)
                        loss[model] -= np.bincount(row[pair], np.log(joint + PRIOR * own), size)
                after = np.full(len(word), END)
                after[:-1][~start[1:]] = this[1:][~start[1:]]
                rest = this == RARE
                # Frequent words before it are told by their number, which takes less room than a hash.
                held.append((word[rest], np.where(clear, last + 1, before)[rest], after[rest].astype(np.int16), (row * 2 + marked[row])[rest].astype(np.int32)))
                if sum(len(x[0]) for x in held) > HELD:
                    yield from packed(held, first, batch.schema.field("kept").type)
                    held = []
            if held:
                yield from packed(held, first, batch.schema.field("kept").type)
            ids = np.arange(first, first + size)
            yield pa.record_batch({"batch": np.full(size, first), "row": np.arange(size, dtype=np.int32), "kept": batch["kept"], "words": count, "target": loss[0], "background": loss[1],
                                   "bucket": (ids % buckets).astype(np.int32), **{c: pa.nulls(size, pa.binary()) for c in PACKED}})
            first += size

    def packed(held: list[tuple[np.ndarray, ...]], first: int, kept: pa.DataType) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(x) for x in zip(*held, strict=True)]
        bucket = (columns[0].view(np.uint64) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        met, starts = np.unique(bucket[order], return_index=True)
        if len(met):
            parts = {c: pa.array([x.tobytes() for x in np.split(column[order], starts[1:])], pa.binary()) for c, column in zip(PACKED, columns, strict=True)}
            none = {"words": pa.nulls(len(met), pa.int64()), "target": pa.nulls(len(met), pa.float64()), "background": pa.nulls(len(met), pa.float64())}
            yield pa.record_batch({"batch": np.full(len(met), first), "row": pa.nulls(len(met), pa.int32()), "kept": pa.nulls(len(met), kept), **none, "bucket": met, **parts})

    return dealt


#: Columns of packed words: hash, the word before, the frequent word after, and twice the row plus one for target texts.
PACKED = {"word": np.int64, "before": np.int64, "after": np.int16, "place": np.int32}


def score_rare(known: Frequent) -> Callable[[pa.Table], pa.Table]:
    """Counts and scores the words of one bucket; returns one row of packed sums for each batch of texts that they come from.

    Rows of documents pass through.
    """

    def scored(table: pa.Table) -> pa.Table:
        filled = table["word"].is_valid()
        documents, blobs = table.filter(pa.compute.invert(filled)), table.filter(filled)
        passed = documents.select(["batch", "row", "kept", "words", "target", "background"]).append_column("sums", pa.nulls(len(documents), pa.binary()))
        if not len(blobs):
            return passed
        word, before, after, place = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in blobs[c]]) for c, kind in PACKED.items())
        batches, number = np.unique(blobs["batch"].to_numpy(), return_inverse=True)
        batch, target = np.repeat(number, [len(x.as_buffer()) // 8 for x in blobs["word"]]), place & 1
        _, own = np.unique(word, return_inverse=True)
        _, pair = np.unique(word ^ before << 1, return_inverse=True)
        follows, next_to = after != END, after >= 0
        _, later = np.unique(own[next_to] * (len(known.words) + 1) + after[next_to], return_inverse=True)
        rows, at = np.unique(batch << 32 | place >> 1, return_inverse=True)
        sums = np.zeros(len(rows), SUMS)
        sums["row"] = rows & 0xFFFFFFFF
        for model, weight in (("target", target), ("background", np.ones(len(word)))):
            i = SUMS.names.index(model) - 1
            count = np.bincount(own, weight)[own]
            joint = np.where(before == 0, 0, np.bincount(pair, weight)[pair])
            loss = np.where(follows, np.log(count + PRIOR), 0) - np.log(joint + PRIOR * known.share(count, i))
            if next_to.any():
                loss[next_to] -= np.log(np.bincount(later, weight[next_to])[later] + PRIOR * known.share(known.counts[i][after[next_to]], i))
            sums[model] = np.bincount(at, loss)
        parts = np.split(sums, np.searchsorted(rows >> 32, np.arange(1, len(batches))))
        others = {field.name: pa.nulls(len(batches), field.type) for field in passed.schema}
        packed = pa.table(others | {"batch": batches, "sums": pa.array([x.tobytes() for x in parts], pa.binary())})
        return pa.concat_tables([passed, packed.cast(passed.schema)])

    return scored


#: What a bucket adds to the losses of a text. Single precision halves what is sent back.
SUMS = np.dtype([("row", np.int32), ("target", np.float32), ("background", np.float32)])


def add_up(table: pa.Table) -> pa.Table:
    """The documents of one batch with their losses from all buckets."""
    filled = table["sums"].is_valid()
    documents = table.filter(pa.compute.invert(filled))
    sums = np.concatenate([np.zeros(0, SUMS), *[np.frombuffer(x.as_buffer(), SUMS) for x in table.filter(filled)["sums"]]])
    row = documents["row"].to_numpy()
    losses = {c: documents[c].to_numpy() + np.bincount(sums["row"], sums[c], len(row))[row] for c in ("target", "background")}
    return pa.table({"kept": documents["kept"], "words": documents["words"], **losses})


def cross_entropy_difference(docs: DataFrame, text: str = "text", target: str = "target", name: str = "found", most: int = FREQUENT) -> DataFrame:
    """``docs`` without text and target, with a column ``name``: ``struct<words, target_loss, background_loss, score>``.

    The background model is counted on all of ``docs``, the target model on those with a true ``target``. Losses
    are means over the words of the whole text, in nats; the score is the background's less the target's. Null
    texts count as empty, and texts without words have zeros. Repeated rows count, and are returned, as often as
    they occur. The result does not depend on ``most``, the number of words that every task knows.
    """
    kept = [c for c in docs.columns if c not in (text, target)]
    marked = F.coalesce(F.col(target).cast("boolean"), F.lit(False)).alias("target")
    texts = docs.select(F.col(text).alias("text"), marked)
    known = frequent_words(texts, most)
    buckets = max(int(known.totals[1]) // BUCKET, docs.sparkSession.sparkContext.defaultParallelism)
    # A struct needs a field even where nothing else is kept.
    whole = docs.select(F.struct(F.lit(True).alias("__whole"), *[F.col(f"`{c}`") for c in kept]).alias("kept"), F.col(text).alias("text"), marked)
    result = f"kept {whole.schema['kept'].dataType.simpleString()}, words long, target double, background double"
    dealt = whole.mapInArrow(score_frequent(known, buckets), f"batch long, row int, {result}, bucket int, word binary, before binary, after binary, place binary")
    scored = dealt.groupBy("bucket").applyInArrow(score_rare(known), f"batch long, row int, {result}, sums binary")
    losses = scored.groupBy("batch").applyInArrow(add_up, result)
    size = F.greatest("words", F.lit(1))
    found = F.struct("words", (F.col("target") / size).alias("target_loss"), (F.col("background") / size).alias("background_loss"),
                     ((F.col("background") - F.col("target")) / size).alias("score"))
    return losses.select(*[F.col("kept").getField(c).alias(c) for c in kept], found.alias(name))
