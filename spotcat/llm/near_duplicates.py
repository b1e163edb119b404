"""Near-duplicate documents by weighted MinHash signatures from hashed darts.

A text is the weighted set of its shingles of five words. Each occurrence of a
shingle is a region of unit width at which an endless, hashed sequence of
darts is thrown, ordered by rank. A document takes the darts up to a rank
that depends on its length alone, so that their number is about the same for
every document, and keeps the earliest dart for each coordinate of its
signature. Two signatures agree in a coordinate with the probability of the
weighted Jaccard similarity. Documents that agree in a whole band are compared
with few of the band's members, those still apart by an exact join on their
rare shingles. Each link is confirmed on the full shingle sets, and the
confirmed links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotcat.llm.components import connected_components
from spotcat.llm.text import MIX, STEP, mixed, words
from spotcat.operators.catalog import dimension_join
from spotcat.session import materialize

SHINGLE = 5
BANDS, ROWS = 24, 5
#: Slots in which shingles are counted to tell rare ones, and sets that are compared as one block.
SLOTS, BLOCK = 1 << 20, 256


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, told apart by occurrence, with their text; shorter texts are one shingle."""
    hashes, places = words(texts)
    lengths = np.bincount(places, minlength=len(texts))
    begin = np.cumsum(lengths) - lengths
    wide = np.minimum(lengths, SHINGLE)
    count = np.where(lengths > 0, lengths - wide + 1, 0)
    owner = np.repeat(np.arange(len(texts)), count)
    first = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begin[owner]
    joined = np.zeros(len(owner), np.uint64)
    for i in range(SHINGLE):
        inside = i < wide[owner]
        joined = np.where(inside, joined * STEP + hashes[np.minimum(first + i, len(hashes) - 1)], joined) if len(hashes) else joined
    keyed = mixed(joined) + mixed(owner)
    order = np.argsort(keyed, kind="stable")
    fresh = np.append(True, keyed[order][1:] != keyed[order][:-1]) if len(order) else np.zeros(0, bool)
    run = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    occurrence = np.empty(len(order), np.int64)
    occurrence[order] = np.arange(len(order)) - run
    return mixed(joined + occurrence.astype(np.uint64) * MIX), owner


def signatures(elements: np.ndarray, owner: np.ndarray, size: int, coordinates: int) -> np.ndarray:
    """The signature of each of ``size`` weighted sets: the earliest dart's name for each coordinate.

    ``elements`` are hashes of unit-width regions, ``owner`` the set of each. A set without elements
    keeps zeros. Where a coordinate has no dart, the set's rank limit is doubled and its darts thrown again.
    """
    weight = np.bincount(owner, minlength=size)
    limit = coordinates * (np.log(coordinates) + 3) / np.maximum(weight, 1)
    kept = np.full(size * coordinates, np.iinfo(np.uint64).max)
    waiting = weight > 0
    while waiting.any():
        active = np.flatnonzero(waiting[owner])
        darts, rank, place = elements[active], np.zeros(len(active)), owner[active]
        scale = (1 << 31) / limit
        while len(darts):
            darts = mixed(darts + MIX)
            rank = rank - np.log(((darts >> np.uint64(11)).astype(np.float64) + 1) / 2**53)
            thrown = rank <= limit[place]
            darts, rank, place = darts[thrown], rank[thrown], place[thrown]
            named = mixed(darts)
            at = place * coordinates + (named >> np.uint64(32)).astype(np.int64) % coordinates
            np.minimum.at(kept, at, (rank * scale[place]).astype(np.uint64) << np.uint64(32) | named & np.uint64(0xFFFFFFFF))
        empty = (kept.reshape(size, coordinates) == np.iinfo(np.uint64).max).any(axis=1) & (weight > 0)
        limit[empty] *= 2
        kept.reshape(size, coordinates)[empty] = np.iinfo(np.uint64).max
        waiting = empty
    kept.reshape(size, coordinates)[weight == 0] = 0
    return (kept & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(size, coordinates)


def sketches(texts: pd.Series) -> pd.DataFrame:
    """Of each whole text: a content hash (null without words), band hashes and the packed shingle set."""
    content, bands, sets = [], [], []

    def group(batch: list[str]) -> None:
        elements, owner = shingles(batch)
        seeds = np.arange(1, BANDS + 1, dtype=np.uint64) * MIX
        signed = signatures(elements, owner, len(batch), BANDS * ROWS).reshape(len(batch), BANDS, ROWS).astype(np.uint64)
        hashed = np.broadcast_to(seeds, (len(batch), BANDS)).copy()
        for i in range(ROWS):
            hashed = mixed(hashed * STEP + signed[:, :, i])
        ends = np.cumsum(np.bincount(owner, minlength=len(batch)))
        for i, part in enumerate(np.split(elements, ends[:-1])):
            content.append(int(mixed(np.array([part.sum(), len(part)], np.uint64)).sum().view(np.int64)) if len(part) else None)
            bands.append(hashed[i].view(np.int64) if len(part) else [])
            sets.append(np.sort((part >> np.uint64(32)).astype(np.uint32)).tobytes())

    waiting: list[str] = []
    size = 0
    for text in texts:
        waiting.append(text or "")
        # However short a text is, it takes several hundred darts.
        size += len(waiting[-1]) + 2048
        if size > 1 << 20:
            group(waiting)
            waiting, size = [], 0
    if waiting:
        group(waiting)
    return pd.DataFrame({"content": pd.array(content, "Int64"), "bands": bands, "shingles": sets})


def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of packed shingle sets."""

    def of(a: bytes, b: bytes) -> float:
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = np.concatenate([x, y])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return shared / max(len(both) - shared, 1)

    return pd.Series([of(a, b) for a, b in zip(left, right, strict=True)], dtype=float)


def rare_shingles(open_sets: DataFrame, least: float) -> DataFrame:
    """``content, component, size, place, token``: the rarest shingles of each set, of which two similar sets share one.

    All sets are ordered alike, so of two that are ``least`` similar the first shingle in common is
    among the first ``1 - least`` of both. The counts behind the order only keep common shingles out.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for packed in batch["shingles"]:
                np.add.at(total, np.frombuffer(packed, np.uint32) % SLOTS, 1)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    counts = open_sets.select("shingles").mapInPandas(counted, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    frequency = np.zeros(SLOTS, np.int64)
    frequency[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    shared = open_sets.sparkSession.sparkContext.broadcast(frequency)

    @F.pandas_udf("array<long>")
    def first(sets: pd.Series) -> pd.Series:
        found = []
        for packed in sets:
            tokens = np.frombuffer(packed, np.uint32)
            order = np.lexsort((tokens, shared.value[tokens % SLOTS]))
            found.append(tokens[order[: len(tokens) - int(np.ceil(least * len(tokens) - 1e-9)) + 1]].astype(np.int64))
        return pd.Series(found)

    size = (F.length("shingles") / 4).cast("int").alias("size")
    return open_sets.select("content", "component", size, F.posexplode(first("shingles")).alias("place", "token"))


def candidate_pairs(tokens: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of different components that share a rare shingle and could be ``least`` similar.

    The sets with a common shingle are dealt into blocks, and each pair of blocks is a key of its own.
    """
    groups = tokens.groupBy("token").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("component").alias("low"), F.max("component").alias("high"))
    dealt = tokens.join(groups.where("low < high").select("token", "blocks"), "token").withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
    dealt = materialize(dealt, "tokens")

    def side(name: str, own: str, other: str, blocks: Column) -> DataFrame:
        values = [F.col(c).alias(f"{c}_{name}") for c in ("component", "size", "place")]
        return dealt.select("token", F.col("content").alias(name), *values, F.col("block").alias(own), F.explode(blocks).alias(other))

    left = side("a", "row", "column", F.sequence("block", F.col("blocks") - 1))
    right = side("b", "column", "row", F.sequence(F.lit(0), "block"))
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    possible = most * (1 + least) >= least * (F.col("size_a") + F.col("size_b")) - 1e-6
    met = left.join(right, ["token", "row", "column"]).where((F.col("component_a") != F.col("component_b")) & possible & ((F.col("row") < F.col("column")) | (F.col("a") < F.col("b"))))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def judged(pairs: DataFrame, details: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose shingle sets are ``least`` similar.

    A text that is in very many pairs as ``b`` gets a copy of its shingles for each block of them.
    """
    pairs = materialize(pairs, "pairs")
    crowded = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = dimension_join(pairs, crowded, ["b"], "left").select("a", "b", F.coalesce(F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"), F.lit(0)).alias("block"))
    left, right = (details.select(F.col("content").alias(name), F.col("shingles").alias(held)) for name, held in (("a", "x"), ("b", "y")))
    copied = dimension_join(right, crowded, ["b"], "left").select("b", "y", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"))
    alike = F.pandas_udf(similarity, "double")
    return materialize(dealt.join(left, "a").join(copied, ["b", "block"]).where(alike("x", "y") >= least).select("a", "b"), "links")


def confirmed_links(stored: DataFrame, least: float) -> DataFrame:
    """Links ``a, b`` that connect all content hashes whose texts share a band and are ``least`` similar.

    The members of a bucket, which share a band, are compared with one of them, and then with the best
    linked of its near ones: often the original of many copies. That settles most buckets. Those that still
    hold several components are settled by an exact join of all their members, linked ones too, so that no
    link depends on who was compared first.
    """
    rows = stored.select("content", F.posexplode("bands").alias("band", "bucket")).distinct()
    crowded = rows.groupBy("bucket").agg(F.min("content").alias("least"), F.max("content").alias("most")).where("least < most")
    shared = materialize(rows.join(crowded.select("bucket"), "bucket"), "buckets")
    details = stored.select("content", "shingles").join(shared.select("content").distinct(), "content", "left_semi")
    details = materialize(details.dropDuplicates(["content"]), "shingles")

    def with_centres(centres: DataFrame) -> DataFrame:
        return shared.join(centres, "bucket").where("content != centre").select(F.col("content").alias("a"), F.col("centre").alias("b")).distinct()

    # The least hash after a change of bits: a different member in each band of the same group.
    disguise = F.xxhash64("band")
    drawn = shared.groupBy("bucket", "band").agg(F.min(F.col("content").bitwiseXOR(disguise)).alias("least")).select("bucket", F.col("least").bitwiseXOR(disguise).alias("centre"))
    links = judged(with_centres(drawn), details, least)
    degrees = links.select(F.explode(F.array("a", "b")).alias("content")).groupBy("content").agg(F.count("*").alias("degree"))
    linked = shared.join(degrees, "content").groupBy("bucket").agg(F.max(F.struct("degree", "content"))["content"].alias("centre"))
    links = links.union(judged(with_centres(linked).join(links, ["a", "b"], "left_anti"), details, least))
    known = connected_components(links)
    component = F.coalesce("component", "content").alias("component")
    members = shared.join(known.withColumnRenamed("node", "content"), "content", "left").select("bucket", "content", component)
    unsettled = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("n > 2 and low < high")
    waiting = materialize(members.join(unsettled.select("bucket"), "bucket").select("content", "component").distinct(), "unsettled")
    links = known.select(F.col("node").alias("a"), F.col("component").alias("b"))
    if waiting.isEmpty():
        return links
    return links.union(judged(candidate_pairs(rare_shingles(details.join(waiting, "content"), least), least), details, least))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``key, group_id`` for every row: rows of one group are linked by similarities of ``least`` or more.

    ``group_id`` is the smallest key of the group. Texts with the same words are one node of the graph,
    however many copies there are. A text without words, or a null one, is alone in its group, whose id
    is its own key. Rows with equal keys keep their own rows; a null key stays null but groups others.
    """
    sketched = F.pandas_udf(sketches, "content long, bands array<long>, shingles binary").asNondeterministic()
    stored = materialize(docs.select(F.col(key).alias("key"), sketched(F.col(text)).alias("sketch")).select("key", "sketch.*"), "sketches")
    linked = connected_components(confirmed_links(stored.where("content is not null"), least))
    nodes = stored.select("key", "content").join(linked.withColumnRenamed("node", "content"), "content", "left").select("key", F.coalesce("component", "content").alias("component"))
    nodes = materialize(nodes, "members")
    first = nodes.where("component is not null").groupBy("component").agg(F.min("key").alias("first"))
    return nodes.join(first, "component", "left").select(F.col("key").alias(key), F.coalesce("first", "key").alias("group_id"))
