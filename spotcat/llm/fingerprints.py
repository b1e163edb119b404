"""Document fingerprints: Merkle trees over paragraphs and sections.

A paragraph is a line. A section ends after a paragraph whose own digest says
so, about every fourth, so that an edit leaves the other sections as they
are. A section's digest covers its paragraphs' digests, and the root covers
the sections'. Equal roots mean equal texts; where roots differ, only
differing sections are opened to find the edited paragraphs. The printed
fingerprint adds short names of the phrases below the paragraphs, which tell
how much two texts share.
"""

from __future__ import annotations

import re
from base64 import b64decode, b64encode
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stretches of at most 24 characters, counted from the start of each sentence; a text's opening has shorter ones,
#: so that very short texts can be compared too.
PHRASE = re.compile(r"[^.!?\n]{1,24}[.!?]*|[.!?]+")
FIRST, OPENING = re.compile(r"[^\n]{1,4}"), 48
DIGEST = 16
TREE = "struct<root: string, sections: array<struct<digest: string, paragraphs: array<string>>>>"


def digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=DIGEST).digest()


def sections(text: str) -> list[list[bytes]]:
    """The paragraphs' digests, by section."""
    found: list[list[bytes]] = [[]]
    for paragraph in text.split("\n"):
        found[-1].append(digest(paragraph.encode()))
        if found[-1][-1][0] < 64:
            found.append([])
    return found if found[-1] else found[:-1]


def root(tree: list[list[bytes]]) -> bytes:
    return digest(b"".join(digest(b"".join(section)) for section in tree))


def merkle_tree(text: str) -> Column:
    """The tree of a text column as a struct of hexadecimal digests; a null text counts as empty."""

    def trees(texts: pd.Series) -> pd.DataFrame:
        built = [sections(text or "") for text in texts]
        return pd.DataFrame({
            "root": [root(tree).hex() for tree in built],
            "sections": [[{"digest": digest(b"".join(section)).hex(), "paragraphs": [p.hex() for p in section]} for section in tree] for tree in built],
        })

    return F.pandas_udf(trees, TREE[7:-1]).asNondeterministic()(F.col(text))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Digests of the new tree's paragraphs that the old one lacks, found below differing sections alone."""
    differing = F.filter(new["sections"], lambda section: ~F.array_contains(old["sections"]["digest"], section["digest"]))
    known = F.flatten(old["sections"]["paragraphs"])
    found = F.array_except(F.flatten(F.transform(differing, lambda section: section["paragraphs"])), known)
    return F.when(old["root"] == new["root"], F.array().cast("array<string>")).otherwise(found)


def fingerprint(text: Column) -> Column:
    """``root:phrases`` of a text column; equal for equal texts only. A null text counts as empty."""

    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([f"{root(sections(text)).hex()}:{names(text)}" for text in texts.fillna("")], dtype=object)

    return F.pandas_udf(printed, "string").asNondeterministic()(text)


def names(text: str) -> str:
    """Three bytes for each phrase, in order."""
    hashes = np.array([crc32(phrase.encode()) for phrase in FIRST.findall(text[:OPENING]) + PHRASE.findall(text[OPENING:])], "<u4")
    return b64encode(hashes.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()).decode()


def phrases(printed: str) -> np.ndarray:
    """The sorted phrase names of a fingerprint."""
    packed = np.frombuffer(b64decode(printed[2 * DIGEST + 1 :]), np.uint8).reshape(-1, 3).astype(np.int32)
    return np.sort(packed[:, 0] | packed[:, 1] << 8 | packed[:, 2] << 16)


def shared(x: np.ndarray, y: np.ndarray) -> int:
    """How many elements two sorted arrays have in common, repeated ones as often as in both."""

    def numbered(values: np.ndarray) -> np.ndarray:
        at = np.arange(len(values))
        return values.astype(np.int64) << 32 | at - np.searchsorted(values, values)

    both = np.sort(np.concatenate([numbered(x), numbered(y)]))
    return int((both[1:] == both[:-1]).sum())


def likeness(left: Column, right: Column) -> Column:
    """The share of phrases that two fingerprints have in common, from 0 to 1; 1 for equal texts."""

    def alike(a: str, b: str) -> float:
        if a[: 2 * DIGEST] == b[: 2 * DIGEST]:
            return 1.0
        x, y = phrases(a), phrases(b)
        return 2 * shared(x, y) / max(len(x) + len(y), 1)

    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(*pair) for pair in zip(a, b, strict=True)], dtype=float)

    return F.pandas_udf(compared, "double")(left, right)


def compare_edits(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, from ``doc_id, text, edited, next_text``.

    ``near_edited`` and ``near_next`` tell how much a text shares with its edited version and with another text;
    ``edited_paragraphs`` are the digests of the edited version's new paragraphs, found below the differing sections.
    No text may be null. Each row is judged by itself.
    """
    printed = texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"), fingerprint(F.col("next_text")).alias("next"),
        merkle_tree("text").alias("tree"), merkle_tree("edited").alias("edited_tree"),
    )
    near = likeness(F.col("fingerprint"), F.col("edited_fingerprint")), likeness(F.col("fingerprint"), F.col("next"))
    return printed.select("*", near[0].alias("near_edited"), near[1].alias("near_next"), edited_paragraphs(F.col("tree"), F.col("edited_tree")).alias("edited_paragraphs")).drop("next", "tree", "edited_tree")


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, text, next_text``: each row's successor in descending order of its key; after the last, the first.

    Rows are dealt into ranges of keys, each of which also gets the row that follows its last one, so
    that no task sees more than its range. Null texts become empty, rows with a null key come last, and
    rows with equal keys are ordered by their text's hash.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / ranges for i in range(1, ranges + 1)]
    tops = np.unique(np.array(rows.agg(F.percentile_approx("key", cuts, max(10_000, 10 * ranges))).first()[0] or [0], np.int64))
    held = docs.sparkSession.sparkContext.broadcast(tops)

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series, known: pd.Series) -> pd.Series:
        """The range of a key; if it is the first of its range, also the one before."""
        tops = held.value
        own = np.where(known, np.searchsorted(tops, keys.to_numpy(np.int64)), 0)
        first = np.where(known, tops[np.minimum(own, len(tops) - 1)] == keys, False)
        return pd.Series([[r, (r + 1) % len(tops)] if top else [r] for r, top in zip(own.tolist(), first, strict=True)])

    dealt = rows.select("*", F.posexplode(ranges_of(F.coalesce("key", F.lit(0)), F.col("key").isNotNull())).alias("extra", "range"))
    order = Window.partitionBy("range").orderBy("extra", F.desc_nulls_last("key"), F.xxhash64("text"))
    following = dealt.withColumn("next_text", F.lead("text").over(order)).where("extra = 0")
    return following.select(F.col("key").alias(key), F.col("text").alias(text), F.coalesce("next_text", "text").alias("next_text"))
