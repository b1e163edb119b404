"""Fixity audits of web archives: find damaged records by comparing Merkle trees.

Each record's digest is a leaf. Leaves are ordered by offset and grouped by
fixed ranges of bytes, these by wider ranges, up to one root for each archive.
Two replicas are compared from the roots down, opening only ranges whose
digests differ, so that sound archives cost one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotcat.session import materialize

#: Bits of the narrowest range (64 KiB), and by how many bits the next one is wider.
NARROW, WIDER = 16, 4


def warc_records(pages: DataFrame, url: Column, body: Column, archive: Column, order: Column) -> DataFrame:
    """Pages as WARC resource records: ``archive, offset, record``, laid out in ``order`` within their archive.

    A null url or body is written as an empty one.
    """
    content = F.coalesce(body.cast("binary"), F.lit(b""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Length: "), F.length(content).cast("string"), F.lit("\r\n\r\n"))
    laid = pages.select(archive.alias("archive"), order.alias("order"), F.concat(head.cast("binary"), content, F.lit(b"\r\n\r\n")).alias("record"))
    before = Window.partitionBy("archive").orderBy("order", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return laid.select("archive", (F.sum(F.length("record")).over(before) - F.length("record")).alias("offset"), "record")


def digests(records: DataFrame) -> DataFrame:
    """The leaves: ``archive, offset, length, digest``; records with a null offset or content are skipped."""
    known = records.where(F.col("offset").isNotNull() & F.col("record").isNotNull())
    return known.select(F.coalesce("archive", F.lit("")).alias("archive"), "offset", F.length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))


def merkle_levels(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Digests of ever wider ranges ``archive, range, digest``, narrowest first; the last is the root."""
    found, below = [], leaves.select("archive", F.shiftright("offset", NARROW).alias("range"), F.col("offset").alias("place"), "digest")
    for _ in range(levels):
        ordered = F.sort_array(F.collect_list(F.struct("place", "digest")))
        level = below.groupBy("archive", "range").agg(F.sha2(F.to_json(ordered), 256).alias("digest"))
        found.append(level)
        below = level.select("archive", F.shiftright("range", WIDER).alias("range"), F.col("range").alias("place"), "digest")
    return found


def stored_tree(leaves: DataFrame, levels: int) -> DataFrame:
    """All levels of a replica's tree in one stored table."""
    tree = None
    for i, level in enumerate(merkle_levels(leaves, levels)):
        part = level.withColumn("level", F.lit(i))
        tree = part if tree is None else tree.union(part)
    return materialize(tree, "merkle_tree")


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas (``archive, offset, record``) differ: ``archive, offset, length, finding``.

    The finding is ``changed``, ``missing`` (only the first has it) or ``extra`` (only the second). Equal
    replicas give no rows, and so do empty ones.
    """
    leaves = [materialize(digests(replica), "record_digests") for replica in (first, second)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in leaves)
    levels = 1
    while last >> NARROW + WIDER * (levels - 1):
        levels += 1
    trees = [stored_tree(side, levels) for side in leaves]

    def differing(sides: list[DataFrame], keys: list[str]) -> DataFrame:
        a, b = (side.withColumnRenamed("digest", name) for side, name in zip(sides, "ab", strict=True))
        return a.join(b, keys, "full").where(~F.col("a").eqNullSafe(F.col("b")))

    suspect = None
    for level in reversed(range(levels)):
        sides = [tree.where(F.col("level") == level).select("archive", "range", "digest") for tree in trees]
        if suspect is not None:
            sides = [side.withColumn("above", F.shiftright("range", WIDER)).join(suspect, ["archive", "above"], "left_semi").drop("above") for side in sides]
        suspect = differing(sides, ["archive", "range"]).select("archive", F.col("range").alias("above"))
    inside = [side.withColumn("above", F.shiftright("offset", NARROW)).join(suspect, ["archive", "above"], "left_semi").drop("above") for side in leaves]
    inside[1] = inside[1].withColumnRenamed("length", "length_there")
    finding = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return differing(inside, ["archive", "offset"]).select("archive", "offset", F.coalesce("length", "length_there").alias("length"), finding.alias("finding"))
