"""Exact search for the highest inner products with two cover trees.

Queries and candidates are packed into blocks, each with a tree whose nodes
know the radius that covers their vectors. A pair of nodes is left alone when
centres and radii show that no inner product can reach the worst kth score of
the node's queries; otherwise the wider node is opened. Blocks meet on the
cluster, and each query keeps the best of what its blocks found.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK, LEAF, SMALL = 4096, 64, 8


@dataclass
class Node:
    """The rows ``first`` to ``last`` of a block, all within ``radius`` of the centre."""

    centre: np.ndarray
    radius: float
    first: int
    last: int
    children: list[Node] = field(default_factory=list)
    norm: float = 0.0
    worst: float = -np.inf


@dataclass
class Block:
    ids: np.ndarray
    vectors: np.ndarray
    top: Node


def cover_tree(ids: np.ndarray, vectors: np.ndarray) -> Block:
    """Order the vectors along a cover tree: children have half their parent's radius and far-apart centres.

    Vectors that are almost alone near their centre are pooled, so that no leaf is tiny.
    """
    order: list[np.ndarray] = []

    def node(rows: np.ndarray, at: int, depth: int) -> Node:
        centre = vectors[rows].mean(axis=0)
        away = np.sqrt(((vectors[rows] - centre) ** 2).sum(axis=1))
        made = Node(centre, float(away.max(initial=0)), at, at + len(rows), norm=float(np.sqrt(centre @ centre)))
        if len(rows) <= LEAF or made.radius == 0 or depth == 40:
            order.append(rows)
            return made
        groups, pooled, rest = [], [], rows[np.argsort(away, kind="stable")]
        while len(rest):
            near = ((vectors[rest] - vectors[rest[0]]) ** 2).sum(axis=1) <= (made.radius / 2) ** 2
            (groups if near.sum() >= SMALL else pooled).append(rest[near])
            rest = rest[~near]
        if pooled:
            alone = np.concatenate(pooled)
            groups += np.array_split(alone, -(-len(alone) // LEAF))
        for group in groups:
            made.children.append(node(group, at, depth + 1))
            at += len(group)
        return made

    top = node(np.arange(len(ids)), 0, 0)
    arranged = np.concatenate(order)
    return Block(ids[arranged], vectors[arranged], top)


def widened(block: Block, width: int) -> Block:
    """The block with zeros behind vectors that are shorter than ``width``."""
    missing = width - block.vectors.shape[1]
    return cover_tree(block.ids, np.pad(block.vectors, ((0, 0), (0, missing)))) if missing else block


def reach(a: Node, b: Node) -> float:
    """No inner product between the two nodes' vectors is higher."""
    return float(a.centre @ b.centre) + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius


def search(queries: Block, candidates: Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query of a block the ``k`` best rows of the other block and their scores; -1 where there are fewer."""
    scores = np.full((len(queries.ids), k), -np.inf)
    rows = np.full((len(queries.ids), k), -1)
    names = np.append(candidates.ids, np.iinfo(np.int64).max)

    def visit(q: Node, c: Node, most: float) -> None:
        # A little room for rounding; ties have to be looked at, as the smaller id wins.
        if most * (1 + 1e-9) + 1e-6 < q.worst:
            return
        if not q.children and not c.children:
            own = slice(q.first, q.last)
            found = queries.vectors[own] @ candidates.vectors[c.first : c.last].T
            found[queries.ids[own, None] == candidates.ids[None, c.first : c.last]] = -np.inf
            both = np.hstack([scores[own], found])
            from_rows = np.hstack([rows[own], np.broadcast_to(np.arange(c.first, c.last), found.shape)])
            from_rows = np.where(np.isneginf(both), -1, from_rows)
            best = np.lexsort((names[from_rows], -both), axis=1)[:, :k]
            scores[own], rows[own] = np.take_along_axis(both, best, 1), np.take_along_axis(from_rows, best, 1)
            q.worst = float(scores[own, -1].min())
            return
        if c.children and (not q.children or c.radius >= q.radius):
            bounds = [(reach(q, child), i) for i, child in enumerate(c.children)]
            for bound, i in sorted(bounds, reverse=True):
                visit(q, c.children[i], bound)
        else:
            for child in q.children:
                visit(child, c, reach(child, c))
            q.worst = min(child.worst for child in q.children)

    visit(queries.top, candidates.top, reach(queries.top, candidates.top))
    return rows, scores


def blocks(vectors: DataFrame) -> DataFrame:
    """Rows ``id, vector`` packed where they are into blocks of at most ``BLOCK``, one tree each."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, rows = [], []

        def block() -> pd.DataFrame:
            width = max(map(len, rows))
            table = np.array([np.pad(row, (0, width - len(row))) for row in rows], float)
            return pd.DataFrame({"block": [pickle.dumps(cover_tree(np.array(ids, np.int64), table))]})

        for batch in batches:
            for name, row in zip(batch["id"], batch["vector"], strict=True):
                ids.append(name)
                rows.append(row)
                if len(ids) == BLOCK:
                    yield block()
                    ids, rows = [], []
        if ids:
            yield block()

    return vectors.mapInPandas(packed, "block binary")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` rows with the highest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (whole numbers as doubles, whose products stay below
    2**53, so that scores are exact). A query never finds rows of its own id; ties go to the smaller id;
    shorter vectors count as if filled with zeros. Rows with a null in either column take no part.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, block in zip(batch["asked"], batch["block"], strict=True):
                query, candidates = pickle.loads(asked), pickle.loads(block)
                width = max(query.vectors.shape[1], candidates.vectors.shape[1])
                query, candidates = widened(query, width), widened(candidates, width)
                rows, scores = search(query, candidates, k)
                some = rows >= 0
                yield pd.DataFrame({"query_id": np.repeat(query.ids, some.sum(axis=1)), "id": candidates.ids[rows[some]], "score": scores[some].astype(np.int64)})

    asked = blocks(queries.dropna().dropDuplicates(["id"])).withColumnRenamed("block", "asked")
    # Whole blocks meet here, not rows: the stated queries against all candidates.
    pairs = blocks(vectors.dropna()).crossJoin(asked)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    results = pairs.mapInPandas(found, "query_id long, id long, score long")
    return results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
