"""Exact top-k search and fixity audits against plain versions, on rows made up for these tests."""

import numpy as np
from pyspark.sql import functions as F

from spotcat.llm.fixity import audit, warc_records
from spotcat.llm.top_k import cover_tree, search, top_inner_products


def best(ids, vectors, asked, k):
    scores = vectors @ vectors[np.flatnonzero(ids == asked)[0]]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != asked][:k]
    return [(int(ids[i]), int(scores[i])) for i in order]


def test_trees_find_what_comparing_all_pairs_finds():
    draw = np.random.default_rng(3)
    vectors = np.floor(draw.normal(size=(1500, 8)) * 20 + draw.integers(0, 5, (1500, 1)) * 40)
    vectors[100:600] = vectors[0]
    ids = draw.permutation(1500)
    rows, scores = search(*(cover_tree(ids, vectors) for _ in range(2)), 5)
    block = cover_tree(ids, vectors)
    for i in range(0, 1500, 37):
        found = [(int(block.ids[r]), int(s)) for r, s in zip(rows[i], scores[i])]
        assert found == best(ids, vectors, block.ids[i], 5)


def test_search_takes_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0]), (None, [9.0, 9.0]), (4, None)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = top_inner_products(vectors, vectors.where("id = 1"), 5).collect()
    assert [(r["rank"], r["id"], r["score"]) for r in found] == [(1, 2, 5), (2, 3, 1)]
    assert top_inner_products(vectors.limit(0), vectors, 5).count() == 0


def test_audit_locates_damaged_records(spark):
    pages = spark.range(3000).select("id", F.repeat(F.col("id").cast("string"), 50).alias("body")).union(spark.createDataFrame([(None, None)], "id long, body string"))
    first = warc_records(pages, F.lit("http://example.org/"), F.col("body"), F.concat(F.lit("a"), F.coalesce(F.col("id") % 3, F.lit(0))), F.col("id"))
    laid = first.orderBy("archive", "offset").collect()
    ends = {}
    for row in laid:
        assert row["offset"] == ends.get(row["archive"], 0)
        ends[row["archive"]] = row["offset"] + len(row["record"])
    lost, changed, added = laid[5], laid[1700], ("b", 0, b"new")
    rows = [(r["archive"], r["offset"], bytes(r["record"]) + b"!" * (r == changed)) for r in laid if r != lost] + [added, ("b", None, b"x")]
    second = spark.createDataFrame(rows, "archive string, offset long, record binary")
    found = {(r["archive"], r["offset"], r["finding"]) for r in audit(first, second).collect()}
    assert found == {(lost["archive"], lost["offset"], "missing"), (changed["archive"], changed["offset"], "changed"), ("b", 0, "extra")}
    assert audit(first, first).count() == 0 and audit(first.limit(0), second.limit(0)).count() == 0
