"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotcat.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (longs); a component is its smallest node.

    In each round a node takes the smallest component among its own and its neighbours', and then the
    component of that one. Each round is a stored table, so a lost executor costs one round at most.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")), "edges")
    found = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "components")
    while True:
        known = found.select(F.col("node").alias("b"), "component")
        near = both.join(known, "b").groupBy("a").agg(F.min("component").alias("near")).withColumnRenamed("a", "node")
        hooked = found.join(near, "node").select("node", F.least("component", "near").alias("next"), "component")
        beyond = found.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        following = materialize(hooked.join(beyond, "next").select("node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") != F.col("component")).alias("changed")), "components")
        found = following.select("node", "component")
        if following.where("changed").isEmpty():
            return found
