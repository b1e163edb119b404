"""Spec snapshot history: validity intervals and attribute changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPEC_ATTRIBUTES = ["free_tier", "architecture", "cpu_speed", "vpc", "memory"]


def _snapshot_index(snapshots: DataFrame, partition: list[str]) -> DataFrame:
    """Number the distinct snapshot times (per partition) in order, 0-based, with the next one.

    The snapshot list has one row per snapshot, so this window is tiny.
    """
    w = Window.partitionBy(*partition).orderBy("snapshot_at") if partition else \
        Window.orderBy("snapshot_at")
    return (snapshots.select(*partition, "snapshot_at").distinct()
            .withColumn("_idx", F.row_number().over(w) - 1)
            .withColumn("_next_at", F.lead("snapshot_at").over(w)))


def spec_history_scd2(specs: DataFrame) -> DataFrame:
    """Validity intervals of each type's set of spec tuples across snapshots.

    A version is a maximal run of consecutive snapshots that all hold the type
    with the same set of tuples; a snapshot lacking the type ends the run.
    """
    rows = specs.select("instance_type", *SPEC_ATTRIBUTES, "snapshot_at").distinct()
    idx = _snapshot_index(rows, [])
    per_snap = (rows.groupBy("instance_type", "snapshot_at")
                .agg(F.array_sort(F.collect_set(F.struct(*SPEC_ATTRIBUTES))).alias("tuples"))
                .withColumn("_sig", F.to_json("tuples"))
                .join(idx, ["snapshot_at"]))
    w = Window.partitionBy("instance_type").orderBy("_idx")
    starts = (F.lag("_idx").over(w).isNull() | (F.lag("_idx").over(w) != F.col("_idx") - 1)
              | (F.lag("_sig").over(w) != F.col("_sig")))
    runs = per_snap.withColumn("_start", starts).withColumn(
        "_run", F.sum(F.col("_start").cast("int")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = (runs.groupBy("instance_type", "_run")
                .agg(F.min("snapshot_at").alias("valid_from"),
                     F.max_by("_next_at", "_idx").alias("valid_to"),
                     F.first("tuples").alias("tuples")))
    return versions.select(
        "instance_type", F.inline("tuples"), "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current")).select(
        "instance_type", *SPEC_ATTRIBUTES, "valid_from", "valid_to", "is_current")


def spec_changes(specs: DataFrame) -> DataFrame:
    """Types whose single spec row changed between consecutive snapshots of a provider."""
    rows = specs.select("provider", "instance_type", *SPEC_ATTRIBUTES, "snapshot_at").distinct()
    idx = _snapshot_index(rows, ["provider"])
    per_snap = (rows.groupBy("provider", "instance_type", "snapshot_at")
                .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*SPEC_ATTRIBUTES)).alias("s"))
                .where(F.col("_n") == 1)
                .join(idx.select("provider", "snapshot_at", "_idx"),
                      ["provider", "snapshot_at"]))
    a = per_snap.select("provider", "instance_type", F.col("_idx"),
                        F.col("snapshot_at").alias("from_snapshot"), F.col("s").alias("a"))
    b = per_snap.select("provider", "instance_type", (F.col("_idx") - 1).alias("_idx"),
                        F.col("snapshot_at").alias("to_snapshot"), F.col("s").alias("b"))
    pairs = a.join(b, ["provider", "instance_type", "_idx"])
    diffs = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in SPEC_ATTRIBUTES]
    changed = F.concat_ws(",", *diffs)
    return (pairs.withColumn("changed", changed).where(F.col("changed") != "")
            .select("provider", "instance_type", "from_snapshot", "to_snapshot", "changed"))
