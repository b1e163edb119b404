"""The landing area: validated rows written per batch label, snapshots replaced whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def land_batches(df: DataFrame, path: str,
                 partition_cols: Sequence[str] = ("provider", "batch"),
                 order_col: str = "time_stamp") -> None:
    """Write rows partitioned by provider and batch label.

    Dynamic partition overwrite replaces exactly the labels present in ``df``,
    so a re-landed batch replaces the earlier one and other batches stay.
    Rows are range-partitioned on the label and then on ``order_col``, so many
    small labels share a writer task while a hot label is split across several
    tasks instead of one task writing it alone.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(tasks, *partition_cols, order_col)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def land_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole snapshot table (specs, list prices)."""
    df.write.mode("overwrite").parquet(path)


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a landing folder back with a declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)
