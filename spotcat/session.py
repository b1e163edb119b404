"""Session-level helpers: where jobs keep their written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def runs_locally(master: str) -> bool:
    """Whether driver and executors are one process, as in ``local[4]``."""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting points at storage every executor can reach, and
    jobs write their tables and checkpoints under it. Only when the session
    has none (a local run) is a fresh temporary folder created and set; on a
    cluster its absence is an error, since executors would each write to a disk
    of their own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not runs_locally(sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="spotcat-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/spotcat/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return a DataFrame reading it back.

    Used for intermediate tables that several branches of a plan read: they
    are computed once, their lineage is cut (a lost executor re-reads files
    instead of recomputing the pipeline), and later scans get column pruning.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-spread a scan over the session's parallelism when it yields fewer splits.

    A large table stored as one unsplittable file is read by a single task;
    spreading it by high-cardinality columns lets the parsing that follows use
    every core. Sources already split into enough partitions are left as read.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *columns)
