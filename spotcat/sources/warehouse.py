"""Warehouse tables on Parquet: appends, full rebuilds and versioned publishing.

Plain Parquet has no transactions, so a rebuilt table is written to a new
version folder and made current by appending one row to a publish log. A
Spark job commit makes that row visible all at once, so readers see either the
old version or the new one, never a half-written table.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

PUBLISH_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("version_path", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table; one Spark job commit, retried as a whole."""
    df.write.mode("append").parquet(path)


def latest_published(spark: SparkSession, root: str) -> str | None:
    """Path of the current catalog version under ``root``, or None before the first publish."""
    log = f"{root}/_publish_log"
    try:
        rows = (spark.read.schema(PUBLISH_LOG_SCHEMA).parquet(log)
                .orderBy(F.col("seq").desc()).limit(1).collect())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return rows[0]["version_path"] if rows else None


def store_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version under ``root``, which no reader sees yet; returns its path."""
    version = f"{root}/v-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def make_current(spark: SparkSession, version: str, root: str) -> None:
    """Make a stored version, wherever it is, the one that readers of ``root`` see."""
    now = datetime.now(timezone.utc)
    entry = spark.createDataFrame([(int(now.timestamp() * 1_000_000), version, now)], PUBLISH_LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_publish_log")


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version under ``root`` and make it current; returns its path."""
    version = store_version(df, root)
    make_current(df.sparkSession, version, root)
    return version
