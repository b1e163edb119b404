"""Deliver a table to a SQL warehouse over JDBC for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                num_partitions: int = 8) -> DataFrame:
    """Replace ``table`` at ``url`` with the rows of ``df`` and read them back.

    The write truncates and refills the table inside the database's own
    transaction handling; connection properties (passwords included) are
    passed straight to the driver and never logged or returned.
    """
    props = dict(properties or {})
    (df.repartition(num_partitions)
       .write.mode("overwrite")
       .option("truncate", "true")
       .jdbc(url, table, properties=props))
    spark: SparkSession = df.sparkSession
    return spark.read.jdbc(url, table, properties=props)
