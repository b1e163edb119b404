"""Read the landed source tables with their declared schemas."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotcat.schemas import SOURCE_SCHEMAS
from spotcat.session import spread


#: When a row of each table arrived, and whether later rows come on top of earlier ones instead of replacing them.
ARRIVAL = {
    "aws_spot_history": ("fetched_at", True), "azure_price_pages": ("landed_at", True),
    "aws_instance_types": ("snapshot_at", False), "azure_vm_sizes": ("fetched_at", False), "on_demand_list": ("list_date", False),
}


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of that table."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SourceTables:
    """The six landed tables of one folder, each read once per instance.

    The three growing tables are spread over the session's parallelism when
    stored in fewer splits than that (see :func:`spotcat.session.spread`).
    With ``before``, only what had arrived by then is seen; with ``since``, of
    pulls and pages only those that arrived from then on. Both have a time zone.
    """

    def __init__(self, spark: SparkSession, folder: str, since: datetime | None = None, before: datetime | None = None):
        self.spark = spark
        self.folder = folder
        self.since = since
        self.before = before

    def as_stored(self, name: str) -> DataFrame:
        """The table's rows that have arrived, in the partitions they are stored in."""
        rows = read_source(self.spark, self.folder, name)
        if name not in ARRIVAL:
            return rows
        arrived, growing = ARRIVAL[name]
        at = F.timestamp_micros(F.unix_date(arrived).cast("long") * 86_400_000_000) if arrived == "list_date" else F.col(arrived)
        if self.before is not None:
            rows = rows.where(at < F.lit(self.before))
        if self.since is not None and growing:
            rows = rows.where(at >= F.lit(self.since))
        return rows

    @cached_property
    def aws_spot_history(self) -> DataFrame:
        return spread(self.as_stored("aws_spot_history"), "pull_id", "Timestamp")

    @cached_property
    def azure_price_pages(self) -> DataFrame:
        return spread(self.as_stored("azure_price_pages"), "page_id")

    @cached_property
    def raw_spot_prices(self) -> DataFrame:
        return spread(self.as_stored("raw_spot_prices"), "time_stamp")

    @cached_property
    def aws_instance_types(self) -> DataFrame:
        return self.as_stored("aws_instance_types")

    @cached_property
    def on_demand_list(self) -> DataFrame:
        return self.as_stored("on_demand_list")

    @cached_property
    def azure_vm_sizes(self) -> DataFrame:
        return self.as_stored("azure_vm_sizes")


def scan_landed_files(spark: SparkSession, prefix: str, name_glob: str = "*spot_prices*",
                      schema=None) -> DataFrame:
    """Read the landed batches under ``prefix`` whose name matches ``name_glob``.

    A batch is a folder ``provider=<provider>/batch=<name>``; both become
    columns. Adds ``source_file``, the path each row came from, for lineage.
    Spark lists the folders, and only matching ones are read.
    """
    reader = spark.read.option("basePath", prefix)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(f"{prefix}/provider=*/batch={name_glob}")
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def read_by_position(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read Parquet files written by another tool and bind their columns by position.

    Parquet binds by name, so files whose column names differ from the table's
    (but whose order matches) are read as they are and renamed afterwards.
    """
    return spark.read.parquet(path).toDF(*names)
