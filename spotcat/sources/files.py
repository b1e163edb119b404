"""Parquet files that other tools exported: chosen by name, read by column position.

Exports of one table often differ in column names and types from file to file,
while their column order is fixed. Parquet binds columns by name, so files are
read in groups of equal layout, each with the names that its files have.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotcat.operators.filters import matches_name

#: Files whose layout is looked up at the same time.
LOOKUPS = 16
#: Lets files in local folders have a colon in their name, such as a time; other storage ignores it.
ANY_NAME = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def files_named(spark: SparkSession, folders: Sequence[str], pattern: str) -> list[str]:
    """Paths of the files in ``folders`` whose own name fits ``pattern`` (``*`` is any text, case matters)."""
    listed = spark.read.format("binaryFile").load(list(folders)).select("path")
    return sorted(r.path for r in listed.where(matches_name(F.element_at(F.split("path", "/"), -1), pattern)).collect())


def by_layout(spark: SparkSession, paths: Sequence[str]) -> list[tuple[StructType, list[str]]]:
    """The files grouped by column names, types and order. Reads the footer of each file, no rows."""
    with ThreadPoolExecutor(LOOKUPS) as pool:
        layouts = pool.map(lambda path: spark.read.options(**ANY_NAME).parquet(path).schema, paths)
    groups: dict[str, tuple[StructType, list[str]]] = {}
    members = defaultdict(list)
    for path, layout in zip(paths, layouts, strict=True):
        members[layout.json()].append(path)
        groups[layout.json()] = layout, members[layout.json()]
    return list(groups.values())


def read_files_by_position(spark: SparkSession, paths: Sequence[str], names: Sequence[str]) -> list[DataFrame]:
    """The files' rows with the first columns named ``names``, and ``source_file``, the name of each row's file.

    One DataFrame for each layout, as types may differ. Columns after those named are left out; a file
    with fewer is an error.
    """
    tables = []
    for layout, members in by_layout(spark, paths):
        if len(layout) < len(names):
            raise ValueError(f"{members[0]} has {len(layout)} columns, not the {len(names)} expected")
        bound = [F.col(f"`{field.name}`").alias(name) for field, name in zip(layout, names, strict=False)]
        rows = spark.read.options(**ANY_NAME).schema(layout).parquet(*members)
        # The name comes percent-encoded, in which a plus sign stands for itself.
        name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        tables.append(rows.select(*bound, name.alias("source_file")))
    return tables
