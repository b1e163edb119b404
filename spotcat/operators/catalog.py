"""Staging, provider catalogs and the unified cross-provider spot price catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotcat.schemas import (
    AWS_CATALOG_COLUMNS,
    AZURE_CATALOG_COLUMNS,
    CATALOG_COLUMNS,
    OBSERVATION_COLUMNS,
)

# Dimension sides (specs, list prices) are broadcast only up to this many rows.
BROADCAST_MAX_ROWS = 500_000


def within_rows(dim: DataFrame, most: int) -> bool:
    """Whether a dimension has at most ``most`` rows as it stands now; counts no further than that."""
    return dim.limit(most + 1).count() <= most


def dimension_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str,
                   max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when it is small.

    The dimension's rows are counted each time, as tables grow within a session. Within the bound it is
    broadcast, so the fact side is never shuffled and a hot key (one instance
    type holding a large share of rows) costs nothing extra. Beyond it the join
    falls back to a shuffle join, where adaptive execution splits skewed keys.
    """
    if within_rows(dim, max_broadcast_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, list(on), how)


def stage_distinct(raw: DataFrame, provider: str | None = None) -> DataFrame:
    """A staging table: the raw rows (of one provider) without exact copies."""
    if provider is not None:
        raw = raw.where(F.col("provider") == provider)
    return raw.distinct()


def aws_spot_catalog(spot_stage: DataFrame, spec_stage: DataFrame) -> DataFrame:
    """Each distinct AWS spot row with every matching spec row, unmatched prices kept."""
    specs = spec_stage.select("instance_type", "provider", "vpc", "cpu_speed", "memory",
                              "architecture")
    return dimension_join(spot_stage, specs, ["instance_type", "provider"], "left") \
        .select(*AWS_CATALOG_COLUMNS)


def azure_spot_catalog(spot_stage: DataFrame, spec_stage: DataFrame) -> DataFrame:
    """Each distinct Azure spot row with every matching VM size row, unmatched prices kept."""
    specs = spec_stage.select("instance_type", "provider", "vpc", "memory")
    return dimension_join(spot_stage, specs, ["instance_type", "provider"], "left") \
        .select(*AZURE_CATALOG_COLUMNS)


def unified_catalog(*catalogs: DataFrame) -> DataFrame:
    """Provider catalogs projected to the shared columns, unioned, exact copies merged."""
    out = None
    for cat in catalogs:
        part = cat.select(*CATALOG_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def observations(catalog: DataFrame) -> DataFrame:
    """Distinct (provider, az, instance_type, prod_desc, time_stamp, spot_price) price points."""
    return catalog.select(*OBSERVATION_COLUMNS).distinct()


def unified_catalog_from_raw(raw_spot: DataFrame, raw_specs: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """The unified catalog straight from the raw tables of both providers.

    Joining every raw spot row to the distinct (type, vCPU, memory) specs of
    its provider and removing duplicates after projecting gives the same rows
    as staging each side, joining per provider and unioning: copies on either
    side only produce rows the final DISTINCT merges. ``more`` names further spot
    columns to keep.
    """
    specs = raw_specs.select("instance_type", "provider", "vpc", "memory").distinct()
    joined = dimension_join(raw_spot, specs, ["instance_type", "provider"], "left")
    return joined.select(*CATALOG_COLUMNS, *more).distinct()
