"""The price pipeline as one lazily built DataFrame graph.

``PricePipeline`` derives every intermediate table (landed spot rows, raw
warehouse tables, staging tables, provider catalogs, unified catalog) from the
six source tables without writing anything. Reports build on these
properties, and the jobs in :mod:`spotcat.plans.jobs` write the same
DataFrames to storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotcat.functions import aws_batch_label
from spotcat.operators.catalog import (
    aws_spot_catalog,
    azure_spot_catalog,
    dimension_join,
    observations,
    stage_distinct,
    unified_catalog_from_raw,
)
from spotcat.operators.incremental import first_load_wins, keep_latest_batch, merge_new_rows, merged_price_range
from spotcat.operators.normalize import (
    migrate_legacy_spot,
    normalize_aws_specs,
    normalize_aws_spot,
    normalize_azure_specs,
    normalize_azure_spot,
    normalize_on_demand,
    page_items,
    spot_items,
    valid_rows,
)
from spotcat.schemas import FULL_KEY, ON_DEMAND_COLUMNS, SPEC_COLUMNS, SPOT_COLUMNS
from spotcat.session import materialize
from spotcat.sources.tables import SourceTables

AWS_LANDED_COLUMNS = [*SPOT_COLUMNS, "batch", "pull_id"]
AZURE_LANDED_COLUMNS = [*SPOT_COLUMNS, "fetch_id", "batch"]


class PricePipeline:
    """All derived tables of one folder of landed source tables.

    Nothing is stored: each report reads the columns of the source tables that
    it needs.
    """

    def __init__(self, spark: SparkSession, folder: str, location: str = "homewest",
                 regions: Sequence[str] | None = None, skus: Sequence[str] | None = None,
                 since: datetime | None = None, before: datetime | None = None):
        self.spark = spark
        self.src = SourceTables(spark, folder, since, before)
        self.location = location
        self.regions = regions
        self.skus = skus

    # -- ingest -----------------------------------------------------------------------------
    @cached_property
    def aws_spot_checked(self) -> DataFrame:
        """Every AWS history record normalised, with its reject reason."""
        return normalize_aws_spot(self.src.aws_spot_history)

    @cached_property
    def aws_spot_all_pulls(self) -> DataFrame:
        """Valid AWS rows of every pull, before label replacement."""
        return valid_rows(self.aws_spot_checked)

    @cached_property
    def aws_spot_landed_with_time(self) -> DataFrame:
        """Valid AWS rows left in the landing area (the latest pull under each label).

        The latest pulls come from a scan of the label columns alone, as they are stored. Records of replaced
        pulls are left out before any text is parsed, and labels are only written out for the few different ones.
        """
        window = ["AvailabilityZone", "window_start", "window_end"]
        pulls = self.src.as_stored("aws_spot_history").groupBy(*window, "pull_id").agg(F.max("fetched_at").alias("fetched_at"))
        labels = pulls.withColumn("batch", aws_batch_label(*[F.col(c) for c in window]))
        latest = keep_latest_batch(materialize(labels, "pull_labels")).select(*window, "pull_id")
        history = dimension_join(self.src.aws_spot_history, latest, latest.columns, "left_semi")
        return valid_rows(normalize_aws_spot(history))

    @cached_property
    def aws_spot_landed(self) -> DataFrame:
        return self.aws_spot_landed_with_time.select(*AWS_LANDED_COLUMNS)

    @cached_property
    def azure_items(self) -> DataFrame:
        return spot_items(page_items(self.src.azure_price_pages), self.regions, self.skus)

    @cached_property
    def azure_spot_checked(self) -> DataFrame:
        return normalize_azure_spot(self.azure_items)

    @cached_property
    def azure_spot_landed_with_time(self) -> DataFrame:
        return valid_rows(self.azure_spot_checked)

    @cached_property
    def azure_spot_landed(self) -> DataFrame:
        return self.azure_spot_landed_with_time.select(*AZURE_LANDED_COLUMNS)

    @cached_property
    def aws_specs_checked(self) -> DataFrame:
        return normalize_aws_specs(self.src.aws_instance_types)

    @cached_property
    def aws_specs(self) -> DataFrame:
        return valid_rows(self.aws_specs_checked)

    @cached_property
    def azure_specs_checked(self) -> DataFrame:
        return normalize_azure_specs(self.src.azure_vm_sizes, self.location)

    @cached_property
    def azure_specs(self) -> DataFrame:
        return valid_rows(self.azure_specs_checked)

    @cached_property
    def on_demand_checked(self) -> DataFrame:
        return normalize_on_demand(self.src.on_demand_list)

    @cached_property
    def on_demand(self) -> DataFrame:
        return valid_rows(self.on_demand_checked)

    @cached_property
    def legacy_checked(self) -> DataFrame:
        return migrate_legacy_spot(self.src.raw_spot_prices)

    @cached_property
    def legacy_spot(self) -> DataFrame:
        """The earlier warehouse's raw spot table in typed form."""
        return valid_rows(self.legacy_checked)

    # -- raw warehouse tables -----------------------------------------------------------------
    @cached_property
    def incoming_spot(self) -> DataFrame:
        """Landed spot rows of both providers in the six-column layout."""
        return self.aws_spot_landed.select(*SPOT_COLUMNS).unionByName(
            self.azure_spot_landed.select(*SPOT_COLUMNS))

    @cached_property
    def raw_spot(self) -> DataFrame:
        """The raw spot table after the load: stored rows plus unseen full keys."""
        return merge_new_rows(self.legacy_spot, self.incoming_spot)

    @cached_property
    def price_ranges(self) -> DataFrame:
        """The lowest and highest price of every full key of the raw spot table."""
        return merged_price_range(self.legacy_spot, self.incoming_spot)

    @cached_property
    def spec_snapshots(self) -> DataFrame:
        """Spec rows of both providers with their snapshot time (Azure: AWS-only columns NULL)."""
        azure = self.azure_specs.select(
            "instance_type", F.lit(None).cast("boolean").alias("free_tier"),
            F.lit(None).cast("string").alias("architecture"),
            F.lit(None).cast("double").alias("cpu_speed"), "vpc", "memory", "provider",
            "snapshot_at")
        return self.aws_specs.unionByName(azure)

    @cached_property
    def raw_specs(self) -> DataFrame:
        """The raw spec table: each type's rows from its first snapshot."""
        return first_load_wins(self.spec_snapshots, "snapshot_at").select(*SPEC_COLUMNS)

    @cached_property
    def raw_on_demand(self) -> DataFrame:
        """The raw list price table: each type's rows from its first list version."""
        return first_load_wins(self.on_demand, "list_date").select(*ON_DEMAND_COLUMNS)

    # -- staging and catalogs -------------------------------------------------------------------
    @cached_property
    def staging_aws_spot(self) -> DataFrame:
        return stage_distinct(self.raw_spot, "AWS")

    @cached_property
    def staging_azure_spot(self) -> DataFrame:
        return stage_distinct(self.raw_spot, "Azure")

    @cached_property
    def staging_aws_specs(self) -> DataFrame:
        return stage_distinct(self.raw_specs, "AWS")

    @cached_property
    def staging_azure_specs(self) -> DataFrame:
        return stage_distinct(self.raw_specs, "Azure")

    @cached_property
    def staging_on_demand(self) -> DataFrame:
        return stage_distinct(self.raw_on_demand)

    @cached_property
    def aws_catalog(self) -> DataFrame:
        return aws_spot_catalog(self.staging_aws_spot, self.staging_aws_specs)

    @cached_property
    def azure_catalog(self) -> DataFrame:
        return azure_spot_catalog(self.staging_azure_spot, self.staging_azure_specs)

    @cached_property
    def catalog(self) -> DataFrame:
        """The unified cross-provider spot price catalog.

        Equal to the union of both provider catalogs without duplicates, built
        in one pass: the final DISTINCT already removes what the staging
        DISTINCTs would, so the raw rows join the specs of both providers
        directly and only one full shuffle remains.
        """
        return unified_catalog_from_raw(self.raw_spot, self.raw_specs)

    @cached_property
    def observations(self) -> DataFrame:
        """Distinct price points of the unified catalog.

        The catalog's left join keeps every raw spot row and only adds spec
        columns, so its distinct (provider, az, type, product, time, price)
        rows are those of the raw spot table: no join or wide DISTINCT needed.
        """
        return observations(self.raw_spot)

    @cached_property
    def records(self) -> DataFrame:
        """The observations with the lowest price of each series and time, for reports that read no others."""
        return self.price_ranges.select(*FULL_KEY, F.col("lowest").alias("spot_price"))
