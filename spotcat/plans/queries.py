"""Named queries over a folder of landed source tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the six source
tables as ``<name>.parquet``, and returns a DataFrame. Reports are lazy plans
over :class:`~spotcat.plans.pipeline.PricePipeline`; jobs that land or load
data write under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotcat.functions import unit_order_key
from spotcat.operators import audits, insights, planning, series, sketches, specs
from spotcat.operators.forecast import forecast_spot_price as price_forecast
from spotcat.operators.incremental import new_rows
from spotcat.operators.normalize import page_items
from spotcat.plans import jobs
from spotcat.plans.jobs import Workspace
from spotcat.plans.pipeline import PricePipeline
from spotcat.schemas import SPOT_COLUMNS
from spotcat.session import new_run_dir
from spotcat.sources.tables import scan_landed_files


def _svod(p: PricePipeline) -> DataFrame:
    return insights.spot_vs_on_demand(p.aws_catalog, p.staging_on_demand)


# -- catalog -------------------------------------------------------------------------------------
def price_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The unified cross-provider spot price catalog, derived without writing."""
    return PricePipeline(spark, folder).catalog


def aws_spot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return PricePipeline(spark, folder).aws_catalog


def azure_spot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return PricePipeline(spark, folder).azure_catalog


# -- savings against list prices -----------------------------------------------------------------
def spot_vs_on_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _svod(PricePipeline(spark, folder))


def discount_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return insights.discount_by_type(_svod(PricePipeline(spark, folder)))


def discount_by_size(spark: SparkSession, folder: str) -> DataFrame:
    return insights.discount_by_size(_svod(PricePipeline(spark, folder)))


def no_saving_share(spark: SparkSession, folder: str) -> DataFrame:
    return insights.no_saving_share(_svod(PricePipeline(spark, folder)))


def monthly_discount_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_discount_trend(_svod(PricePipeline(spark, folder)))


def savings_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return insights.savings_rollup(_svod(PricePipeline(spark, folder)))


def discount_size_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.discount_size_trend(_svod(PricePipeline(spark, folder)))


def spot_vs_list_asof(spark: SparkSession, folder: str) -> DataFrame:
    p = PricePipeline(spark, folder)
    aws_rows = p.observations.where(F.col("provider") == "AWS")
    return insights.spot_vs_list_asof(aws_rows, p.on_demand)


def azure_spot_discount(spark: SparkSession, folder: str) -> DataFrame:
    p = PricePipeline(spark, folder)
    return insights.azure_spot_discount(page_items(p.src.azure_price_pages))


def cross_provider_size_match(spark: SparkSession, folder: str, month: str = "2026-03"
                              ) -> DataFrame:
    return insights.cross_provider_size_match(PricePipeline(spark, folder).catalog, month)


def list_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """AWS list price changes between consecutive list versions of each type."""
    return insights.list_price_changes(PricePipeline(spark, folder).on_demand)


def windows_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly premium of Azure Windows spot prices over Linux ones in the same request."""
    return insights.windows_premium(page_items(PricePipeline(spark, folder).src.azure_price_pages))


def zone_month_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Mean spot discount against list price per zone and month."""
    return insights.zone_month_discount(_svod(PricePipeline(spark, folder)))


# -- incremental ---------------------------------------------------------------------------------
def new_price_rows(spark: SparkSession, folder: str, keys=None) -> DataFrame:
    p = PricePipeline(spark, folder)
    incoming = p.incoming_spot
    if keys is None:
        return new_rows(incoming, p.legacy_spot)
    return new_rows(incoming, p.legacy_spot, keys)


def new_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Spec rows of later snapshots whose type the first snapshot lacks."""
    specs = PricePipeline(spark, folder).aws_specs
    first = specs.agg(F.min("snapshot_at").alias("first_at"))
    stored = specs.join(first, specs["snapshot_at"] == first["first_at"], "left_semi")
    later = specs.join(first, specs["snapshot_at"] > first["first_at"], "left_semi")
    return new_rows(later, stored, ["provider", "instance_type"])


# -- series reports ------------------------------------------------------------------------------


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return series.price_change_log(PricePipeline(spark, folder).records)


def daily_spot_summary(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_spot_summary(PricePipeline(spark, folder).observations)


def time_weighted_spot_price(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return series.time_weighted_spot_price(PricePipeline(spark, folder).records, **parameters)


def hourly_spot_grid(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return series.hourly_spot_grid(PricePipeline(spark, folder).records, **parameters)


def latest_spot_price(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return series.latest_spot_price(PricePipeline(spark, folder).records, **parameters)


def stale_series(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return series.stale_series(PricePipeline(spark, folder).observations, **parameters)


def cheapest_zone_per_type(spark: SparkSession, folder: str) -> DataFrame:
    return series.cheapest_zone_per_type(PricePipeline(spark, folder).observations)


def region_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spread between the cheapest and dearest zone or region of each type and product."""
    return series.region_spread(PricePipeline(spark, folder).observations)


def price_per_vcpu_leaderboard(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    return series.price_per_vcpu_leaderboard(PricePipeline(spark, folder).catalog, **parameters)


def spot_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return series.spot_price_volatility(PricePipeline(spark, folder).observations)


def zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return series.zone_coverage(PricePipeline(spark, folder).catalog)


def spot_above_list_periods(spark: SparkSession, folder: str) -> DataFrame:
    return series.spot_above_list_periods(_svod(PricePipeline(spark, folder)))


# -- planning ------------------------------------------------------------------------------------
def spot_price_seasonality(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Mean price in force per type by day of week and hour of day."""
    return planning.spot_price_seasonality(PricePipeline(spark, folder).records, **parameters)


def cheapest_offer_for_need(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """The cheapest Linux offers of each provider and day that meet each machine need."""
    p = PricePipeline(spark, folder)
    return planning.cheapest_offer_for_need(p.records, p.raw_specs, **parameters)


def zone_price_correlation(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """How closely an AWS type's prices move together in two zones."""
    return planning.zone_price_correlation(PricePipeline(spark, folder).records, **parameters)


def provider_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spot price index per provider over series priced in both months compared."""
    return planning.provider_price_index(PricePipeline(spark, folder).observations)


def max_price_backtest(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Running time and interruptions of AWS instances under maximum prices."""
    p = PricePipeline(spark, folder)
    return planning.max_price_backtest(p.records, p.raw_on_demand, **parameters)


# -- sketches ------------------------------------------------------------------------------------
def approx_spot_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_spot_quantiles(PricePipeline(spark, folder).observations)


def approx_distinct_series(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_series(PricePipeline(spark, folder).observations)


def approx_heavy_types(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_types(PricePipeline(spark, folder).observations)


# -- spec history --------------------------------------------------------------------------------
def spec_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return specs.spec_history_scd2(PricePipeline(spark, folder).aws_specs)


def spec_changes(spark: SparkSession, folder: str) -> DataFrame:
    return specs.spec_changes(PricePipeline(spark, folder).spec_snapshots)


def forecast_spot_price(spark: SparkSession, folder: str) -> DataFrame:
    """Daily prices of every AWS series for the month after the stored history."""
    return price_forecast(PricePipeline(spark, folder).records)


# -- audits --------------------------------------------------------------------------------------
def unmatched_types(spark: SparkSession, folder: str) -> DataFrame:
    p = PricePipeline(spark, folder)
    return audits.unmatched_types(p.raw_spot, p.raw_specs, p.raw_on_demand)


def duplicate_pull_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_pull_report(PricePipeline(spark, folder).src.aws_spot_history)


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals_report(PricePipeline(spark, folder).src.aws_spot_history)


def reconcile_warehouse_raw(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    p = PricePipeline(spark, folder)
    return audits.reconcile(p.legacy_spot, p.incoming_spot, **parameters)


def conflicting_price_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.conflicting_price_keys(PricePipeline(spark, folder).raw_spot)


def azure_page_chain_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.azure_page_chain_check(PricePipeline(spark, folder).src.azure_price_pages)


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    src = PricePipeline(spark, folder).src
    return audits.collection_gaps(src.aws_spot_history, src.azure_price_pages)


def batch_labels(spark: SparkSession, folder: str) -> DataFrame:
    src = PricePipeline(spark, folder).src
    return audits.batch_labels(src.aws_spot_history, src.azure_price_pages)


def parse_spot_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.parse_spot_timestamps(PricePipeline(spark, folder).src.aws_spot_history)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    p = PricePipeline(spark, folder)
    return audits.quarantine_report({
        "aws_spot_history": p.aws_spot_checked,
        "aws_instance_types": p.aws_specs_checked,
        "on_demand_list": p.on_demand_checked,
        "azure_price_pages": p.azure_spot_checked,
        "azure_vm_sizes": p.azure_specs_checked,
        "raw_spot_prices": p.legacy_checked,
    })


def replay_timestamp_merge_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild what an append loop with a timestamp-only merge stored from the landed batches."""
    p = PricePipeline(spark, folder)
    aws = p.aws_spot_landed_with_time.select(
        *SPOT_COLUMNS, unit_order_key(F.col("fetched_at"), F.col("pull_id"), 0).alias("_order"))
    azure = p.azure_spot_landed_with_time.select(
        *SPOT_COLUMNS, unit_order_key(F.col("fetched_at"), F.col("fetch_id"), 1).alias("_order"))
    return audits.replay_timestamp_merge(aws.unionByName(azure))


# -- jobs that write -----------------------------------------------------------------------------


def _job(spark: SparkSession, folder: str, name: str, root: str | None = None, **choice):
    """The pipeline and workspace of a job: a lasting deployment's if ``root`` names its folder.

    ``choice`` limits the Azure tables to a ``location``, ``regions`` and ``skus``.
    """
    workspace = Workspace(root) if root else Workspace.fresh(spark, name)
    return PricePipeline(spark, folder, **choice), workspace


def ingest_aws_spot_job(spark: SparkSession, folder: str, **deployment) -> DataFrame:
    p, ws = _job(spark, folder, "ingest_aws_spot", **deployment)
    return jobs.ingest_aws_spot(p, ws)


def ingest_aws_specs_job(spark: SparkSession, folder: str, **deployment) -> DataFrame:
    p, ws = _job(spark, folder, "ingest_aws_specs", **deployment)
    return jobs.ingest_aws_specs(p, ws)


def ingest_on_demand_job(spark: SparkSession, folder: str, **deployment) -> DataFrame:
    p, ws = _job(spark, folder, "ingest_on_demand", **deployment)
    return jobs.ingest_on_demand(p, ws)


def ingest_azure_spot_job(spark: SparkSession, folder: str, **deployment) -> DataFrame:
    p, ws = _job(spark, folder, "ingest_azure_spot", **deployment)
    return jobs.ingest_azure_spot(p, ws)


def ingest_azure_specs_job(spark: SparkSession, folder: str, **deployment) -> DataFrame:
    p, ws = _job(spark, folder, "ingest_azure_specs", **deployment)
    return jobs.ingest_azure_specs(p, ws)


def ingest_aws_job(spark: SparkSession, folder: str, zones=None, as_of=None) -> DataFrame:
    p, ws = _job(spark, folder, "ingest_aws")
    return jobs.ingest_aws(p, ws, zones, as_of)


def ingest_azure_job(spark: SparkSession, folder: str, **deployment) -> DataFrame:
    p, ws = _job(spark, folder, "ingest_azure", **deployment)
    return jobs.ingest_azure(p, ws)


def migrate_warehouse_raw_job(spark: SparkSession, folder: str, **deployment) -> DataFrame:
    p, ws = _job(spark, folder, "migrate_warehouse_raw", **deployment)
    return jobs.migrate_warehouse_raw(p, ws)


def _landed_workspace(spark: SparkSession, folder: str, name: str) -> Workspace:
    p, ws = _job(spark, folder, name)
    jobs.ingest_aws(p, ws)
    jobs.ingest_azure(p, ws)
    jobs.migrate_warehouse_raw(p, ws)
    return ws


def load_raw_spot_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    p, ws = _job(spark, folder, "load_raw_spot_prices")
    jobs.ingest_aws_spot(p, ws)
    jobs.ingest_azure_spot(p, ws)
    jobs.migrate_warehouse_raw(p, ws)
    return jobs.load_raw_spot_prices(spark, ws)


def load_raw_specs_job(spark: SparkSession, folder: str) -> DataFrame:
    p, ws = _job(spark, folder, "load_raw_specs")
    jobs.ingest_aws_specs(p, ws)
    jobs.ingest_azure_specs(p, ws)
    return jobs.load_raw_specs(spark, ws)


def load_raw_on_demand_job(spark: SparkSession, folder: str) -> DataFrame:
    p, ws = _job(spark, folder, "load_raw_on_demand")
    jobs.ingest_on_demand(p, ws)
    return jobs.load_raw_on_demand(spark, ws)


def load_raw_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    ws = _landed_workspace(spark, folder, "load_raw_tables")
    return jobs.load_raw_tables(spark, ws)


def _loaded_workspace(spark: SparkSession, folder: str, name: str) -> Workspace:
    ws = _landed_workspace(spark, folder, name)
    jobs.load_raw_tables(spark, ws)
    return ws


def build_price_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    ws = _loaded_workspace(spark, folder, "build_price_catalog")
    return jobs.build_price_catalog(spark, ws)


def run_quality_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    ws = _loaded_workspace(spark, folder, "run_quality_checks")
    jobs.build_models(spark, ws)
    return jobs.run_quality_checks(spark, ws)


def publish_catalog_version_job(spark: SparkSession, folder: str) -> DataFrame:
    ws = _loaded_workspace(spark, folder, "publish_catalog_version")
    jobs.build_models(spark, ws)
    report = jobs.run_quality_checks(spark, ws)
    return jobs.publish_catalog_version(spark, ws, report)


def refresh_all_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The whole refresh; with ``root``, over the stored tables of that deployment."""
    ws = Workspace(root) if root else Workspace.fresh(spark, "refresh_all")
    return jobs.refresh_all(spark, folder, ws)


def latest_spec_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    p, ws = _job(spark, folder, "latest_spec_snapshot")
    return jobs.latest_spec_snapshot(spark, p, ws)


def scan_landed_files_job(spark: SparkSession, folder: str, name_glob: str = "*spot_prices*"
                          ) -> DataFrame:
    """Land AWS spot pulls, then read the batches whose name matches, with each row's file."""
    p, ws = _job(spark, folder, "scan_landed_files")
    jobs.ingest_aws_spot(p, ws)
    return scan_landed_files(spark, ws.landing("aws_spot"), name_glob)


def reload_price_batches_job(spark: SparkSession, folder: str, pattern: str = "*spot_prices*", **deployment) -> DataFrame:
    """Reload landed batches by name over the stored spot rows."""
    p, ws = _job(spark, folder, "reload_price_batches", **deployment)
    return jobs.reload_price_batches(p, ws, pattern)


def publish_clean_catalog_job(spark: SparkSession, folder: str, **deployment) -> DataFrame:
    """Publish the catalog of all rows that don't contradict each other."""
    p, ws = _job(spark, folder, "publish_clean_catalog", **deployment)
    return jobs.publish_clean_catalog(p, ws)
