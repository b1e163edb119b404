"""Each query with a DuckDB statement must return the same bag of rows as that statement."""

import pytest

from compare import compare, duck_connection
from spotcat.plans import queries as q
from spotcat.plans.oracle import oracle_queries

QUERY_FUNCTIONS = {
    "ingest_aws_spot": q.ingest_aws_spot_job,
    "ingest_azure_spot": q.ingest_azure_spot_job,
    "ingest_aws_specs": q.ingest_aws_specs_job,
    "ingest_on_demand": q.ingest_on_demand_job,
    "migrate_warehouse_raw": q.migrate_warehouse_raw_job,
    "load_raw_spot_prices": q.load_raw_spot_prices_job,
    "load_raw_tables": q.load_raw_tables_job,
    "load_raw_specs": q.load_raw_specs_job,
    "load_raw_on_demand": q.load_raw_on_demand_job,
    "aws_spot_catalog": q.aws_spot_catalog,
    "azure_spot_catalog": q.azure_spot_catalog,
    "build_price_catalog": q.build_price_catalog_job,
    "spot_vs_on_demand": q.spot_vs_on_demand,
    "new_price_rows": q.new_price_rows,
    "discount_by_type": q.discount_by_type,
    "discount_by_size": q.discount_by_size,
    "no_saving_share": q.no_saving_share,
    "monthly_discount_trend": q.monthly_discount_trend,
    "savings_rollup": q.savings_rollup,
    "conflicting_price_keys": q.conflicting_price_keys,
    "daily_spot_summary": q.daily_spot_summary,
    "price_change_log": q.price_change_log,
    "latest_spot_price": q.latest_spot_price,
    "stale_series": q.stale_series,
    "zone_coverage": q.zone_coverage,
    "unmatched_types": q.unmatched_types,
    "batch_labels": q.batch_labels,
    "replay_reference_load": q.replay_timestamp_merge_load,
    "spot_vs_list_asof": q.spot_vs_list_asof,
    "cheapest_zone_per_type": q.cheapest_zone_per_type,
    "price_per_vcpu_leaderboard": q.price_per_vcpu_leaderboard,
    "spot_price_volatility": q.spot_price_volatility,
    "time_weighted_spot_price": q.time_weighted_spot_price,
    "spec_changes": q.spec_changes,
    "duplicate_pull_report": q.duplicate_pull_report,
    "late_arrivals_report": q.late_arrivals_report,
    "reconcile_warehouse_raw": q.reconcile_warehouse_raw,
    "azure_page_chain_check": q.azure_page_chain_check,
    "parse_spot_timestamps": q.parse_spot_timestamps,
    "quarantine_report": q.quarantine_report,
    "new_dimension_rows": q.new_dimension_rows,
    "latest_spec_snapshot": q.latest_spec_snapshot_job,
    "run_quality_checks": q.run_quality_checks_job,
    "azure_spot_discount": q.azure_spot_discount,
    "cross_provider_size_match": q.cross_provider_size_match,
    "spot_above_list_periods": q.spot_above_list_periods,
    "approx_heavy_types": q.approx_heavy_types,
    "discount_size_trend": q.discount_size_trend,
    "ingest_aws": q.ingest_aws_job,
    "ingest_azure": q.ingest_azure_job,
    "spec_history_scd2": q.spec_history_scd2,
    "list_price_changes": q.list_price_changes,
    "ingest_azure_specs": q.ingest_azure_specs_job,
    "publish_catalog_version": q.publish_catalog_version_job,
    "refresh_all": q.refresh_all_job,
    "windows_premium": q.windows_premium,
    "zone_month_discount": q.zone_month_discount,
    "region_spread": q.region_spread,
}

ORACLE = oracle_queries()


@pytest.fixture(scope="module")
def duck(small):
    return duck_connection(small)


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_query_matches_sql(spark, small, duck, name):
    ok, message = compare(QUERY_FUNCTIONS[name](spark, small), duck, ORACLE[name])
    assert ok, message
