"""How often large tables are parsed and shuffled, read from Spark's plans."""

import datetime as dt
import re
from decimal import Decimal
from spotcat.operators.incremental import mark_contradictions, merge_new_rows, merged_price_range
from spotcat.operators.normalize import normalize_aws_spot, valid_rows
from spotcat.operators.planning import cheapest_offer_for_need
from spotcat.operators.series import records, spot_above_list_periods
from spotcat.plans.queries import latest_spot_price
from spotcat.schemas import AWS_SPOT_HISTORY, FULL_KEY, OBSERVATION_COLUMNS, SPOT_TABLE


def _plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def _shuffles(df) -> list[str]:
    return re.findall(r"Exchange (?:hashpartitioning\([^)]*\))?", _plan(df))


def test_each_text_is_parsed_once_where_only_valid_rows_are_kept(spark):
    history = spark.createDataFrame([], AWS_SPOT_HISTORY)
    assert _plan(valid_rows(normalize_aws_spot(history.repartition(2)))).count("RLIKE(SpotPrice") == 1


def test_lowest_prices_are_merged_in_one_shuffle_without_sorting(spark, small):
    table = spark.createDataFrame([], SPOT_TABLE)
    lowest = records(merged_price_range(table, table).withColumnRenamed("lowest", "spot_price"))
    assert len(_shuffles(lowest)) == 1 and "Sort" not in _plan(lowest)
    assert "Window" not in _plan(latest_spot_price(spark, small))


def test_a_merge_without_copies_is_one_shuffle(spark):
    table = spark.createDataFrame([], SPOT_TABLE)
    assert len(_shuffles(merge_new_rows(table, table).distinct())) == 1


def test_contradictions_take_one_shuffle(spark):
    assert len(_shuffles(mark_contradictions(spark.createDataFrame([], SPOT_TABLE), FULL_KEY))) == 1


def test_a_merge_sorts_by_time_first(spark):
    table = spark.createDataFrame([], SPOT_TABLE)
    assert re.findall(r"Sort \[(\w+)", _plan(merge_new_rows(table, table))) == ["time_stamp"]


def test_offers_are_not_shuffled_to_find_the_cheapest(spark):
    at = dt.datetime(2026, 6, 1, 5)
    prices = [("AWS", "z", "t", "Linux/UNIX", at, Decimal("0.2")), ("AWS", "y", "t", "Linux/UNIX", at, Decimal("0.1"))]
    obs = spark.createDataFrame(prices, "provider string, az string, instance_type string, prod_desc string, time_stamp timestamp_ntz, spot_price decimal(18,6)").select(*OBSERVATION_COLUMNS)
    specs = spark.createDataFrame([("AWS", "t", 2, 4096)], "provider string, instance_type string, vpc int, memory bigint")
    found = cheapest_offer_for_need(obs, specs, [(2, 4)], dt.datetime(2026, 6, 4))
    assert [(r["day"].day, r["az"]) for r in found.orderBy("day").collect()] == [(2, "y"), (3, "y")]
    assert "SortMergeJoin" not in _plan(found)


def test_a_run_above_the_list_price_goes_on_over_months_without_a_shuffle_by_type(spark):
    times = [dt.datetime(2026, 1, 30), dt.datetime(2026, 2, 2), dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 2), dt.datetime(2026, 5, 1)]
    rows = [("z", "t", "L", at, Decimal(price), Decimal("0.1")) for at, price in zip(times, ["0.2", "0.3", "0.2", "0.05", "0.1"], strict=True)]
    svod = spark.createDataFrame(rows, "az string, instance_type string, prod_desc string, time_stamp timestamp_ntz, spot_price decimal(18,6), on_demand_price decimal(18,6)")
    found = spot_above_list_periods(svod)
    assert sorted(tuple(r)[3:6] for r in found.collect()) == [(times[0], times[3], 3), (times[4], None, 1)]
    assert "SortMergeJoin" not in _plan(found)
