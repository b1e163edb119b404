"""Jobs that take API responses, reload batches and set contradictions aside."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from spotcat.operators.incremental import replace_stored_keys, split_contradictions
from spotcat.plans import jobs, queries
from spotcat.plans.jobs import Workspace
from spotcat.schemas import SPOT_TABLE

NOW = dt.datetime(2026, 7, 3, 12)


def azure(price, **more):
    """The text of a spot item made up for the test, with its price as written."""
    item = {"armSkuName": "s1", "armRegionName": "r1", "productName": "P", "meterName": "S1 Spot", "type": "Consumption", "other": [1]} | more
    return json.dumps(item)[:-1] + f', "retailPrice": {price}}}'


def test_a_stopped_first_write_is_no_table(spark, tmp_path):
    (tmp_path / "spot" / "_temporary" / "0").mkdir(parents=True)
    assert jobs.existing(spark, str(tmp_path / "spot"), SPOT_TABLE) is None
    spark.createDataFrame([], SPOT_TABLE).write.mode("overwrite").parquet(str(tmp_path / "spot"))
    assert jobs.existing(spark, str(tmp_path / "spot"), SPOT_TABLE).count() == 0


def test_reloaded_rows_replace_equal_keys(spark):
    def row(zone, price):
        return zone, "t", "Linux/UNIX", Decimal(price), NOW, "AWS"

    stored = spark.createDataFrame([row("kept", "1"), row("kept", "1"), row("corrected", "1")], SPOT_TABLE)
    reloaded = spark.createDataFrame([row("corrected", "2"), row("lost", "3"), row("lost", "3")], SPOT_TABLE)
    once = replace_stored_keys(stored, reloaded)
    want = [("corrected", 2), ("kept", 1), ("kept", 1), ("lost", 3), ("lost", 3)]
    assert sorted((r.az, int(r.spot_price)) for r in once.collect()) == want
    assert sorted((r.az, int(r.spot_price)) for r in replace_stored_keys(once, reloaded).collect()) == want


def test_contradictions_are_set_aside_whole(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", None), ("c", None)], "k string, v int")
    kept, aside = split_contradictions(rows, ["k"])
    assert sorted(map(tuple, kept.collect())) == [("a", 1), ("c", None)]
    assert {tuple(r) for r in aside.collect()} == {("b", 1), ("b", None)}


def test_clean_catalog_is_published_with_one_row_per_key(spark, small, tmp_path):
    ws = Workspace(str(tmp_path))
    published = queries.publish_clean_catalog_job(spark, small, root=ws.root)
    key = ["provider", "az", "instance_type", "prod_desc", "time_stamp"]
    n = published.count()
    assert n == published.select(key).distinct().count() > 0
    raw = queries.PricePipeline(spark, small).raw_spot.distinct().count()
    assert n + spark.read.parquet(ws.quarantine("contradictions/spot_prices")).count() == raw


def test_reloading_twice_changes_nothing(spark, small, tmp_path):
    first = queries.reload_price_batches_job(spark, small, root=str(tmp_path))
    again = queries.reload_price_batches_job(spark, small, root=str(tmp_path))
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
