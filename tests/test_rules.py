"""Rules of single steps, on a few rows made up for each test."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spotcat.functions import is_price_text
from spotcat.operators.catalog import within_rows
from spotcat.operators.incremental import keep_latest_batch
from spotcat.operators.insights import ratio_discount
from spotcat.operators.series import hourly_spot_grid
from spotcat.plans.jobs import existing
from spotcat.schemas import SPOT_TABLE
from spotcat.session import runs_locally


def test_a_price_with_a_line_feed_is_no_price(spark):
    rows = spark.createDataFrame([("0.5",), ("0.5\n",), ("0.5 ",)], "p string")
    assert [r["ok"] for r in rows.select(is_price_text(F.col("p")).alias("ok")).collect()] == [True, False, False]


def test_a_pull_without_valid_rows_still_replaces_the_earlier_one(spark):
    rows = spark.createDataFrame([("b", 1, 1, True), ("b", 2, 2, False), ("c", 1, 1, True)], "batch string, pull_id int, fetched_at int, valid boolean")
    assert [r["batch"] for r in keep_latest_batch(rows.where("valid"), among=rows).collect()] == ["c"]


def test_hours_stop_before_the_end(spark):
    start = dt.datetime(2026, 1, 1)
    rows = [("AWS", "z", "t", "p", start + dt.timedelta(hours=h), Decimal("0.1")) for h in (0, 9)]
    obs = spark.createDataFrame(rows, "provider string, az string, instance_type string, prod_desc string, time_stamp timestamp_ntz, spot_price decimal(18,6)")
    hours = [r["hour"].hour for r in hourly_spot_grid(obs, end=start + dt.timedelta(hours=3)).collect()]
    assert sorted(hours) == [0, 1, 2]


def test_a_stopped_write_leaves_no_table(spark, tmp_path):
    os.makedirs(tmp_path / "spot" / "_temporary" / "0")
    assert existing(spark, str(tmp_path / "spot"), SPOT_TABLE) is None
    assert existing(spark, str(tmp_path / "none"), SPOT_TABLE) is None
    spark.createDataFrame([], SPOT_TABLE).write.parquet(str(tmp_path / "empty"))
    assert existing(spark, str(tmp_path / "empty"), SPOT_TABLE).count() == 0


def test_a_grown_table_is_counted_again(spark, tmp_path):
    path = str(tmp_path / "dimension")
    spark.range(3).write.parquet(path)
    assert within_rows(spark.read.parquet(path), 5)
    spark.range(10).write.mode("append").parquet(path)
    assert not within_rows(spark.read.parquet(path), 5)


@pytest.mark.parametrize("master, local", [("local", True), ("local[4]", True), ("local-cluster[3,2,1024]", False), ("yarn", False)])
def test_only_one_process_is_local(master, local):
    assert runs_locally(master) == local


def test_the_saving_is_one_less_the_share_of_the_list_price(spark):
    row = spark.createDataFrame([(Decimal("0.058"), Decimal("0.1"))], "s decimal(18,6), l decimal(18,6)")
    assert row.select(ratio_discount(F.col("s"), F.col("l")).alias("d")).first()["d"] == pytest.approx(0.42)
