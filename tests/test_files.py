"""Price files with other column names, orders and types, picked by name and bound by position."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest

from spotcat.plans import jobs
from spotcat.plans.jobs import Workspace


def write(folder, name, columns, rows):
    folder.mkdir(exist_ok=True)
    pd.DataFrame(rows, columns=columns).to_parquet(folder / name, index=False, coerce_timestamps="us")


@pytest.fixture
def folders(tmp_path):
    aws, azure = tmp_path / "aws_data", tmp_path / "azure_data"
    write(aws, "a_spot_prices+1.parquet", ["AvailabilityZone", "InstanceType", "ProductDescription", "SpotPrice", "Timestamp", "provider"],
          [("z1", "t1", "Linux/UNIX", 0.25, "2025-01-02 03:04:05", "AWS")] * 2 + [("z1", "t1", "Linux/UNIX", 0.5, "yesterday", "AWS")])
    # The table's own names in another order: the place decides, not the name.
    write(azure, "spot_prices 2025-01-31 12:00:49.parquet", ["instance_type", "az", "provider", "time_stamp", "spot_price", "prod_desc"],
          [("r1", "s1", "Windows", 1.5, dt.datetime(2025, 1, 31, 12), "Azure")])
    write(aws, "on_demand_prices.parquet", ["InstanceType", "OnDemandPrice"], [("t1", "$1")])
    write(aws, "Spot_Prices.parquet", ["a"], [(1,)])
    return [str(aws), str(azure)]


def test_load_binds_columns_by_position(spark, tmp_path, folders):
    ws = Workspace(str(tmp_path / "warehouse"))
    got = sorted(map(tuple, jobs.load_price_files(spark, folders, ws).collect()))
    first = ("z1", "t1", "Linux/UNIX", Decimal("0.250000"), dt.datetime(2025, 1, 2, 3, 4, 5), "AWS", "a_spot_prices+1.parquet")
    assert got == [("r1", "s1", "Windows", Decimal("1.500000"), dt.datetime(2025, 1, 31, 12), "Azure", "spot_prices 2025-01-31 12:00:49.parquet"), first, first]
    rejected = spark.read.parquet(ws.quarantine("price_files")).collect()
    assert [r.source_file for r in rejected] == ["a_spot_prices+1.parquet"]


def test_no_matching_file_gives_an_empty_table(spark, tmp_path, folders):
    assert jobs.load_price_files(spark, folders, Workspace(str(tmp_path / "w")), "*absent*").count() == 0


def test_file_with_too_few_columns_is_an_error(spark, tmp_path, folders):
    with pytest.raises(ValueError, match="2 columns"):
        jobs.load_price_files(spark, folders, Workspace(str(tmp_path / "w")), "on_demand*")
