"""Forecasts of daily spot prices: a month held back from the stored history, and odd series."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spotcat.operators.forecast import forecast_spot_price
from spotcat.operators.series import time_weighted_spot_price
from spotcat.plans.pipeline import PricePipeline
from spotcat.schemas import SERIES

COLUMNS = "provider string, az string, instance_type string, prod_desc string, time_stamp timestamp_ntz, spot_price decimal(18,6)"


# The smaller folder's series change price a few times a year; there the last price can hardly be beaten.
@pytest.mark.parametrize(("folder", "most"), [("sf0.01", 0.97), ("sf0.001", 1.05)])
def test_held_back_month_against_the_last_price(spark, data_root, folder, most):
    end = dt.datetime(2026, 6, 1)
    obs = PricePipeline(spark, f"{data_root}/{folder}").observations.persist()
    last = (obs.where(F.col("time_stamp") < F.lit("2026-06-01").cast("timestamp_ntz")).groupBy(*SERIES)
            .agg(F.max_by("spot_price", "time_stamp").alias("last")))
    both = forecast_spot_price(obs, end, 30).join(time_weighted_spot_price(obs), [*SERIES, "day"]).join(last, SERIES)
    error = [F.avg(F.abs(F.col(c) - F.col("twap")) / F.col("twap")) for c in ("price", "last")]
    forecast, naive, inside = both.agg(*error, F.avg(F.col("twap").between(F.col("low"), F.col("high")).cast("int"))).first()
    obs.unpersist()
    assert forecast < most * naive
    assert inside > 0.6


def test_weekdays_single_days_and_later_series(spark):
    def row(zone, at, price):
        return "AWS", zone, "t", "Linux/UNIX", at, Decimal(price)

    start = dt.datetime(2025, 1, 1)
    weekly = [row("weekly", start + dt.timedelta(days=n), "2" if (start + dt.timedelta(days=n)).weekday() == 6 else "1") for n in range(364)]
    end = start + dt.timedelta(days=364)
    rows = [*weekly, *weekly[:2], row("single", end - dt.timedelta(hours=3), "0.5"), row("later", end + dt.timedelta(hours=1), "3"), row("free", start, "0")]
    got = forecast_spot_price(spark.createDataFrame(rows, COLUMNS), end, 14).collect()
    by_zone = {zone: {r.day: r for r in got if r.az == zone} for zone in ("weekly", "single", "later", "free")}
    assert [len(days) for days in by_zone.values()] == [14, 14, 0, 14]
    assert all(r.price == Decimal("0.5") == r.low == r.high for r in by_zone["single"].values())
    assert all(r.price == 0 for r in by_zone["free"].values())
    for day, r in by_zone["weekly"].items():
        assert abs(float(r.price) - (2 if day.weekday() == 6 else 1)) < 0.2
