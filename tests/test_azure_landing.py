"""The landing area of Azure prices: one batch for each request, many batches in a folder."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from spotcat.plans import jobs
from spotcat.plans.jobs import Workspace
from spotcat.plans.pipeline import PricePipeline
from spotcat.schemas import AZURE_PRICE_PAGES


def _page(number, prices, month=1):
    """A made-up page of the request ``number``, with one item for each price."""
    at = dt.datetime(2025, month, 1 + number % 28, 12, number // 28, tzinfo=dt.timezone.utc)
    items = [(f"size{number}", Decimal(price), "1 Hour", "homewest", "D2 Spot", f"product {i}", "Consumption") for i, price in enumerate(prices)]
    return number, number, at, at, "homewest", f"size{number}", 1, None, items


def _land(spark, folder, ws, pages):
    spark.createDataFrame(pages, AZURE_PRICE_PAGES).write.parquet(f"{folder}/azure_price_pages.parquet")
    landed = jobs.ingest_azure_spot(PricePipeline(spark, str(folder)), ws)
    return sorted((r.instance_type, r.prod_desc, str(r.spot_price.normalize())) for r in landed.collect())


def test_requests_share_folders_and_are_replaced_one_by_one(spark, tmp_path):
    ws = Workspace(str(tmp_path / "deployment"))
    first = _land(spark, tmp_path / "first", ws, [_page(n, ["1", "2"], month=1 + n % 2) for n in range(60)])
    assert len(first) == 120
    assert len({file.parent for file in Path(ws.landing("azure_spot")).rglob("provider=Azure/**/*.parquet")}) == 2

    again = _land(spark, tmp_path / "second", ws, [_page(4, ["3"]), _page(60, ["4"])])
    others = [row for row in first if row[0] != "size4"]
    assert again == sorted([*others, ("size4", "product 0", "3"), ("size60", "product 0", "4")])
    assert _land(spark, tmp_path / "third", ws, [_page(4, ["3"])]) == again
