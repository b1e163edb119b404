"""Batch labels naming the landed pulls: the landing area keeps one batch per label."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotcat.functions.time import epoch_seconds, utc_date, year_month

LABEL_PREFIX = "spot_prices_"


def aws_batch_label(zone: Column, window_start: Column, window_end: Column) -> Column:
    """'spot_prices_<zone>_<yyyy-MM of window start>_<yyyy-MM of window end>' in UTC."""
    return F.concat(F.lit(LABEL_PREFIX), zone, F.lit("_"),
                    year_month(utc_date(window_start)), F.lit("_"),
                    year_month(utc_date(window_end)))


def azure_batch_label(sku: Column, region: Column, fetched_at: Column) -> Column:
    """'spot_prices_<sku>_<region>_<fetch time in whole epoch seconds>'."""
    return F.concat(F.lit(LABEL_PREFIX), sku, F.lit("_"), region, F.lit("_"),
                    epoch_seconds(fetched_at).cast("string"))


_ID_OFFSET = 2 ** 63


def unit_order_key(fetched_at: Column, unit_id: Column, provider_rank: int) -> Column:
    """One DECIMAL(38,0) that orders landed units by fetch time, then id, then provider.

    ``fetch micros * 10^21 + (id + 2^63) * 10 + rank``: the id term stays below
    10^21, so comparing keys compares the three parts in order, and a min or max
    over the key remains a hash aggregate (a struct would need a sort).
    """
    micros = F.unix_micros(fetched_at).cast("decimal(38,0)")
    ident = unit_id.cast("decimal(38,0)") + F.lit(Decimal(_ID_OFFSET))
    key = micros * F.lit(Decimal(10 ** 21)) + ident * F.lit(10) + F.lit(provider_rank)
    return key.cast("decimal(38,0)")
