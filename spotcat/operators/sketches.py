"""Approximate summaries: mergeable sketches that aggregate partially before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotcat.functions import year_month

QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy


def approx_spot_quantiles(obs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile price per provider and type (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("spot_price", [0.5, 0.9, 0.99], accuracy)
    agg = obs.groupBy("provider", "instance_type").agg(
        F.count(F.lit(1)).alias("observations"), q.alias("_q"))
    return agg.select("provider", "instance_type", "observations",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_distinct_series(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact observations and HyperLogLog estimates of distinct series and types per month."""
    series_hash = F.xxhash64("az", "instance_type", "prod_desc")
    return (obs.groupBy("provider", year_month(F.col("time_stamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.approx_count_distinct(series_hash, rsd).alias("series"),
                 F.approx_count_distinct("instance_type", rsd).alias("types")))


def heavy_types(obs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Types holding at least ``min_share`` of their provider's observations.

    Counting per type is one partially aggregated pass whose output has one row
    per type, so the shares are exact at no extra cost over a sketch.
    """
    per_type = obs.groupBy("provider", "instance_type").agg(F.count(F.lit(1)).alias("observations"))
    totals = per_type.groupBy("provider").agg(F.sum("observations").alias("_total"))
    shares = per_type.join(totals, ["provider"]).withColumn(
        "share", (F.col("observations") / F.col("_total")).cast("double"))
    return shares.where(F.col("share") >= min_share).select(
        "provider", "instance_type", "observations", "share")
