"""Reports for planning spot capacity: when, where and at what maximum price to run.

They work on the price in force, which every record of a series holds until the
next one, so a price counts for as long as it lasts and not once per change.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotcat.functions import year_month
from spotcat.operators.catalog import dimension_join
from spotcat.operators.correlation import correlations, daily_prices
from spotcat.operators.insights import linux_only
from spotcat.operators.series import (
    DEFAULT_END,
    MICROS_PER_SECOND,
    held_hours,
    holding_intervals,
    micros_between,
    ntz,
    records,
    with_neighbors,
)
from spotcat.schemas import PRICE, SERIES
from spotcat.session import materialize

HOURS_PER_WEEK = 168


def spot_price_seasonality(obs: DataFrame, end: datetime = DEFAULT_END) -> DataFrame:
    """Mean price in force per type by day of week (1 is Monday) and hour of day, in UTC.

    ``price_rank`` 1 marks a type's cheapest times. A record adds one row per hour of the week that it
    touches, weighted by how often it does, so a price that lasts for months costs 168 rows at most.
    """
    held = held_hours(obs, end)
    step = F.explode(F.sequence(F.lit(0).cast("bigint"), F.least(F.col("_n"), F.lit(HOURS_PER_WEEK - 1))))
    slots = held.withColumn("_k", step).select(
        "provider", "instance_type", "spot_price", F.timestamp_add("HOUR", F.col("_k"), F.col("_h0")).alias("hour"),
        (F.floor((F.col("_n") - F.col("_k")) / HOURS_PER_WEEK) + 1).cast("int").alias("times"))
    means = (slots.groupBy("provider", "instance_type", (F.weekday("hour") + 1).alias("weekday"), F.hour("hour").alias("hour_of_day"))
             .agg(F.sum("times").alias("hours"), F.sum(F.col("spot_price") * F.col("times")).alias("total"))
             .withColumn("avg_price", (F.col("total") / F.col("hours")).cast(PRICE)))
    cheapest = Window.partitionBy("provider", "instance_type").orderBy("avg_price")
    return means.select("provider", "instance_type", "weekday", "hour_of_day", "hours", "avg_price",
                        F.rank().over(cheapest).alias("price_rank"))


def midnight_spans(obs: DataFrame, end: datetime = DEFAULT_END) -> DataFrame:
    """Records in force at some midnight before ``end``, with the first (``opening``) and last day of which this holds."""
    until = F.least("until", ntz(end))

    def first_midnight(at):
        """The date of the first midnight at or after ``at``."""
        day = F.to_date(at)
        return F.date_add(day, (at > day.cast("timestamp_ntz")).cast("int"))

    # Out of ``inline``, past which Spark moves no filter, both dates are worked out once per record.
    days = F.inline(F.array(F.struct(first_midnight(F.col("time_stamp")).alias("opening"), F.date_sub(first_midnight(until), 1).alias("last"))))
    return holding_intervals(obs, end).select(*SERIES, "spot_price", days).where("opening <= last")


def midnight_prices(obs: DataFrame, end: datetime = DEFAULT_END) -> DataFrame:
    """The price in force at 00:00 UTC of every day before ``end``: the series columns, ``day``, ``spot_price``."""
    return midnight_spans(obs, end).select(*SERIES, F.explode(F.sequence("opening", "last")).alias("day"), "spot_price")


#: Machine needs as pairs of vCPUs and GiB of memory.
NEEDS = ((2, 4), (4, 16), (8, 32), (16, 64), (48, 192))


def cheapest_offer_for_need(obs: DataFrame, specs: DataFrame, needs: Sequence[tuple[int, int]] = NEEDS,
                            end: datetime = DEFAULT_END) -> DataFrame:
    """Per need, provider and day, the cheapest Linux offers with enough vCPUs and memory; all ties.

    A type with differing specs counts with its least vCPUs and memory. The lowest prices are found per
    machine size first, so offers are neither sorted nor repeated for every need.
    """
    sizes = specs.groupBy("provider", "instance_type").agg(F.min("vpc").alias("vpc"), F.min("memory").alias("memory"))
    priced = linux_only(midnight_prices(obs, end)).where(F.col("spot_price") > 0)
    offers = dimension_join(priced, sizes, ["provider", "instance_type"], "inner")
    need = F.explode(F.array(*[F.struct(F.lit(cpu).alias("need_vcpu"), F.lit(gib).alias("need_gib")) for cpu, gib in needs]))
    enough = (F.col("vpc") >= F.col("need_vcpu")) & (F.col("memory") >= F.col("need_gib").cast("bigint") * 1024)
    per_size = offers.groupBy("provider", "day", "vpc", "memory").agg(F.min("spot_price").alias("spot_price"))
    lowest = (per_size.select("*", need.alias("need")).select("*", "need.*").where(enough)
              .groupBy("need_vcpu", "need_gib", "provider", "day").agg(F.min("spot_price").alias("spot_price")))
    # A few rows a day, so the offers themselves are never shuffled.
    return dimension_join(offers, materialize(lowest, "lowest_prices"), ["provider", "day", "spot_price"], "inner").where(enough).select(
        "need_vcpu", "need_gib", "provider", "day", "az", "instance_type", "prod_desc", "vpc", "memory", "spot_price")


#: Zones whose series are compared in one go with those of as many others.
ZONES_TOGETHER = 64


def zone_price_correlation(obs: DataFrame, min_days: int = 30, end: datetime = DEFAULT_END, together: int = ZONES_TOGETHER) -> DataFrame:
    """How closely an AWS type's daily prices move together in each two zones with enough common days.

    The correlation is NULL where a zone's price never changes. Zones are dealt into blocks of about ``together``,
    and each two blocks of a type and product meet as whole series, so no row is made per pair of zones and day.
    """
    spans = midnight_spans(obs.where(F.col("provider") == "AWS"), end).dropna(subset=["az", "instance_type", "prod_desc"])
    span = F.struct(F.unix_date("opening").alias("opening"), F.unix_date("last").alias("last"), F.col("spot_price").cast("double").alias("price"))
    series = materialize(spans.groupBy("instance_type", "prod_desc", "az").agg(F.collect_list(span).alias("spans")), "daily_series")
    blocks = -(-series.select("az").distinct().count() // together) or 1
    own, other = F.pmod(F.hash("az"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.select("instance_type", "prod_desc", "az", "spans.opening", "spans.last", "spans.price", own.alias("own"), other.alias("other"))
    key = ["instance_type", "prod_desc", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]

    def compared(keys: tuple, held: pd.DataFrame) -> pd.DataFrame:
        *_, low, high = keys
        first = min(days.min() for days in held["opening"])
        table = daily_prices(held["opening"], held["last"], held["price"], first, max(days.max() for days in held["last"]) - first + 1)
        zones, a, b = held["az"].to_numpy(), (held["own"] == low).to_numpy(), (held["own"] == high).to_numpy()
        days, found = correlations(table[a], table[b])
        # Within one block each pair of zones comes up twice.
        x, y = np.nonzero((days >= min_days) & ((zones[a][:, None] < zones[b]) | (low != high)))
        one, two = zones[a][x], zones[b][y]
        return pd.DataFrame({"instance_type": keys[0], "prod_desc": keys[1], "az_a": np.minimum(one, two), "az_b": np.maximum(one, two),
                             "days": days[x, y], "correlation": found[x, y]})

    pairs = dealt.groupBy(*key).applyInPandas(compared, "instance_type string, prod_desc string, az_a string, az_b string, days bigint, correlation double")
    return pairs.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))


def provider_price_index(obs: DataFrame) -> DataFrame:
    """Monthly price index per provider, 100 in its first month, over series priced in both months compared.

    ``link`` is the geometric mean of the ``matched`` series' price changes since the month before; new or
    vanished machine types therefore don't move the index. Months without observations are included.
    """
    month = F.trunc("time_stamp", "month")
    means = obs.groupBy(*SERIES, month.alias("start")).agg((F.sum("spot_price").cast("double") / F.count(F.lit(1))).alias("price"))
    before = Window.partitionBy(*SERIES).orderBy("start")
    changes = means.withColumn("last_start", F.lag("start").over(before)).withColumn("last_price", F.lag("price").over(before))
    follows = (F.col("last_start") == F.add_months("start", -1)) & (F.col("price") > 0) & (F.col("last_price") > 0)
    monthly = changes.groupBy("provider", "start").agg(
        F.count_if(follows).alias("matched"), F.avg(F.when(follows, F.ln(F.col("price") / F.col("last_price")))).alias("change"))
    span = monthly.groupBy("provider").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    calendar = span.select("provider", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("start"))
    # One row per provider and month from here on.
    so_far = Window.partitionBy("provider").orderBy("start")
    return calendar.join(monthly, ["provider", "start"], "left").select(
        "provider", year_month(F.col("start")).alias("month"), F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.exp("change").alias("link"), (100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(so_far))).alias("price_index"))


#: Maximum prices as shares of the list price.
SHARES = ("0.40", "0.60", "0.80", "1.00")


def max_price_backtest(obs: DataFrame, on_demand: DataFrame, shares: Sequence[str] = SHARES,
                       end: datetime = DEFAULT_END) -> DataFrame:
    """How long an AWS instance would have run, and how often stopped, under each maximum price.

    An instance runs while the price in force is at most ``share`` times the type's list price; types
    without exactly one list price are left out. Only the instants at which it starts or stops are put in
    order per series, to find the longest run.
    """
    listed = (on_demand.where(F.col("provider") == "AWS").groupBy("instance_type")
              .agg(F.min("on_demand_price").alias("list_price"), F.max("on_demand_price").alias("most"))
              .where("list_price = most").drop("most"))
    past = obs.where((F.col("provider") == "AWS") & (F.col("time_stamp") < ntz(end)))
    held = with_neighbors(records(past)).withColumn("until", F.coalesce("next_ts", ntz(end)))
    share = F.explode(F.array(*[F.lit(Decimal(x)).cast("decimal(3,2)") for x in shares]))
    tried = (dimension_join(held, listed, ["instance_type"], "inner").withColumn("share", share)
             .withColumn("max_price", (F.col("list_price") * F.col("share")).cast("decimal(20,8)"))
             .withColumn("runs", F.col("spot_price") <= F.col("max_price"))
             .withColumn("ran", F.col("prev_value") <= F.col("max_price"))
             .withColumn("micros", micros_between(F.col("time_stamp"), F.col("until"))))
    key = ["az", "instance_type", "prod_desc", "share"]
    running = F.when(F.col("runs"), F.col("micros"))
    totals = tried.groupBy(*key, "max_price").agg(
        F.sum("micros").alias("covered"), F.coalesce(F.sum(running), F.lit(0)).alias("running"),
        F.count_if(~F.col("runs") & F.col("ran")).alias("interruptions"), F.sum(F.col("spot_price") * running).alias("paid"))
    turns = tried.where(F.col("ran").isNull() | (F.col("runs") != F.col("ran")))
    stop = F.coalesce(F.lead("time_stamp").over(Window.partitionBy(*key).orderBy("time_stamp")), ntz(end))
    longest = (turns.select(*key, "runs", micros_between(F.col("time_stamp"), stop).alias("run"))
               .groupBy(*key).agg(F.coalesce(F.max(F.when(F.col("runs"), F.col("run"))), F.lit(0)).alias("longest")))

    def seconds(name: str):
        return F.floor(F.col(name) / MICROS_PER_SECOND).cast("bigint")

    return totals.join(longest, key).select(
        *key, "max_price", seconds("covered").alias("covered_seconds"), seconds("running").alias("running_seconds"), "interruptions",
        seconds("longest").alias("longest_run_seconds"), F.try_divide(F.col("paid").cast("double"), F.col("running").cast("double")).alias("avg_paid"))
