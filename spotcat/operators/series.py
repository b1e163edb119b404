"""Time-series reports over spot price observations.

A series is (provider, az, instance_type, prod_desc). Its *records* are its
distinct time_stamp values, each with the lowest price seen at that instant.

Operators that need a record's neighbours (previous or next record of its
series) never sort a whole series in one task: :func:`with_neighbors` orders
records within (series, month) buckets and links the buckets through a small
per-month summary, so one very long series spreads over as many tasks as it
has months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotcat.functions import year_month
from spotcat.operators.catalog import dimension_join
from spotcat.operators.insights import linux_only
from spotcat.schemas import SERIES
from spotcat.session import materialize

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ntz(value: datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def records(obs: DataFrame) -> DataFrame:
    """One row per series and distinct time_stamp with its lowest price."""
    return obs.groupBy(*SERIES, "time_stamp").agg(F.min("spot_price").alias("spot_price"))


def by_series_month(rows: DataFrame, keys: Sequence[str], ts: str = "time_stamp") -> DataFrame:
    """Add ``_month`` and ``_part``, one number for a series and month, to go first among the columns of :func:`month_keys`.

    Sorting by a number is much faster than by texts of which most rows share the beginning.
    """
    return rows.withColumn("_month", F.trunc(ts, "month")).withColumn("_part", F.xxhash64(*keys, "_month"))


def month_keys(keys: Sequence[str]) -> list[str]:
    return ["_part", *keys, "_month"]


def with_neighbors(rec: DataFrame, keys=SERIES, ts: str = "time_stamp",
                   value: str = "spot_price") -> DataFrame:
    """Add ``prev_ts``, ``prev_value``, ``next_ts`` and ``next_value`` to each record.

    ``rec`` holds one row per (keys, ts). Neighbours inside a UTC month come from
    a window over (series, month); the first and last record of a month take theirs
    from the nearest earlier or later month with records, found in a summary
    with one row per series and month. Only these records are joined to it.
    """
    keys = list(keys)
    part = month_keys(keys)
    local = Window.partitionBy(*part).orderBy(ts)
    rec = (by_series_month(rec.dropna(subset=[*keys, ts]), keys, ts)
           .withColumn("_lp_ts", F.lag(ts).over(local))
           .withColumn("_lp_v", F.lag(value).over(local))
           .withColumn("_ln_ts", F.lead(ts).over(local))
           .withColumn("_ln_v", F.lead(value).over(local)))
    # The monthly summary and the result both read these records: store them
    # once so the pipeline below is not computed twice.
    rec = materialize(rec, "series_records")
    across = Window.partitionBy(*keys).orderBy("_month")
    first, last = F.col("_lp_ts").isNull(), F.col("_ln_ts").isNull()
    ends = rec.where(first | last)
    months = (ends.groupBy(*part)
              .agg(F.max(F.when(first, F.col(ts))).alias("_first_ts"),
                   F.max(F.when(first, F.col(value))).alias("_first_v"),
                   F.max(F.when(last, F.col(ts))).alias("_last_ts"),
                   F.max(F.when(last, F.col(value))).alias("_last_v"))
              .select(*part,
                      F.lag("_last_ts").over(across).alias("_dp_ts"),
                      F.lag("_last_v").over(across).alias("_dp_v"),
                      F.lead("_first_ts").over(across).alias("_dn_ts"),
                      F.lead("_first_v").over(across).alias("_dn_v")))
    linked = dimension_join(ends, materialize(months, "series_months"), part, "inner")
    base = [c for c in rec.columns if not c.startswith("_")]
    within = rec.where(~(first | last)).select(
        *base, F.col("_lp_ts").alias("prev_ts"), F.col("_lp_v").alias("prev_value"),
        F.col("_ln_ts").alias("next_ts"), F.col("_ln_v").alias("next_value"))
    return within.union(linked.select(
        *base,
        F.when(first, F.col("_dp_ts")).otherwise(F.col("_lp_ts")).alias("prev_ts"),
        F.when(first, F.col("_dp_v")).otherwise(F.col("_lp_v")).alias("prev_value"),
        F.when(last, F.col("_dn_ts")).otherwise(F.col("_ln_ts")).alias("next_ts"),
        F.when(last, F.col("_dn_v")).otherwise(F.col("_ln_v")).alias("next_value")))


def price_change_log(obs: DataFrame) -> DataFrame:
    """First record of every series and every record whose price differs from the previous."""
    rec = with_neighbors(records(obs)).select(
        *SERIES, "time_stamp", "spot_price", F.col("prev_ts").alias("prev_time_stamp"),
        F.col("prev_value").alias("prev_price"))
    change = F.try_divide(F.col("spot_price").cast("double"),
                          F.col("prev_price").cast("double")) - F.lit(1.0)
    return (rec.where(F.col("prev_price").isNull() | (F.col("spot_price") != F.col("prev_price")))
            .select(*SERIES, "time_stamp", "spot_price", "prev_time_stamp", "prev_price",
                    F.when(F.col("prev_price") != 0, change).alias("change")))


def daily_spot_summary(obs: DataFrame) -> DataFrame:
    """Daily count, range, mean and closing price per series.

    Two hash aggregates: per instant (count, sum, range, lowest price), then per
    day, where the closing price is the lowest price at the day's latest instant.
    """
    per_instant = obs.groupBy(*SERIES, F.to_date("time_stamp").alias("day"), "time_stamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spot_price").alias("s"),
        F.min("spot_price").alias("lo"), F.max("spot_price").alias("hi"))
    agg = per_instant.groupBy(*SERIES, "day").agg(
        F.sum("n").alias("observations"), F.min("lo").alias("min_price"),
        F.max("hi").alias("max_price"), F.sum("s").alias("_sum"),
        F.max_by("lo", "time_stamp").alias("last_price"))
    return agg.select(*SERIES, "day", "observations", "min_price", "max_price",
                      (F.col("_sum").cast("double") / F.col("observations")).alias("avg_price"),
                      "last_price")


def holding_intervals(obs: DataFrame, end: datetime) -> DataFrame:
    """Records with the instant their price stops holding: the next record, else ``end``."""
    rec = with_neighbors(records(obs))
    return rec.select(*SERIES, "time_stamp", "spot_price",
                      F.coalesce(F.col("next_ts"), ntz(end)).alias("until"))


DEFAULT_END = datetime(2026, 7, 1)


def time_weighted_spot_price(obs: DataFrame, end: datetime = DEFAULT_END) -> DataFrame:
    """Time-weighted mean price per AWS series and UTC day.

    Each record's holding interval is split at day boundaries (one row per day
    it touches), weighted by the microseconds it holds within that day.
    """
    iv = holding_intervals(obs.where(F.col("provider") == "AWS"), end)
    iv = iv.where(F.col("until") > F.col("time_stamp"))
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("until")))
    days = iv.withColumn("day", F.explode(F.sequence(F.to_date("time_stamp"), last_day)))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.timestamp_add("DAY", F.lit(1), day_start)
    lo = F.greatest(F.col("time_stamp"), day_start)
    hi = F.least(F.col("until"), day_end)
    held = days.select(*SERIES, "day", "spot_price", micros_between(lo, hi).alias("micros"))
    held = held.where(F.col("micros") > 0)
    agg = (held.groupBy(*SERIES, "day")
           .agg(F.sum("micros").alias("covered"),
                F.sum(F.col("spot_price") * F.col("micros")).alias("weighted")))
    return agg.select(*SERIES, "day",
                      F.floor(F.col("covered") / MICROS_PER_SECOND).cast("bigint")
                      .alias("covered_seconds"),
                      (F.col("weighted").cast("double") / F.col("covered")).alias("twap"))


def _hour_floor(ts: Column) -> Column:
    """The whole hour at or before a zone-less timestamp (stays TIMESTAMP_NTZ)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def held_hours(obs: DataFrame, end: datetime = DEFAULT_END) -> DataFrame:
    """Records before ``end`` with the whole hours at which their price is in force.

    These are ``_h0`` and the ``_n`` hours after it. Every hour of a series from its first record
    to ``end`` (left out itself) belongs to exactly one record.
    """
    iv = holding_intervals(obs, end).withColumn("until", F.least("until", ntz(end)))
    first_hour = _hour_floor(F.col("time_stamp"))
    first_hour = F.when(first_hour == F.col("time_stamp"), first_hour).otherwise(
        F.timestamp_add("HOUR", F.lit(1), first_hour))
    last_hour = _hour_floor(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("until")))
    # Out of ``inline``, past which Spark moves no filter, both hours are worked out once per record.
    hours = F.inline(F.array(F.struct(first_hour.alias("_h0"), last_hour.alias("_last_hour"))))
    return iv.select("*", hours).withColumn(
        "_n", F.timestamp_diff("HOUR", F.col("_h0"), F.col("_last_hour"))).where(F.col("_n") >= 0).drop("_last_hour")


def hourly_spot_grid(obs: DataFrame, end: datetime = DEFAULT_END) -> DataFrame:
    """Every series on an hourly grid from its first record to ``end``, last price carried forward."""
    steps = held_hours(obs, end).withColumn(
        "_k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n"))))
    hour = F.timestamp_add("HOUR", F.col("_k"), F.col("_h0"))
    return steps.select(*SERIES, hour.alias("hour"), "spot_price",
                        F.col("time_stamp").alias("since"))


def latest_spot_price(obs: DataFrame, as_of: datetime = datetime(2026, 1, 1)) -> DataFrame:
    """The price in force for every series at ``as_of``, with its age in seconds."""
    at = ntz(as_of)
    rec = records(obs.where(F.col("time_stamp") <= at))
    agg = rec.groupBy(*SERIES).agg(F.max("time_stamp").alias("time_stamp"),
                                   F.max_by("spot_price", "time_stamp").alias("spot_price"))
    return agg.select(*SERIES, "time_stamp", "spot_price",
                      F.timestamp_diff("SECOND", F.col("time_stamp"), at).cast("bigint")
                      .alias("age_seconds"))


def stale_series(obs: DataFrame, as_of: datetime = datetime(2026, 7, 1), limit_days: int = 7
                 ) -> DataFrame:
    """Series whose newest price at ``as_of`` is older than the freshness limit."""
    at = ntz(as_of)
    last = obs.where(F.col("time_stamp") <= at).groupBy(*SERIES).agg(
        F.max("time_stamp").alias("last_seen"))
    cutoff = F.timestamp_add("DAY", F.lit(-limit_days), at)
    return last.where(F.col("last_seen") < cutoff).select(
        *SERIES, "last_seen",
        F.floor(micros_between(F.col("last_seen"), at) / MICROS_PER_DAY).cast("bigint")
        .alias("idle_days"))


def cheapest_zone_per_type(obs: DataFrame) -> DataFrame:
    """Per type, product and day, the zone(s) with the lowest mean price."""
    per_zone = (obs.groupBy("provider", "instance_type", "prod_desc",
                            F.to_date("time_stamp").alias("day"), "az")
                .agg((F.sum("spot_price").cast("double") / F.count(F.lit(1))).alias("avg_price")))
    w = Window.partitionBy("provider", "instance_type", "prod_desc", "day")
    ranked = (per_zone.withColumn("_best", F.min("avg_price").over(w))
              .withColumn("zones", F.count(F.lit(1)).over(w)))
    return ranked.where(F.col("avg_price") == F.col("_best")).select(
        "provider", "instance_type", "prod_desc", "day", "az", "avg_price", "zones")


def region_spread(obs: DataFrame) -> DataFrame:
    """Per type, product and day, how far the dearest zone's mean price is above the cheapest's.

    ``spread`` = dearest / cheapest mean - 1, NULL when the cheapest mean is 0;
    days priced in a single zone give 0. Two hash aggregates, no window.
    """
    per_zone = (obs.groupBy("provider", "instance_type", "prod_desc",
                            F.to_date("time_stamp").alias("day"), "az")
                .agg((F.sum("spot_price").cast("double") / F.count(F.lit(1))).alias("avg_price")))
    agg = per_zone.groupBy("provider", "instance_type", "prod_desc", "day").agg(
        F.count(F.lit(1)).alias("zones"), F.min("avg_price").alias("cheapest"),
        F.max("avg_price").alias("dearest"))
    return agg.select("provider", "instance_type", "prod_desc", "day", "zones", "cheapest",
                      "dearest",
                      (F.try_divide(F.col("dearest"), F.col("cheapest")) - F.lit(1.0))
                      .alias("spread"))


def price_per_vcpu_leaderboard(catalog: DataFrame, as_of: datetime = datetime(2026, 6, 1),
                               top: int = 10) -> DataFrame:
    """The ``top`` cheapest types per provider by recent mean Linux price per vCPU-hour."""
    at = ntz(as_of)
    start = F.timestamp_add("DAY", F.lit(-7), at)
    rows = linux_only(catalog.where(F.col("vpc") > 0)).where(
        (F.col("time_stamp") >= start) & (F.col("time_stamp") < at))
    per_type = (rows.groupBy("provider", "instance_type", "vpc")
                .agg((F.sum("spot_price").cast("double") / F.count(F.lit(1))).alias("avg_price"))
                .withColumn("per_vcpu", F.col("avg_price") / F.col("vpc")))
    w = Window.partitionBy("provider").orderBy("per_vcpu", "instance_type", "vpc")
    return (per_type.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("provider", F.col("rank").cast("int"), "instance_type", "vpc", "avg_price",
                    "per_vcpu"))


def spot_price_volatility(obs: DataFrame) -> DataFrame:
    """Monthly spread, standard deviation and coefficient of variation per series."""
    price = F.col("spot_price").cast("double")
    agg = (obs.groupBy(*SERIES, year_month(F.col("time_stamp")).alias("month"))
           .agg(F.count(F.lit(1)).alias("observations"), F.stddev_samp(price).alias("stddev_price"),
                F.sum("spot_price").alias("_sum"), F.min("spot_price").alias("_min"),
                F.max("spot_price").alias("_max")))
    mean = F.col("_sum").cast("double") / F.col("observations")
    return agg.where(F.col("observations") >= 2).select(
        *SERIES, "month", "observations", "stddev_price",
        F.when(mean != 0, F.col("stddev_price") / mean).alias("cv"),
        F.when(F.col("_min") != 0, F.try_divide(F.col("_max").cast("double"),
                                                F.col("_min").cast("double"))).alias("range_ratio"))


def zone_coverage(catalog: DataFrame) -> DataFrame:
    """Per type: zones, products, observations, first and last seen, and whether a spec exists.

    One pass over the catalog: rows collapse to distinct observations (noting
    whether any carries a spec), which then aggregate per type.
    """
    keys = ["provider", "instance_type"]
    obs = catalog.groupBy(*keys, "az", "prod_desc", "time_stamp", "spot_price").agg(
        F.max(F.col("vpc").isNotNull()).alias("_spec"))
    return obs.groupBy(*keys).agg(
        F.countDistinct("az").alias("zones"), F.countDistinct("prod_desc").alias("products"),
        F.count(F.lit(1)).alias("observations"), F.min("time_stamp").alias("first_seen"),
        F.max("time_stamp").alias("last_seen"), F.max("_spec").alias("has_spec"))


def spot_above_list_periods(svod: DataFrame) -> DataFrame:
    """Maximal runs of records of an AWS series priced at or above the list price.

    Types listed with several distinct prices are left out. A record starts a
    run when it is at or above the list price and its previous record is not;
    every record of a run belongs to the latest start at or before it, found
    per month and carried across months through a per-month summary.
    """
    keys = ["az", "instance_type", "prod_desc"]
    part = month_keys(keys)
    single = (svod.groupBy("instance_type")
              .agg(F.min("on_demand_price").alias("_lo"), F.max("on_demand_price").alias("_hi"))
              .where(F.col("_lo") == F.col("_hi")).select("instance_type"))
    # Few types, found once: the many rows of a common type stay spread over all tasks.
    rows = dimension_join(svod, materialize(single, "single_listed_types"), ["instance_type"], "left_semi")
    rec = rows.groupBy(*keys, "time_stamp").agg(F.min("spot_price").alias("spot_price"),
                                                F.min("on_demand_price").alias("list_price"))
    rec = with_neighbors(rec, keys).withColumn("_above", F.col("spot_price") >= F.col("list_price"))
    starts = F.col("_above") & (F.col("prev_value").isNull()
                                | (F.col("prev_value") < F.col("list_price")))
    # Records below the list price belong to no run.
    above = by_series_month(rec.where("_above").withColumn("_start", F.when(starts, F.col("time_stamp"))), keys)
    within = Window.partitionBy(*part).orderBy("time_stamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_month").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = (above.groupBy(*part).agg(F.max("_start").alias("_month_start"))
               .select(*part, F.max("_month_start").over(before).alias("_carried")))
    told = dimension_join(above.withColumn("_local_start", F.max("_start").over(within)), materialize(carried, "carried_starts"), part, "inner")
    runs = (told.groupBy(*keys, F.coalesce(F.col("_local_start"), F.col("_carried")).alias("_run"))
            .agg(F.max_by("next_ts", "time_stamp").alias("end_time"),
                 F.count(F.lit(1)).alias("records"), F.max("spot_price").alias("max_price")))
    return runs.select(*keys, F.col("_run").alias("start_time"), "end_time", "records",
                       "max_price")
