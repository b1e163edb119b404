"""Audits of the landed data and of the warehouse it fed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotcat.functions import (
    aws_batch_label,
    azure_batch_label,
    parse_iso_instant,
    utc_wall_clock,
)
from spotcat.operators.catalog import dimension_join
from spotcat.operators.normalize import REASON, distinct_pages
from spotcat.schemas import FULL_KEY, SPOT_COLUMNS

PAYLOAD = ["AvailabilityZone", "InstanceType", "ProductDescription", "SpotPrice", "Timestamp"]
MICROS_PER_DAY = 86_400 * 1_000_000


def parse_spot_timestamps(history: DataFrame) -> DataFrame:
    """Each distinct Timestamp text parsed as a UTC instant and as its written wall clock."""
    texts = history.where(F.col("Timestamp").isNotNull()).select(
        F.col("Timestamp").alias("raw")).distinct()
    utc, wall, offset = parse_iso_instant(F.col("raw"))
    return texts.select("raw", utc.alias("utc"), wall.alias("wall_clock"),
                        offset.alias("offset_minutes"))


def _smallest_text(df: DataFrame, key: str, column: str, alias: str) -> DataFrame:
    """Smallest non-NULL text of ``column`` per ``key``.

    The distinct (key, text) pairs are found first with a hash aggregate; the
    text minimum (a sort-based aggregate in Spark) then runs on those few pairs.
    """
    pairs = df.where(F.col(column).isNotNull()).select(key, column).distinct()
    return pairs.groupBy(key).agg(F.min(column).alias(alias))


def duplicate_pull_report(history: DataFrame) -> DataFrame:
    """Per pull: rows, distinct contents, copies inside it, and contents seen in earlier pulls.

    Contents are grouped with NULLs equal; a window over each content finds the
    first pull holding it. Contents include the price time, so these groups
    stay small however large a pull is.
    """
    per_pull = history.groupBy("pull_id", "fetched_at", *PAYLOAD).agg(
        F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*PAYLOAD)
    order = F.struct("fetched_at", "pull_id")
    per_pull = per_pull.withColumn("_seen", F.min(order).over(w) != order)
    agg = per_pull.groupBy("pull_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if("_seen").alias("seen_before"))
    zones = _smallest_text(history, "pull_id", "AvailabilityZone", "az")
    return agg.join(zones, ["pull_id"], "left").select(
        "pull_id", "az", "fetched_at", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("in_pull_copies"),
        "seen_before", (F.col("distinct_rows") - F.col("seen_before")).alias("new_rows"))


def late_arrivals_report(history: DataFrame) -> DataFrame:
    """Per pull holding records older than its request window: how late its records arrive."""
    utc, _, _ = parse_iso_instant(F.col("Timestamp"))
    rows = history.select("pull_id", "fetched_at", utc.alias("instant"),
                          utc_wall_clock(F.col("window_start")).alias("ws"),
                          utc_wall_clock(F.col("fetched_at")).alias("fa")).where(
        F.col("instant").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("instant"), F.col("fa"))
    agg = rows.groupBy("pull_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("instant") < F.col("ws")).alias("before_window"),
        F.count_if(lag > 35 * MICROS_PER_DAY).alias("over_35_days"),
        F.max(lag).alias("_max_lag"))
    return agg.where(F.col("before_window") > 0).select(
        "pull_id", "fetched_at", "rows", "before_window", "over_35_days",
        F.floor(F.col("_max_lag") / MICROS_PER_DAY).cast("bigint").alias("max_lag_days"))


def reconcile(stored: DataFrame, landed: DataFrame, cutoff: datetime = datetime(2025, 5, 1)
              ) -> DataFrame:
    """Full keys the old loader lost ('missing'), added ('extra') or stored with other prices."""
    cut = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

    def side(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("time_stamp") < cut).groupBy(*FULL_KEY)
                .agg(F.array_sort(F.collect_set("spot_price")).alias(f"{name}_prices"),
                     F.min("spot_price").alias(f"{name}_min")))

    both = side(stored, "stored").join(side(landed, "landed"), FULL_KEY, "full")
    status = (F.when(F.col("stored_prices").isNull(), F.lit("missing"))
              .when(F.col("landed_prices").isNull(), F.lit("extra"))
              .when(F.col("stored_prices") != F.col("landed_prices"), F.lit("price_differs")))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *FULL_KEY, "status", "stored_min", "landed_min")


def conflicting_price_keys(raw_spot: DataFrame) -> DataFrame:
    """Full keys carrying more than one distinct price."""
    per_price = raw_spot.groupBy(*FULL_KEY, "spot_price").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_price.groupBy(*FULL_KEY).agg(
        F.count(F.lit(1)).alias("prices"), F.min("spot_price").alias("min_price"),
        F.max("spot_price").alias("max_price"), F.sum("_n").alias("rows"))
    return agg.where(F.col("prices") >= 2)


def unmatched_types(raw_spot: DataFrame, raw_specs: DataFrame, raw_on_demand: DataFrame
                    ) -> DataFrame:
    """Spot types lacking a spec row or (AWS) a list price row, with their row counts."""
    keys = ["provider", "instance_type"]
    counts = raw_spot.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    spec_keys = raw_specs.select(*keys).distinct().withColumn("_spec", F.lit(True))
    list_keys = raw_on_demand.select(*keys).distinct().withColumn("_list", F.lit(True))
    joined = dimension_join(dimension_join(counts, spec_keys, keys, "left"), list_keys, keys, "left")
    no_spec = F.col("_spec").isNull()
    no_list = F.when(F.col("provider") == "AWS", F.col("_list").isNull())
    return (joined.select(*keys, "rows", no_spec.alias("no_spec"), no_list.alias("no_list_price"))
            .where(F.col("no_spec") | F.coalesce(F.col("no_list_price"), F.lit(False))))


def azure_page_chain_check(pages: DataFrame) -> DataFrame:
    """Requests whose landed pages are not a complete 0..n-1 chain ending in an empty link."""
    # Reduced to what is counted first, so that no item or link is compared to find page copies.
    pg = distinct_pages(pages.select(
        "page_id", "fetch_id", "fetched_at", "page_no", F.size("Items").alias("_items"),
        (F.col("NextPageLink").isNull() | (F.col("NextPageLink") == "")).alias("_empty")))
    agg = pg.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("pages"),
        F.sum("_items").alias("items"), F.max("page_no").alias("max_page_no"),
        F.min("page_no").alias("_min"), F.countDistinct("page_no").alias("_distinct"),
        F.max_by("_empty", "page_no").alias("_last_empty"), F.count_if("_empty").alias("_empties"))
    complete = ((F.col("_min") == 0) & (F.col("max_page_no") == F.col("pages") - 1)
                & (F.col("_distinct") == F.col("pages")) & F.col("_last_empty")
                & (F.col("_empties") == 1))
    request = pages.select("fetch_id", "region", "sku")
    names = (_smallest_text(request, "fetch_id", "region", "region")
             .join(_smallest_text(request, "fetch_id", "sku", "sku"), ["fetch_id"], "full"))
    return agg.where(~complete).join(names, ["fetch_id"], "left").select(
        "fetch_id", "region", "sku", "fetched_at", "pages", F.col("items").cast("bigint"),
        "max_page_no")


def uncovered(windows: DataFrame, keys: list[str], until: datetime) -> DataFrame:
    """The longest stretches before ``until`` that no window ``start`` to ``end`` of the same ``keys`` covers.

    They begin with the earliest start of their keys; windows that touch leave no gap between them.
    """
    opening = windows.groupBy(*keys).agg(F.min("start").alias("start")).withColumn("end", F.col("start"))
    # Windows without length cover nothing and must not cut a gap in two.
    cover = windows.where("end > start").unionByName(opening).distinct()
    so_far = Window.partitionBy(*keys).orderBy("start", "end")
    last = F.lit(until)
    gaps = cover.select(*keys, F.max("end").over(so_far).alias("gap_start"),
                        F.least(F.coalesce(F.lead("start").over(so_far), last), last).alias("gap_end"))
    return gaps.where("gap_start < gap_end")


def collection_gaps(history: DataFrame, pages: DataFrame, as_of: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Times for which no complete price pull exists, per AWS zone and per Azure region and SKU.

    AWS pulls cover the window that they asked for. An Azure request whose pages form a complete chain
    covers the UTC day of each page. Only the distinct windows and days are put in order.
    """
    pulls = history.where(F.col("AvailabilityZone").isNotNull()).select(
        F.lit("AWS").alias("provider"), F.col("AvailabilityZone").alias("az"), F.lit(None).cast("string").alias("sku"),
        F.col("window_start").alias("start"), F.col("window_end").alias("end")).distinct()
    day = F.floor(F.unix_micros("fetched_at") / MICROS_PER_DAY)
    seen = pages.select("fetch_id", "region", "sku", day.alias("day")).distinct()
    broken = azure_page_chain_check(pages).select("fetch_id", F.lit(True).alias("broken")).distinct()

    def midnight(number: Column) -> Column:
        return F.timestamp_micros((number * MICROS_PER_DAY).cast("bigint"))

    days = seen.join(broken, "fetch_id", "left").select(
        F.lit("Azure").alias("provider"), F.col("region").alias("az"), "sku", midnight(F.col("day")).alias("start"),
        midnight(F.col("day") + F.when(F.col("broken"), 0).otherwise(1)).alias("end")).distinct()
    whole_days = as_of.astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    keys = ["provider", "az", "sku"]
    return uncovered(pulls, keys, as_of).unionByName(uncovered(days, keys, whole_days))


def batch_labels(history: DataFrame, pages: DataFrame) -> DataFrame:
    """The landing label of every AWS pull and Azure request, with its row count."""
    per_zone = history.groupBy("pull_id", "AvailabilityZone").agg(
        F.min("window_start").alias("_ws"), F.min("window_end").alias("_we"),
        F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("rows"))
    pulls = per_zone.groupBy("pull_id").agg(
        F.min("_ws").alias("_ws"), F.min("_we").alias("_we"),
        F.min("fetched_at").alias("fetched_at"), F.sum("rows").alias("rows"))
    zones = _smallest_text(per_zone, "pull_id", "AvailabilityZone", "_zone")
    aws = (pulls.join(zones, ["pull_id"])
           .select(F.lit("AWS").alias("provider"), F.col("pull_id").alias("batch_id"),
                   aws_batch_label(F.col("_zone"), F.col("_ws"), F.col("_we")).alias("batch"),
                   "fetched_at", F.col("rows").cast("bigint")))
    pg = distinct_pages(pages.select("page_id", "fetch_id", "sku", "region", "fetched_at", F.size("Items").alias("_items")))
    per_request = pg.groupBy("fetch_id", "sku", "region").agg(
        F.min("fetched_at").alias("fetched_at"), F.sum("_items").alias("rows"))
    requests = per_request.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.sum("rows").alias("rows"))
    names = (_smallest_text(per_request, "fetch_id", "sku", "_sku")
             .join(_smallest_text(per_request, "fetch_id", "region", "_region"), ["fetch_id"]))
    azure = (requests.join(names, ["fetch_id"])
             .select(F.lit("Azure").alias("provider"), F.col("fetch_id").alias("batch_id"),
                     azure_batch_label(F.col("_sku"), F.col("_region"), F.col("fetched_at"))
                     .alias("batch"), "fetched_at", F.col("rows").cast("bigint")))
    return aws.unionByName(azure)


def quarantine_report(checked: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per source table and reason, from each normaliser's checked output."""
    parts = [df.where(F.col(REASON).isNotNull()).groupBy(F.col(REASON).alias("reason"))
             .agg(F.count(F.lit(1)).alias("rejected")).select(
                 F.lit(name).alias("source"), "reason", "rejected")
             for name, df in checked.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replay_timestamp_merge(units: DataFrame) -> DataFrame:
    """The table an append loop with a timestamp-only merge builds from empty.

    Units (AWS pulls, Azure requests) are applied in ``_order``; a row is
    appended when no earlier unit stored its (provider, time_stamp). A key is
    therefore stored exactly by the first unit holding it, with all that
    unit's rows for the key, so one aggregate and a semi-join give the result
    without a sequential loop.
    """
    first = units.groupBy("provider", "time_stamp").agg(F.min("_order").alias("_order"))
    kept = units.join(first, ["provider", "time_stamp", "_order"], "left_semi")
    return kept.select(*SPOT_COLUMNS)
