"""Validate and normalise each landed payload into the typed column layout.

Every normaliser returns all input rows with a ``reject_reason`` column that is
NULL for valid rows. :func:`valid_rows` and :func:`rejected_rows` split them,
so the same plan feeds both the landing and the quarantine. Reasons, in the
order a row is judged: ``null_field``, ``too_long``, ``bad_number``, ``bad_time``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotcat.functions import (
    aws_batch_label,
    azure_batch_label,
    fits_text_limit,
    parse_iso_instant_utc,
    parse_price_text,
    strip_currency,
    utc_wall_clock,
)
from spotcat.schemas import PRICE, SPOT_COLUMNS

REASON = "reject_reason"
NULL_FIELD, TOO_LONG, BAD_NUMBER, BAD_TIME = "null_field", "too_long", "bad_number", "bad_time"


def _any_null(cols: Sequence[Column]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | c.isNull()
    return cond


def _any_too_long(cols: Sequence[Column]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~fits_text_limit(c)
    return cond


def reject_reason(nulls: Sequence[Column], texts: Sequence[Column],
                  number: Column | None = None, time: Column | None = None) -> Column:
    """First failed rule of a row, or NULL when it passes them all."""
    reason = F.when(_any_null(nulls), F.lit(NULL_FIELD)).when(_any_too_long(texts), F.lit(TOO_LONG))
    if number is not None:
        reason = reason.when(number.isNull(), F.lit(BAD_NUMBER))
    if time is not None:
        reason = reason.when(time.isNull(), F.lit(BAD_TIME))
    return reason


def valid_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(REASON).isNull()).drop(REASON)


def rejected_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(REASON).isNotNull())


def normalize_aws_spot(history: DataFrame) -> DataFrame:
    """AWS spot history records to spot rows with batch label, pull and fetch time.

    Parsing happens first and the rules read its results. Parsed values come out of ``inline``, past
    which Spark moves no filter, so each text is parsed once per row also where only valid rows are kept.
    """
    values = F.struct(parse_price_text(F.col("SpotPrice")).alias("spot_price"), parse_iso_instant_utc(F.col("Timestamp")).alias("time_stamp"))
    parsed = history.select(
        F.col("AvailabilityZone").alias("az"), F.col("InstanceType").alias("instance_type"),
        F.col("ProductDescription").alias("prod_desc"), F.inline(F.array(values)),
        aws_batch_label(F.col("AvailabilityZone"), F.col("window_start"), F.col("window_end"))
        .alias("batch"),
        "pull_id", "fetched_at",
        (F.col("SpotPrice").isNull() | F.col("Timestamp").isNull()).alias("_raw_null"))
    az, itype, prod = F.col("az"), F.col("instance_type"), F.col("prod_desc")
    reason = (F.when(_any_null([az, itype, prod]) | F.col("_raw_null"), F.lit(NULL_FIELD))
              .when(_any_too_long([az, itype, prod]), F.lit(TOO_LONG))
              .when(F.col("spot_price").isNull(), F.lit(BAD_NUMBER))
              .when(F.col("time_stamp").isNull(), F.lit(BAD_TIME)))
    return parsed.select("az", "instance_type", "prod_desc", "spot_price", "time_stamp",
                         F.lit("AWS").alias("provider"), "batch", "pull_id", "fetched_at",
                         reason.alias(REASON))


PAGE_REQUEST_COLUMNS = ["page_id", "fetch_id", "fetched_at", "region", "sku"]


def distinct_pages(pages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pages landed twice carry the same page_id and identical content: keep one.

    The page id and the needed columns are de-duplicated as whole rows, which
    stays a hash aggregate (keeping arbitrary columns per page id would need a
    sort-based one because the item arrays cannot be updated in place).
    """
    cols = list(columns) if columns is not None else pages.columns
    if "page_id" not in cols:
        cols = ["page_id", *cols]
    return pages.select(*cols).distinct()


def page_items(pages: DataFrame) -> DataFrame:
    """One row per price item of every distinct page, with the page's request columns."""
    return distinct_pages(pages, [*PAGE_REQUEST_COLUMNS, "Items"]).select(
        *PAGE_REQUEST_COLUMNS, F.inline("Items"))


def spot_items(items: DataFrame, regions: Sequence[str] | None = None,
               skus: Sequence[str] | None = None) -> DataFrame:
    """Spot consumption meters, optionally limited to regions and SKUs."""
    cond = (F.col("type") == "Consumption") & F.col("meterName").contains("Spot")
    if regions:
        cond = cond & F.col("armRegionName").isin(list(regions))
    if skus:
        cond = cond & F.col("armSkuName").isin(list(skus))
    return items.where(cond)


def normalize_azure_spot(items: DataFrame) -> DataFrame:
    """Azure spot items to spot rows stamped with the request's fetch time."""
    sku, region, product = F.col("armSkuName"), F.col("armRegionName"), F.col("productName")
    reason = reject_reason([sku, region, product, F.col("retailPrice")], [sku, region, product])
    return items.select(
        region.alias("az"), sku.alias("instance_type"), product.alias("prod_desc"),
        F.col("retailPrice").cast(PRICE).alias("spot_price"),
        utc_wall_clock(F.col("fetched_at")).alias("time_stamp"), F.lit("Azure").alias("provider"),
        F.col("fetch_id"),
        azure_batch_label(F.col("sku"), F.col("region"), F.col("fetched_at")).alias("batch"),
        F.col("fetched_at"), reason.alias(REASON))


def normalize_aws_specs(types: DataFrame) -> DataFrame:
    """Flatten instance type entries; architecture is the first listed one, if any."""
    itype = F.col("InstanceType")
    cols = {
        "instance_type": itype,
        "free_tier": F.col("FreeTierEligible"),
        "architecture": F.get(F.col("ProcessorInfo.SupportedArchitectures"), 0),
        "cpu_speed": F.col("ProcessorInfo.SustainedClockSpeedInGhz"),
        "vpc": F.col("VCpuInfo.DefaultVCpus"),
        "memory": F.col("MemoryInfo.SizeInMiB"),
    }
    snap = utc_wall_clock(F.col("snapshot_at"))
    required = [c for k, c in cols.items() if k != "architecture"] + [snap]
    reason = reject_reason(required, [itype])
    return types.select(*[c.alias(k) for k, c in cols.items()], F.lit("AWS").alias("provider"),
                        snap.alias("snapshot_at"), reason.alias(REASON))


def normalize_on_demand(listing: DataFrame) -> DataFrame:
    """Currency text to a USD decimal per list version."""
    parsed = listing.select(
        F.col("InstanceType").alias("instance_type"),
        parse_price_text(strip_currency(F.col("OnDemandPrice"))).alias("on_demand_price"),
        F.lit("AWS").alias("provider"), "list_date",
        F.col("OnDemandPrice").isNull().alias("_raw_null"))
    itype = F.col("instance_type")
    reason = (F.when(itype.isNull() | F.col("_raw_null"), F.lit(NULL_FIELD))
              .when(~fits_text_limit(itype), F.lit(TOO_LONG))
              .when(F.col("on_demand_price").isNull(), F.lit(BAD_NUMBER)))
    return parsed.select("instance_type", "on_demand_price", "provider", "list_date",
                         reason.alias(REASON))


def normalize_azure_specs(sizes: DataFrame, location: str | None = "homewest") -> DataFrame:
    """VM sizes of one location (None: of all) to spec rows; disk fields are dropped."""
    name = F.col("name")
    reason = reject_reason([name, F.col("numberOfCores"), F.col("memoryInMB")], [name])
    if location is not None:
        sizes = sizes.where(F.col("location") == location)
    return sizes.select(
        name.alias("instance_type"), F.col("numberOfCores").alias("vpc"),
        F.col("memoryInMB").alias("memory"), F.lit("Azure").alias("provider"),
        utc_wall_clock(F.col("fetched_at")).alias("snapshot_at"), reason.alias(REASON))


LEGACY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def migrate_legacy_spot(raw: DataFrame, *more: str) -> DataFrame:
    """Legacy warehouse rows (bound by position) to the typed spot layout; columns ``more`` follow it unchanged.

    Single-precision prices are rounded half-up to six decimals; text times are
    read as zone-less wall clocks. Rows whose time does not parse are rejected.
    """
    bound = raw.toDF(*SPOT_COLUMNS, *more)
    ts = F.when(F.col("time_stamp").rlike(LEGACY_TIME_PATTERN),
                F.col("time_stamp").try_cast("timestamp_ntz"))
    return bound.select(
        "az", "instance_type", "prod_desc", F.col("spot_price").cast(PRICE).alias("spot_price"),
        ts.alias("time_stamp"), "provider", *more,
        F.when(ts.isNull(), F.lit(BAD_TIME)).alias(REASON))


def enforce_row_rules(checked: DataFrame, strict: bool = True) -> DataFrame:
    """Valid rows of a normaliser's output; in strict mode any rejected row fails the job.

    Strict mode mirrors a typed warehouse load, where one bad row aborts the
    whole load: the error names the first reason met. Otherwise rejected rows
    are simply left out (and can be kept with :func:`rejected_rows`).
    """
    if not strict:
        return valid_rows(checked)
    guard = F.when(F.col(REASON).isNotNull(),
                   F.raise_error(F.concat(F.lit("row rejected: "), F.col(REASON))))
    return checked.where(guard.isNull()).drop(REASON)
