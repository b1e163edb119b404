"""What spot capacity saves against on-demand list prices.

Mean discounts are ``1 - sum(spot) / sum(list)``: both sums are exact
decimals, cast to double and divided once, so the figure weights every
observation equally and does not drift with summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotcat.functions import utc_wall_clock, year_month
from spotcat.operators.catalog import dimension_join
from spotcat.schemas import AWS_CATALOG_COLUMNS, PRICE


def ratio_discount(spot_sum: Column, list_sum: Column) -> Column:
    """``1 - spot_sum / list_sum`` as double; NULL when the list sum is 0."""
    return F.lit(1.0) - F.try_divide(spot_sum.cast("double"), list_sum.cast("double"))


def spot_vs_on_demand(aws_catalog: DataFrame, on_demand: DataFrame) -> DataFrame:
    """Each AWS catalog row with the list price of its type, the saving and the discount.

    Rows without a list price are left out. A type listed with several prices
    yields one row per price.
    """
    listed = on_demand.select("instance_type", "provider", "on_demand_price")
    joined = dimension_join(aws_catalog, listed, ["instance_type", "provider"], "inner")
    return joined.select(
        *AWS_CATALOG_COLUMNS, "on_demand_price",
        (F.col("on_demand_price") - F.col("spot_price")).alias("saving"),
        ratio_discount(F.col("spot_price"), F.col("on_demand_price")).alias("discount"))


def discount_by_type(svod: DataFrame) -> DataFrame:
    """Per provider and type: observations, spot range and mean, list price, mean discount."""
    return (svod.groupBy("provider", "instance_type")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min("spot_price").alias("min_spot"),
                 F.max("spot_price").alias("max_spot"),
                 F.sum("spot_price").alias("_spot"),
                 F.sum("on_demand_price").alias("_list"),
                 F.min("on_demand_price").alias("_lo"),
                 F.max("on_demand_price").alias("_hi"))
            .select("provider", "instance_type", "observations", "min_spot", "max_spot",
                    (F.col("_spot").cast("double") / F.col("observations")).alias("avg_spot"),
                    F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).cast(PRICE)
                    .alias("on_demand_price"),
                    ratio_discount(F.col("_spot"), F.col("_list")).alias("mean_discount")))


def discount_by_size(svod: DataFrame) -> DataFrame:
    """Mean discount per provider and machine size (vCPUs, memory).

    Aggregated per type first, then per size, so counting distinct types needs
    no distinct aggregate and both steps combine partially before shuffling.
    """
    per_type = (svod.where(F.col("vpc").isNotNull() & F.col("memory").isNotNull())
                .groupBy("provider", "vpc", "memory", "instance_type")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("spot_price").alias("s"),
                     F.sum("on_demand_price").alias("l")))
    return (per_type.groupBy("provider", "vpc", "memory")
            .agg(F.count(F.lit(1)).alias("types"), F.sum("n").alias("observations"),
                 F.sum("s").alias("s"), F.sum("l").alias("l"))
            .select("provider", "vpc", "memory", "types", "observations",
                    ratio_discount(F.col("s"), F.col("l")).alias("mean_discount")))


def no_saving_share(svod: DataFrame) -> DataFrame:
    """Per type, the share of observations priced at or above the list price."""
    return (svod.groupBy("provider", "instance_type")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_if(F.col("spot_price") >= F.col("on_demand_price")).alias("at_or_above"))
            .select("provider", "instance_type", "observations", "at_or_above",
                    (F.col("at_or_above") / F.col("observations")).cast("double").alias("share")))


def monthly_discount_trend(svod: DataFrame) -> DataFrame:
    """Mean discount per type and month, with the change from the type's previous month."""
    monthly = (svod.withColumn("month", year_month(F.col("time_stamp")))
               .groupBy("instance_type", "month")
               .agg(F.count(F.lit(1)).alias("observations"), F.sum("spot_price").alias("s"),
                    F.sum("on_demand_price").alias("l"))
               .select("instance_type", "month", "observations",
                       ratio_discount(F.col("s"), F.col("l")).alias("mean_discount")))
    w = Window.partitionBy("instance_type").orderBy("month")
    return monthly.withColumn("change", F.col("mean_discount") - F.lag("mean_discount").over(w))


def savings_rollup(svod: DataFrame) -> DataFrame:
    """Discount per (zone, type), per zone and in total, for drill-down."""
    rolled = (svod.rollup("az", "instance_type")
              .agg(F.count(F.lit(1)).alias("observations"), F.sum("spot_price").alias("s"),
                   F.sum("on_demand_price").alias("l"), F.grouping_id().alias("g")))
    level = (F.when(F.col("g") == 0, F.lit("type")).when(F.col("g") == 1, F.lit("zone"))
             .otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "az", "instance_type", "observations",
                         ratio_discount(F.col("s"), F.col("l")).alias("mean_discount"))


def discount_size_trend(svod: DataFrame) -> DataFrame:
    """Least-squares line of discount against log2(vCPUs) per provider.

    One pass of Spark's regression aggregates; providers with a single machine
    size are left out because no line is defined.
    """
    x = F.log2(F.col("vpc").cast("double"))
    y = F.col("discount")
    pts = svod.where((F.col("vpc") > 0) & y.isNotNull())
    fit = (pts.groupBy("provider")
           .agg(F.count(F.lit(1)).alias("rows"), F.min("vpc").alias("_lo"), F.max("vpc").alias("_hi"),
                F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
                F.regr_sxy(y, x).alias("_sxy")))
    # R^2 = 1 - RSS/TSS = Sxy^2 / (Sxx * Syy) for a least-squares line with intercept.
    r2 = F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy"))
    return fit.where(F.col("_lo") != F.col("_hi")).select(
        "provider", "rows", "slope", "intercept", r2.alias("r2"))


def list_price_versions(on_demand_versions: DataFrame) -> DataFrame:
    """Validity intervals of each type's list price versions.

    One row per (type, list_date) holding the type, with ``valid_until`` the
    type's next version date and ``prices`` the number of distinct prices.
    """
    per_version = (on_demand_versions.groupBy("instance_type", "list_date")
                   .agg(F.countDistinct("on_demand_price").alias("prices"),
                        F.min("on_demand_price").alias("on_demand_price")))
    w = Window.partitionBy("instance_type").orderBy("list_date")
    return per_version.withColumn("valid_until", F.lead("list_date").over(w))


def spot_vs_list_asof(aws_catalog_rows: DataFrame, on_demand_versions: DataFrame) -> DataFrame:
    """Discount of each observation against the list version in force on its date.

    The versions become validity intervals, so the as-of lookup is an equi-join
    on type with a range condition that matches at most one interval; the
    version table is a dimension and is broadcast when small.
    """
    obs = aws_catalog_rows.select("instance_type", "az", "prod_desc", "time_stamp",
                                  "spot_price").distinct()
    versions = list_price_versions(on_demand_versions)
    obs = obs.withColumn("_day", F.to_date(F.col("time_stamp")))
    joined = dimension_join(obs, versions, ["instance_type"], "inner").where(
        (F.col("list_date") <= F.col("_day"))
        & (F.col("valid_until").isNull() | (F.col("_day") < F.col("valid_until"))))
    return joined.where(F.col("prices") == 1).select(
        "instance_type", "az", "prod_desc", "time_stamp", "spot_price", "list_date",
        "on_demand_price",
        ratio_discount(F.col("spot_price"), F.col("on_demand_price")).alias("discount"))


def azure_spot_discount(items: DataFrame) -> DataFrame:
    """Monthly discount of Azure spot meters against the pay-as-you-go meter of the same request.

    ``items`` are the price items of distinct pages with the page's request
    columns. A spot meter pairs with the single consumption item of the same
    product whose meter name is the spot name without ' Spot'.
    """
    consumption = items.where(F.col("type") == "Consumption")
    spot = consumption.where(F.col("meterName").endswith(" Spot")).select(
        "fetch_id", "region", "sku", "fetched_at", "productName",
        F.expr("left(meterName, length(meterName) - 5)").alias("base_meter"),
        F.col("retailPrice").alias("spot_price"))
    paygo = (consumption.groupBy("fetch_id", "productName",
                                 F.col("meterName").alias("base_meter"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("retailPrice").alias("paygo_price"))
             .where(F.col("n") == 1))
    pairs = spot.join(paygo, ["fetch_id", "productName", "base_meter"], "inner").where(
        F.col("spot_price").isNotNull() & F.col("paygo_price").isNotNull())
    return (pairs.withColumn("month", year_month(utc_wall_clock(F.col("fetched_at"))))
            .groupBy("region", "sku", F.col("productName").alias("product"), "month")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("spot_price").alias("s"),
                 F.sum("paygo_price").alias("p"))
            .select("region", "sku", "product", "month", "pairs",
                    ratio_discount(F.col("s"), F.col("p")).alias("mean_discount")))


def linux_only(catalog: DataFrame) -> DataFrame:
    """Linux offers: AWS 'Linux/UNIX', Azure products not ending in ' Windows'."""
    aws = (F.col("provider") == "AWS") & (F.col("prod_desc") == "Linux/UNIX")
    azure = (F.col("provider") == "Azure") & ~F.col("prod_desc").endswith(" Windows")
    return catalog.where(aws | azure)


def cross_provider_size_match(catalog: DataFrame, month: str = "2026-03") -> DataFrame:
    """AWS against Azure Linux spot prices for machines of equal vCPUs and memory in a month."""
    rows = linux_only(catalog.where(F.col("vpc").isNotNull() & F.col("memory").isNotNull()))
    rows = rows.where(year_month(F.col("time_stamp")) == month)
    gib = F.round(F.col("memory").cast("decimal(20,0)") / F.lit(1024), 0).cast("bigint")
    per_type = (rows.groupBy(F.col("vpc").alias("vcpu"), gib.alias("memory_gib"), "provider",
                             "instance_type")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("spot_price").alias("s")))
    per_provider = (per_type.groupBy("vcpu", "memory_gib", "provider")
                    .agg(F.count(F.lit(1)).alias("types"),
                         (F.sum("s").cast("double") / F.sum("n")).alias("avg")))

    def pick(provider: str, col: str) -> Column:
        return F.max(F.when(F.col("provider") == provider, F.col(col)))

    both = (per_provider.groupBy("vcpu", "memory_gib")
            .agg(pick("AWS", "avg").alias("aws_avg"), pick("Azure", "avg").alias("azure_avg"),
                 pick("AWS", "types").alias("aws_types"),
                 pick("Azure", "types").alias("azure_types"))
            .where(F.col("aws_avg").isNotNull() & F.col("azure_avg").isNotNull()))
    cheaper = (F.when(F.col("aws_avg") < F.col("azure_avg"), F.lit("AWS"))
               .when(F.col("aws_avg") > F.col("azure_avg"), F.lit("Azure"))
               .otherwise(F.lit("tie")))
    return both.select("vcpu", "memory_gib", "aws_avg", "azure_avg", "aws_types", "azure_types",
                       cheaper.alias("cheaper"))


def list_price_changes(on_demand_versions: DataFrame) -> DataFrame:
    """Changes of each AWS type's list price between consecutive list versions listing it.

    Versions that list a type with several distinct prices are ambiguous and
    neither start nor end a change.
    """
    versions = list_price_versions(on_demand_versions)
    w = Window.partitionBy("instance_type").orderBy("list_date")
    paired = (versions.withColumn("_prev_date", F.lag("list_date").over(w))
              .withColumn("_prev_price", F.lag("on_demand_price").over(w))
              .withColumn("_prev_prices", F.lag("prices").over(w)))
    changed = paired.where((F.col("prices") == 1) & (F.col("_prev_prices") == 1)
                           & (F.col("on_demand_price") != F.col("_prev_price")))
    return changed.select(
        "instance_type", F.col("_prev_date").alias("from_date"), F.col("list_date").alias("to_date"),
        F.col("_prev_price").alias("from_price"), F.col("on_demand_price").alias("to_price"),
        (F.try_divide(F.col("on_demand_price").cast("double"), F.col("_prev_price").cast("double"))
         - F.lit(1.0)).alias("change"))


def windows_premium(items: DataFrame) -> DataFrame:
    """Monthly premium of Azure Windows spot meters over the Linux spot meter of the same request.

    Within one request a Windows spot item (product ending ' Windows') pairs
    with the single spot item of the same meter whose product is the same name
    without ' Windows'. premium = sum(windows) / sum(linux) - 1.
    """
    spot = items.where((F.col("type") == "Consumption") & F.col("meterName").endswith(" Spot"))
    windows = spot.where(F.col("productName").endswith(" Windows")).select(
        "fetch_id", "region", "sku", "fetched_at", "meterName",
        F.expr("left(productName, length(productName) - 8)").alias("base_product"),
        F.col("retailPrice").alias("windows_price"))
    linux = (spot.groupBy("fetch_id", "meterName", F.col("productName").alias("base_product"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("retailPrice").alias("linux_price"))
             .where(F.col("n") == 1))
    pairs = windows.join(linux, ["fetch_id", "meterName", "base_product"]).where(
        F.col("windows_price").isNotNull() & F.col("linux_price").isNotNull())
    return (pairs.withColumn("month", year_month(utc_wall_clock(F.col("fetched_at"))))
            .groupBy("region", "sku", "month")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("windows_price").alias("w"),
                 F.sum("linux_price").alias("l"))
            .select("region", "sku", "month", "pairs",
                    (F.try_divide(F.col("w").cast("double"), F.col("l").cast("double"))
                     - F.lit(1.0)).alias("premium")))


def zone_month_discount(svod: DataFrame) -> DataFrame:
    """Mean discount and observations per zone and calendar month."""
    return (svod.groupBy("az", year_month(F.col("time_stamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("observations"), F.sum("spot_price").alias("s"),
                 F.sum("on_demand_price").alias("l"),
                 F.countDistinct("instance_type").alias("types"))
            .select("az", "month", "observations", "types",
                    ratio_discount(F.col("s"), F.col("l")).alias("mean_discount")))
