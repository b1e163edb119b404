"""Daily forecasts of AWS spot prices, one small model for each series.

Spot prices swing around a level of their own and differ by weekday. The
forecast starts at the latest day's distance from that level and returns to it
at the pace that the series' own history shows. A series whose past prices were
better foretold by the price of the day, as where one lasts for months, keeps it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotcat.operators.series import DEFAULT_END, time_weighted_spot_price
from spotcat.schemas import PRICE, SERIES

#: Days that a weekday's mean must outweigh before it counts for half.
PRIOR_DAYS = 8
#: Half the width of the range that holds four of five days, in standard deviations.
WIDTH = 1.2816


def forecast_spot_price(obs: DataFrame, end: datetime = DEFAULT_END, days: int = 31, history: int = 365) -> DataFrame:
    """The expected time-weighted price of every AWS series on each of the ``days`` from ``end`` on.

    Prices before ``end`` of the last ``history`` days count. ``low`` and ``high`` hold four of five days
    between them if the series goes on as before. A series' steps all come from sums over its days, of
    which there are ``history`` at most, so series are fitted side by side. One that starts after ``end``
    has no forecast; one with a single day keeps that day's price.
    """
    since = (end - timedelta(days=history)).date()
    daily = time_weighted_spot_price(obs.where(F.col("time_stamp") < F.lit(end.isoformat(" ")).cast("timestamp_ntz")), end).where(F.col("day") >= F.lit(since))
    own, by_day = Window.partitionBy(*SERIES), Window.partitionBy(*SERIES).orderBy("day")
    weekday = F.weekday("day")
    levelled = daily.withColumn("level", F.avg("twap").over(own)).withColumn("weekday", weekday)
    same_weekday = Window.partitionBy(*SERIES, "weekday")
    apart = F.col("twap") - F.col("level")
    seasonal = levelled.withColumn("season", F.sum(apart).over(same_weekday) / (F.count("*").over(same_weekday) + PRIOR_DAYS))
    left = seasonal.withColumn("rest", apart - F.col("season"))
    steps = left.withColumn("before", F.lag("rest").over(by_day))
    share = F.try_divide(F.sum(F.col("rest") * F.col("before")).over(own), F.sum(F.col("before") * F.col("before")).over(own))
    # A series that never changed, or has a single day, has nothing to return from.
    paced = steps.withColumn("kept", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0)))))
    # Both ways tried on the past: the price stays as it was half a forecast ago, or returns to its level.
    # Whole weeks would compare equal weekdays, for which any weekly pattern seems to stay.
    half = max(days // 2, 1)
    half += half % 7 == 0
    stayed = F.abs(F.col("twap") - F.lag("twap", half).over(by_day))
    returned = F.abs(F.col("rest") - F.lag("rest", half).over(by_day) * F.pow("kept", F.lit(half)))
    fitted = paced.withColumns({"stayed": stayed, "returned": returned}).groupBy(*SERIES).agg(
        F.first("level").alias("level"), F.max_by("rest", "day").alias("latest"), F.max_by("twap", "day").alias("last"),
        F.map_from_entries(F.collect_set(F.struct("weekday", "season"))).alias("seasons"), F.first("kept").alias("kept"),
        F.coalesce(F.var_pop("rest"), F.lit(0.0)).alias("spread"),
        F.coalesce(F.sum("stayed") <= F.sum("returned"), F.lit(True)).alias("stays"))
    first = end.date()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    coming = fitted.select("*", ahead).withColumn("day", F.date_add(F.lit(first), F.col("ahead")))
    faded = F.pow("kept", F.col("ahead") + 1)
    season = F.coalesce(F.element_at("seasons", F.weekday("day")), F.lit(0.0))
    price = F.when(F.col("stays"), F.col("last")).otherwise(F.col("level") + season + F.col("latest") * faded)
    margin = WIDTH * F.sqrt(F.col("spread") * (1 - faded * faded))

    def as_price(value):
        return F.greatest(value, F.lit(0.0)).cast(PRICE)

    return coming.select(*SERIES, "day", as_price(price).alias("price"), as_price(price - margin).alias("low"), as_price(price + margin).alias("high"))
