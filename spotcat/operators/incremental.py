"""Incremental loading: which landed rows are new, which batch wins, first load wins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotcat.operators.catalog import dimension_join
from spotcat.schemas import FULL_KEY
from spotcat.session import materialize

#: Whether other rows have the same key and another value.
CONTRADICTS = "contradicts"


def latest_units(rows: DataFrame, label: str = "batch", unit: str = "pull_id",
                 order: Sequence[str] = ("fetched_at", "pull_id")) -> DataFrame:
    """For each label the latest unit that has it, with the columns that order units."""
    first, *rest = order
    # Hash-aggregate the big input down to one row per (label, unit) first; the
    # struct ordering (which needs a sort-based aggregate) then runs on that small result.
    per_unit = rows.where(F.col(label).isNotNull()).groupBy(label, unit, *[c for c in rest if c != unit]).agg(
        F.max(first).alias(first))
    latest = per_unit.groupBy(label).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_latest"))
    return latest.select(label, "_latest.*")


def keep_latest_batch(rows: DataFrame, label: str = "batch", unit: str = "pull_id",
                      order: Sequence[str] = ("fetched_at", "pull_id"),
                      among: DataFrame | None = None) -> DataFrame:
    """Under each label keep only the rows of the latest unit having that label.

    This is what landing units one after another with per-label overwrite leaves
    behind: an aggregate with one row per label, stored once and joined back by
    label and unit. It is broadcast unless it is large, so the rows themselves
    are not shuffled by their few labels.

    ``among`` names all landed rows when ``rows`` are only the valid ones: a
    unit replaces earlier ones under its label even if none of its rows is valid.
    """
    latest = materialize(latest_units(rows if among is None else among, label, unit, order), "latest_units")
    return dimension_join(rows, latest.select(label, unit), [label, unit], "left_semi")


def time_first(keys: Sequence[str]) -> list[str]:
    """The same keys with the time in front.

    Joins and windows sort by their keys in the order given. Times differ almost everywhere and compare as
    numbers, while most rows share their provider and many their zone.
    """
    return sorted(keys, key=lambda key: key != "time_stamp")


def new_rows(incoming: DataFrame, stored: DataFrame, keys: Sequence[str] = FULL_KEY) -> DataFrame:
    """Incoming rows (copies kept) whose key values match no stored row.

    ``provider`` is always part of the key. Keys are validated NOT NULL before
    this runs, so the anti-join agrees with SQL ``NOT IN`` and plans as a
    sort-merge (or broadcast) anti-join rather than a nested loop.
    """
    keys = list(keys)
    if "provider" not in keys:
        keys = ["provider", *keys]
    return incoming.join(stored.select(*keys), time_first(keys), "left_anti").select(*incoming.columns)


def merge_new_rows(stored: DataFrame, incoming: DataFrame,
                   keys: Sequence[str] = FULL_KEY) -> DataFrame:
    """The table after an append-only merge: stored rows plus the new incoming rows (see :func:`new_rows`).

    Both sides are shuffled once, together and by key, which also serves a DISTINCT or groups by these keys that follow.
    """
    keys = list(keys) if "provider" in keys else ["provider", *keys]
    both = stored.withColumn("_stored", F.lit(True)).unionByName(incoming.select(*stored.columns, F.lit(False).alias("_stored")))
    known = F.max("_stored").over(Window.partitionBy(*time_first(keys)))
    return both.withColumn("_known", known).where(F.col("_stored") | ~F.col("_known")).select(*stored.columns)


def merged_price_range(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ``lowest`` and ``highest`` price of every full key in the table that :func:`merge_new_rows` gives.

    Where only this range is needed, no row has to be sorted: a stored key has the range of its stored rows,
    any other key that of its incoming ones. Few rows share a key, so they are dealt out before they are grouped.
    """
    both = stored.select(*FULL_KEY, "spot_price", F.lit(True).alias("_stored")).unionByName(
        incoming.select(*FULL_KEY, "spot_price", F.lit(False).alias("_stored")))
    known, price = F.col("_stored"), F.col("spot_price")
    ranges = both.repartition(*FULL_KEY).groupBy(*FULL_KEY).agg(
        F.max(known).alias("_known"), F.min(F.when(known, price)).alias("_stored_lowest"), F.max(F.when(known, price)).alias("_stored_highest"),
        F.min(F.when(~known, price)).alias("_new_lowest"), F.max(F.when(~known, price)).alias("_new_highest"))
    return ranges.select(*FULL_KEY, *[F.when(F.col("_known"), F.col(f"_stored_{end}")).otherwise(F.col(f"_new_{end}")).alias(end) for end in ("lowest", "highest")])


def first_load_wins(rows: DataFrame, order: str, keys: Sequence[str] = ("provider", "instance_type")
                    ) -> DataFrame:
    """Rows of the earliest load holding each key: later loads never change a stored key.

    All rows of the winning load enter, copies and conflicting values included.
    """
    keys = list(keys)
    first = rows.groupBy(*keys).agg(F.min(order).alias(order))
    return rows.join(first, [*keys, order], "left_semi")


def latest_load(rows: DataFrame, order: str, keys: Sequence[str] = ("provider", "instance_type")
                ) -> DataFrame:
    """Rows of the latest load holding each key (the refresh path for changed values)."""
    keys = list(keys)
    last = rows.groupBy(*keys).agg(F.max(order).alias(order))
    return rows.join(last, [*keys, order], "left_semi")


def stored_within_range(stored: DataFrame, incoming: DataFrame, column: str = "time_stamp"
                        ) -> DataFrame:
    """Stored rows whose ``column`` lies within the incoming rows' range.

    A stored key outside the incoming range can never equal an incoming key, so
    anti-joining against this subset gives the same new rows while the scan of
    a long history skips row groups by their Parquet statistics. The range is a
    two-value aggregate of the incoming rows.
    """
    lo, hi = incoming.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return stored.limit(0)

    def at(value) -> Column:
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

    return stored.where(F.col(column).between(at(lo), at(hi)))


def replace_stored_keys(stored: DataFrame, reloaded: DataFrame, keys: Sequence[str] = FULL_KEY) -> DataFrame:
    """Stored rows without those whose key was reloaded, and all reloaded rows, copies included."""
    return new_rows(stored, reloaded, keys).unionByName(reloaded.select(*stored.columns))


def split_contradictions(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct rows alone under their key, and those whose key has several different rows."""
    told = mark_contradictions(rows, keys)
    return told.where(~F.col(CONTRADICTS)).drop(CONTRADICTS), told.where(CONTRADICTS).drop(CONTRADICTS)


def mark_contradictions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows, and whether their key has several different ones; rows without a whole key contradict none.

    One shuffle by key serves both the DISTINCT and the count.
    """
    once = rows.repartition(*keys).distinct()
    several = F.count("*").over(Window.partitionBy(*time_first(keys))) > 1
    return once.withColumn(CONTRADICTS, reduce(Column.__and__, [F.col(k).isNotNull() for k in keys], several))
