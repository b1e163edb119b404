"""Jobs that land, load, build, check and publish, writing real tables.

A :class:`Workspace` names the folders of one deployment: the landing area,
the quarantine, the raw warehouse tables, the staging and catalog tables and
the published catalog versions. Every job reads its inputs from storage and
writes its outputs there, so a stopped run can simply be started again:
landings replace by batch label and loads add only unseen keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotcat.functions import utc_wall_clock, year_month
from spotcat.operators.catalog import (
    aws_spot_catalog,
    azure_spot_catalog,
    dimension_join,
    unified_catalog,
    unified_catalog_from_raw,
)
from spotcat.operators.checks import quality_report
from spotcat.operators.filters import filter_lookback, matches_name
from spotcat.operators.incremental import (
    CONTRADICTS,
    first_load_wins,
    latest_load,
    latest_units,
    mark_contradictions,
    new_rows,
    replace_stored_keys,
    stored_within_range,
)
from spotcat.operators.normalize import (
    REASON,
    migrate_legacy_spot,
    normalize_aws_specs,
    normalize_aws_spot,
    normalize_azure_specs,
    normalize_azure_spot,
    normalize_on_demand,
    rejected_rows,
    spot_items,
    valid_rows,
)
from spotcat.plans.pipeline import AWS_LANDED_COLUMNS, AZURE_LANDED_COLUMNS, PricePipeline
from spotcat.schemas import (
    FULL_KEY,
    ON_DEMAND_COLUMNS,
    ON_DEMAND_TABLE,
    PRICE,
    SPEC_COLUMNS,
    SPEC_TABLE,
    SPOT_COLUMNS,
    SPOT_TABLE,
)
from spotcat.session import materialize, new_run_dir
from spotcat.sources.files import files_named, read_files_by_position
from spotcat.sources.landing import land_batches, land_snapshot, read_landed
from spotcat.sources.monthly import MonthlyTable
from spotcat.sources.responses import ARRAYS, exact_price, judged_responses
from spotcat.sources.warehouse import append_rows, latest_published, make_current, publish_version

AWS_LANDED_SCHEMA = T.StructType([*SPOT_TABLE.fields, T.StructField("pull_id", T.LongType()),
                                  T.StructField("batch", T.StringType())])
AWS_LABELS = T.StructType([T.StructField("batch", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
                           T.StructField("pull_id", T.LongType())])
AZURE_LANDED_SCHEMA = T.StructType([*SPOT_TABLE.fields, T.StructField("fetch_id", T.LongType()),
                                    T.StructField("batch", T.StringType())])
AWS_SPECS_LANDED = T.StructType([*SPEC_TABLE.fields,
                                 T.StructField("snapshot_at", T.TimestampNTZType())])
AZURE_SPECS_LANDED = T.StructType([
    T.StructField("instance_type", T.StringType()), T.StructField("vpc", T.IntegerType()),
    T.StructField("memory", T.LongType()), T.StructField("provider", T.StringType()),
    T.StructField("snapshot_at", T.TimestampNTZType())])
ON_DEMAND_LANDED = T.StructType([*ON_DEMAND_TABLE.fields, T.StructField("list_date", T.DateType())])
CATALOG_SCHEMA = T.StructType([
    T.StructField("instance_type", T.StringType()), T.StructField("spot_price", PRICE),
    T.StructField("provider", T.StringType()), T.StructField("prod_desc", T.StringType()),
    T.StructField("vpc", T.IntegerType()), T.StructField("memory", T.LongType()),
    T.StructField("az", T.StringType()), T.StructField("time_stamp", T.TimestampNTZType())])


@dataclass(frozen=True)
class Workspace:
    """Folder layout of one deployment under ``root``."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Workspace":
        return cls(new_run_dir(spark, name))

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def raw(self, name: str) -> str:
        return f"{self.root}/warehouse/raw/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/warehouse/models/{name}"

    @property
    def catalog_root(self) -> str:
        return f"{self.root}/warehouse/catalog"


def existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None if none was ever committed there.

    A write that was stopped leaves a folder without part files, which is no
    table; a committed table has at least one file, even without rows.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        return df if df.inputFiles() else None
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def _quarantine(df: DataFrame, path: str) -> None:
    """Keep rejected rows with their reason, replacing the previous run's quarantine."""
    rejected_rows(df).write.mode("overwrite").parquet(path)


# -- ingest --------------------------------------------------------------------------------------
def ingest_aws_spot(p: PricePipeline, ws: Workspace) -> DataFrame:
    """Land valid AWS spot rows per batch label; a re-landed label replaces the earlier batch.

    A register notes the latest pull of every label, also of those whose pull had no valid row: such a
    pull empties its label. A pull older than the registered one changes nothing. The history is parsed once.
    """
    checked = materialize(p.aws_spot_checked, "checked_history")
    _quarantine(checked, ws.quarantine("aws_spot_history"))
    pulls = latest_units(checked)
    known = existing(p.spark, ws.landing("aws_labels"), AWS_LABELS)
    if known is not None:
        newest = latest_units(known.unionByName(pulls))
        pulls = pulls.join(newest, pulls.columns, "left_semi")
    pulls = materialize(pulls, "pulls")
    land_batches(valid_rows(checked).join(pulls, ["batch", "pull_id"], "left_semi").select(*AWS_LANDED_COLUMNS), ws.landing("aws_spot"))
    append_rows(pulls, ws.landing("aws_labels"))
    return landed_aws_spot(p.spark, ws)


def landed_aws_spot(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The landed AWS rows of each label's latest pull."""
    rows = read_landed(spark, ws.landing("aws_spot"), AWS_LANDED_SCHEMA).select(*AWS_LANDED_COLUMNS)
    pulls = latest_units(spark.read.schema(AWS_LABELS).parquet(ws.landing("aws_labels")))
    return rows.join(pulls, ["batch", "pull_id"], "left_semi").select(*AWS_LANDED_COLUMNS)


def ingest_aws_specs(p: PricePipeline, ws: Workspace) -> DataFrame:
    """Replace the landed AWS spec snapshot with the valid flattened entries."""
    _quarantine(p.aws_specs_checked, ws.quarantine("aws_instance_types"))
    land_snapshot(p.aws_specs, ws.landing("aws_specs"))
    return p.spark.read.schema(AWS_SPECS_LANDED).parquet(ws.landing("aws_specs"))


def ingest_on_demand(p: PricePipeline, ws: Workspace) -> DataFrame:
    """Replace the landed on-demand list with parsed USD prices per list version."""
    _quarantine(p.on_demand_checked, ws.quarantine("on_demand_list"))
    land_snapshot(p.on_demand, ws.landing("on_demand"))
    return p.spark.read.schema(ON_DEMAND_LANDED).parquet(ws.landing("on_demand"))


def ingest_azure_spot(p: PricePipeline, ws: Workspace) -> DataFrame:
    """Land valid Azure spot items per request label; a re-landed label replaces the earlier batch.

    Every request has a label of its own, too many for a folder each. So labels lie together by provider and
    month, in order, and a landing builds the months of its labels again. The pages are parsed once.
    """
    checked = materialize(p.azure_spot_checked, "checked_items")
    _quarantine(checked, ws.quarantine("azure_price_pages"))
    rows, landing = valid_rows(checked).select(*AZURE_LANDED_COLUMNS), azure_landing(p.spark, ws)
    # A label names its fetch time, which is also its rows' time, so it never spans two months.
    months = [row[0] for row in rows.select(year_month(F.col("time_stamp"))).distinct().collect()]
    run = landing.through() + 1
    if run and months:
        rows = replace_stored_keys(landing.read(months).select(*AZURE_LANDED_COLUMNS), rows, ["provider", "batch"])
    landing.replace(rows, months, run)
    return landed_azure_spot(p.spark, ws)


def azure_landing(spark: SparkSession, ws: Workspace) -> MonthlyTable:
    """The landing area of Azure spot rows."""
    return MonthlyTable(spark, ws.landing("azure_spot"), AZURE_LANDED_SCHEMA, keys=["provider"], order=["batch"])


def landed_azure_spot(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The landed Azure rows of all request labels."""
    return azure_landing(spark, ws).read().select(*AZURE_LANDED_COLUMNS)


def ingest_azure_specs(p: PricePipeline, ws: Workspace) -> DataFrame:
    """Replace the landed Azure VM size snapshot of the pipeline's location."""
    _quarantine(p.azure_specs_checked, ws.quarantine("azure_vm_sizes"))
    land_snapshot(p.azure_specs, ws.landing("azure_specs"))
    return p.spark.read.schema(AZURE_SPECS_LANDED).parquet(ws.landing("azure_specs"))


def ingest_aws(p: PricePipeline, ws: Workspace, zones: Sequence[str] | None = None,
               as_of: datetime | None = None) -> DataFrame:
    """Monthly AWS ingest: spot history per zone pull, the spec snapshot and the list prices."""
    ingest_aws_specs(p, ws)
    ingest_on_demand(p, ws)
    landed = ingest_aws_spot(p, ws)
    if as_of is not None:
        landed = filter_lookback(landed, as_of)
    if zones:
        landed = landed.where(F.col("az").isin(list(zones)))
    return landed


def ingest_azure(p: PricePipeline, ws: Workspace) -> DataFrame:
    """Daily Azure ingest: VM sizes of one location, then spot items of every landed page."""
    ingest_azure_specs(p, ws)
    return ingest_azure_spot(p, ws)


# -- load ----------------------------------------------------------------------------------------
def migrate_warehouse_raw(p: PricePipeline, ws: Workspace) -> DataFrame:
    """Convert the legacy raw spot table into the typed raw spot table (once)."""
    _quarantine(p.legacy_checked, ws.quarantine("raw_spot_prices"))
    p.legacy_spot.select(*SPOT_COLUMNS).write.mode("overwrite").parquet(ws.raw("spot_prices"))
    return p.spark.read.schema(SPOT_TABLE).parquet(ws.raw("spot_prices"))


def landed_spot(spark: SparkSession, ws: Workspace) -> DataFrame:
    """All landed spot rows of both providers in the six-column layout."""
    aws = landed_aws_spot(spark, ws).select(*SPOT_COLUMNS)
    return aws.unionByName(landed_azure_spot(spark, ws).select(*SPOT_COLUMNS))


def load_raw_spot_prices(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Append landed rows whose full key is not stored yet; returns the table after the load.

    The anti-join reads the table as it stands before the append, limited to
    the incoming time range; re-running after a stop appends nothing twice
    because the keys are then stored.
    """
    path = ws.raw("spot_prices")
    stored = spark.read.schema(SPOT_TABLE).parquet(path)
    incoming = landed_spot(spark, ws)
    fresh = new_rows(incoming, stored_within_range(stored, incoming))
    append_rows(fresh, path)
    return spark.read.schema(SPOT_TABLE).parquet(path)


def _load_first_wins(spark: SparkSession, incoming: DataFrame, order: str, path: str,
                     schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """Append rows of types not stored yet, taken from each type's earliest load."""
    winners = first_load_wins(incoming, order).select(*columns)
    stored = existing(spark, path, schema)
    if stored is not None:
        winners = new_rows(winners, stored, ["provider", "instance_type"])
    append_rows(winners, path)
    return spark.read.schema(schema).parquet(path)


def load_raw_specs(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Load spec snapshots of both providers; the first load of a type wins."""
    aws = spark.read.schema(AWS_SPECS_LANDED).parquet(ws.landing("aws_specs"))
    azure = spark.read.schema(AZURE_SPECS_LANDED).parquet(ws.landing("azure_specs")).select(
        "instance_type", F.lit(None).cast("boolean").alias("free_tier"),
        F.lit(None).cast("string").alias("architecture"),
        F.lit(None).cast("double").alias("cpu_speed"), "vpc", "memory", "provider", "snapshot_at")
    return _load_first_wins(spark, aws.unionByName(azure), "snapshot_at", ws.raw("specs"),
                            SPEC_TABLE, SPEC_COLUMNS)


def load_raw_on_demand(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Load list price versions; the first listed price of a type wins."""
    incoming = spark.read.schema(ON_DEMAND_LANDED).parquet(ws.landing("on_demand"))
    return _load_first_wins(spark, incoming, "list_date", ws.raw("on_demand"), ON_DEMAND_TABLE,
                            ON_DEMAND_COLUMNS)


def load_raw_tables(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Load every landed batch into the raw tables; returns the raw spot table."""
    spot = load_raw_spot_prices(spark, ws)
    load_raw_specs(spark, ws)
    load_raw_on_demand(spark, ws)
    return spot


# -- build, check, publish -----------------------------------------------------------------------
def build_models(spark: SparkSession, ws: Workspace, raw: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write staging tables and provider catalogs; return every model read back from storage.

    They are built from the workspace's raw tables, or from those in ``raw``. The unified catalog is written once, as a new version that may be published later.
    """
    schemas = {"spot_prices": SPOT_TABLE, "specs": SPEC_TABLE, "on_demand": ON_DEMAND_TABLE}
    raw_spot, raw_specs, raw_list = [spark.read.schema(schema).parquet(ws.raw(name)) if raw is None else raw[name] for name, schema in schemas.items()]
    staging = {
        "staging_aws_spot_prices": raw_spot.where(F.col("provider") == "AWS").distinct(),
        "staging_azure_spot_prices": raw_spot.where(F.col("provider") == "Azure").distinct(),
        "staging_aws_spec_info": raw_specs.where(F.col("provider") == "AWS").distinct(),
        "staging_azure_spec_info": raw_specs.where(F.col("provider") == "Azure").distinct(),
        "staging_aws_on_demand_prices": raw_list.distinct(),
    }
    models: dict[str, DataFrame] = {}
    for name, df in staging.items():
        df.write.mode("overwrite").parquet(ws.model(name))
        models[name] = spark.read.schema(df.schema).parquet(ws.model(name))
    prod = {
        "prod_aws_spot_catalog": aws_spot_catalog(models["staging_aws_spot_prices"],
                                                  models["staging_aws_spec_info"]),
        "prod_azure_spot_catalog": azure_spot_catalog(models["staging_azure_spot_prices"],
                                                      models["staging_azure_spec_info"]),
    }
    for name, df in prod.items():
        df.write.mode("overwrite").parquet(ws.model(name))
        models[name] = spark.read.schema(df.schema).parquet(ws.model(name))
    unified = unified_catalog(models["prod_aws_spot_catalog"], models["prod_azure_spot_catalog"])
    publish_version(unified, ws.model("prod_spot_price_catalog"))
    models["prod_spot_price_catalog"] = built_catalog(spark, ws)
    return models


def built_catalog(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The unified catalog of the latest build, published or not."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(latest_published(spark, ws.model("prod_spot_price_catalog")))


def run_quality_checks(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The check report over the written staging tables and catalogs."""
    models = {name: spark.read.parquet(ws.model(name)) for name in (
        "staging_aws_spot_prices", "staging_azure_spot_prices", "staging_aws_spec_info",
        "staging_azure_spec_info", "staging_aws_on_demand_prices", "prod_aws_spot_catalog",
        "prod_azure_spot_catalog")}
    models["prod_spot_price_catalog"] = built_catalog(spark, ws)
    report = quality_report(models)
    report.write.mode("overwrite").parquet(ws.model("_check_report"))
    return spark.read.parquet(ws.model("_check_report"))


def published_catalog(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The current published catalog version (no rows before the first publish)."""
    current = latest_published(spark, ws.catalog_root)
    if current is None:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(current)


def publish_catalog_version(spark: SparkSession, ws: Workspace, report: DataFrame) -> DataFrame:
    """Make the version just built and checked the published one if no error-level check failed.

    Otherwise the current version stays and the rejected build remains in its
    own version folder for inspection. Returns the catalog readers now see.
    """
    if report.where("should_error").isEmpty():
        make_current(spark, latest_published(spark, ws.model("prod_spot_price_catalog")), ws.catalog_root)
    return published_catalog(spark, ws)


def build_price_catalog(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Staging, catalogs, checks and publish; returns the unified catalog just built."""
    build_models(spark, ws)
    report = run_quality_checks(spark, ws)
    publish_catalog_version(spark, ws, report)
    return built_catalog(spark, ws)


def refresh_all(spark: SparkSession, folder: str, ws: Workspace) -> DataFrame:
    """Ingest, load, build, check and publish over all landed data.

    Returns the catalog that this run built, also where a failed check kept it from being published.
    """
    p = PricePipeline(spark, folder)
    ingest_aws(p, ws)
    ingest_azure(p, ws)
    if existing(spark, ws.raw("spot_prices"), SPOT_TABLE) is None:
        migrate_warehouse_raw(p, ws)
    load_raw_tables(spark, ws)
    build_models(spark, ws)
    report = run_quality_checks(spark, ws)
    publish_catalog_version(spark, ws, report)
    return built_catalog(spark, ws)


def latest_spec_snapshot(spark: SparkSession, p: PricePipeline, ws: Workspace) -> DataFrame:
    """Replace the raw spec table with each type's rows from its latest valid snapshot."""
    latest = latest_load(p.spec_snapshots, "snapshot_at").select(*SPEC_COLUMNS, "snapshot_at")
    latest.write.mode("overwrite").parquet(ws.raw("specs"))
    return spark.read.schema(AWS_SPECS_LANDED).parquet(ws.raw("specs"))


def reload_price_batches(p: PricePipeline, ws: Workspace, pattern: str = "*spot_prices*") -> DataFrame:
    """Put the landed batches whose name matches over the stored spot rows of equal key.

    The corrected table becomes current in one step. A run that stopped leaves the earlier table, and
    reloading the same batches again gives the same one.
    """
    versions = f"{ws.root}/warehouse/reloaded"
    current = latest_published(p.spark, versions)
    stored = p.legacy_spot.select(*SPOT_COLUMNS) if current is None else p.spark.read.schema(SPOT_TABLE).parquet(current)
    landed = p.aws_spot_landed.select(*SPOT_COLUMNS, "batch").unionByName(p.azure_spot_landed.select(*SPOT_COLUMNS, "batch"))
    reloaded = landed.where(matches_name(F.col("batch"), pattern)).drop("batch")
    return p.spark.read.schema(SPOT_TABLE).parquet(publish_version(replace_stored_keys(stored, reloaded), versions))


def load_price_files(spark: SparkSession, folders: Sequence[str], ws: Workspace, pattern: str = "*spot_prices*") -> DataFrame:
    """Load the price files in ``folders`` whose name matches as the raw spot table, with each row's ``source_file``.

    Columns are bound by position, whatever each file calls them. Rows whose time does not parse go to the
    quarantine; copies stay. Without a matching file the table has no rows.
    """
    table = T.StructType([*SPOT_TABLE.fields, T.StructField("source_file", T.StringType())])
    files = read_files_by_position(spark, files_named(spark, folders, pattern), SPOT_COLUMNS)
    empty = spark.createDataFrame([], T.StructType([*table.fields, T.StructField(REASON, T.StringType())]))
    checked = reduce(DataFrame.unionByName, [migrate_legacy_spot(rows.withColumn("time_stamp", F.col("time_stamp").cast("string")), "source_file") for rows in files], empty)
    _quarantine(checked, ws.quarantine("price_files"))
    valid_rows(checked).write.mode("overwrite").parquet(ws.raw("price_files"))
    return spark.read.schema(table).parquet(ws.raw("price_files"))


def publish_clean_catalog(p: PricePipeline, ws: Workspace) -> DataFrame:
    """Publish the catalog built from the raw rows that don't contradict each other.

    Rows set aside are those of a spot key with several prices, and of a type with several specs or list
    prices. They are stored under the quarantine with their reason.
    """
    tables = {
        "spot_prices": (p.raw_spot, SPOT_COLUMNS, FULL_KEY, "several_prices"),
        "specs": (p.raw_specs, SPEC_COLUMNS, ["provider", "instance_type"], "several_specs"),
        "on_demand": (p.raw_on_demand, ON_DEMAND_COLUMNS, ["provider", "instance_type"], "several_list_prices"),
    }
    clean = {}
    for name, (rows, columns, keys, reason) in tables.items():
        told = materialize(mark_contradictions(rows.select(*columns), keys), name)
        told.where(CONTRADICTS).drop(CONTRADICTS).withColumn(REASON, F.lit(reason)).write.mode("overwrite").parquet(ws.quarantine(f"contradictions/{name}"))
        clean[name] = told.where(~F.col(CONTRADICTS)).drop(CONTRADICTS)
    build_models(p.spark, ws, clean)
    return publish_catalog_version(p.spark, ws, run_quality_checks(p.spark, ws))


def catalog_from_responses(responses: DataFrame, ws: Workspace) -> DataFrame:
    """Land what the providers' API responses hold and build a price catalog with specs and list prices.

    Unusable responses and invalid entries are kept under the quarantine with their reason.
    """
    spark = responses.sparkSession
    judged = materialize(judged_responses(responses), "responses")
    judged.where("reason is not null").drop(*ARRAYS).write.mode("overwrite").parquet(ws.quarantine("responses"))

    def entries(source: str) -> DataFrame:
        return judged.where(F.col(source).isNotNull()).select("request_id", "fetched_at", "target", F.inline(source))

    def landed(checked: DataFrame, name: str) -> DataFrame:
        _quarantine(checked, ws.quarantine(f"responses_{name}"))
        land_snapshot(valid_rows(checked), ws.landing(f"responses_{name}"))
        return spark.read.schema(checked.drop(REASON).schema).parquet(ws.landing(f"responses_{name}"))

    at = F.col("fetched_at")
    history = entries("aws_spot_prices").withColumns({"window_start": at, "window_end": at, "pull_id": F.col("request_id")})
    items = spot_items(entries("azure_prices")).withColumns({
        "retailPrice": exact_price(F.col("retailPrice")), "fetch_id": F.col("request_id"), "sku": F.col("armSkuName"), "region": F.col("armRegionName")})
    spot = landed(normalize_aws_spot(history), "aws_spot").select(*SPOT_COLUMNS).unionByName(
        landed(normalize_azure_spot(items), "azure_spot").select(*SPOT_COLUMNS))
    aws_specs = landed(normalize_aws_specs(entries("aws_instance_types").withColumn("snapshot_at", at)), "aws_specs")
    sizes = entries("azure_vm_sizes").withColumnRenamed("target", "location")
    azure_specs = landed(normalize_azure_specs(sizes, None), "azure_specs")
    listed = landed(normalize_on_demand(entries("aws_on_demand").withColumn("list_date", F.to_date(utc_wall_clock(at)))), "on_demand")
    size = ["provider", "instance_type", "vpc", "memory"]
    priced = dimension_join(spot.distinct(), listed.select(*ON_DEMAND_COLUMNS).distinct(), ["provider", "instance_type"], "left")
    return unified_catalog_from_raw(priced, aws_specs.select(*size).unionByName(azure_specs.select(*size)), ["on_demand_price"])
