"""Jobs that write: landing replaces by label, loads are idempotent, publishing is gated."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spotcat.plans import jobs
from spotcat.plans.jobs import Workspace
from spotcat.plans.pipeline import PricePipeline
from spotcat.schemas import AWS_SPOT_HISTORY


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_and_load_twice_equals_once(spark, small):
    p = PricePipeline(spark, small)
    ws = Workspace.fresh(spark, "test-replay")
    first_landing = _bag(jobs.ingest_aws(p, ws))
    jobs.ingest_azure(p, ws)
    jobs.migrate_warehouse_raw(p, ws)
    once = _bag(jobs.load_raw_tables(spark, ws))
    specs_once = _bag(spark.read.parquet(ws.raw("specs")))
    assert _bag(jobs.ingest_aws(p, ws)) == first_landing
    jobs.ingest_azure(p, ws)
    assert _bag(jobs.load_raw_tables(spark, ws)) == once
    assert _bag(spark.read.parquet(ws.raw("specs"))) == specs_once


def test_relanded_label_replaces_earlier_batch(spark, tmp_path):
    from spotcat.sources.landing import land_batches, read_landed
    from spotcat.plans.jobs import AWS_LANDED_SCHEMA
    import datetime as dt
    from decimal import Decimal
    rows = [("z1", "t1", "p", Decimal("0.1"), dt.datetime(2025, 1, 1), "AWS", 1, "b1"),
            ("z1", "t1", "p", Decimal("0.2"), dt.datetime(2025, 1, 2), "AWS", 2, "b2")]
    df = spark.createDataFrame(rows, AWS_LANDED_SCHEMA)
    path = str(tmp_path / "landing")
    land_batches(df, path)
    again = spark.createDataFrame(
        [("z1", "t1", "p", Decimal("0.3"), dt.datetime(2025, 1, 3), "AWS", 3, "b1")],
        AWS_LANDED_SCHEMA)
    land_batches(again, path)
    got = sorted((r["batch"], r["pull_id"]) for r in read_landed(spark, path, AWS_LANDED_SCHEMA)
                 .collect())
    assert got == [("b1", 3), ("b2", 2)]


def test_publish_keeps_previous_version_when_errors(spark, small):
    ws = Workspace.fresh(spark, "test-publish")
    p = PricePipeline(spark, small)
    jobs.ingest_aws(p, ws)
    jobs.ingest_azure(p, ws)
    jobs.migrate_warehouse_raw(p, ws)
    jobs.load_raw_tables(spark, ws)
    jobs.build_models(spark, ws)
    report = jobs.run_quality_checks(spark, ws)
    passing = report.withColumn("should_error", F.lit(False))
    published = jobs.publish_catalog_version(spark, ws, passing)
    built = jobs.built_catalog(spark, ws)
    assert _bag(published) == _bag(built)
    failing = report.withColumn("should_error", F.lit(True))
    assert _bag(jobs.publish_catalog_version(spark, ws, failing)) == _bag(built)


def test_publish_without_previous_version_returns_nothing_on_error(spark, small):
    ws = Workspace.fresh(spark, "test-publish-empty")
    p = PricePipeline(spark, small)
    jobs.ingest_aws(p, ws)
    jobs.ingest_azure(p, ws)
    jobs.migrate_warehouse_raw(p, ws)
    jobs.load_raw_tables(spark, ws)
    jobs.build_models(spark, ws)
    report = jobs.run_quality_checks(spark, ws).withColumn("should_error", F.lit(True))
    assert jobs.publish_catalog_version(spark, ws, report).count() == 0


class Stopped(Exception):
    """Raised in place of a step, as if the run were stopped there."""


def test_stopped_refresh_gives_the_same_raw_tables(spark, small, tmp_path, monkeypatch):
    def run_until(step, ws, before=lambda: None):
        def stop(*_args):
            before()
            raise Stopped
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            patched.setattr(jobs, step, stop)
            jobs.refresh_all(spark, small, ws)

    whole, stopped = Workspace(str(tmp_path / "whole")), Workspace(str(tmp_path / "stopped"))
    run_until("build_models", whole)
    # Half-way through the first write of the raw table, between two loads, then on to the build.
    run_until("migrate_warehouse_raw", stopped, lambda: Path(stopped.raw("spot_prices"), "_temporary").mkdir(parents=True))
    run_until("load_raw_specs", stopped)
    run_until("build_models", stopped)
    for name in ("spot_prices", "specs", "on_demand"):
        assert _bag(spark.read.parquet(stopped.raw(name))) == _bag(spark.read.parquet(whole.raw(name)))


def test_scanned_files_trace_rows_to_their_batch(spark, small):
    from spotcat.plans import queries as q
    scanned = q.scan_landed_files_job(spark, small)
    landed = PricePipeline(spark, small).aws_spot_landed
    assert scanned.count() == landed.count()
    bad = scanned.where(F.col("source_file").isNull()
                        | ~F.col("source_file").contains(F.concat(F.lit("batch="), F.col("batch"))))
    assert bad.count() == 0


def test_a_later_pull_without_valid_rows_empties_its_label(spark, small, tmp_path):
    """The later pull's prices are made unreadable for this test."""
    root, history = str(tmp_path / "lasting"), spark.read.schema(AWS_SPOT_HISTORY).parquet(f"{small}/aws_spot_history.parquet")
    pull = history.groupBy("pull_id").count().orderBy(F.desc("count")).first()["pull_id"]
    first = history.where(F.col("pull_id") == pull)
    later = first.withColumns({"pull_id": F.lit(10**9), "fetched_at": F.col("fetched_at") + F.expr("INTERVAL 1 DAY"), "SpotPrice": F.lit("n/a")})
    folders = {}
    for name, rows in {"first": first, "later": later, "both": first.union(later)}.items():
        folders[name] = str(tmp_path / name)
        rows.write.parquet(f"{folders[name]}/aws_spot_history.parquet")

    def landed(folder, root):
        return jobs.ingest_aws_spot(PricePipeline(spark, folders[folder]), Workspace(root))

    assert landed("first", root).count() > 0
    assert landed("later", root).count() == 0
    # The earlier pull does not come back, and landing all at once ends alike.
    assert landed("first", root).count() == 0
    assert landed("both", str(tmp_path / "fresh")).count() == 0
