"""Operators on small hand-built rows, checked against brute-force Python versions."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spotcat.operators import audits, incremental, series, sketches, specs
from spotcat.schemas import FULL_KEY, SPOT_TABLE

T0 = dt.datetime(2025, 1, 1)
SERIES_KEY = ("provider", "az", "instance_type", "prod_desc")


def _obs(spark, rows):
    return spark.createDataFrame(rows, "provider string, az string, instance_type string, "
                                       "prod_desc string, time_stamp timestamp_ntz, "
                                       "spot_price decimal(18,6)")


def _random_obs(seed=7, n=120):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        provider = rnd.choice(["AWS", "Azure"])
        rows.append((provider, rnd.choice(["z1", "z2"]), rnd.choice(["t1", "t2", "t3"]),
                     rnd.choice(["Linux/UNIX", "Windows"]),
                     T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 6), minutes=rnd.choice([0, 30])),
                     Decimal(rnd.choice(["0.100000", "0.120000", "0.090000", "0.000000"]))))
    rows += rows[:5]  # exact copies
    return rows


def _records(rows):
    rec = defaultdict(dict)
    for p, a, i, d, t, price in set(rows):
        key = (p, a, i, d)
        rec[key][t] = min(price, rec[key].get(t, price))
    return {k: sorted(v.items()) for k, v in rec.items()}


def test_price_change_log_matches_brute_force(spark):
    rows = _random_obs()
    got = Counter(tuple(r) for r in series.price_change_log(_obs(spark, rows)).collect())
    want = Counter()
    for key, recs in _records(rows).items():
        prev = None
        for t, price in recs:
            if prev is None or price != prev[1]:
                change = None
                if prev is not None and prev[1] != 0:
                    change = float(price) / float(prev[1]) - 1
                want[(*key, t, price, prev[0] if prev else None, prev[1] if prev else None,
                      change)] += 1
            prev = (t, price)
    assert got == want


def test_time_weighted_price_matches_brute_force(spark):
    rows = _random_obs()
    end = T0 + dt.timedelta(days=8)
    got = {tuple(r[:5]): (r[5], r[6]) for r in
           series.time_weighted_spot_price(_obs(spark, rows), end).collect()}
    want = {}
    for key, recs in _records(rows).items():
        if key[0] != "AWS":
            continue
        per_day = defaultdict(lambda: [0, Decimal(0)])
        for idx, (t, price) in enumerate(recs):
            until = recs[idx + 1][0] if idx + 1 < len(recs) else end
            cur = t
            while cur < until:
                day_end = dt.datetime.combine(cur.date(), dt.time()) + dt.timedelta(days=1)
                hi = min(until, day_end)
                secs = int((hi - cur).total_seconds())
                per_day[cur.date()][0] += secs
                per_day[cur.date()][1] += price * secs
                cur = hi
        for day, (secs, weighted) in per_day.items():
            want[(*key, day)] = (secs, float(weighted) / secs)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert math.isclose(got[k][1], want[k][1], rel_tol=1e-12)


def test_hourly_grid_matches_brute_force(spark):
    rows = _random_obs(n=40)
    end = T0 + dt.timedelta(days=7)
    grid = series.hourly_spot_grid(_obs(spark, rows), end)
    assert grid.schema["hour"].dataType.typeName() == "timestamp_ntz"
    got = Counter(tuple(r) for r in grid.collect())
    want = Counter()
    for key, recs in _records(rows).items():
        first = recs[0][0]
        h = first.replace(minute=0, second=0, microsecond=0)
        if h < first:
            h += dt.timedelta(hours=1)
        while h < end:
            t, price = [r for r in recs if r[0] <= h][-1]
            want[(*key, h, price, t)] += 1
            h += dt.timedelta(hours=1)
    assert got == want


def test_replay_timestamp_merge_matches_sequential_loop(spark):
    rnd = random.Random(3)
    units = []
    for unit in range(6):
        for _ in range(8):
            units.append(("z1", rnd.choice(["t1", "t2"]), "Linux/UNIX",
                          Decimal("0.1"), T0 + dt.timedelta(hours=rnd.randrange(10)),
                          rnd.choice(["AWS", "Azure"]), unit))
    df = spark.createDataFrame(units, "az string, instance_type string, prod_desc string, "
                                      "spot_price decimal(18,6), time_stamp timestamp_ntz, "
                                      "provider string, _order int")
    got = Counter(tuple(r) for r in audits.replay_timestamp_merge(df).collect())
    stored, table = set(), Counter()
    for unit in range(6):
        batch = [u for u in units if u[6] == unit]
        fresh = [u for u in batch if (u[5], u[4]) not in stored]
        for u in fresh:
            table[u[:6]] += 1
        stored |= {(u[5], u[4]) for u in fresh}
    assert got == table


def test_keep_latest_batch_and_first_load(spark):
    rows = [("b1", 1, T0, "x"), ("b1", 2, T0 + dt.timedelta(days=1), "y"),
            ("b1", 2, T0 + dt.timedelta(days=1), "y"), ("b2", 3, T0, "z")]
    df = spark.createDataFrame(rows, "batch string, pull_id int, fetched_at timestamp, v string")
    got = sorted(tuple(r) for r in incremental.keep_latest_batch(df).select("batch", "v").collect())
    assert got == [("b1", "y"), ("b1", "y"), ("b2", "z")]
    specs_rows = [("AWS", "t1", 1, 10), ("AWS", "t1", 1, 11), ("AWS", "t1", 2, 12),
                  ("AWS", "t2", 2, 20), ("Azure", "t1", 3, 30)]
    sdf = spark.createDataFrame(specs_rows, "provider string, instance_type string, snap int, v int")
    got = sorted(r["v"] for r in incremental.first_load_wins(sdf, "snap").collect())
    assert got == [10, 11, 20, 30]


def test_new_rows_keeps_copies_and_adds_provider(spark):
    stored = spark.createDataFrame([("AWS", "z1", "t1", "p", T0)],
                                   "provider string, az string, instance_type string, "
                                   "prod_desc string, time_stamp timestamp_ntz")
    incoming = spark.createDataFrame(
        [("AWS", "z2", "t1", "p", T0), ("AWS", "z2", "t1", "p", T0), ("Azure", "z1", "t1", "p", T0),
         ("AWS", "z1", "t1", "p", T0)],
        "provider string, az string, instance_type string, prod_desc string, "
        "time_stamp timestamp_ntz")
    full = incremental.new_rows(incoming, stored)
    assert full.count() == 3
    legacy = incremental.new_rows(incoming, stored, ["time_stamp"])
    assert sorted(r["provider"] for r in legacy.collect()) == ["Azure"]
    assert full.columns == incoming.columns


def test_spot_above_list_periods_runs(spark):
    # made-up prices for one series: above, above, below, above (last run open-ended)
    prices = ["0.2", "0.3", "0.05", "0.15"]
    rows = [("t1", "AWS", 2, 1.0, 1024, Decimal(p), T0 + dt.timedelta(hours=i), "z1", "L", "x86",
             Decimal("0.1"), Decimal(0), 0.0) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "instance_type string, provider string, vpc int, "
                                     "cpu_speed double, memory bigint, spot_price decimal(18,6), "
                                     "time_stamp timestamp_ntz, az string, prod_desc string, "
                                     "architecture string, on_demand_price decimal(18,6), "
                                     "saving decimal(19,6), discount double")
    got = sorted(tuple(r) for r in series.spot_above_list_periods(df).collect())
    assert got == [
        ("z1", "t1", "L", T0, T0 + dt.timedelta(hours=2), 2, Decimal("0.300000")),
        ("z1", "t1", "L", T0 + dt.timedelta(hours=3), None, 1, Decimal("0.150000")),
    ]


def test_quantiles_are_within_rank_bound(spark):
    rnd = random.Random(11)
    rows = [("AWS", "z", "t1", "p", T0 + dt.timedelta(seconds=i),
             Decimal(rnd.randrange(1, 5000)) / Decimal(10000)) for i in range(3000)]
    rows += [("AWS", "z", "t2", "p", T0 + dt.timedelta(seconds=i), Decimal(i)) for i in range(37)]
    got = {r["instance_type"]: r for r in sketches.approx_spot_quantiles(_obs(spark, rows)).collect()}
    for itype in ("t1", "t2"):
        prices = sorted(r[5] for r in rows if r[2] == itype)
        n = len(prices)
        assert got[itype]["observations"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            allowed = 0.01 * n
            positions = [i + 1 for i, v in enumerate(prices) if v == got[itype][col]]
            assert positions, (itype, col)
            if allowed < 1:
                assert target in positions
            else:
                assert min(abs(p - target) for p in positions) <= allowed


def test_distinct_series_estimates_within_bound(spark):
    rows = [("AWS", f"z{i % 7}", f"t{i % 53}", "p", T0 + dt.timedelta(minutes=i), Decimal("0.1"))
            for i in range(4000)]
    r = sketches.approx_distinct_series(_obs(spark, rows)).first()
    exact_series = len({(x[1], x[2]) for x in rows})
    assert r["observations"] == 4000
    assert abs(r["series"] - exact_series) <= 0.05 * exact_series
    assert abs(r["types"] - 53) <= 0.05 * 53


def test_spec_history_versions(spark):
    snaps = [T0 + dt.timedelta(days=90 * i) for i in range(4)]
    base = (False, "x86", 2.5, 2, 4096)
    rows = [("t1", *base, "AWS", snaps[0]), ("t1", *base, "AWS", snaps[1]),
            ("t1", False, "x86", 2.5, 2, 8192, "AWS", snaps[2]),
            ("t1", False, "x86", 2.5, 2, 8192, "AWS", snaps[3]),
            ("t2", *base, "AWS", snaps[0]), ("t2", *base, "AWS", snaps[2]),
            ("t3", None, None, None, 2, 1, "AWS", snaps[3])]
    df = spark.createDataFrame(rows, "instance_type string, free_tier boolean, architecture string, "
                                     "cpu_speed double, vpc int, memory bigint, provider string, "
                                     "snapshot_at timestamp_ntz")
    got = sorted((r["instance_type"], r["memory"], r["valid_from"], r["valid_to"], r["is_current"])
                 for r in specs.spec_history_scd2(df).collect())
    assert got == [
        ("t1", 4096, snaps[0], snaps[2], False), ("t1", 8192, snaps[2], None, True),
        ("t2", 4096, snaps[0], snaps[1], False), ("t2", 4096, snaps[2], snaps[3], False),
        ("t3", 1, snaps[3], None, True),
    ]


def test_merged_price_range_is_that_of_the_merged_table(spark):
    def table(seed):
        rows = _obs(spark, _random_obs(seed, 2000)).select(*SPOT_TABLE.names)
        # A time may be missing in older tables, and a price as well.
        return rows.unionByName(rows.limit(3).withColumn("time_stamp", F.lit(None).cast("timestamp_ntz"))).withColumn(
            "spot_price", F.when(F.col("spot_price") != 0, F.col("spot_price")))

    stored, incoming = table(1).persist(), table(2).persist()
    merged = incremental.merge_new_rows(stored, incoming).groupBy(*FULL_KEY).agg(F.min("spot_price").alias("lowest"), F.max("spot_price").alias("highest"))
    got = incremental.merged_price_range(stored, incoming)
    assert got.where("lowest < highest").count() > 0 and got.join(stored, FULL_KEY, "left_anti").count() > 0
    assert Counter(got.collect()) == Counter(merged.collect())
