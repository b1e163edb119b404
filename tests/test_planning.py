"""Planning reports on small built rows, checked against plain Python that walks hour by hour."""

import datetime as dt
import itertools
import math
import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from spotcat.operators import planning

T0 = dt.datetime(2025, 1, 30)
END = dt.datetime(2025, 3, 3, 5)
HOUR = dt.timedelta(hours=1)
COLUMNS = "provider string, az string, instance_type string, prod_desc string, time_stamp timestamp_ntz, spot_price decimal(18,6)"


@pytest.fixture(scope="module")
def rows():
    """Random price points, some equal, some after the end."""
    rnd = random.Random(3)
    made = [(rnd.choice(["AWS", "Azure"]), rnd.choice(["z1", "z2", "z3"]), rnd.choice(["t1", "t2"]), "Linux/UNIX",
             T0 + dt.timedelta(minutes=30 * rnd.randrange(48 * 35)), Decimal(rnd.choice(["0.100000", "0.120000", "0.070001", "0.000000"])))
            for _ in range(160)]
    return made + made[:4] + [("AWS", "z9", "t1", "Linux/UNIX", T0, Decimal("0.5")), ("AWS", "z1", "t1", "Windows", T0, Decimal("0.01"))]


@pytest.fixture(scope="module")
def obs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def in_force(rows):
    """Per series the sorted records before the end, each with the time until which its price holds."""
    lowest = defaultdict(dict)
    for *series, at, price in rows:
        if at < END:
            held = lowest[tuple(series)]
            held[at] = min(price, held.get(at, price))
    return {s: [(at, (sorted(held) + [END])[i + 1], held[at]) for i, at in enumerate(sorted(held))] for s, held in lowest.items()}


def hours(records):
    """``(hour, price)`` for every whole hour from the first record to the end."""
    at = T0
    while at < END:
        for since, until, price in records:
            if since <= at < until:
                yield at, price
        at += HOUR


def test_seasonality(obs, in_force):
    prices = defaultdict(list)
    for (provider, _, kind, _), records in in_force.items():
        for at, price in hours(records):
            prices[provider, kind, at.isoweekday(), at.hour].append(price)
    means = {k: (sum(v) / len(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for k, v in prices.items()}
    want = {k: (len(v), means[k], 1 + sum(means[o] < means[k] for o in means if o[:2] == k[:2])) for k, v in prices.items()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in planning.spot_price_seasonality(obs, END).collect()}
    assert got == want


def test_cheapest_offers_keep_ties(spark, obs, in_force):
    specs = spark.createDataFrame([("AWS", "t1", 4, 16384), ("AWS", "t1", 2, 16384), ("AWS", "t2", 8, 32768), ("Azure", "t2", 2, 4096)],
                                  "provider string, instance_type string, vpc int, memory bigint")
    size = {("AWS", "t1"): (2, 16), ("AWS", "t2"): (8, 32), ("Azure", "t2"): (2, 4)}
    offers = defaultdict(list)
    for (provider, az, kind, product), records in in_force.items():
        for at, price in hours(records):
            for need in ((2, 4), (4, 16), (64, 4)):
                cpu, gib = size.get((provider, kind), (0, 0))
                if at.hour == 0 and price > 0 and product == "Linux/UNIX" and cpu >= need[0] and gib >= need[1]:
                    offers[*need, provider, at.date()].append((price, az, kind))
    want = {(*k, az, kind, price) for k, found in offers.items() for price, az, kind in found if price == min(found)[0]}
    got = planning.cheapest_offer_for_need(obs, specs, ((2, 4), (4, 16), (64, 4)), END).collect()
    assert len(got) == len(want) > 0
    assert {(r.need_vcpu, r.need_gib, r.provider, r.day, r.az, r.instance_type, r.spot_price) for r in got} == want


def test_zone_correlation(obs, in_force):
    daily = {s: {at: float(price) for at, price in hours(records) if at.hour == 0} for s, records in in_force.items() if s[0] == "AWS"}
    want = {}
    for a, x in daily.items():
        for b, y in daily.items():
            both = sorted(x.keys() & y.keys())
            if a[2:] == b[2:] and a[1] < b[1] and len(both) >= 20:
                p, q = [x[d] for d in both], [y[d] for d in both]
                want[*a[2:], a[1], b[1]] = len(both), statistics.correlation(p, q) if len(set(p)) > 1 < len(set(q)) else None
    got = {tuple(r)[:4]: (r.days, r.correlation) for r in planning.zone_price_correlation(obs, 20, END).collect()}
    assert got.keys() == want.keys() and any(r is None for _, r in want.values())
    for key, (days, r) in want.items():
        assert got[key][0] == days and (got[key][1] == r if r is None else math.isclose(got[key][1], r, abs_tol=1e-9))


def test_zones_meet_as_whole_series_in_blocks(spark):
    start, end = dt.datetime(2026, 1, 1), dt.datetime(2026, 5, 1)
    # The zones' prices fall far after their first day and hardly move later; zone c never moves, d starts late.
    moves = {"a": [1000, *[1 + n % 3 / 1e6 for n in range(119)]], "b": [*[1 + n % 3 / 1e6 for n in range(119)], 2], "c": [5], "d": [None] * 60 + [1, 2, 4]}
    rows = [("AWS", zone, "t", "L", start + dt.timedelta(days=n), Decimal(f"{price:.6f}")) for zone, prices in moves.items() for n, price in enumerate(prices) if price]
    obs = spark.createDataFrame(rows, "provider string, az string, instance_type string, prod_desc string, time_stamp timestamp_ntz, spot_price decimal(18,6)")
    daily = {zone: prices + prices[-1:] * (120 - len(prices)) for zone, prices in moves.items()}
    want = {}
    for a, b in itertools.combinations(sorted(daily), 2):
        both = [(float(f"{x:.6f}"), float(f"{y:.6f}")) for x, y in zip(daily[a], daily[b], strict=True) if x and y]
        p, q = zip(*both, strict=True)
        want[a, b] = len(both), statistics.correlation(p, q) if len(set(p)) > 1 < len(set(q)) else None
    for together in (1, 2, 64):
        found = planning.zone_price_correlation(obs, 30, end, together)
        assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
        got = {(r.az_a, r.az_b): (r.days, r.correlation) for r in found.collect()}
        assert got.keys() == want.keys()
        for pair, (days, r) in want.items():
            assert got[pair][0] == days and (got[pair][1] == r if r is None else math.isclose(got[pair][1], r, abs_tol=1e-7))


def test_price_index_compares_like_with_like(spark):
    def row(kind, month, price):
        return "AWS", "z", kind, "Linux/UNIX", dt.datetime(2025, month, 5), Decimal(price)

    made = [row("a", 1, "1"), row("b", 1, "1"), row("a", 2, "2"), row("b", 2, "8"), row("new", 2, "100"), row("a", 4, "9"), row("a", 5, "3"), row("b", 5, "0")]
    got = planning.provider_price_index(spark.createDataFrame(made, COLUMNS)).orderBy("month").collect()
    assert [(r.month, r.matched, r.link and round(r.link, 9), round(r.price_index, 6)) for r in got] == [
        ("2025-01", 0, None, 100), ("2025-02", 2, 4, 400), ("2025-03", 0, None, 400), ("2025-04", 0, None, 400), ("2025-05", 1, round(1 / 3, 9), round(400 / 3, 6))]


def test_backtest(spark, obs, in_force):
    listed = spark.createDataFrame([("t1", Decimal("0.2"), "AWS"), ("t1", Decimal("0.2"), "AWS"), ("t2", Decimal("1"), "AWS"), ("t2", Decimal("2"), "AWS")],
                                   "instance_type string, on_demand_price decimal(18,6), provider string")
    want = {}
    for (provider, az, kind, product), records in in_force.items():
        for share in (Decimal("0.50"), Decimal("0.40")) if provider == "AWS" and kind == "t1" else ():
            most, runs, stops, paid, begun = share * Decimal("0.2"), [], 0, 0.0, None
            for since, until, price in records:
                if price <= most:
                    begun = begun or since
                    runs.append((until - begun).total_seconds())
                    paid += float(price) * (until - since).total_seconds()
                else:
                    stops += begun is not None
                    begun = None
            ran = sum((until - since).total_seconds() for since, until, price in records if price <= most)
            want[az, kind, product, share] = (END - records[0][0]).total_seconds(), ran, stops, max(runs, default=0), round(paid / ran, 9) if ran else None
    got = {(r.az, r.instance_type, r.prod_desc, r.share): (r.covered_seconds, r.running_seconds, r.interruptions, r.longest_run_seconds, r.avg_paid if r.avg_paid is None else round(r.avg_paid, 9))
           for r in planning.max_price_backtest(obs, listed, ("0.50", "0.40"), END).collect()}
    assert got == want and any(v[-1] is None for v in want.values())
