"""Gaps between price pulls, compared with looking at every hour or day by itself."""

import datetime as dt
import random

from spotcat.operators.audits import collection_gaps

UTC = dt.timezone.utc
START, AS_OF = dt.datetime(2025, 3, 1, tzinfo=UTC), dt.datetime(2025, 3, 12, 7, tzinfo=UTC)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def stretches(first, until, step, covered):
    """Longest runs of steps from ``first`` to ``until`` that are not covered."""
    found, at = [], first
    while at + step <= until:
        if not covered(at):
            if found and found[-1][1] == at:
                found[-1][1] = at + step
            else:
                found.append([at, at + step])
        at += step
    return {tuple(x) for x in found}


def test_gaps_match_a_walk_through_time(spark):
    rnd = random.Random(5)
    pulls = [(zone, a, a + rnd.randrange(0, 20) * HOUR) for zone in ("z1", "z2", "z3", None) for a in (START + rnd.randrange(290) * HOUR for _ in range(14))]
    pulls.append(("late", AS_OF + HOUR, AS_OF + DAY))
    requests = [(n, rnd.choice(["r1", "r2"]), START + rnd.randrange(300) * HOUR, n % 3 > 0) for n in range(20)]
    pages = []
    for n, region, at, complete in requests:
        pages += [(2 * n, n, at, region, "s", 0, "more", []), (2 * n + 1, n, at, region, "s", 1 if complete else 2, "", [])]
    history = spark.createDataFrame(pulls + pulls[:5], "AvailabilityZone string, window_start timestamp, window_end timestamp")
    landed = spark.createDataFrame(pages + pages[:3], "page_id long, fetch_id long, fetched_at timestamp, region string, sku string, page_no int, NextPageLink string, Items array<int>")

    want = set()
    for zone in ("z1", "z2", "z3"):
        own = [(a, b) for z, a, b in pulls if z == zone]
        want |= {("AWS", zone, None, *gap) for gap in stretches(min(own)[0], AS_OF, HOUR, lambda at: any(a <= at < b for a, b in own))}
    for region in ("r1", "r2"):
        own = [(at.replace(hour=0), complete) for _, r, at, complete in requests if r == region]
        want |= {("Azure", region, "s", *gap) for gap in stretches(min(own)[0], AS_OF, DAY, lambda at: (at, True) in own)}
    seconds = "provider, az, sku, unix_seconds(gap_start) a, unix_seconds(gap_end) b".split(", ")
    got = [(p, az, sku, dt.datetime.fromtimestamp(a, UTC), dt.datetime.fromtimestamp(b, UTC))
           for p, az, sku, a, b in collection_gaps(history, landed, AS_OF).selectExpr(*seconds).collect()]
    assert len(got) == len(want) and set(got) == want
