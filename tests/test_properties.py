"""Laws of the catalog join and the incremental load on generated rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spotcat.operators.catalog import aws_spot_catalog, stage_distinct
from spotcat.operators.incremental import merge_new_rows
from spotcat.schemas import SPEC_TABLE, SPOT_TABLE

T0 = dt.datetime(2025, 1, 1)
TYPES = ["t1", "t2", "T1", "t1 "]  # case and trailing blanks are distinct types

spot_rows = st.lists(st.tuples(
    st.sampled_from(["z1", "z2"]), st.sampled_from(TYPES), st.sampled_from(["L", "W"]),
    st.sampled_from([Decimal("0.100000"), Decimal("0.200000")]),
    st.integers(0, 5).map(lambda h: T0 + dt.timedelta(hours=h)), st.just("AWS")),
    min_size=0, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=spot_rows, spec_types=st.sets(st.sampled_from(TYPES)))
def test_unique_spec_keys_keep_the_distinct_spot_count(spark, rows, spec_types):
    spot = spark.createDataFrame(rows, SPOT_TABLE)
    specs = spark.createDataFrame(
        [(t, False, "x86", 2.5, 2, 4096, "AWS") for t in sorted(spec_types)], SPEC_TABLE)
    catalog = aws_spot_catalog(stage_distinct(spot, "AWS"), stage_distinct(specs, "AWS"))
    assert catalog.count() == len(set(rows))


@SETTINGS
@given(stored=spot_rows, first=spot_rows, second=spot_rows)
def test_load_order_does_not_matter_and_replay_adds_nothing(spark, stored, first, second):
    base = spark.createDataFrame(stored, SPOT_TABLE)
    a = spark.createDataFrame(first, SPOT_TABLE)
    b = spark.createDataFrame(second, SPOT_TABLE)
    # Both batches merge against the stored table as it stood before the load.
    once = Counter(tuple(r) for r in merge_new_rows(base, a.unionByName(b)).collect())
    swapped = Counter(tuple(r) for r in merge_new_rows(base, b.unionByName(a)).collect())
    assert once == swapped
    loaded = merge_new_rows(base, a.unionByName(b))
    again = Counter(tuple(r) for r in merge_new_rows(loaded, a.unionByName(b)).collect())
    assert again == once
