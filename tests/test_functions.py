"""Column expressions on hand-made values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spotcat.functions import (
    aws_batch_label,
    azure_batch_label,
    composite_key,
    format_second,
    months_before,
    parse_iso_instant,
    parse_price_text,
    strip_currency,
    strip_parenthesised_suffix,
    year_month,
)


def test_parse_iso_instant(spark):
    texts = [
        ("2025-02-01T01:30:14+00:00", dt.datetime(2025, 2, 1, 1, 30, 14), 0),
        ("2025-02-01T01:04:22.000Z", dt.datetime(2025, 2, 1, 1, 4, 22), 0),
        ("2025-02-01T01:00:00+02:00", dt.datetime(2025, 1, 31, 23, 0, 0), 120),
        ("2025-02-01T22:00:00-05:00", dt.datetime(2025, 2, 2, 3, 0, 0), -300),
        ("2025-02-01T01:04:22.1234567Z", dt.datetime(2025, 2, 1, 1, 4, 22, 123456), 0),
        ("0000-00-00T00:00:00Z", None, None),
        ("2025-02-30T01:00:00Z", None, None),
        ("2025-02-01T24:00:00Z", None, None),
        ("2025-02-01 01:00:00Z", None, None),
        ("2025-02-01T01:00:00", None, None),
        ("", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "t string")
    utc, wall, off = parse_iso_instant(F.col("t"))
    got = {r["t"]: (r["utc"], r["off"]) for r in df.select("t", utc.alias("utc"),
                                                            off.alias("off")).collect()}
    for text, want_utc, want_off in texts:
        assert got[text] == (want_utc, want_off), text


def test_price_text_and_currency(spark):
    rows = [("$0.0968", Decimal("0.096800")), ("0.5€", Decimal("0.500000")),
            ("$€1₹", Decimal("1.000000")), ("£0.2", Decimal("0.200000")),
            ("$1,234.5", None), ("n/a", None), ("", None), (None, None),
            ("0.1234567", None), ("12", Decimal("12.000000"))]
    df = spark.createDataFrame([(r,) for r, _ in rows], "p string")
    got = dict(df.select("p", parse_price_text(strip_currency(F.col("p"))).alias("v")).collect())
    for raw, want in rows:
        assert got[raw] == want, raw


def test_labels_and_formats(spark):
    df = spark.sql("""SELECT 'kx-north-1a' AS zone,
                             TIMESTAMP'2025-01-01 01:43:34 UTC' AS ws,
                             TIMESTAMP'2025-02-01 01:43:34 UTC' AS we,
                             TIMESTAMP_NTZ'2024-03-31 10:00:00' AS t,
                             'Std_A1' AS sku, 'west1' AS region""")
    r = df.select(
        aws_batch_label(F.col("zone"), F.col("ws"), F.col("we")).alias("aws"),
        azure_batch_label(F.col("sku"), F.col("region"), F.col("ws")).alias("azure"),
        months_before(F.col("t"), 1).alias("back"), year_month(F.col("t")).alias("ym"),
        format_second(F.col("t")).alias("text")).first()
    assert r["aws"] == "spot_prices_kx-north-1a_2025-01_2025-02"
    assert r["azure"] == "spot_prices_Std_A1_west1_1735695814"
    assert r["back"] == dt.datetime(2024, 2, 29, 10, 0)
    assert r["ym"] == "2024-03"
    assert r["text"] == "2024-03-31 10:00:00"


def test_composite_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    got = [r[0] for r in df.select(composite_key(F.col("x"), F.col("y"))).collect()]
    assert got == ["a-b", None]


def test_parenthesised_suffix(spark):
    df = spark.createDataFrame([("Linux/UNIX (Isolated Net)",), ("Linux/UNIX",),
                                ("Linux/UNIX (a) (b)",), ("Windows ",)], "p string")
    got = [r[0] for r in df.select(strip_parenthesised_suffix(F.col("p"))).collect()]
    assert got == ["Linux/UNIX", "Linux/UNIX", "Linux/UNIX (a)", "Windows "]


def test_unit_order_key_orders_time_then_id_then_provider(spark):
    from spotcat.functions import unit_order_key
    rows = [(dt.datetime(2025, 1, 1, 0, 0, 0, 1), 5, 1), (dt.datetime(2025, 1, 1), 9, 1),
            (dt.datetime(2025, 1, 1), 9, 0), (dt.datetime(2025, 1, 1), -3, 1),
            (dt.datetime(1969, 12, 31), 2 ** 62, 0)]
    df = spark.createDataFrame(rows, "t timestamp, id bigint, p int")
    keyed = df.select("t", "id", "p", unit_order_key(F.col("t"), F.col("id"), 0).alias("k0"),
                      unit_order_key(F.col("t"), F.col("id"), 1).alias("k1"))
    ranked = [(r["t"], r["id"], r["p"]) for r in keyed.select(
        "t", "id", "p", F.when(F.col("p") == 0, F.col("k0")).otherwise(F.col("k1")).alias("k"))
        .orderBy("k").collect()]
    assert ranked == sorted(rows)


def test_strict_row_rules_fail_on_a_bad_row(spark):
    import pytest
    from spotcat.operators.normalize import enforce_row_rules, normalize_on_demand
    rows = [(dt.date(2025, 1, 1), "a1.medium", "$0.0291"), (dt.date(2025, 1, 1), "a1.large", "n/a")]
    checked = normalize_on_demand(spark.createDataFrame(
        rows, "list_date date, InstanceType string, OnDemandPrice string"))
    assert enforce_row_rules(checked, strict=False).count() == 1
    with pytest.raises(Exception, match="row rejected: bad_number"):
        enforce_row_rules(checked).collect()


def test_read_by_position(spark, tmp_path):
    from spotcat.sources.tables import read_by_position
    spark.createDataFrame([("z", 1)], "zone string, n int").write.parquet(str(tmp_path / "p"))
    df = read_by_position(spark, str(tmp_path / "p"), ["az", "count"])
    assert df.columns == ["az", "count"] and df.first()["az"] == "z"
