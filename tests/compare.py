"""Compare a Spark result with rows from DuckDB as bags of canonical rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ["aws_spot_history", "azure_price_pages", "raw_spot_prices",
                 "aws_instance_types", "on_demand_list", "azure_vm_sizes"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def canonical_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9):
    """Return (ok, message). Column names must match in order; rows must match as bags."""
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    duck_rows = rel.fetchall()
    spark_cols = spark_df.columns
    if [c.lower() for c in duck_cols] != [c.lower() for c in spark_cols]:
        return False, f"columns differ: spark={spark_cols} duck={duck_cols}"
    s = canonical_rows(spark_df.collect(), digits)
    d = canonical_rows(duck_rows, digits)
    if s == d:
        return True, f"{sum(s.values())} rows equal"
    only_s = s - d
    only_d = d - s
    return False, (f"spark={sum(s.values())} duck={sum(d.values())} "
                   f"only_spark={sum(only_s.values())} e.g. {list(only_s)[:2]} "
                   f"only_duck={sum(only_d.values())} e.g. {list(only_d)[:2]}")
