"""Comparison of a Spark result with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["customer_records", "catalog_fr", "catalog_us", "category_map", "sales_feed",
          "export_lines"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canonical(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("1e-8"))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canonical(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(canonical(v) for v in r) for r in rel.fetchall()]


def difference(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when the two results hold the same rows (and order when ``ordered``)."""
    cols, expected = rows_of_sql(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: {spark_df.columns} vs {cols}"
    got = rows_of_spark(spark_df)
    if ordered:
        if got == expected:
            return None
    elif Counter(got) == Counter(expected):
        return None
    g, e = Counter(got), Counter(expected)
    only_g = list((g - e).elements())[:5]
    only_e = list((e - g).elements())[:5]
    return (f"{len(got)} vs {len(expected)} rows; only in spark: {only_g}; "
            f"only in sql: {only_e}")
