"""Null profile of the raw text columns, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyspark.functions.text import is_blank, is_null_token, is_padded
from tidyspark.sources.tables import read_table

PROFILED_TABLES = ["customer_records", "catalog_fr", "catalog_us", "sales_feed"]
MEASURES = ["null_values", "token_values", "blank_values", "padded_values"]


def profile_table(raw: DataFrame, table_name: str) -> DataFrame:
    """One row per string column: rows, nulls, null tokens, blank and padded values.

    All counts of all columns come from a single pass (one aggregate with partial
    aggregation); the one-row result is then turned into one row per column.
    """
    cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, StringType)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"c{i}_null_values"),
            F.count_if(is_null_token(v)).alias(f"c{i}_token_values"),
            F.count_if(is_blank(v)).alias(f"c{i}_blank_values"),
            F.count_if(is_padded(v) & ~is_null_token(v)).alias(f"c{i}_padded_values"),
        ]
    one_row = raw.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"),
                      *[F.col(f"c{i}_{m}").alias(m) for m in MEASURES])
             for i, c in enumerate(cols)]
    return one_row.select(F.lit(table_name).alias("table_name"), "rows", F.inline(F.array(*items))) \
        .select("table_name", "column_name", "rows", *MEASURES)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    out = None
    for name in PROFILED_TABLES:
        p = profile_table(read_table(spark, source_dir, name, raw=True), name)
        out = p if out is None else out.unionByName(p)
    return out
