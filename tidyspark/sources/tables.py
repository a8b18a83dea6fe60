"""Readers for the raw Parquet tables.

Every business value in the raw tables is text exactly as exported. ``read_table`` turns the
null tokens of every string column into nulls, which is how all jobs see the data; pass
``raw=True`` to see the tokens (used by the null profile).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyspark.functions.text import null_if_token

CLIENT_COLUMNS = ["id", "nom", "prenom", "email", "telephone", "pays", "naissance"]
CATALOG_COLUMNS = ["sku", "name", "category", "weight", "weight_unit", "price", "currency"]
SALES_COLUMNS = ["order_id", "customer_email", "order_date", "amount", "currency"]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def nullify_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace null tokens by null in the given (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: null_if_token(F.col(c)) for c in columns})


def read_table(spark: SparkSession, source_dir: str, name: str, raw: bool = False) -> DataFrame:
    """Read one raw table; null tokens become null unless ``raw``."""
    df = spark.read.parquet(table_path(source_dir, name))
    return df if raw else nullify_tokens(df)


def read_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_records")


def read_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_feed")


def read_category_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category mapping with ``map_seq``, its row order in the file.

    The mapping is one small file, read in file order; the position decides which of two
    mapping rows for one key comes first.
    """
    df = read_table(spark, source_dir, "category_map")
    return df.withColumn("map_seq", F.monotonically_increasing_id())


def read_catalogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both catalogs, tagged ``source`` fr/us and ``source_rank`` 0/1 (French first)."""
    fr = read_table(spark, source_dir, "catalog_fr").withColumns(
        {"source": F.lit("fr"), "source_rank": F.lit(0)})
    us = read_table(spark, source_dir, "catalog_us").withColumns(
        {"source": F.lit("us"), "source_rank": F.lit(1)})
    return fr.unionByName(us, allowMissingColumns=True)
