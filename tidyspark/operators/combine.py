"""Joining the category mapping and combining the two catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_categories(df: DataFrame, mapping: DataFrame, col: str = "category",
                   keep_raw_as: str | None = None) -> DataFrame:
    """Replace ``col`` by the mapping's target for every mapping row whose source equals the
    raw value exactly (case, spaces and accents count; null matches null). A key listed
    twice yields two rows; unmapped values become null. ``map_seq`` keeps the position of
    the mapping row for ordering fan-out copies.
    """
    m = mapping.select(
        F.col("source_category").alias("_map_source"),
        F.col("target_category").alias("_map_target"),
        F.col("map_seq"),
    )
    joined = df.join(m, F.col(col).eqNullSafe(F.col("_map_source")), "left")
    if keep_raw_as:
        joined = joined.withColumn(keep_raw_as, F.col(col))
    return joined.withColumn(col, F.col("_map_target")).drop("_map_source", "_map_target")
