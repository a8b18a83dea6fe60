"""Routing rows: quarantine of incomplete rows, refund/sale split and keep-first
deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def any_null(columns: list[str]) -> Column:
    """True when any of ``columns`` is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def keep_first(df: DataFrame, keys: list[str], order_by: list[str | Column] | tuple,
               where: Column | None = None) -> DataFrame:
    """The first row per key in ``order_by`` order (ties: any one of the tied rows).

    Written as ``row_number() == 1`` so Spark plans a WindowGroupLimit on the map side:
    each task keeps only its first row per key before the shuffle, so a key holding a
    large share of the rows sends at most one row per task across the network.

    ``where`` keeps the first row per key among rows meeting a condition. Rows are
    partitioned by the condition's value as well, and the condition is tested above the
    window: a filter below it would be pushed under the projection that computes the
    columns it reads, and an expensive column (a parsed amount) would be computed twice.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if where is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    flagged = df.withColumn("_meets", where)
    w = Window.partitionBy(*keys, "_meets").orderBy(*order)
    ranked = flagged.withColumn("_rank", F.row_number().over(w))
    return ranked.filter((F.col("_rank") == 1) & where).drop("_rank", "_meets")
