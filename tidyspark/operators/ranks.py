"""Exact ranks of all rows without sorting them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # of the first look: one part in so many of the rows


def as_double(df: DataFrame, column: str) -> Column:
    """The place of a number or time in their order, as a double. Close values may share one."""
    value = F.col(column)
    if df.schema[column].dataType.typeName() == "timestamp_ntz":
        value = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), value)
    return value.cast("double")


def cut_values(df: DataFrame, column: str, parts: int) -> list[str]:
    """The values of ``column`` at which the rows fall into ``parts`` equal parts, as text: of n rows,
    the values at the ranks n/parts, 2n/parts, ... rounded up. Nulls don't count.

    Approximate percentiles tell between which values each of these lies. All rows below are only
    counted, and just the values in between, a few in ``ACCURACY``, are put in order.
    """
    margin = 3 / ACCURACY
    shares = [k / parts + side for k in range(1, parts) for side in (-margin, margin)]
    place = as_double(df, column)
    found = df.agg(F.count(column).alias("n"), F.percentile_approx(
        place, [min(1.0, max(0.0, share)) for share in shares], ACCURACY).alias("about")).first()
    if not found.n:
        return []
    # Values below a pair of bounds share one row without value, which comes first.
    groups = [F.when(place <= high, F.struct(F.lit(k).alias("k"), F.when(place >= low, F.col(column)).alias("value")))
              for k, (low, high) in enumerate(zip(found.about[::2], found.about[1::2]), 1)]
    counts = (df.filter(F.col(column).isNotNull()).select(F.explode(F.array_compact(F.array(*groups))).alias("at"))
              .groupBy("at.k", "at.value").agg(F.count(F.lit(1)).alias("rows")))
    upto = F.sum("rows").over(Window.partitionBy("k").orderBy(F.asc_nulls_first("value")))
    reached = counts.withColumn("upto", upto).filter(
        F.col("value").isNotNull() & (F.col("upto") * parts >= F.col("k") * found.n))
    cuts = reached.groupBy("k").agg(F.min("value").cast("string").alias("cut")).orderBy("k").collect()
    return [row.cut for row in cuts]


def score(df: DataFrame, column: str, parts: int) -> Column:
    """1 + the whole part of parts * b / n for each row of ``df``, where b of its n rows have a smaller
    value. Equal values share a score."""
    above = [(F.col(column) > F.lit(cut).cast(df.schema[column].dataType)).cast("int")
             for cut in cut_values(df, column, parts)]
    return sum(above, F.lit(1))
