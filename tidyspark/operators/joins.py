"""Joins of tables that grow with the input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def large(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that deals out both sides by key.

    Spark judges a table by its compressed files. A few MB of these can hold more rows than the driver
    has memory for, so such a side must not be broadcast.
    """
    return df.hint("merge")
