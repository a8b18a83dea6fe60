"""Report shaping: the long before/after table of the quality figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Metrics of each dataset, in the order they are charted.
SERIES_METRICS = {
    "clients": ["rows_before", "rows_after", "missing_rows", "duplicates_removed", "invalid_emails"],
    "catalog": ["rows_before", "rows_after", "missing_rows", "duplicates_removed"],
    "sales": ["rows_before", "rows_after", "missing_rows", "duplicates_removed", "refund_rows",
              "invalid_dates", "invalid_amounts"],
}


def long_series(kpi: DataFrame, dataset: str, metrics: list[str]) -> DataFrame:
    """One row per metric of a one-row figures table: dataset, position, metric, value."""
    items = [F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"),
                      F.col(m).cast("bigint").alias("value"))
             for i, m in enumerate(metrics)]
    return kpi.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*items)))


def summed_figures(*parts: DataFrame) -> DataFrame:
    """One row with the figures of several one-row tables that have different columns."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in rows.columns])


def kpi_series(clients_kpi: DataFrame, catalog_kpi: DataFrame, sales_kpi: DataFrame) -> DataFrame:
    """The figures of the three jobs as one long table (16 rows)."""
    parts = [long_series(df, name, SERIES_METRICS[name]) for name, df in
             (("clients", clients_kpi), ("catalog", catalog_kpi), ("sales", sales_kpi))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", F.col("position").cast("int"), "metric", "value")
