"""Run the client, catalog and sales jobs in that order and return their figures.

The three jobs share no data. Each writes its outputs under its own folder of ``out_dir``
(replacing earlier outputs); an unreadable value becomes null and is routed by the job's
rules, so no value stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyspark.operators.reports import kpi_series
from tidyspark.plans.catalog import clean_catalog, run_catalog_job
from tidyspark.plans.clients import clean_clients, run_clients_job
from tidyspark.plans.sales import clean_sales, run_sales_job
from tidyspark.session import default_output_dir
from tidyspark.sources.tables import read_catalogs, read_category_map, read_clients, read_sales


def run_all(spark: SparkSession, source_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write all eleven outputs under ``out_dir`` and return the long figures table."""
    c = run_clients_job(read_clients(spark, source_dir), f"{out_dir}/clients", fmt)
    k = run_catalog_job(read_catalogs(spark, source_dir), read_category_map(spark, source_dir),
                        f"{out_dir}/catalog", fmt)
    s = run_sales_job(read_sales(spark, source_dir), f"{out_dir}/sales", fmt)
    return kpi_series(c.kpi, k.kpi, s.kpi)


def cleaning_run_all(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_output_dir(spark, "run_all", source_dir)
    return run_all(spark, source_dir, out_dir)


def quality_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long figures table without writing outputs."""
    return kpi_series(
        clean_clients(read_clients(spark, source_dir)).kpi,
        clean_catalog(read_catalogs(spark, source_dir), read_category_map(spark, source_dir)).kpi,
        clean_sales(read_sales(spark, source_dir)).kpi,
    )
