"""Jobs over raw CSV export files: scanning each kind of file by its own header, the file
inventory, and the client, catalog and sales jobs run on the scanned records.

In the scanned records, (file_name, line_no) takes the place of the record number of the
tables: files in name order, lines in order within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.plans.catalog import clean_catalog, run_catalog_job
from tidyspark.plans.clients import clean_clients, run_clients_job
from tidyspark.plans.sales import clean_sales, run_sales_job
from tidyspark.session import default_output_dir
from tidyspark.sources.export_lines import inventory, read_export_lines, records
from tidyspark.sources.tables import CATALOG_COLUMNS, CLIENT_COLUMNS, SALES_COLUMNS, read_category_map

FILE_ORDER = ("file_name", "line_no")


def scan_clients(lines: DataFrame) -> DataFrame:
    return records(lines, "clients").select("file_name", "line_no", *CLIENT_COLUMNS)


def scan_sales(lines: DataFrame) -> DataFrame:
    return records(lines, "sales").select("file_name", "line_no", *SALES_COLUMNS)


def scan_catalogs(lines: DataFrame) -> DataFrame:
    rows = records(lines, ["catalog_fr", "catalog_us"])
    source = F.when(F.col("kind") == "catalog_fr", "fr").otherwise("us")
    return rows.select("file_name", "line_no", source.alias("source"), *CATALOG_COLUMNS)


def catalogs_for_job(scanned: DataFrame) -> DataFrame:
    """Scanned catalog rows in the shape of the catalog tables (French first)."""
    return scanned.withColumn("source_rank", F.when(F.col("source") == "fr", 0).otherwise(1))


# --- queries over a folder of raw tables --------------------------------------------

def scan_clients_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_clients(read_export_lines(spark, source_dir))


def scan_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_sales(read_export_lines(spark, source_dir))


def scan_catalog_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_catalogs(read_export_lines(spark, source_dir))


def export_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory(read_export_lines(spark, source_dir))


def clients_export_cleaning_job(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_output_dir(spark, "clients_export", source_dir)
    rows = scan_clients_export(spark, source_dir)
    return run_clients_job(rows, out_dir, seq=FILE_ORDER).clean


def sales_export_cleaning_job(spark: SparkSession, source_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_output_dir(spark, "sales_export", source_dir)
    rows = scan_sales_export(spark, source_dir)
    return run_sales_job(rows, out_dir, seq=FILE_ORDER).clean


def catalog_export_cleaning_job(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_output_dir(spark, "catalog_export", source_dir)
    rows = catalogs_for_job(scan_catalog_export(spark, source_dir))
    return run_catalog_job(rows, read_category_map(spark, source_dir), out_dir, seq=FILE_ORDER).clean


def clean_clients_from_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_clients(scan_clients_export(spark, source_dir), FILE_ORDER).clean


def clean_sales_from_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales(scan_sales_export(spark, source_dir), FILE_ORDER).clean


def clean_catalog_from_export(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = catalogs_for_job(scan_catalog_export(spark, source_dir))
    return clean_catalog(rows, read_category_map(spark, source_dir), seq=FILE_ORDER).clean
