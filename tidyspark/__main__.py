"""Command line: run the three cleaning jobs.

    python -m tidyspark tables  TABLES_DIR OUT_DIR [--format parquet|csv]
    python -m tidyspark csv --clients F --catalog-fr F --catalog-us F --mapping F --sales F OUT_DIR

``tables`` reads the Parquet tables customer_records, catalog_fr, catalog_us,
category_map and sales_feed of TABLES_DIR. ``csv`` reads headed CSV files (every column as
text). Both write the eleven outputs under OUT_DIR and print the quality figures.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from tidyspark.operators.reports import kpi_series
from tidyspark.plans.catalog import run_catalog_job
from tidyspark.plans.clients import run_clients_job
from tidyspark.plans.run_all import run_all
from tidyspark.plans.sales import run_sales_job
from tidyspark.session import build_session
from tidyspark.sources.csv_files import read_csv_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidyspark")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("tables", help="run on a folder of Parquet tables")
    t.add_argument("tables_dir")
    t.add_argument("out_dir")
    t.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    c = sub.add_parser("csv", help="run on headed CSV files")
    for name in ("clients", "catalog-fr", "catalog-us", "mapping", "sales"):
        c.add_argument(f"--{name}", required=True)
    c.add_argument("out_dir")
    c.add_argument("--format", choices=["parquet", "csv"], default="csv")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "tables":
        series = run_all(spark, args.tables_dir, args.out_dir, args.format)
    else:
        series = run_all_csv(spark, args, args.out_dir, args.format)
    for row in series.orderBy("dataset", "position").collect():
        print(f"{row.dataset:8s} {row.metric:20s} {row.value}")


def run_all_csv(spark, args, out_dir: str, fmt: str):
    clients = read_csv_table(spark, args.clients)
    fr = read_csv_table(spark, args.catalog_fr).withColumns(
        {"source": F.lit("fr"), "source_rank": F.lit(0)})
    us = read_csv_table(spark, args.catalog_us).withColumns(
        {"source": F.lit("us"), "source_rank": F.lit(1)})
    mapping = read_csv_table(spark, args.mapping).withColumnRenamed("_seq", "map_seq")
    sales = read_csv_table(spark, args.sales)
    c = run_clients_job(clients, f"{out_dir}/clients", fmt, seq=("_seq",))
    k = run_catalog_job(fr.unionByName(us, allowMissingColumns=True), mapping,
                        f"{out_dir}/catalog", fmt, seq=("_seq",))
    s = run_sales_job(sales, f"{out_dir}/sales", fmt, seq=("_seq",))
    return kpi_series(c.kpi, k.kpi, s.kpi)


if __name__ == "__main__":
    main()
