"""The three jobs over whole CSV files, one in each row of ``delivered_files``.

Quoted fields may hold line breaks, so a file is cut into records by a pattern that takes a
quoted field as a whole. Files of an unknown kind or with other columns are rejected and
reported. The place of a file in the order of delivery, then of a record in its file, gives the
order in which jobs keep the first of repeated records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.functions.text import null_if_token, strip
from tidyspark.operators.standardize import normalize_sales_keys
from tidyspark.plans.catalog import run_catalog_job
from tidyspark.plans.clients import run_clients_job
from tidyspark.plans.sales import SALE_KEYS, run_sales_job
from tidyspark.session import default_output_dir
from tidyspark.sources.export_lines import EXPECTED_COLUMNS, fields_of, kind_of, unquote
from tidyspark.sources.tables import read_category_map, read_table

# A field in quotes up to the next comma or line end, or else anything up to there.
FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
RECORD = f"{FIELD}(?:,{FIELD})*+"
ORDER = ("file_id", "position")
COUNTS = ["records", "quarantined", "refunds", "kept"]


def with_header(files: DataFrame) -> DataFrame:
    """``files`` with their ``kind``, the names in their ``header``, and whether they are
    ``rejected``."""
    first = F.regexp_extract(F.ltrim("content", F.lit("\r\n")), RECORD, 0)
    known = reduce(lambda done, kind: done | (
        (F.col("kind") == kind) & (F.array_sort("header") == F.array_sort(F.array(*map(F.lit, EXPECTED_COLUMNS[kind]))))),
        EXPECTED_COLUMNS, F.lit(False))
    return files.withColumns({"kind": kind_of(F.col("file_name")), "header": F.transform(
        fields_of(first), lambda f: F.lower(strip(unquote(f))))}).withColumn("rejected", ~known)


def record_values(files: DataFrame) -> DataFrame:
    """``file_id``, ``position``, ``kind``, ``header`` and the field ``values`` of every record after the
    header of ``files`` with headers."""
    lines = F.filter(F.regexp_extract_all("content", F.lit(RECORD), F.lit(0)), lambda r: r != "")
    return (files.select("file_id", "kind", "header", F.posexplode(lines).alias("position", "record"))
            .filter("position > 0").withColumn("values", F.transform(fields_of(F.col("record")), unquote)))


def named_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``values`` of records as text ``columns``, which the ``header`` names."""
    return rows.select(*ORDER, "kind", *[null_if_token(F.try_element_at(
        "values", F.array_position("header", F.lit(c)).cast("int"))).alias(c) for c in columns])


def records(files: DataFrame, *kinds: str) -> DataFrame:
    """``file_id``, ``position``, ``kind`` and the text columns of the records of ``kinds``."""
    known = with_header(files.filter(kind_of(F.col("file_name")).isin(*kinds))).filter("not rejected")
    return named_columns(record_values(known), EXPECTED_COLUMNS[kinds[0]])


def file_counts(rows: DataFrame, missing: str, refund: str = "false") -> DataFrame:
    """Records of each file, and how many of them meet the conditions. A record can have several
    rows, one for each name of its category."""
    once = rows.groupBy(*ORDER).agg(F.max(F.expr(missing)).alias("missing"), F.max(F.expr(refund)).alias("refund"))
    return once.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), F.count_if("missing").alias("quarantined"),
                                       F.count_if("refund").alias("refunds")).withColumn("kept", F.lit(0))


def kept_counts(rows: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """Records of each file that come first for their key."""
    first = rows.groupBy(*keys).agg(F.min(F.struct(*order)).alias("first"))
    return first.groupBy("first.file_id").agg(F.count(F.lit(1)).alias("kept")).withColumns(
        {c: F.lit(0) for c in COUNTS[:3]})


def clean_deliveries(files: DataFrame, mapping: DataFrame, out_dir: str) -> DataFrame:
    """Run the jobs on ``files``, write their outputs under ``out_dir``, and return a row for each
    file: ``file_id``, ``file_name``, ``rejected`` and what became of its records."""
    clients = run_clients_job(records(files, "clients"), f"{out_dir}/clients", seq=ORDER).rows
    french = F.col("kind") == "catalog_fr"
    listings = records(files, "catalog_fr", "catalog_us").withColumns({
        "source": F.when(french, "fr").otherwise("us"), "source_rank": F.when(french, 0).otherwise(1)})
    catalog = run_catalog_job(listings, mapping, f"{out_dir}/catalog", seq=ORDER).rows
    sales = run_sales_job(records(files, "sales"), f"{out_dir}/sales", seq=ORDER).lines

    sold = normalize_sales_keys(sales.filter("not _missing and amount_eur >= 0"))
    parts = [
        file_counts(clients, "_missing"), kept_counts(clients.filter("not _missing"), ["email"], *ORDER),
        file_counts(catalog, "_missing"),
        kept_counts(catalog.filter("not _missing"), ["sku"], "source_rank", *ORDER),
        file_counts(sales, "_missing", "coalesce(not _missing and amount_eur < 0, false)"),
        kept_counts(sold, SALE_KEYS, *ORDER),
    ]
    counts = reduce(DataFrame.unionByName, parts).groupBy("file_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return (with_header(files).select("file_id", "file_name", "rejected").join(counts, "file_id", "left")
            .select("file_id", "file_name", "rejected", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS]))


def delivered_files_cleaning_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_output_dir(spark, "deliveries", source_dir)
    files = read_table(spark, source_dir, "delivered_files", raw=True)
    return clean_deliveries(files, read_category_map(spark, source_dir), out_dir)
