"""The catalog job: convert weights to kg and prices to euros, map categories, merge the
French and US catalogs, quarantine incomplete rows and keep one row per SKU (French rows
win), plus analyses of the merged catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.operators.combine import map_categories
from tidyspark.operators.quality import any_null, keep_first
from tidyspark.operators.standardize import (
    EURO,
    price_expr,
    sku_expr,
    weight_from_text_expr,
    weight_from_unit_expr,
)
from tidyspark.session import default_output_dir
from tidyspark.sources.sink import read_output, write_split, write_table
from tidyspark.functions.text import WHITESPACE_CLASS, strip
from tidyspark.sources.tables import CATALOG_COLUMNS, read_catalogs, read_category_map, read_table

CATALOG_REQUIRED = ["sku", "name", "category", "weight", "price"]


@dataclass
class CatalogTables:
    clean: DataFrame
    missing: DataFrame
    kpi: DataFrame
    rows: DataFrame  # all rows, standardised and mapped


def merge_catalogs(catalogs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Standardised, mapped and merged catalog rows, one per (row, matching mapping row),
    with ``raw_category``, ``map_seq`` and ``_missing``."""
    std = catalogs.withColumns({"weight": weight_from_text_expr("weight"), "price": price_expr("price")})
    mapped = map_categories(std, mapping, "category", keep_raw_as="raw_category")
    return mapped.withColumns({"sku": sku_expr("sku"), "currency": F.lit(EURO)}) \
        .withColumn("_missing", any_null(CATALOG_REQUIRED))


def catalog_kpi(merged: DataFrame) -> DataFrame:
    """One row of catalog figures. rows_after is the number of distinct SKUs among
    complete rows, which equals the kept rows (partially aggregated distinct count)."""
    agg = merged.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(F.when(~F.col("_missing"), F.col("sku"))).alias("rows_after"),
        F.count_if(F.col("_missing")).alias("missing_rows"),
    )
    return agg.select("rows_before", "rows_after",
                      (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"),
                      "missing_rows")


def clean_catalog(catalogs: DataFrame, mapping: DataFrame,
                  seq: tuple[str, ...] = ("row_no",)) -> CatalogTables:
    """All outputs of the catalog job. ``seq`` names the columns giving row order within
    a source."""
    return catalog_outputs(merge_catalogs(catalogs, mapping), seq)


def catalog_outputs(merged: DataFrame, seq: tuple[str, ...] = ("row_no",), split: bool = False) -> CatalogTables:
    """The catalog job's outputs from merged, standardised rows (with ``_missing``). If these are a
    table ``split`` by completeness, the clean catalog reads only the complete part of it."""
    order, complete = ["source_rank", *seq, "map_seq"], ~F.col("_missing")
    first = (keep_first(merged.filter(complete), ["sku"], order) if split
             else keep_first(merged, ["sku"], order, where=complete))
    clean = first.select(*CATALOG_COLUMNS)
    missing = merged.filter("_missing").select("source", *seq, *CATALOG_COLUMNS)
    return CatalogTables(clean=clean, missing=missing, kpi=catalog_kpi(merged), rows=merged)


def run_catalog_job(catalogs: DataFrame, mapping: DataFrame, out_dir: str,
                    fmt: str = "parquet", seq: tuple[str, ...] = ("row_no",)) -> CatalogTables:
    """Write catalog_canonique, catalog_missing and kpi_catalog under ``out_dir``.

    Rows are standardised and mapped once into ``catalog_standardized`` (always Parquet)
    and the three outputs are derived from it."""
    spark = catalogs.sparkSession
    merged = write_split(merge_catalogs(catalogs, mapping), f"{out_dir}/catalog_standardized")
    t = catalog_outputs(merged, seq, split=True)
    names = {"clean": "catalog_canonique", "missing": "catalog_missing", "kpi": "kpi_catalog"}
    out = {}
    for attr, name in names.items():
        df = getattr(t, attr)
        write_table(df, f"{out_dir}/{name}", fmt)
        out[attr] = read_output(spark, f"{out_dir}/{name}", df.schema, fmt)
    return CatalogTables(**out, rows=merged)


def cross_source_conflicts(merged: DataFrame) -> DataFrame:
    """SKUs present in both catalogs among complete rows (NAN excluded), with each
    source's first row side by side and whether price, weight or category differ.

    One grouped aggregate per SKU: ``min_by`` picks each source's first row, so the
    aggregation is partial on the map side and needs a single shuffle.
    """
    rows = merged.filter(~F.col("_missing") & (F.col("sku") != "NAN"))
    values = F.struct("price", "weight", "category")

    def first_of(source: str) -> Column:
        order = F.when(F.col("source") == source, F.struct("row_no", "map_seq"))
        return F.min_by(values, order)

    per_sku = rows.groupBy("sku").agg(first_of("fr").alias("fr"), first_of("us").alias("us"))
    both = per_sku.filter(F.col("fr").isNotNull() & F.col("us").isNotNull())
    differs = ((F.col("fr.price") != F.col("us.price")) | (F.col("fr.weight") != F.col("us.weight"))
               | (F.col("fr.category") != F.col("us.category")))
    return both.select(
        "sku",
        F.col("fr.price").alias("fr_price"), F.col("us.price").alias("us_price"),
        F.col("fr.weight").alias("fr_weight"), F.col("us.weight").alias("us_weight"),
        F.col("fr.category").alias("fr_category"), F.col("us.category").alias("us_category"),
        differs.alias("differs"),
    )


def price_by_category(clean: DataFrame) -> DataFrame:
    return clean.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("price").cast("double").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("weight").alias("avg_weight"),
    )


def unmapped(catalogs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Raw categories (per source) that equal no mapping key, with their row counts."""
    keys = mapping.select("source_category").distinct()
    missing = catalogs.join(keys, catalogs["category"].eqNullSafe(keys["source_category"]), "left_anti")
    return missing.groupBy("source", F.col("category").alias("raw_category")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def weight_unit_conflicts(catalogs: DataFrame) -> DataFrame:
    """Rows whose weight text names another unit than ``weight_unit``, with both readings in kg.
    A reading that fails is null."""
    text = F.regexp_replace(F.lower("weight"), WHITESPACE_CLASS, "")
    part = lambda group: F.regexp_extract(text, r"^(.*[\p{Nd}.])(\p{L}+)\z", group)
    own, other = part(2), F.lower(strip("weight_unit"))
    pound = lambda unit: F.when(unit == "lbs", "lb").otherwise(unit)
    return catalogs.filter((own != "") & (other != "") & (pound(own) != pound(other))).select(
        "source", "row_no", "weight", "weight_unit", weight_from_text_expr("weight").alias("text_kg"),
        weight_from_unit_expr(part(1), "weight_unit").alias("unit_kg"))


# --- queries over a folder of raw tables --------------------------------------------

def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_catalogs(spark, source_dir), read_category_map(spark, source_dir)


def catalog_cleaning_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the catalog job over ``source_dir``, write its outputs, return the clean table."""
    out_dir = out_dir or default_output_dir(spark, "catalog", source_dir)
    return run_catalog_job(*_inputs(spark, source_dir), out_dir).clean


def catalog_weight_unit_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conflicting weight units in both catalogs and in the listings of partner shops."""
    partner = read_table(spark, source_dir, "partner_catalog").withColumn("source", F.lit("partner"))
    return weight_unit_conflicts(read_catalogs(spark, source_dir).unionByName(partner, allowMissingColumns=True))


def catalog_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_catalog(*_inputs(spark, source_dir)).missing


def kpi_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_catalog(*_inputs(spark, source_dir)).kpi


def catalog_cross_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cross_source_conflicts(merge_catalogs(*_inputs(spark, source_dir)))


def catalog_price_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_by_category(clean_catalog(*_inputs(spark, source_dir)).clean)


def unmapped_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmapped(*_inputs(spark, source_dir))


def mapped_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    catalogs, mapping = _inputs(spark, source_dir)
    mapped = map_categories(catalogs, mapping, "category", keep_raw_as="raw_category")
    return mapped.select("source", "row_no", "raw_category", "category")


def catalog_weights_from_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_catalogs(spark, source_dir).select(
        "source", "row_no", weight_from_text_expr("weight").alias("weight"))


def catalog_weights_from_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_catalogs(spark, source_dir).select(
        "source", "row_no", weight_from_unit_expr("weight", "weight_unit").alias("weight"))


def catalog_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_catalogs(spark, source_dir).select(
        "source", "row_no", price_expr("price").alias("price"))


def catalog_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_catalogs(spark, source_dir).select("source", "row_no", sku_expr("sku").alias("sku"))
