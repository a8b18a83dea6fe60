"""The same product under different SKUs, over the catalogs of both shops and of partner shops."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.functions.text import strip
from tidyspark.operators.joins import large
from tidyspark.operators.linkage import linked_roots
from tidyspark.operators.standardize import weight_from_text_expr
from tidyspark.operators.word_sets import similar_word_sets, words_of
from tidyspark.session import default_output_dir
from tidyspark.sources.sink import written
from tidyspark.sources.tables import read_table

CATALOGS = {"fr": "catalog_fr", "us": "catalog_us", "partner": "partner_catalog"}


def same_products(listings: DataFrame, out_dir: str) -> DataFrame:
    """Rows of ``listings`` (``source``, ``row_no``, ``sku``, ``name``, ``weight``) whose product is
    listed under several SKUs or also without one, with ``group_rows``, the rows of the product, and
    ``product_sku``, its first SKU.

    Rows belong to one product if they weigh the same and have similar names, also over a chain of
    rows. Equal names are one row in the comparison, however many rows have them. Names and their
    links are written under ``out_dir``.
    """
    rows = listings.select("source", "row_no", F.upper(strip("sku")).alias("sku"),
                           weight_from_text_expr("weight").alias("kg"), words_of("name").alias("words"))
    named = rows.filter("kg is not null and size(words) > 0")
    place = reduce(lambda done, i: done.when(F.col("source") == list(CATALOGS)[i], i), range(len(CATALOGS)), F)
    names = written(named.groupBy("kg", "words").agg(
        F.min(F.col("row_no") * len(CATALOGS) + place).alias("node")), f"{out_dir}/product_names")
    links = written(similar_word_sets(names, "kg"), f"{out_dir}/similar_names")
    products = names.join(large(linked_roots(links).withColumnRenamed("node", "of")), F.col("node") == F.col("of"), "left").select(
        "kg", "words", F.coalesce("root", "node").alias("product"))
    placed = named.join(large(products), ["kg", "words"])
    skus = placed.groupBy("product").agg(
        F.count(F.lit(1)).alias("group_rows"), F.min("sku").alias("product_sku"),
        ((F.min("sku") != F.max("sku")) | (F.count("sku") < F.count(F.lit(1)))).alias("several"))
    return placed.join(large(skus.filter("several and product_sku is not null")), "product").select(
        "source", "row_no", "sku", "group_rows", "product_sku")


def catalog_same_products(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    tables = [read_table(spark, source_dir, table).withColumn("source", F.lit(source)) for source, table in CATALOGS.items()]
    return same_products(reduce(DataFrame.unionByName, tables),
                         out_dir or default_output_dir(spark, "same_products", source_dir))
