"""The three jobs under their documented intent.

The default jobs keep the original rules, which drop unreadable amounts, take unknown
currencies for euros and count quarantined rows as duplicates. Here every input row ends in
exactly one place: it is kept, quarantined with what was wrong, a refund, or a real duplicate.
So the figures of each job add up to its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.functions.numbers import (
    NUMBER_WITH_MARK,
    UNROUNDED,
    USD_TO_EUR,
    round_money,
)
from tidyspark.functions.text import WHITESPACE_CLASS, strip
from tidyspark.operators.quality import keep_first
from tidyspark.operators.reports import long_series, summed_figures
from tidyspark.operators.standardize import (
    DOLLAR_LABELS,
    EURO,
    normalize_sales_keys,
    weight_from_unit_expr,
)
from tidyspark.plans.clients import ClientTables, clients_kpi_strict, standardize_clients_strict
from tidyspark.plans.sales import OUTPUT_COLUMNS, SALE_KEYS, revenue_by_day, with_fault
from tidyspark.session import default_output_dir
from tidyspark.sources.sink import write_split, write_table, written
from tidyspark.sources.tables import (
    CATALOG_COLUMNS,
    CLIENT_COLUMNS,
    SALES_COLUMNS,
    read_catalogs,
    read_category_map,
    read_clients,
    read_sales,
)

WEIGHT_UNITS = ["kg", "g", "lb", "lbs"]
CURRENCIES = ["€", "$", "eur", "usd"]
CLIENT_FIGURES = ["rows_before", "rows_after", "duplicates_removed", "missing_rows", "invalid_emails"]
SALES_FIGURES = ["rows_before", "rows_after", "refund_rows", "duplicates_removed", "missing_rows",
                 "invalid_amounts", "invalid_dates", "unknown_currencies"]
CATALOG_FIGURES = ["rows_before", "rows_after", "duplicates_removed", "missing_rows",
                   "missing_category", "missing_weight", "missing_price"]


# --- clients ---------------------------------------------------------------------------

def run_clients_strict(clients: DataFrame, out_dir: str) -> ClientTables:
    """Write clients_clean, clients_missing and kpi_clients under ``out_dir``."""
    std = write_split(standardize_clients_strict(clients), f"{out_dir}/clients_standardized")
    clean = keep_first(std.filter("not _missing"), ["email"], ["rec_id"]).select(*CLIENT_COLUMNS)
    return ClientTables(
        clean=written(clean, f"{out_dir}/clients_clean"),
        missing=written(std.filter("_missing").select("rec_id", *CLIENT_COLUMNS), f"{out_dir}/clients_missing"),
        kpi=written(clients_kpi_strict(std), f"{out_dir}/kpi_clients"), rows=std)


# --- sales -----------------------------------------------------------------------------

def run_sales_strict(sales: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write sales_clean, sales_quarantine (raw values and reason), sales_refunds, daily_revenue
    and kpi_sales under ``out_dir``; return the clean sales and the figures."""
    lines = with_fault(sales).withColumn("_faulty", F.col("reason").isNotNull())
    lines = write_split(lines, f"{out_dir}/sales_lines_parsed", "_faulty")
    quarantine = lines.filter("_faulty").select("line_id", *SALES_COLUMNS, "reason")
    converted = normalize_sales_keys(lines.filter("not _faulty").select(
        "line_id", "order_id", "customer_email", F.col("order_ts").alias("order_date"),
        F.col("amount_eur").alias("amount"), F.lit(EURO).alias("currency")))

    def kept(part: Column) -> DataFrame:
        return keep_first(converted.filter(part), SALE_KEYS, ["line_id"]).select(*OUTPUT_COLUMNS)

    write_table(quarantine, f"{out_dir}/sales_quarantine")
    clean = written(kept(F.col("amount") >= 0), f"{out_dir}/sales_clean")
    refunds = written(kept(F.col("amount") < 0), f"{out_dir}/sales_refunds")
    write_table(revenue_by_day(clean), f"{out_dir}/daily_revenue")

    reason = lambda name: F.count_if(F.col("reason") == name)
    figures = summed_figures(
        lines.agg(F.count(F.lit(1)).alias("rows_before"), reason("missing").alias("missing_rows"),
                  reason("invalid_amount").alias("invalid_amounts"), reason("invalid_date").alias("invalid_dates"),
                  reason("unknown_currency").alias("unknown_currencies")),
        clean.agg(F.count(F.lit(1)).alias("rows_after")),
        refunds.agg(F.count(F.lit(1)).alias("refund_rows")))
    placed = sum((F.col(c) for c in SALES_FIGURES[1:] if c != "duplicates_removed"), F.lit(0))
    figures = figures.withColumn("duplicates_removed", F.col("rows_before") - placed).select(*SALES_FIGURES)
    return clean, written(figures, f"{out_dir}/kpi_sales")


# --- catalog ---------------------------------------------------------------------------

def compact(c: str) -> Column:
    """The text in lower case without white space."""
    return F.regexp_replace(F.lower(c), WHITESPACE_CLASS, "")


def strict_weight(weight: str, unit: str) -> Column:
    """Kilograms of a number with a unit behind it, or with its unit in the column ``unit``;
    without any unit it is in kilograms. Null for anything else."""
    text = compact(weight)
    number = F.regexp_replace(text, f"({'|'.join(WEIGHT_UNITS)})$", "")
    named = F.substring(text, F.length(number) + 1, F.length(text))
    return weight_from_unit_expr(number, F.when(named != "", named).otherwise(F.coalesce(unit, F.lit("kg"))))


def strict_price(price: str, currency: str) -> Column:
    """Signed euros of a number with at most one currency mark, which stands before or after it
    or in the column ``currency``; without any mark it is in euros. Null for anything else."""
    text = compact(price)
    part = lambda group: F.regexp_extract(text, NUMBER_WITH_MARK, group)
    mark = F.concat(part(1), part(3))
    label = F.when(mark != "", mark).otherwise(F.lower(strip(F.coalesce(currency, F.lit(EURO)))))
    value = F.replace(part(2), F.lit(","), F.lit(".")).try_cast(UNROUNDED)
    one_mark = (part(1) == "") | (part(3) == "")
    dollars = label.isin([d.lower() for d in DOLLAR_LABELS])
    euros = round_money(F.when(dollars, value * F.lit(USD_TO_EUR).cast("decimal(10,4)")).otherwise(value))
    return F.when(one_mark & label.isin(CURRENCIES), euros)


def check_catalog(catalogs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every catalog row once, with ``clean`` (its standardised values) and ``failed``, the
    required columns that are missing or can't be read. A category that is mapped several times
    takes the first official name."""
    names = (mapping.filter("source_category is not null and target_category is not null")
             .groupBy(F.col("source_category").alias("_source"))
             .agg(F.min_by("target_category", "map_seq").alias("_target")))
    rows = catalogs.join(names, F.col("category") == F.col("_source"), "left").withColumn("clean", F.struct(
        F.upper(strip("sku")).alias("sku"), "name", F.col("_target").alias("category"),
        strict_weight("weight", "weight_unit").alias("weight"), F.lit("kg").alias("weight_unit"),
        strict_price("price", "currency").alias("price"), F.lit(EURO).alias("currency")))
    failed = F.array(*[F.when(F.col(f"clean.{c}").isNull(), F.lit(c))
                       for c in ("sku", "name", "category", "weight", "price")])
    return rows.drop("_source", "_target").withColumn("failed", F.array_compact(failed))


def strict_catalog(checked: DataFrame) -> DataFrame:
    """One row for each SKU without faults, French rows first."""
    sound = checked.filter(F.size("failed") == 0).select("source_rank", "row_no", "clean.*")
    return keep_first(sound, ["sku"], ["source_rank", "row_no"]).select(*CATALOG_COLUMNS)


def run_catalog_strict(catalogs: DataFrame, mapping: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write catalog_canonique, catalog_missing (raw values and faults) and kpi_catalog under
    ``out_dir``; return the canonical catalog and the figures."""
    checked = check_catalog(catalogs, mapping).withColumn("_missing", F.size("failed") > 0)
    checked = write_split(checked, f"{out_dir}/catalog_standardized")
    clean = written(strict_catalog(checked.filter("not _missing")), f"{out_dir}/catalog_canonique")
    write_table(checked.filter("_missing").select("source", "row_no", *CATALOG_COLUMNS, "failed"),
                f"{out_dir}/catalog_missing")
    fault = lambda name: F.count_if(F.array_contains("failed", name)).alias(f"missing_{name}")
    figures = summed_figures(
        checked.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("_missing").alias("missing_rows"),
                    fault("category"), fault("weight"), fault("price")),
        clean.agg(F.count(F.lit(1)).alias("rows_after")))
    figures = figures.withColumn("duplicates_removed", F.expr("rows_before - missing_rows - rows_after"))
    return clean, written(figures.select(*CATALOG_FIGURES), f"{out_dir}/kpi_catalog")


# --- queries over a folder of raw tables -----------------------------------------------

def clients_cleaning_strict(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_output_dir(spark, "clients_strict", source_dir)
    return run_clients_strict(read_clients(spark, source_dir), out_dir).clean


def sales_cleaning_strict(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_output_dir(spark, "sales_strict", source_dir)
    return run_sales_strict(read_sales(spark, source_dir), out_dir)[0]


def catalog_cleaning_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    return strict_catalog(check_catalog(read_catalogs(spark, source_dir), read_category_map(spark, source_dir)))


def catalog_quarantine_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows with a fault, and the columns at fault."""
    checked = check_catalog(read_catalogs(spark, source_dir), read_category_map(spark, source_dir))
    return checked.filter(F.size("failed") > 0).select("source", "row_no", "failed")


def cleaning_run_strict(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the three strict jobs and return their figures: ``dataset``, ``metric``, ``value``."""
    out_dir = out_dir or default_output_dir(spark, "run_strict", source_dir)
    clients = run_clients_strict(read_clients(spark, source_dir), f"{out_dir}/clients").kpi
    catalog = run_catalog_strict(read_catalogs(spark, source_dir), read_category_map(spark, source_dir),
                                 f"{out_dir}/catalog")[1]
    sales = run_sales_strict(read_sales(spark, source_dir), f"{out_dir}/sales")[1]
    return (long_series(clients, "clients", CLIENT_FIGURES).unionByName(long_series(catalog, "catalog", CATALOG_FIGURES))
            .unionByName(long_series(sales, "sales", SALES_FIGURES)).select("dataset", "metric", "value"))
