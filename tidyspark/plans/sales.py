"""The sales job: quarantine, euro conversion, refund split, deduplication, revenue and
quality figures, plus analyses of the feed.

Every line of the feed ends in exactly one place: missing (a required value is null),
invalid amount (unreadable amount: dropped everywhere), refund (negative euro amount),
or a sale; sales are deduplicated per (order_id, customer_email), keeping the smallest
line_id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyspark.functions.dates import hour_of
from tidyspark.functions.text import strip
from tidyspark.operators.quality import any_null, keep_first
from tidyspark.operators.standardize import (
    DOLLAR_LABELS,
    EURO,
    amount_expr,
    normalize_sales_keys,
    order_time_expr,
)
from tidyspark.session import default_output_dir
from tidyspark.sources.sink import read_output, write_split, write_table
from tidyspark.sources.tables import SALES_COLUMNS, read_sales

SALE_KEYS = ["order_id", "customer_email"]
OUTPUT_COLUMNS = ["order_id", "customer_email", "order_date", "amount", "currency"]


@dataclass
class SalesTables:
    """The outputs of the sales job, as lazy DataFrames."""
    clean: DataFrame
    missing: DataFrame
    refunds: DataFrame
    revenue: DataFrame
    kpi: DataFrame
    lines: DataFrame  # all lines, as tagged by tag_sales


def tag_sales(sales: DataFrame) -> DataFrame:
    """Add ``_missing``, ``order_ts`` (parsed order time) and ``amount_eur`` to raw lines."""
    return sales.withColumns({
        "_missing": any_null(SALES_COLUMNS),
        "order_ts": order_time_expr("order_date"),
        "amount_eur": amount_expr("amount", "currency"),
    })


def missing_lines(tagged: DataFrame, seq: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines with a null required value, with raw values."""
    return tagged.filter("_missing").select(*seq, *SALES_COLUMNS)


def converted_lines(tagged: DataFrame, seq: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Complete lines with parsed time, euro amount and currency stamped ``€``; raw keys.
    ``seq`` names the columns that give the feed order."""
    return tagged.filter(~F.col("_missing")).select(
        *seq, "order_id", "customer_email",
        F.col("order_ts").alias("order_date"),
        F.col("amount_eur").alias("amount"),
        F.lit(EURO).alias("currency"),
    )


def refund_lines(converted: DataFrame) -> DataFrame:
    return converted.filter(F.col("amount") < 0)


def sale_lines(converted: DataFrame) -> DataFrame:
    """Sales (amount zero or more) with cleaned keys, before deduplication."""
    return normalize_sales_keys(converted.filter(F.col("amount") >= 0))


def kept_sales(converted: DataFrame, seq: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The first sale per (order_id, customer_email) in ``seq`` order. The sale test
    (amount zero or more) is applied with the deduplication, so the euro amount is
    computed once per line."""
    return keep_first(normalize_sales_keys(converted), SALE_KEYS, seq, where=F.col("amount") >= 0)


def revenue_by_timestamp(clean: DataFrame) -> DataFrame:
    """Exact revenue per order time over dated clean sales, ascending."""
    return (clean.filter(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(F.sum("amount").alias("daily_revenue"))
            .orderBy("order_date"))


def revenue_by_day(clean: DataFrame) -> DataFrame:
    """Exact revenue per calendar day over dated clean sales, ascending."""
    return (clean.filter(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("order_date"))
            .agg(F.sum("amount").alias("daily_revenue"))
            .orderBy("order_date"))


def revenue_by_hour(clean: DataFrame) -> DataFrame:
    """Exact revenue per clock hour over dated clean sales, ascending."""
    return (clean.filter(F.col("order_date").isNotNull())
            .groupBy(hour_of(F.col("order_date")).alias("order_hour"))
            .agg(F.sum("amount").alias("revenue"))
            .orderBy("order_hour"))


def sales_kpi(tagged: DataFrame, clean: DataFrame) -> DataFrame:
    """One row of sales figures.

    Line counts come from one aggregate over the tagged feed and kept-sale counts from one
    aggregate over the clean sales; the two one-row partial results are added up, so no
    join is needed.
    """
    zero = F.lit(0).cast("bigint")
    over_lines = tagged.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("_missing")).alias("missing_rows"),
        F.count_if(~F.col("_missing") & (F.col("amount_eur") < 0)).alias("refund_rows"),
    ).withColumns({"rows_after": zero, "invalid_dates": zero, "invalid_amounts": zero})
    over_clean = clean.agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.col("order_date").isNull()).alias("invalid_dates"),
        F.count_if(F.col("amount").isNull()).alias("invalid_amounts"),
    ).withColumns({"rows_before": zero, "missing_rows": zero, "refund_rows": zero})
    cols = ["rows_before", "rows_after", "missing_rows", "invalid_dates", "invalid_amounts",
            "refund_rows"]
    total = over_lines.unionByName(over_clean).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols])
    return total.select(
        "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after") - F.col("missing_rows")
         - F.col("refund_rows")).alias("duplicates_removed"),
        "missing_rows", "invalid_dates", "invalid_amounts", "refund_rows",
    )


def sales_kpi_from_lines(tagged: DataFrame, seq: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The figures of ``sales_kpi`` in one pass over the tagged lines, with no clean table.

    Lines are grouped by sale key (null for lines that are not sales, which form one
    group). Per key, the line count and the missing and refund counts add up to the line
    figures; ``min_by`` over ``seq`` gives the kept line's date and amount checks; the
    number of non-null keys is the number of kept sales. The grouped aggregate is partial
    on the map side, so a hot key or the non-sale group is one row per task in the shuffle.
    """
    sale = ~F.col("_missing") & (F.col("amount_eur") >= 0)
    order = F.col(seq[0]) if len(seq) == 1 else F.struct(*seq)
    keyed = normalize_sales_keys(tagged).select(
        F.when(sale, F.col("order_id")).alias("_order_key"),
        F.when(sale, F.col("customer_email")).alias("_email_key"),
        "_missing",
        (~F.col("_missing") & (F.col("amount_eur") < 0)).alias("_refund"),
        order.alias("_order"),
        F.col("order_ts").isNull().alias("_no_date"),
        F.col("amount_eur").isNull().alias("_no_amount"),
    )
    per_key = keyed.groupBy("_order_key", "_email_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_missing").alias("missing"),
        F.count_if("_refund").alias("refunds"),
        F.min_by("_no_date", "_order").alias("kept_no_date"),
        F.min_by("_no_amount", "_order").alias("kept_no_amount"),
    )
    kept = F.col("_order_key").isNotNull()
    zero = F.lit(0).cast("bigint")
    total = per_key.agg(
        F.coalesce(F.sum("lines"), zero).cast("bigint").alias("rows_before"),
        F.count_if(kept).alias("rows_after"),
        F.coalesce(F.sum("missing"), zero).cast("bigint").alias("missing_rows"),
        F.count_if(kept & F.col("kept_no_date")).alias("invalid_dates"),
        F.count_if(kept & F.col("kept_no_amount")).alias("invalid_amounts"),
        F.coalesce(F.sum("refunds"), zero).cast("bigint").alias("refund_rows"),
    )
    return total.select(
        "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after") - F.col("missing_rows")
         - F.col("refund_rows")).alias("duplicates_removed"),
        "missing_rows", "invalid_dates", "invalid_amounts", "refund_rows",
    )


def clean_sales(sales: DataFrame, seq: tuple[str, ...] = ("line_id",)) -> SalesTables:
    """All outputs of the sales job from raw lines (null tokens already null). ``seq``
    names the columns giving the feed order (line_id for the feed)."""
    tagged = tag_sales(sales)
    converted = converted_lines(tagged, seq)
    clean = kept_sales(converted, seq).select(*OUTPUT_COLUMNS)
    missing = missing_lines(tagged, seq)
    refunds = refund_lines(converted)
    return SalesTables(
        clean=clean,
        missing=missing,
        refunds=refunds,
        revenue=revenue_by_timestamp(clean),
        kpi=sales_kpi_from_lines(tagged, seq),
        lines=tagged,
    )


PARSED_LINES = "sales_lines_parsed"


def run_sales_job(sales: DataFrame, out_dir: str, fmt: str = "parquet",
                  seq: tuple[str, ...] = ("line_id",)) -> SalesTables:
    """Write the five sales outputs under ``out_dir`` and return them read back.

    Lines are parsed once into ``sales_lines_parsed`` (always Parquet); missing lines,
    refunds and kept sales are derived from it. The clean table is written before revenue
    and figures, which are computed from the written table, so the deduplication shuffle
    runs once.
    """
    spark = sales.sparkSession
    tagged = write_split(tag_sales(sales), f"{out_dir}/{PARSED_LINES}")
    converted = converted_lines(tagged, seq)
    clean_lazy = kept_sales(converted, seq).select(*OUTPUT_COLUMNS)
    missing = missing_lines(tagged, seq)
    refunds = refund_lines(converted)
    paths = {name: f"{out_dir}/{name}" for name in
             ("sales_clean", "sales_missing", "sales_refunds", "daily_revenue", "kpi_sales")}
    write_table(clean_lazy, paths["sales_clean"], fmt)
    clean = read_output(spark, paths["sales_clean"], clean_lazy.schema, fmt)
    write_table(missing, paths["sales_missing"], fmt)
    write_table(refunds, paths["sales_refunds"], fmt)
    revenue = revenue_by_timestamp(clean)
    write_table(revenue, paths["daily_revenue"], fmt)
    kpi = sales_kpi(tagged, clean)
    write_table(kpi, paths["kpi_sales"], fmt)
    return SalesTables(
        clean=clean,
        missing=read_output(spark, paths["sales_missing"], missing.schema, fmt),
        refunds=read_output(spark, paths["sales_refunds"], refunds.schema, fmt),
        revenue=read_output(spark, paths["daily_revenue"], revenue.schema, fmt),
        kpi=read_output(spark, paths["kpi_sales"], kpi.schema, fmt),
        lines=tagged,
    )


def sales_row_status(sales: DataFrame) -> DataFrame:
    """One row per feed line (copies included) with the outcome the job gives it.

    Copies of a redelivered line share line_id and values, so lines are collapsed per
    line_id with a copy count (groups of a few rows). The kept sale of each key comes from
    ``keep_first`` over the raw lines (copies tie on line_id and the map-side limit drops
    them, so this branch needs no collapse) and is matched back by line_id, a join on a
    unique key, so a key held by many lines never lands in one task. Copies are then
    expanded again: the first copy keeps the line's status, further copies of a kept sale
    are duplicates.
    """
    lines = sales.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(c).alias(c) for c in SALES_COLUMNS],
    )
    tagged = tag_sales(lines)
    kept_ids = (kept_sales(converted_lines(tag_sales(sales)))
                .select("line_id", F.lit(True).alias("_kept")))
    status = (
        F.when(F.col("_missing"), "missing")
        .when(F.col("amount_eur").isNull(), "invalid_amount")
        .when(F.col("amount_eur") < 0, "refund")
        .when(F.col("_kept"), "clean")
        .otherwise("duplicate")
    )
    per_line = tagged.join(kept_ids, "line_id", "left").select(
        "line_id", "_copies", status.alias("status"))
    expanded = per_line.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return expanded.select(
        "line_id",
        F.when((F.col("_copy") > 1) & (F.col("status") == "clean"), "duplicate")
        .otherwise(F.col("status")).alias("status"),
    )


def with_fault(sales: DataFrame) -> DataFrame:
    """Tagged lines with ``reason``, the first check that a line fails: missing, invalid_amount,
    invalid_date, unknown_currency (neither euro nor dollar). Null for sound lines."""
    tagged = tag_sales(sales)
    cur = F.upper(strip(F.col("currency")))
    reason = (
        F.when(F.col("_missing"), "missing")
        .when(F.col("amount_eur").isNull(), "invalid_amount")
        .when(F.col("order_ts").isNull(), "invalid_date")
        .when(~cur.isin("EUR", EURO, *DOLLAR_LABELS), "unknown_currency")
    )
    return tagged.withColumn("reason", reason)


def sales_quarantine_strict(sales: DataFrame) -> DataFrame:
    """Lines failing a check, with the first failing reason."""
    return with_fault(sales).select("line_id", "reason").filter(F.col("reason").isNotNull())


def refunds_deduplicated(sales: DataFrame) -> DataFrame:
    """Refunds with cleaned keys, the smallest line_id kept per (order_id, customer_email)."""
    refunds = normalize_sales_keys(refund_lines(converted_lines(tag_sales(sales))))
    return keep_first(refunds, SALE_KEYS, ["line_id"]).select(*OUTPUT_COLUMNS)


def refund_reconciliation(sales: DataFrame) -> DataFrame:
    """Every refund beside the sale it reverses: ``order_id``, ``customer_email``, ``refunded``,
    ``sold`` and ``outcome`` (unmatched, full, partial or excess).

    Both are the first line of their key, so one grouped aggregate finds them and no join is
    needed.
    """
    lines = normalize_sales_keys(converted_lines(tag_sales(sales)))
    first = lambda part: F.min_by("amount", F.when(part, F.col("line_id")))
    pairs = lines.groupBy(*SALE_KEYS).agg((-first(F.col("amount") < 0)).alias("refunded"),
                                          first(F.col("amount") >= 0).alias("sold"))
    refunded, sold = F.col("refunded"), F.col("sold")
    outcome = (F.when(sold.isNull(), "unmatched").when(refunded == sold, "full")
               .when(refunded < sold, "partial").otherwise("excess"))
    return pairs.filter(refunded.isNotNull()).withColumn("outcome", outcome)


def sales_duplicate_groups(sales: DataFrame) -> DataFrame:
    """Sale keys held by two or more sale lines: line count, kept line and whether the
    converted amounts disagree. A plain grouped aggregate: partial aggregation keeps a hot
    key to one row per task before the shuffle."""
    sale = sale_lines(converted_lines(tag_sales(sales)))
    return (sale.groupBy(*SALE_KEYS)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("line_id").alias("kept_line_id"),
                 (F.min("amount") != F.max("amount")).alias("amounts_differ"))
            .filter(F.col("lines") >= 2))


def sales_currency_mix(sales: DataFrame) -> DataFrame:
    """Per raw currency label (stripped, upper-cased) of complete lines: line count,
    converted count and total, and how the job treats the label."""
    tagged = tag_sales(sales).filter(~F.col("_missing"))
    cur = F.upper(strip(F.col("currency")))
    return (tagged.groupBy(cur.alias("currency"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("amount_eur").alias("converted_lines"),
                 F.sum("amount_eur").cast("decimal(38,8)").alias("converted_total"))
            .withColumn("treated_as",
                        F.when(F.col("currency").isin(*DOLLAR_LABELS), "usd").otherwise("as_is")))


def sales_lateness_by_day(sales: DataFrame) -> DataFrame:
    """Per arrival day: lines, dated lines, lines for an earlier order day, largest delay."""
    ingested = F.col("ingested_at").cast("timestamp_ntz")
    t = sales.select(ingested.alias("ing"), order_time_expr("order_date").alias("od"))
    dated = F.col("od").isNotNull()
    return (t.groupBy(F.to_date("ing").alias("ingest_day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(dated).alias("dated_lines"),
                 F.count_if(dated & (F.to_date("od") < F.to_date("ing"))).alias("late_lines"),
                 F.max(F.timestamp_diff("SECOND", F.col("od"), F.col("ing"))).alias("max_delay_seconds")))


def top_customers_by_revenue(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` e-mails with the highest revenue (ties by e-mail). Spark plans the limit as
    a per-task top-n followed by a merge of at most n rows per task."""
    per_customer = clean.groupBy("customer_email").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    top = per_customer.orderBy(F.desc("revenue"), F.asc("customer_email")).limit(n)
    w = Window.orderBy(F.desc("revenue"), F.asc("customer_email"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "customer_email", "revenue", "orders")


def approx_distinct_customers_by_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order day (relative error ``rsd``)."""
    return (clean.filter(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.approx_count_distinct("customer_email", rsd).cast("double").alias("customers")))


def approx_amount_quantiles_by_day(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per order day
    (rank error about 1/accuracy); each value is one of the day's amounts."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (clean.filter(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("order_day"))
            .agg(q.alias("_q"))
            .select("order_day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# --- queries over a folder of raw tables --------------------------------------------

def _tables(spark: SparkSession, source_dir: str) -> SalesTables:
    return clean_sales(read_sales(spark, source_dir))


def sales_cleaning_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the sales job over ``source_dir``, write its outputs and return the clean sales."""
    out_dir = out_dir or default_output_dir(spark, "sales", source_dir)
    return run_sales_job(read_sales(spark, source_dir), out_dir).clean


def clean_sales_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).clean


def sales_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).missing


def sales_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).refunds


def kpi_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).kpi


def daily_revenue_by_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tables(spark, source_dir).revenue


def daily_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_day(_tables(spark, source_dir).clean)


def hourly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_hour(_tables(spark, source_dir).clean)


def sales_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_row_status(read_sales(spark, source_dir))


def sales_strict_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_quarantine_strict(read_sales(spark, source_dir))


def deduplicated_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    return refunds_deduplicated(read_sales(spark, source_dir))


def reconciled_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    return refund_reconciliation(read_sales(spark, source_dir))


def duplicate_sale_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_duplicate_groups(read_sales(spark, source_dir))


def currency_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_currency_mix(read_sales(spark, source_dir))


def lateness_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_lateness_by_day(read_sales(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_by_revenue(_tables(spark, source_dir).clean)


def distinct_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_day(_tables(spark, source_dir).clean)


def amount_quantiles_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_amount_quantiles_by_day(_tables(spark, source_dir).clean)


def converted_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sales(spark, source_dir)
    return s.select("line_id", amount_expr("amount", "currency").alias("amount"))


def converted_amounts_unsigned(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sales(spark, source_dir)
    return s.select("line_id", amount_expr("amount", "currency", signed=False).alias("amount"),
                    F.lit(EURO).alias("currency"))


def parsed_order_times(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sales(spark, source_dir)
    return s.select("line_id", order_time_expr("order_date").alias("order_date"))


def normalized_sales_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sales(spark, source_dir).select("line_id", "order_id", "customer_email")
    return normalize_sales_keys(s)

