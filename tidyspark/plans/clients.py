"""The client job: standardise e-mails, countries, phones and birth dates, quarantine
incomplete records, keep the first record per e-mail and report quality figures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidyspark.functions.text import strip
from tidyspark.operators.quality import any_null, keep_first
from tidyspark.operators.standardize import (
    COUNTRY_ALIASES,
    birth_date_expr,
    country_expr,
    email_expr,
    phone_expr,
    phone_international_expr,
)
from tidyspark.session import default_output_dir
from tidyspark.sources.sink import read_output, write_split, write_table
from tidyspark.sources.tables import CLIENT_COLUMNS, read_clients

CLIENT_KEY = "email"


@dataclass
class ClientTables:
    clean: DataFrame
    missing: DataFrame
    kpi: DataFrame
    rows: DataFrame  # all records, standardised


def standardize_clients(clients: DataFrame) -> DataFrame:
    """Standardised email, pays, telephone and naissance; id, nom and prenom stay raw.
    Adds ``_missing``: a required value is null after standardisation."""
    return clients.withColumns({
        "email": email_expr("email"),
        "pays": country_expr("pays"),
        "telephone": phone_expr("telephone"),
        "naissance": birth_date_expr("naissance"),
    }).withColumn("_missing", any_null(CLIENT_COLUMNS))


def standardize_clients_strict(clients: DataFrame) -> DataFrame:
    """As ``standardize_clients``, with phone numbers in one international form, countries
    without outer white space, and the given e-mail as ``_raw_email``."""
    country = strip("pays")
    return clients.withColumns({
        "_raw_email": F.col("email"),
        "email": email_expr("email"),
        "pays": country_expr(F.when(country != "", country), COUNTRY_ALIASES | {"ch": "Suisse"}),
        "telephone": phone_international_expr("telephone"),
        "naissance": birth_date_expr("naissance"),
    }).withColumn("_missing", any_null(CLIENT_COLUMNS))


def clients_kpi(std: DataFrame) -> DataFrame:
    """One row of client figures from the standardised records.

    rows_after is the number of distinct e-mails among complete records, which is exactly
    the number of kept records; Spark computes it with a partially aggregated distinct, so
    no deduplicated table is needed and a shared e-mail never lands whole in one task.
    """
    agg = std.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(F.when(~F.col("_missing"), F.col(CLIENT_KEY))).alias("rows_after"),
        F.count_if(F.col("_missing")).alias("missing_rows"),
    )
    return agg.select(
        "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"),
        "missing_rows",
        F.lit(0).cast("bigint").alias("invalid_emails"),
        F.when(F.col("rows_after") > 0, F.lit(0.0)).alias("pct_invalid_emails"),
    )


def clients_kpi_strict(std: DataFrame) -> DataFrame:
    """Client figures with real duplicates only and invalid e-mails counted among all input
    records: ``_raw_email`` is present but isn't shaped like an address."""
    agg = std.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(F.when(~F.col("_missing"), F.col(CLIENT_KEY))).alias("rows_after"),
        F.count_if(F.col("_missing")).alias("missing_rows"),
        F.count_if(F.col("_raw_email").isNotNull() & F.col("email").isNull()).alias("invalid_emails"),
    )
    pct = F.round(F.col("invalid_emails").cast("decimal(20,0)") * 100
                  / F.col("rows_before").cast("decimal(20,0)"), 2).cast("double")
    return agg.select(
        "rows_before", "rows_after",
        (F.col("rows_before") - F.col("missing_rows") - F.col("rows_after")).alias("duplicates_removed"),
        "missing_rows", "invalid_emails",
        F.when(F.col("rows_before") > 0, pct).alias("pct_invalid_emails"),
    )


def clean_clients(clients: DataFrame, seq: tuple[str, ...] = ("rec_id",)) -> ClientTables:
    """All outputs of the client job. ``seq`` names the columns giving record order."""
    return client_outputs(standardize_clients(clients), seq)


def client_outputs(std: DataFrame, seq: tuple[str, ...] = ("rec_id",), split: bool = False) -> ClientTables:
    """The client job's outputs from standardised records (with ``_missing``). If these are a table
    ``split`` by completeness, the clean clients read only the complete part of it."""
    complete = ~F.col("_missing")
    first = (keep_first(std.filter(complete), [CLIENT_KEY], list(seq)) if split
             else keep_first(std, [CLIENT_KEY], list(seq), where=complete))
    clean = first.select(*CLIENT_COLUMNS)
    missing = std.filter("_missing").select(*seq, *CLIENT_COLUMNS)
    return ClientTables(clean=clean, missing=missing, kpi=clients_kpi(std), rows=std)


def run_clients_job(clients: DataFrame, out_dir: str, fmt: str = "parquet",
                    seq: tuple[str, ...] = ("rec_id",)) -> ClientTables:
    """Write clients_clean, clients_missing and kpi_clients under ``out_dir``.

    Records are standardised once into ``clients_standardized`` (always Parquet) and the
    three outputs are derived from it."""
    spark = clients.sparkSession
    std = write_split(standardize_clients(clients), f"{out_dir}/clients_standardized")
    t = client_outputs(std, seq, split=True)
    names = {"clean": "clients_clean", "missing": "clients_missing", "kpi": "kpi_clients"}
    out = {}
    for attr, name in names.items():
        df = getattr(t, attr)
        write_table(df, f"{out_dir}/{name}", fmt)
        out[attr] = read_output(spark, f"{out_dir}/{name}", df.schema, fmt)
    return ClientTables(**out, rows=std)


def quarantine_reasons(clients: DataFrame) -> DataFrame:
    """For each quarantined record, the required columns that were null or failed, in
    column order."""
    std = standardize_clients(clients).filter("_missing")
    failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CLIENT_COLUMNS]))
    return std.select("rec_id", failed.alias("failed"))


def duplicate_groups(clients: DataFrame) -> DataFrame:
    """E-mails shared by two or more complete records: record count, kept record and the
    number of distinct raw ids. Partially aggregated, so a shared placeholder address is
    combined per task before the shuffle."""
    complete = standardize_clients(clients).filter(~F.col("_missing"))
    return (complete.groupBy(CLIENT_KEY)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("rec_id").alias("kept_rec_id"),
                 F.count_distinct("id").alias("distinct_ids"))
            .filter(F.col("records") >= 2))


CLIENT_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in CLIENT_COLUMNS])


def write_clients_csv(clean: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the clean clients as headed UTF-8 CSV (all text, birth dates
    as yyyy-MM-dd, outer spaces kept, null as an empty field) and return the folder read
    back as CSV. An empty string would read back as null; the clean table has none, as
    the empty string is a null token."""
    text = clean.select(*[
        (F.date_format(c, "yyyy-MM-dd") if c == "naissance" else F.col(c).cast("string")).alias(c)
        for c in CLIENT_COLUMNS
    ])
    write_table(text, path, "csv")
    return read_output(clean.sparkSession, path, CLIENT_TEXT_SCHEMA, "csv")


# --- queries over a folder of raw tables --------------------------------------------

def clients_cleaning_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the client job over ``source_dir``, write its outputs, return the clean table."""
    out_dir = out_dir or default_output_dir(spark, "clients", source_dir)
    return run_clients_job(read_clients(spark, source_dir), out_dir).clean


def clean_clients_csv_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean client table as CSV and return it read back."""
    out_dir = out_dir or default_output_dir(spark, "clients_csv", source_dir)
    clean = clean_clients(read_clients(spark, source_dir)).clean
    return write_clients_csv(clean, f"{out_dir}/clients_clean_csv")


def clients_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_clients(read_clients(spark, source_dir)).missing


def kpi_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_clients(read_clients(spark, source_dir)).kpi


def kpi_clients_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    clients = read_clients(spark, source_dir)
    return clients_kpi_strict(standardize_clients(clients.withColumn("_raw_email", F.col("email"))))


def clients_quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_reasons(read_clients(spark, source_dir))


def client_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_groups(read_clients(spark, source_dir))


def standardized_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_clients(spark, source_dir).select("rec_id", email_expr("email").alias("email"))


def standardized_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_clients(spark, source_dir).select("rec_id", country_expr("pays").alias("pays"))


def standardized_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_clients(spark, source_dir).select(
        "rec_id", phone_expr("telephone").alias("telephone"))


def international_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_clients(spark, source_dir).select(
        "rec_id", phone_international_expr("telephone").alias("telephone"))


def standardized_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_clients(spark, source_dir).select(
        "rec_id", birth_date_expr("naissance").alias("naissance"))
