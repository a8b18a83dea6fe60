"""The client job applied to batches of client records arriving in export order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.functions.text import null_if_token
from tidyspark.plans.clients import standardize_clients
from tidyspark.session import durable_root, input_tag
from tidyspark.sources.tables import CLIENT_COLUMNS
from tidyspark.streaming.incremental import IncrementalTable, file_stream, run_stream

CLIENTS_FILE = "customer_records.parquet"


def clients_table(root: str) -> IncrementalTable:
    return IncrementalTable(root=root, keys=["email"], order_by=["rec_id"], columns=CLIENT_COLUMNS)


def handle_clients_batch(table: IncrementalTable):
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = batch.withColumns({c: null_if_token(F.col(c)) for c in CLIENT_COLUMNS})
        std = standardize_clients(records).persist()  # parsed once for both outputs
        table.write_batch(
            kept=std.filter(~F.col("_missing")),
            sides={"clients_missing": std.filter("_missing").select("rec_id", *CLIENT_COLUMNS)},
            batch_id=batch_id,
        )
        std.unpersist()
    return handle


def log_schema(spark: SparkSession):
    return spark.createDataFrame(
        [], "rec_id bigint, id string, nom string, prenom string, email string, telephone string, "
            "pays string, naissance date").schema


def upsert_clients_from(stream: DataFrame, root: str) -> DataFrame:
    table = clients_table(f"{root}/table")
    run_stream(stream, handle_clients_batch(table), f"{root}/checkpoint")
    table.merge(stream.sparkSession, log_schema(stream.sparkSession))
    return table.current(stream.sparkSession, log_schema(stream.sparkSession))


def clients_incremental_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the client records of ``source_dir`` through the incremental job; the
    returned table equals the batch job's clean clients."""
    schema = spark.read.parquet(f"{source_dir}/{CLIENTS_FILE}").schema
    stream = file_stream(spark, source_dir, schema, CLIENTS_FILE)
    root = f"{durable_root(spark)}/tidyspark-stream-state/clients_upsert-{input_tag(source_dir)}"
    return upsert_clients_from(stream, root)
