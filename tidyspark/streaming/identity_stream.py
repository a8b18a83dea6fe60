"""Persons behind the client records, kept current as records arrive.

Every batch of records writes its own folders, so a batch that is replayed after a failure
replaces what it had written:

* ``records``: each record with the person it belonged to when it arrived;
* ``contacts``: e-mails and phone numbers not seen before, with their person;
* ``joined``: persons that turned out to be another one, with the person they are now;
* ``changes``: how many persons appeared and how many were joined, by day.

A person is named by the first of their records. A batch reads the contacts and the persons
joined so far but no earlier record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyspark.functions.text import null_if_token
from tidyspark.operators.joined_groups import joining_times
from tidyspark.operators.linkage import linked_roots
from tidyspark.plans.linkage import contact_keys
from tidyspark.session import durable_root, finished_tables, input_tag
from tidyspark.sources.tables import CLIENT_COLUMNS
from tidyspark.streaming.clients_stream import CLIENTS_FILE
from tidyspark.streaming.incremental import file_stream, run_stream

# A record's place in time; persons are named by that of their first record.
RECORD = "struct<day:date,rec_id:bigint>"
RECORDS = f"node {RECORD}, person {RECORD}"
CONTACTS = f"key string, person {RECORD}"
JOINED = f"node {RECORD}, person {RECORD}"
CHANGES = "appeared date, joined date, n bigint"


class PersonTables:
    """The tables of a stream of client records, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self, name: str, schema: str, before: int | None = None, last: bool = False) -> DataFrame:
        """What all batches wrote to the table ``name``, or those before one, or only the last of them."""
        batches = sorted(int(folder.rpartition("=")[2]) for folder in finished_tables(self.spark, f"{self.root}/{name}"))
        paths = [f"{self.root}/{name}/batch_id={n}" for n in batches if before is None or n < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths[-1:] if last else paths)

    def write(self, df: DataFrame, name: str, schema: str, batch_id: int) -> DataFrame:
        path = f"{self.root}/{name}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of records."""
        records = batch.withColumns({c: null_if_token(F.col(c)) for c in CLIENT_COLUMNS})
        node = F.struct(F.to_date("exported_at").alias("day"), F.col("rec_id").cast("long").alias("rec_id"))
        keyed = contact_keys(records.withColumn("node", node)).persist()
        joined = self.read("joined", JOINED, batch_id, last=True)
        known = current_persons(self.read("contacts", CONTACTS, batch_id), joined)
        named = keyed.select("node", F.explode("keys").alias("key"))

        # Every record, and the person known by a contact, is linked to the first of its contact.
        places = named.unionByName(known.join(named.select("key").distinct(), "key", "left_semi")
                                   .select(F.col("person").alias("node"), "key"))
        firsts = places.groupBy("key").agg(F.min("node").alias("old"))
        times = joining_times(places.join(firsts, "key").select(
            F.col("node").alias("young"), F.col("node.day").alias("time"), "old"))
        roots = linked_roots(times.select(F.col("young").alias("a"), F.col("old").alias("b"))).select(
            "node", F.col("root").alias("person"))

        placed = self.write(keyed.select("node").join(roots, "node", "left").select(
            "node", F.coalesce("person", "node").alias("person")), "records", RECORDS, batch_id)
        new = firsts.join(known, "key", "left_anti").select("key", F.col("old").alias("person"))
        self.write(current_persons(new, roots), "contacts", CONTACTS, batch_id)
        earlier = roots.join(placed, "node", "left_anti")
        self.write(current_persons(joined, roots).unionByName(earlier), "joined", JOINED, batch_id)
        changes = placed.select(F.col("node.day").alias("appeared"), F.lit(None).cast("date").alias("joined")).unionByName(
            times.select(F.col("young.day").alias("appeared"), F.col("time").alias("joined")))
        self.write(changes.groupBy("appeared", "joined").agg(F.count(F.lit(1)).alias("n")), "changes", CHANGES, batch_id)
        keyed.unpersist()

    def persons(self) -> DataFrame:
        """``rec_id`` of every record and ``person``, the rec_id of the first record of its person."""
        placed = current_persons(self.read("records", RECORDS), self.read("joined", JOINED, last=True))
        return placed.select("node.rec_id", F.col("person.rec_id").alias("person"))

    def growth(self) -> DataFrame:
        """For each day with records: how many there were, and the known, new and merged persons."""
        changes = self.read("changes", CHANGES)
        count = lambda condition: F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))
        days = changes.groupBy(F.coalesce("joined", "appeared").alias("export_day")).agg(
            count("joined is null").alias("records"),
            (count("joined is null") - count("joined = appeared")).alias("new_persons"),
            count("joined > appeared").alias("merged_persons"))
        so_far = Window.orderBy("export_day")  # one row a day
        return days.select("export_day", "records", F.sum(F.col("new_persons") - F.col("merged_persons")).over(so_far)
                           .alias("persons"), "new_persons", "merged_persons")


def current_persons(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with each ``person`` replaced by the one it has been joined to."""
    now = joined.select(F.col("node").alias("_before"), F.col("person").alias("_now"))
    return rows.join(now, F.col("person") == F.col("_before"), "left").select(
        *[F.coalesce("_now", "person").alias(c) if c == "person" else c for c in rows.columns])


def follow_persons(stream: DataFrame, root: str) -> PersonTables:
    """Take in what ``stream`` has to offer, after what earlier runs with the same ``root`` took in.

    Records must arrive in the order of their export days, in batches of any size. Those of a day
    may be spread over several batches.
    """
    tables = PersonTables(stream.sparkSession, f"{root}/persons")
    run_stream(stream, tables.add, f"{root}/checkpoint")
    return tables


def client_identity_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known, new and merged persons per day from the client records read as a stream."""
    schema = spark.read.parquet(f"{source_dir}/{CLIENTS_FILE}").schema
    root = f"{durable_root(spark)}/tidyspark-stream-state/client_persons-{input_tag(source_dir)}"
    return follow_persons(file_stream(spark, source_dir, schema, CLIENTS_FILE), root).growth()
