"""Delivered files with a wrong header, read by what their columns hold.

The raw tables teach what the values of each column look like: frequent values, lengths and shapes.
A file's columns are then given the names of its kind, each once, so that all together fit best. A
column is unclear if another arrangement fits nearly as well. Headers play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.functions.text import null_if_token, strip
from tidyspark.plans.deliveries import named_columns, record_values, with_header
from tidyspark.session import default_output_dir
from tidyspark.sources.export_lines import EXPECTED_COLUMNS
from tidyspark.sources.sink import write_table, written
from tidyspark.sources.tables import read_table

TABLES = {"clients": "customer_records", "catalog_fr": "catalog_fr", "catalog_us": "catalog_us", "sales": "sales_feed"}
CLEAR_MARGIN = 5.0  # in log likelihood
SMOOTHING = 0.5
MOST_COLUMNS = max(map(len, EXPECTED_COLUMNS.values()))


def with_features(values: DataFrame) -> DataFrame:
    """``values`` with a row for each ``feature`` of a ``value``, instead of the value: itself, its length, its
    shape (letters as ``a``, digits as ``9``) and its shape without repeats. Null values have none."""
    # Every step is a column of its own, so that it is worked out once for a value.
    shaped = (values.filter("value is not null").withColumn("text", F.lower(strip(F.col("value"))))
              .withColumn("letters", F.regexp_replace("text", r"\p{L}", "a"))
              .withColumn("shape", F.regexp_replace("letters", r"\p{Nd}", "9")))
    told = [F.col("text"), F.least(F.length("text"), F.lit(40)).cast("string"), F.substring("shape", 1, 20),
            F.substring(F.regexp_replace("shape", r"(.)\1+", "$1"), 1, 20)]
    features = F.array(*[F.xxhash64(F.lit(i), t) for i, t in enumerate(told)])
    return shaped.select(*[c for c in values.columns if c != "value"], F.explode(features).alias("feature"))


def looks_of_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """``kind``, ``feature``, ``name`` (the place of a column name in its kind) and ``n``, how many
    values of that column have the feature."""
    values = [table.select(F.lit(kind).alias("kind"), F.posexplode(F.array(*EXPECTED_COLUMNS[kind])).alias("name", "value"))
              for kind, table in tables.items()]
    return (with_features(reduce(DataFrame.unionByName, values)).groupBy("kind", "name", "feature")
            .agg(F.count(F.lit(1)).alias("n")))


def fits(files: DataFrame, looks: DataFrame) -> DataFrame:
    """How well each name fits each column of ``files``: ``file_id``, ``kind`` and ``scores``, the log
    likelihoods by column, then name. ``looks`` is a written table."""
    names = looks.groupBy("kind", "name").agg(F.sum("n").alias("all")).withColumn(
        "unseen", F.log(F.lit(SMOOTHING) / F.col("all")))
    # Names that no value of the tables teaches fit like those with a single value.
    every = reduce(DataFrame.unionByName, [
        looks.sparkSession.range(len(columns)).select(F.lit(kind).alias("kind"), F.col("id").cast("int").alias("name"))
        for kind, columns in EXPECTED_COLUMNS.items()])
    names = every.join(names, ["kind", "name"], "left").select(
        "kind", "name", F.coalesce("unseen", F.lit(float(np.log(SMOOTHING)))).alias("unseen"))
    gain = [F.sum(F.when(F.col("name") == i, F.log1p(F.col("n") / SMOOTHING))) for i in range(MOST_COLUMNS)]
    gains = looks.filter("n > 1").groupBy("kind", "feature").agg(F.array(*gain).alias("gains"))

    values = F.transform("values", null_if_token)
    found = (with_features(record_values(files).select("file_id", "kind", F.posexplode(values).alias("column", "value")))
             .groupBy("file_id", "kind", "column", "feature").agg(F.count(F.lit(1)).alias("n")))
    totals = found.join(gains, ["kind", "feature"], "left").groupBy("file_id", "column").agg(
        F.sum("n").alias("size"), F.array(*[F.sum(F.col("n") * F.col("gains")[i]) for i in range(MOST_COLUMNS)]).alias("gains"))
    columns = files.select("file_id", "kind", F.explode(F.sequence(F.lit(0), F.size("header") - 1)).alias("column"))
    score = F.coalesce("size", F.lit(0)) * F.col("unseen") + F.coalesce(F.get("gains", F.col("name")), F.lit(0.0))
    return (columns.join(names, "kind").join(totals, ["file_id", "column"], "left").groupBy("file_id", "kind")
            .agg(F.array_sort(F.collect_list(F.struct("column", "name", score.alias("score")))).alias("fits"))
            .select("file_id", "kind", F.col("fits.score").alias("scores")))


@lru_cache
def arrangements(size: int) -> np.ndarray:
    return np.array(list(permutations(range(size))))


def best_names(scores: np.ndarray) -> list[int | None]:
    """The name of each column in the arrangement that fits best, None where one with another name for
    that column fits nearly as well. There are at most seven columns."""
    size = int(len(scores) ** 0.5)
    ways = arrangements(size)
    totals = np.reshape(scores, (size, size))[np.arange(size), ways].sum(1)
    best = ways[totals.argmax()]
    others = [totals[ways[:, column] != name].max(initial=-np.inf) for column, name in enumerate(best)]
    return [int(name) if totals.max() - other >= CLEAR_MARGIN else None for name, other in zip(best, others)]


def recognised_columns(files: DataFrame, looks: DataFrame) -> DataFrame:
    """``files`` with ``names``, the recognised name of each column or null. Files of an unknown kind or
    with another number of columns than their kind has are left out."""
    width = F.create_map(*[F.lit(x) for kind, columns in EXPECTED_COLUMNS.items() for x in (kind, len(columns))])
    sized = with_header(files).filter(F.size("header") == F.try_element_at(width, F.col("kind")))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = [[None if n is None else EXPECTED_COLUMNS[kind][n] for n in best_names(scores)]
                     for kind, scores in zip(batch["kind"], batch["scores"])]
            yield pd.DataFrame({"file_id": batch["file_id"], "names": names})

    chosen = fits(sized, looks).mapInPandas(choose, "file_id long, names array<string>")
    return sized.join(chosen, "file_id")


def repair_files(files: DataFrame, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """One row for each column of ``files``: ``file_id``, ``position``, ``header`` and ``column_name``.

    Writes under ``out_dir`` the records of rejected files whose columns are all clear, one table for
    each kind, and ``accuracy``, the share of columns of accepted files that got their header's name.
    """
    # Whole files can lie in one block of their table, which a single task would have to cut into records.
    files = written(files.select("file_id", "file_name", "content").repartition("file_id"), f"{out_dir}/delivered_files")
    looks = written(looks_of_columns(tables), f"{out_dir}/looks_of_columns")
    recognised = recognised_columns(files, looks)
    columns = written(recognised.select("file_id", "rejected", F.posexplode(F.arrays_zip("header", "names")).alias("position", "of"))
                      .select("file_id", "position", "of.header", F.col("of.names").alias("column_name"), "rejected"),
                      f"{out_dir}/columns")
    names = (columns.filter("rejected").groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "column_name"))).alias("named"),
        F.count_if(F.col("column_name").isNull()).alias("unclear")).filter("unclear = 0")
        .select("file_id", F.col("named.column_name").alias("header")))
    repaired = with_header(files).drop("header").join(names, "file_id")
    for kind, expected in EXPECTED_COLUMNS.items():
        write_table(named_columns(record_values(repaired.filter(F.col("kind") == kind)), expected), f"{out_dir}/repaired/{kind}")
    right = F.coalesce(F.col("column_name") == F.col("header"), F.lit(False))
    write_table(columns.filter("not rejected").agg(
        F.count(F.lit(1)).alias("columns"), F.count_if(right).alias("right"),
        F.try_divide(F.count_if(right).cast("double"), F.count(F.lit(1))).alias("share")), f"{out_dir}/accuracy")
    return columns.select("file_id", "position", "header", "column_name")


def rejected_files_repair(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    tables = {kind: read_table(spark, source_dir, table) for kind, table in TABLES.items()}
    return repair_files(read_table(spark, source_dir, "delivered_files", raw=True), tables,
                        out_dir or default_output_dir(spark, "file_repairs", source_dir))
