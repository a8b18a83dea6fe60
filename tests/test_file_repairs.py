"""Columns of delivered files recognised by their values."""

import numpy as np
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from tidyspark.plans.deliveries import record_values, with_header
from tidyspark.plans.file_repairs import TABLES, best_names, looks_of_columns, repair_files
from tidyspark.sources.tables import read_table


def test_files_are_read_by_their_values(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    tables = {kind: read_table(spark, source, table) for kind, table in TABLES.items()}
    files = read_table(spark, source, "delivered_files", raw=True)
    columns = repair_files(files, tables, f"{tmp_path}/given")
    named = {(r.file_id, r.position): r.column_name for r in columns.collect()}
    assert spark.read.parquet(f"{tmp_path}/given/accuracy").first().share >= 0.95

    # Records of rejected files that could be named, and only those, are written.
    rejected = with_header(files).filter("rejected")
    clear = {f for f, _ in named} - {f for (f, _), name in named.items() if name is None}
    expected = record_values(rejected).filter(F.col("file_id").isin(clear)).groupBy("file_id").count()
    repaired = [spark.read.parquet(f"{tmp_path}/given/repaired/{kind}").select("file_id") for kind in TABLES]
    counts = repaired[0].union(repaired[1]).union(repaired[2]).union(repaired[3]).groupBy("file_id").count()
    assert sorted(rows_of_spark(counts)) == sorted(rows_of_spark(expected)) != []

    # Other headers, made up, change nothing in the names.
    other = files.withColumn("content", F.concat(
        F.regexp_replace(F.regexp_extract("content", r"^[^\r\n]*", 0), "[a-zA-Z_]+", "x"),
        F.regexp_extract("content", r"(?s)^[^\r\n]*(.*)$", 1)))
    again = repair_files(other, tables, f"{tmp_path}/other")
    assert {(r.file_id, r.position): r.column_name for r in again.collect()} == named


def test_each_value_is_looked_at_once(spark, data_root):
    looks = looks_of_columns({kind: read_table(spark, f"{data_root}/odd", table) for kind, table in TABLES.items()})
    # The pattern that finds letters stands once in the plan of each table, not once for each use of a shape.
    assert looks._jdf.queryExecution().optimizedPlan().toString().count(r"\p{L}") <= len(TABLES)


def test_columns_that_fit_two_names_stay_unclear():
    # Scores by column, then name: the last two columns could change places.
    sure = np.array([[0.0, -50, -50], [-50, 0, -2], [-50, -1, 0]])
    assert best_names(sure.ravel()) == [0, None, None]
    assert best_names(np.array([[0.0, -50, -50], [-50, 0, -50], [0, 0, 0]]).ravel()) == [0, 1, 2]
