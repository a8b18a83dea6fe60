"""Category suggestion for catalog rows the mapping leaves without a category.

Rows whose raw category equals a mapping key exactly are labelled with its official
category; a naive Bayes model over the words of the product name learns from them (a
product's category follows its kind of product). A fifth of the labelled rows, chosen by
a hash of (source, row_no), is held out to measure accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.operators.classify import predict, train, words
from tidyspark.session import default_output_dir
from tidyspark.sources.sink import write_table, written
from tidyspark.sources.tables import read_catalogs, read_category_map

ROW_ID = ["source", "row_no"]
HOLDOUT_BUCKETS = 5


def labelled_rows(catalogs: DataFrame, mapping: DataFrame) -> DataFrame:
    """All catalog rows with ``words`` (of name) and ``label`` (null when unmapped)."""
    first_target = (mapping.filter(F.col("source_category").isNotNull())
                    .groupBy("source_category")
                    .agg(F.min_by("target_category", "map_seq").alias("label")))
    joined = catalogs.join(first_target,
                           catalogs["category"] == first_target["source_category"], "left")
    return joined.select(*ROW_ID, words(F.coalesce(F.col("name"), F.lit(""))).alias("words"),
                         "label",
                         (F.pmod(F.xxhash64(*ROW_ID), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"))


def suggest(rows: DataFrame) -> DataFrame:
    """source, row_no, suggested_category for rows with a null or unmapped category,
    from a model trained on every labelled row. ``rows`` are written ``labelled_rows``."""
    model, labels = train(rows.filter(F.col("label").isNotNull()), ROW_ID)
    todo = rows.filter(F.col("label").isNull())
    return predict(todo, model, labels, ROW_ID).withColumnRenamed("prediction", "suggested_category")


def holdout_accuracy(rows: DataFrame) -> DataFrame:
    """Train on four fifths of the labelled rows; one row: held_out_rows, correct,
    accuracy on the held-out fifth. ``rows`` are written ``labelled_rows``."""
    rows = rows.filter(F.col("label").isNotNull())
    model, labels = train(rows.filter(~F.col("held_out")), ROW_ID)
    test = rows.filter("held_out")
    predicted = predict(test, model, labels, ROW_ID).join(test.select(*ROW_ID, "label"), ROW_ID)
    return predicted.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("held_out_rows")))


def written_words(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """The labelled rows as written under ``out_dir``: training reads them several times."""
    return written(labelled_rows(read_catalogs(spark, source_dir), read_category_map(spark, source_dir)),
                   f"{out_dir}/catalog_words")


def category_suggestion(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Suggest categories, and write their accuracy on held-out rows beside them."""
    out_dir = out_dir or default_output_dir(spark, "category_suggestion", source_dir)
    rows = written_words(spark, source_dir, out_dir)
    write_table(holdout_accuracy(rows), f"{out_dir}/accuracy")
    return written(suggest(rows), f"{out_dir}/suggestions")


def category_suggestion_accuracy(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or default_output_dir(spark, "category_accuracy", source_dir)
    return holdout_accuracy(written_words(spark, source_dir, out_dir))
