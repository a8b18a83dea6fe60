"""Multinomial naive Bayes over the words of a text column, as Spark aggregates.

Training is two grouped counts (words per label, rows per label). Scoring explodes each
row's distinct words, joins them to the word-label table and sums log-likelihoods per
(row, label). Only labels sharing at least one word with a row are scored; the
contribution of a row's other words is added per label in closed form, so no row is paired
with every label. Rows sharing no word with the training data get the most frequent label.

The three model-wide numbers (vocabulary size, training rows, most frequent label) are
read from one-row aggregates and enter the plans as literals. The word-label table and the
label table are joined without hints: both are aggregates, so adaptive execution knows
their real size when it plans the join and broadcasts them only when they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMOOTHING = 1.0
WORD_RUNS = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Distinct lower-case words of a text (letters and digits)."""
    return F.array_distinct(F.filter(F.split(F.lower(text), WORD_RUNS), lambda w: F.length(w) > 0))


def train(labelled: DataFrame, id_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Word-label log-likelihood table and per-label constants from rows with ``words``
    and ``label``."""
    exploded = labelled.select(*id_cols, "label", F.explode("words").alias("word"))
    word_label = exploded.groupBy("word", "label").agg(F.count(F.lit(1)).alias("n"))
    per_label = exploded.groupBy("label").agg(F.count(F.lit(1)).alias("label_words"))
    docs = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    vocabulary = exploded.agg(F.count_distinct("word")).first()[0]
    all_docs = labelled.count()
    denominator = F.col("label_words") + F.lit(SMOOTHING) * F.lit(vocabulary)
    labels = per_label.join(docs, "label").select(
        "label", "docs",
        F.log(F.lit(SMOOTHING) / denominator).alias("unseen"),
        F.log(F.col("docs") / F.lit(all_docs)).alias("prior"),
        denominator.alias("denominator"),
    )
    model = word_label.join(labels.select("label", "denominator", "unseen"), "label") \
        .select("word", "label",
                (F.log((F.col("n") + SMOOTHING) / F.col("denominator")) - F.col("unseen")).alias("gain"))
    return model, labels.select("label", "docs", "unseen", "prior")


def predict(rows: DataFrame, model: DataFrame, labels: DataFrame, id_cols: list[str]) -> DataFrame:
    """The most likely label of each row of ``rows`` (with ``words``): id_cols, prediction."""
    sized = rows.select(*id_cols, "words", F.size("words").alias("n_words"))
    exploded = sized.select(*id_cols, "n_words", F.explode("words").alias("word"))
    matched = exploded.join(model, "word")
    per_label = matched.groupBy(*id_cols, "n_words", "label").agg(F.sum("gain").alias("gain"))
    scored = per_label.join(labels, "label").select(
        *id_cols, "label",
        (F.col("gain") + F.col("n_words") * F.col("unseen") + F.col("prior")).alias("score"))
    best = scored.groupBy(*id_cols).agg(
        F.max_by("label", F.struct("score", F.col("label"))).alias("prediction"))
    top = labels.orderBy(F.desc("docs"), F.asc("label")).select("label").first()
    fallback = F.lit(top[0] if top else None).cast("string")
    out = rows.select(*id_cols).join(best, id_cols, "left")
    return out.select(*id_cols, F.coalesce("prediction", fallback).alias("prediction"))
