"""Quality rules, and robust outliers among documents of the same language and source.

Each document gets a vector of statistics. For each language and source, a
minimum-covariance-determinant estimate finds the center and covariance of the ordinary
documents: from a first guess, it keeps the ``CORE`` share of documents with the smallest
distances and estimates again from these, ``STEPS`` times. Documents far from the center by
Mahalanobis distance are rejected. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyspark.llm.corpus import WORD, read_documents, settled

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "[#*$%&|<>]"

FEATURES = ["word_length", "symbols", "dup_lines", "repeats"]
# Spread that every statistic has at least, so that one that hardly varies among ordinary
# documents doesn't reject the slightest deviation.
LEAST_SPREAD = {"word_length": 0.15, "symbols": 0.05, "dup_lines": 0.1, "repeats": 0.1}
PRIOR_WORDS = 50  # short documents are drawn towards the ordinary, as if they had more words
CORE = 0.75
STEPS = 4
LEAST_GROUP = 200
MOST_DISTANCE = 8.0


def repeated_words(words: Column) -> Column:
    """Words in windows of ``WINDOW_WORDS`` that occur twice or more in the array ``words``."""
    def covered(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (WINDOW_WORDS - 1))
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + (k - 1)) for k in range(WINDOW_WORDS)]))
        return F.transform(F.array(windows), among)[0]

    def among(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            F.transform(F.array(placed), union)[0])

    def union(placed: Column) -> Column:
        twice = F.filter(placed, lambda p, k: (p["h"] == F.get(placed, k - 1)["h"]) | (p["h"] == F.get(placed, k + 1)["h"]))
        # Windows in text order; each adds the words that the one before doesn't cover.
        return F.aggregate(F.array_sort(F.transform(twice, lambda p: p["i"])),
                           F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n")),
                           lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW_WORDS))).alias("n")),
                           lambda s: s["n"])

    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(F.transform(F.array(words), covered)[0])


def statistics(docs: DataFrame) -> DataFrame:
    """Counts of the words, symbols and repetitions of every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counted = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
        F.transform(F.array(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words")))[0].alias("w"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit("\n")).alias("n_breaks"))
    return counted.select("doc_id", "lang", "source", "w.*", "n_symbols", "n_dup_lines", "n_breaks")


def vectors(counted: DataFrame) -> DataFrame:
    """``counted`` with its ``pool`` and the transformed statistics ``FEATURES``.

    A pool is a language and source. Sources with fewer than ``LEAST_GROUP`` documents in a
    language are pooled by language, and languages that are still too small all together.
    """
    groups = counted.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.sum(F.when(F.col("n") < LEAST_GROUP, F.col("n"))).over(Window.partitionBy("lang"))
    name = lambda *parts: F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    pool = (F.when(F.col("n") >= LEAST_GROUP, name("lang", "source"))
            .when(small >= LEAST_GROUP, name("lang")).otherwise("rest"))
    pools = groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), pool.alias("pool"))
    pooled = counted.join(pools, F.col("lang").eqNullSafe(F.col("of_lang"))
                          & F.col("source").eqNullSafe(F.col("of_source"))).drop("of_lang", "of_source")
    usual = pooled.groupBy("pool").agg((F.sum("word_chars") / F.greatest(F.sum("n_words"), F.lit(1))).alias("usual"))
    weight = F.col("n_words") + PRIOR_WORDS
    return pooled.join(usual, "pool").select(
        *counted.columns, "pool",
        ((F.col("word_chars") - F.col("usual") * F.col("n_words")) / weight).alias("word_length"),
        F.sqrt(F.col("n_symbols") / weight).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_breaks") + 10)).alias("dup_lines"),
        F.sqrt(F.col("n_repeat_words") / weight).alias("repeats"))


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the Mahalanobis distance from the center of their pool.

    ``estimates`` has a ``pool``'s means and covariances. With the covariance's Cholesky factor
    L, the distance is the length of the solution y of L y = x - mean.
    """
    size, factor = range(len(FEATURES)), estimates
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            least = LEAST_SPREAD[FEATURES[i]] ** 2
            factor = factor.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(least))) if i == j
                                       else rest / F.col(f"l_{j}_{j}"))
    found = rows.join(factor, "pool")
    for i in size:
        rest = F.col(FEATURES[i]) - F.col(f"mean_{i}")
        for j in range(i):
            rest -= F.col(f"l_{i}_{j}") * F.col(f"y_{j}")
        found = found.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    return found.select(*rows.columns, F.sqrt(sum((F.col(f"y_{i}") ** 2 for i in size), F.lit(0.0))).alias("distance"))


def core_estimates(rows: DataFrame) -> DataFrame:
    """Means and covariances of each pool's core, settled after each step. Distances and
    statistics are rounded for percentiles, so these are exact counts of few values."""
    size = range(len(FEATURES))
    middle = [F.percentile(F.round(name, 2), F.lit(0.5)).alias(f"mean_{i}") for i, name in enumerate(FEATURES)]
    estimates = settled(rows.groupBy("pool").agg(*middle).select("*", *[
        F.lit(LEAST_SPREAD[FEATURES[i]] ** 2 if i == j else 0.0).alias(f"cov_{i}_{j}") for i in size for j in range(i + 1)]))
    for _ in range(STEPS):
        near = with_distance(rows, estimates).withColumn("rounded", F.round(F.least("distance", F.lit(1000.0)), 2))
        limits = settled(near.groupBy("pool").agg(F.percentile("rounded", F.lit(CORE)).alias("limit")))
        core = near.join(limits, "pool").filter("rounded <= limit")
        estimates = settled(core.groupBy("pool").agg(
            *[F.avg(FEATURES[i]).alias(f"mean_{i}") for i in size],
            *[F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"cov_{i}_{j}") for i in size for j in range(i + 1)]))
    return estimates


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``distance`` and ``kept`` of every row.

    Texts with fewer than ``FEWEST_WORDS`` words, null and empty ones included, and texts with
    more than ``MOST_REPEATED_PERCENT`` of their words in repeated windows fail the fixed rules.
    Only documents that pass them shape the estimates. Null languages and sources count as
    values of their own. Rows are judged one by one, so repeated rows and null ids stay.
    """
    counted = settled(statistics(docs))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = settled(vectors(counted).withColumn("base_failed", failed))
    estimates = core_estimates(rows.filter("not base_failed"))
    passed = with_distance(rows.filter("not base_failed"), estimates)
    return (passed.unionByName(rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
