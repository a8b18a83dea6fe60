"""Names that share most of their words, found without comparing all names.

Two names are similar if the words that both have are at least two thirds of the words in either.
How many words they must share follows from their sizes. Only names that have up to three of the
rarest of these in common are compared, so a frequent word or pair of words brings no names together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.operators.joins import large

WORD = r"[\p{L}\p{Nd}]+"


def words_of(name: Column | str) -> Column:
    """The different words of a name, in lower case and in order; none for a null name."""
    found = F.regexp_extract_all(F.lower(name), F.lit(WORD), 0)
    return F.array_sort(F.array_distinct(F.coalesce(found, F.array().cast("array<string>"))))


def subsets(words: Column, count: Column) -> Column:
    """All ways to take ``count`` of ``words``, in their order."""
    grown = F.aggregate(words, F.array(F.array().cast("array<string>")), lambda found, word: F.concat(
        found, F.transform(F.filter(found, lambda part: F.size(part) < count), lambda part: F.array_append(part, word))))
    return F.filter(grown, lambda part: F.size(part) == count)


def names_to_compare(names: DataFrame, same: str) -> DataFrame:
    """Pairs ``a``, ``b`` of the rows of ``names`` that can be similar, for ``similar_word_sets``.

    A name is looked up for each ``other`` size that a similar name can have. Of the words that both
    share, the rarest few come early in both, as only the words that one name has alone can precede them.
    A word's rarity is its number of names with the same ``same``.
    """
    words = names.select("node", same, F.explode("words").alias("word"))
    common = words.groupBy(same, "word").agg(F.count(F.lit(1)).alias("names"))
    rarest = (words.join(large(common), [same, "word"]).groupBy("node", same)
              .agg(F.array_sort(F.collect_list(F.struct("names", "word"))).alias("rarest"))
              .withColumn("size", F.size("rarest")))
    size, other, least = F.col("size"), F.col("other"), F.col("least")
    # Longer names have more subsets, so fewer words are looked up together.
    longest = F.greatest(size, other)
    together = F.least(least, F.when(longest <= 12, 3).when(longest <= 24, 2).otherwise(1))
    early = F.filter(F.slice("rarest", 1, size - least + together), lambda w: w["names"] > 1)
    keyed = (rarest.withColumn("other", F.explode(F.sequence(F.ceil(size * 2 / 3).cast("int"), F.floor(size * 3 / 2).cast("int"))))
             .withColumn("least", F.ceil((size + other) * 2 / 5).cast("int"))
             .filter("least < greatest(size, other)")  # else they are equal, and equal names are one row
             .select("node", same, "size", "other", F.explode(subsets(early["word"], together)).alias("key"))
             .withColumn("key", F.xxhash64("key")))
    short = keyed.filter("size <= other").select(F.col("node").alias("a"), same, "size", "other", "key")
    long = keyed.filter("size >= other").select(
        F.col("node").alias("b"), same, F.col("other").alias("size"), size.alias("other"), "key")
    return (short.join(large(long), [same, "size", "other", "key"]).filter("size < other or a < b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def similar_word_sets(names: DataFrame, same: str) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``names`` that are equal in ``same`` and have similar ``words``.

    ``names`` is a written table with a unique ``node`` and each combination of ``same`` and ``words``
    once.
    """
    pairs = names_to_compare(names, same)
    for name in ("a", "b"):
        pairs = pairs.join(large(names.select(F.col("node").alias(name), F.col("words").alias(f"words_{name}"))), name)
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return pairs.filter(3 * shared >= 2 * (F.size("words_a") + F.size("words_b") - shared)).select("a", "b")
