"""Mixing the sources of a corpus to target weights.

Sources share the size of the corpus by weight, but none may be repeated more than
``max_repeats`` times. Each source is dealt into shards of bounded size, and the equal-sized
blocks of a shard are apportioned among its sources by highest quotients (Sainte-Laguë): a
source's target there divided by 1, 3, 5 and so on. A source's quota of blocks is then filled
from its documents in a seeded order. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyspark.llm.corpus import WORD, read_documents, settled, unused_name
from tidyspark.session import scratch_folder

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_WORDS = 2_000_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the ``source`` and ``size`` of documents.

    Sources in code point order, null last, take the weights in turn. Targets share the total
    size by weight; a target stops at ``max_repeats`` times its source's size, and what is
    above goes to the other sources by weight. Sorted by how soon they reach that limit, the
    sources at their limit come first, so one running sum finds where sharing begins. There is
    one row for each source in these windows.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = max_repeats * F.col("source_size")
    shared = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
              .withColumn("full_at", limit / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum(limit).over(earlier), F.lit(0)))
                          / F.sum("weight").over(later))
              # The first source that doesn't reach its limit sets the level for all.
              .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                                           ignorenulls=True).over(everything)))
    return shared.select("source", "source_size", F.least(
        limit.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def shard_quotas(parts: DataFrame, block_words: int) -> DataFrame:
    """Blocks that each source gets in each shard: ``shard``, ``source``, ``quota``.

    ``parts`` has one row for each ``shard`` and ``source`` with ``votes``, the words that the
    target asks of it there. A shard has as many blocks as its votes fill. A source with v of
    all V votes wins at most v / V * (blocks + sources / 2) + 1/2 blocks, so only that many of
    its quotients are ranked.
    """
    shard = Window.partitionBy("shard")
    most = F.floor(F.col("votes") / F.col("all_votes") * (F.col("blocks") + F.col("rivals") / 2) + 1)
    quotients = (parts.filter("votes > 0")
                 .select("shard", "source", "votes", F.sum("votes").over(shard).alias("all_votes"),
                         F.count(F.lit(1)).over(shard).alias("rivals"))
                 .withColumn("blocks", F.ceil(F.col("all_votes") / block_words))
                 .withColumn("seat", F.explode(F.sequence(F.lit(0).cast("long"), most)))
                 .withColumn("quotient", F.col("votes") / (2 * F.col("seat") + 1)))
    place = F.row_number().over(shard.orderBy(F.desc("quotient"), F.asc_nulls_last("source")))
    return (quotients.withColumn("place", place).filter(F.col("place") <= F.col("blocks"))
            .groupBy("shard", "source").agg(F.count(F.lit(1)).alias("quota")))


def mix(docs: DataFrame, seed: int = 7, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, keys: tuple[str, ...] = ()) -> DataFrame:
    """How much the mix takes of every row of ``docs``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``, in words and with repeats counted.

    A null text has no words, and a document without words is never taken. Null is a source of
    its own. Rows with the same or no ``doc_id`` count one by one. The document at the end of a
    quota may be taken in part. Equal input and seed give an equal mix. The columns ``keys`` of
    ``docs``, which tell its rows apart, come along.
    """
    sizes = settled(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"), *keys))
    targets = source_targets(sizes, weights, max_repeats)
    # A source is dealt over one shard for each ``shard_words`` of its size, from a shard of
    # its own choice on, so shards are of similar size whatever the number of sources.
    shards = F.ceil((F.sum("source_size").over(Window.partitionBy()) + 1) / shard_words)
    placed = targets.select(F.col("source").alias("of"), "source_size", "target", shards.alias("shards"))
    part = F.pmod("place", F.ceil((F.col("source_size") + 1) / shard_words))
    dealt = sizes.join(placed, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.xxhash64("source") + part, "shards")).drop("of", "shards")
    parts = (dealt.groupBy("shard", "source").agg(
        F.sum("size").alias("part_size"), F.first("source_size").alias("whole"), F.first("target").alias("asked"))
        # A source without words has a target of nothing.
        .withColumn("votes", F.coalesce(F.col("asked") * F.col("part_size") / F.nullif("whole", F.lit(0)), F.lit(0.0))))
    quotas = shard_quotas(parts, block_words).select(
        F.col("shard").alias("in_shard"), F.col("source").alias("of"), "quota")

    own = Window.partitionBy("shard", "source")
    before = own.orderBy("place", "doc_id", "size", *keys).rowsBetween(Window.unboundedPreceding, -1)
    part_size = F.nullif(F.sum("size").over(own), F.lit(0))
    budget = F.least(F.col("quota") * block_words, max_repeats * F.col("part_size"))
    rest = F.col("budget") % F.col("part_size") - F.col("start")
    taken = (F.floor(F.col("budget") / F.col("part_size")) * F.col("size")
             + F.greatest(F.lit(0), F.least(rest, F.col("size"))))
    return (dealt.join(quotas, F.col("shard").eqNullSafe(F.col("in_shard"))
                       & F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .withColumn("part_size", part_size).withColumn("budget", budget)
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce(taken, F.lit(0))).otherwise(0).cast("long").alias("taken"), *keys))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: what each gives to a corpus whose sources weigh 1, 2, 3."""
    return mix(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as the words taken make up its
    text, rounded to whole documents. The columns of ``docs`` stay as they are. Rows are told
    apart by a number that is written with them, so rows with the same or no ``doc_id`` each get
    their own share."""
    spark, copies, key = docs.sparkSession, unused_name(docs, "copies"), unused_name(docs, "row_number")
    path = scratch_folder(spark, "mixed-rows")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    times = (mix(rows, keys=(key,), **settings).filter("taken > 0")
             .select(key, F.round(F.col("taken") / F.col("size")).cast("int").alias(copies)).filter(F.col(copies) > 0))
    return (rows.join(times, key).withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies))))
            .select(*docs.columns))
