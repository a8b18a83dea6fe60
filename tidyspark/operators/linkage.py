"""Record linkage: connected groups of records that share a key, and grouping of records
of one person whose contact details differ.

Both are built from joins and grouped aggregates; no step forms all pairs of records in a
group, so a key shared by a very large number of records costs a grouped aggregate (partial
on the map side), not a quadratic pair list.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.operators.joins import large
from tidyspark.session import remove_folder, scratch_folder

# Up to this length a name is looked up by all ways to leave out one letter, longer ones by halves.
SHORT_NAME = 24


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has ``node`` (long); ``edges`` has ``node`` and ``key``: two nodes are linked
    when they share a key. Each key first becomes a star (every node of the key linked to
    the key's smallest node), so no pairs are formed. Returns ``node``, ``component``.
    """
    member = edges.select("node", "key").distinct()
    key_root = member.groupBy("key").agg(F.min("node").alias("root"))
    parent = linked_roots(member.join(large(key_root), "key").select(
        F.col("node").alias("a"), F.col("root").alias("b")))
    return nodes.select("node").join(large(parent), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component"))


def linked_roots(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, of every node but the
    roots themselves. ``pairs`` has undirected links ``a``, ``b``.

    The links are rewritten by alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until they no longer change; each
    step is a grouped minimum per node and a join back on the node, and the rounds needed are
    bounded by the square of the log of the graph size, not by its diameter. At the end every
    node links straight to its component's smallest node.

    Every round's links are written as a Parquet table in a new folder under
    ``spark.checkpoint.dir`` and read back: lineage and plan stay one round long and a lost
    executor costs at most the current round. A round's table is deleted once the next
    round's is written. Two rounds' links are equal if their count and hash sum are.
    """
    spark = pairs.sparkSession
    folder = scratch_folder(spark, "components")
    written: list[str] = []

    def cut(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append(path)
        df = spark.read.schema(df.schema).parquet(path)
        state = df.agg(F.count("hi"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        return df, tuple(state)

    links, state = cut(_ordered(pairs), "start")
    for round_no in itertools.count():
        links, updated = cut(_small_star(_large_star(links)), f"round-{round_no}")
        for old in written[:-1]:
            remove_folder(spark, old)
        del written[:-1]
        if updated == state:
            break
        state = updated
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Undirected links from columns ``a``, ``b``: one row ``hi`` > ``lo`` per link."""
    return (pairs.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its
    neighbours."""
    both = links.select(F.col("hi").alias("x"), F.col("lo").alias("y")).unionByName(
        links.select(F.col("lo").alias("x"), F.col("hi").alias("y")))
    smallest = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    larger = both.filter(F.col("y") > F.col("x"))
    return _ordered(larger.join(large(smallest), "x").select(F.col("y").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and each of its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(large(smallest), "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.unionByName(own))


def with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Add the number of rows of each group (aggregated, then joined back by group)."""
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias(size_col))
    return df.join(large(sizes), group_col)


def name_letters(c: Column | str) -> Column:
    """The letters of a name in lower case, of any script and with their accents."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}]", "")


def one_edit_keys(name: Column) -> Column:
    """Keys of a name, one of which is shared by any name with at most one letter inserted,
    deleted or replaced.

    Such short names are equal after leaving out one letter or none of each. Of long ones either
    the first or the second half is the same, where the shorter name says what a half is.
    """
    size = F.length(name)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)))
    halves = lambda least: F.array(
        F.concat_ws(" ", F.lit("start"), least, F.substring(name, F.lit(1), F.floor(least / 2).cast("int"))),
        F.concat_ws(" ", F.lit("end"), least, F.right(name, F.ceil(least / 2).cast("int"))))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(
        F.when(size <= SHORT_NAME + 1, F.concat(F.array(name), without)).otherwise(none),
        F.when(size > SHORT_NAME, F.concat(halves(size - 1), halves(size))).otherwise(none)))


def similar_names(people: DataFrame, same: str, names: list[str]) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``people`` (``person`` and the given columns, each
    combination once) that are equal in ``same`` and at most one edit apart in each name.

    Only rows that share a key of every name are compared. These are spellings of nearly the same
    names, so they stay few however many people there are.
    """
    keys = reduce(lambda done, name: F.flatten(F.transform(done, lambda k: F.transform(
        one_edit_keys(F.col(name)), lambda n: F.xxhash64(k, n)))), names, F.array(F.xxhash64(same)))
    keyed = people.select("person", F.explode(F.array_distinct(keys)).alias("key"))
    pairs = (keyed.withColumnRenamed("person", "a").join(large(keyed.withColumnRenamed("person", "b")), "key")
             .filter("a < b").select("a", "b").distinct())
    for side in ("a", "b"):
        pairs = pairs.join(large(people.select(
            F.col("person").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in (same, *names)])), side)
    close = [F.levenshtein(f"{name}_a", f"{name}_b", 1) >= 0 for name in names]
    return pairs.filter(reduce(Column.__and__, close, F.col(f"{same}_a") == F.col(f"{same}_b"))).select("a", "b")
