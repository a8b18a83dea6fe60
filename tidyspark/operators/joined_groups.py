"""When groups of linked nodes join: connected components for every moment at once.

Nodes and links appear in the course of time. At any moment the nodes linked so far form groups,
and each group is known by its oldest node. A node thus stands for a group from its own
appearance until the group joins one with an older node. ``joining_times`` finds that time for
all nodes in one pass over all links, instead of one search for components per moment.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.operators.joins import large
from tidyspark.session import remove_folder, scratch_folder


def joining_times(links: DataFrame) -> DataFrame:
    """At most one row ``young``, ``time``, ``old`` for each node: when its group joined an older
    one, and a node of that group. Nodes without a row still stand for a group.

    ``links`` has ``young``, ``time`` and ``old``: two nodes, ``old`` before ``young`` in their
    order, and the time from which they are linked. A node with several older ones keeps the
    earliest link. At the time of any other link, both older nodes are in one group, so that link
    moves to these two. Once every node has one link, no path to an older node avoids it, so its
    time is the one wanted. Links also skip nodes whose group had joined another by then, which
    keeps the number of rounds low for long chains.

    Every round is a grouped minimum and two joins, written as a table under the checkpoint folder.
    """
    spark = links.sparkSession
    folder = scratch_folder(spark, "joining-times")
    for round_no in itertools.count():
        path = f"{folder}/round-{round_no}"
        earliest = links.filter("old < young").groupBy("young", "old").agg(F.min("time").alias("time"))
        earliest.write.parquet(path)
        if round_no:
            remove_folder(spark, f"{folder}/round-{round_no - 1}")
        links = spark.read.schema(earliest.schema).parquet(path).select("young", "time", "old")
        first = links.groupBy("young").agg(F.min(F.struct("time", "old")).alias("first"), F.count(F.lit(1)).alias("n"))
        if first.filter("n > 1").isEmpty():
            return links
        links = _moved(links, first.select("young", "first"))


def _moved(links: DataFrame, first: DataFrame) -> DataFrame:
    """The links after one round; they join the same groups at the same times."""
    next_first = first.select(F.col("young").alias("old"), F.col("first").alias("next"))
    ahead = links.join(large(next_first), "old", "left").select("young", "time", "old", F.when(
        F.col("next.time") <= F.col("time"), F.col("next.old")).otherwise(F.col("old")).alias("to"))
    both = ahead.join(large(first), "young")
    kept = (F.col("old") == F.col("first.old")) & (F.col("time") == F.col("first.time"))
    other = F.when(kept, F.col("young")).otherwise(F.col("first.old"))
    return both.select(F.greatest(other, "to").alias("young"), "time", F.least(other, "to").alias("old"))
