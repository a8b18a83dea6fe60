"""Bursts: runs of orders of one customer that follow each other within minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.dates import hour_of

TOTAL = "decimal(38,8)"


def joined_runs(runs: DataFrame, keys: list[Column | str], gap: Column) -> DataFrame:
    """``runs`` of a customer joined where one begins at most ``gap`` after the last one ended."""
    order = Window.partitionBy(*keys).orderBy("first_order")
    begins = F.lag("last_order").over(order).isNull() | (F.col("first_order") > F.lag("last_order").over(order) + gap)
    numbered = runs.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.sum("orders").alias("orders"), F.sum("amount").cast(TOTAL).alias("amount")).drop("_run")


def order_bursts(sales: DataFrame, minutes: int = 10) -> DataFrame:
    """Runs of two or more dated ``sales`` of a customer, each at most ``minutes`` after the one before:
    ``customer_email``, ``first_order``, ``last_order``, ``orders`` and ``amount``.

    Runs are found within each hour first, and then joined over the hours. A customer with a great
    share of all sales has one row for each second in the first step, and a few for each hour in
    the second.
    """
    gap = F.make_dt_interval(mins=F.lit(minutes))
    seconds = (sales.filter("order_date is not null").groupBy("customer_email", "order_date")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
               .select("customer_email", hour_of(F.col("order_date")).alias("hour"),
                       F.col("order_date").alias("first_order"), F.col("order_date").alias("last_order"),
                       "orders", "amount"))
    runs = joined_runs(joined_runs(seconds, ["customer_email", "hour"], gap), ["customer_email"], gap)
    return runs.filter("orders > 1").select("customer_email", "first_order", "last_order", "orders", "amount")
