"""Versions valid at a time, bursts, ranks and period figures against plain Python."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from tidyspark.operators.bursts import order_bursts
from tidyspark.operators.ranks import cut_values

START = dt.datetime(2025, 1, 1)


def latest_valid(versions, key, time):
    """The number of the version valid at ``time``, looking at all of them."""
    valid = [(start, number) for k, start, end, number in versions
             if k == key and start <= time and (end is None or time < end)]
    return max(valid)[1] if valid else None


def test_bursts_join_over_hours_and_equal_times(spark):
    # Made-up orders: two at 9:55, one at 10:05, one at 10:15:01 and two of another customer.
    at = lambda *clock: dt.datetime(2025, 1, 1, *clock)
    rows = [("a", at(9, 55), Decimal(1)), ("a", at(9, 55), Decimal(2)), ("a", at(10, 5), Decimal(3)),
            ("a", at(10, 15, 1), Decimal(4)), ("b", at(9, 0), Decimal(1)), ("b", at(23, 59), Decimal(1)), ("b", None, Decimal(9))]
    got = order_bursts(spark.createDataFrame(rows, "customer_email string, order_date timestamp_ntz, amount decimal(28,8)"))
    assert [tuple(r) for r in got.collect()] == [("a", at(9, 55), at(10, 5), 3, Decimal(6))]


@pytest.mark.parametrize("values", [[5] * 30, [1] * 20 + [2], list(range(23)), [None, 3], [None], []])
def test_cut_values_are_those_at_the_ranks(spark, values):
    table = spark.createDataFrame([(v if v is None else Decimal(v),) for v in values], "v decimal(38,8)")
    known = sorted(v for v in values if v is not None)
    cuts = [known[-(-k * len(known) // 5) - 1] for k in range(1, 5)] if known else []
    assert [Decimal(c) for c in cut_values(table, "v", 5)] == cuts
