"""Guarded number parsing. Spark's casts accept ``1d``, ``nan`` or ``Infinity``; the jobs
only accept plain decimal numbers, so every cast is preceded by a pattern check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed exchange rate used for dollar prices and amounts.
USD_TO_EUR = "0.92"
# Type of every money column: exact decimals, so sums do not depend on partitioning.
MONEY = "decimal(28,8)"

# Type of a number before it is rounded to cents, so that it is rounded only once.
UNROUNDED = "decimal(38,18)"

# Optional sign, digits with at most one dot, optional exponent.
SIGNED_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Digits with at most one dot.
UNSIGNED_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Optional leading minus, then digits with at most one dot.
MINUS_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Lower-case text of an amount: a currency mark, a number with at most one dot or comma, a mark.
NUMBER_WITH_MARK = r"^(€|\$|eur|usd)?(-?(?:[0-9]+[.,]?[0-9]*|[.,][0-9]+))(€|\$|eur|usd)?\z"


def parse_plain_number(c: Column) -> Column:
    """A double from text shaped like SIGNED_NUMBER, else null."""
    return F.when(c.rlike(SIGNED_NUMBER), c.try_cast("double"))


def parse_decimal(c: Column, pattern: str = UNSIGNED_DECIMAL, dtype: str = MONEY) -> Column:
    """An exact decimal from text matching ``pattern``, else null (also null on overflow)."""
    return F.when(c.rlike(pattern), c.try_cast(dtype))


def round_money(c: Column) -> Column:
    """Round half-up to cents and return the money type (null on overflow)."""
    return F.round(c, 2).try_cast(MONEY)
