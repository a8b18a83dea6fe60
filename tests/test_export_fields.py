"""Fields of raw export lines against Python's own CSV reader."""

import csv

from pyspark.sql import functions as F

from tidyspark.operators.standardize import price_expr
from tidyspark.plans.strict import strict_price
from tidyspark.sources.export_lines import fields_of, unquote

LINES = [",a,b", "a,,", ",,", "", "a", '"x,y",z', '"say ""hi""",b', ',"",c', 'a,"' + "long " * 20_000 + '",b', '"é",ü']


def test_fields_agree_with_the_csv_module(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", F.transform(fields_of(F.col("line")), unquote).alias("f")).collect()}
    for i, line in enumerate(LINES):
        assert got[i] == (next(csv.reader([line]), None) or [""])


def test_prices_are_rounded_once_and_keep_their_sign(spark):
    df = spark.createDataFrame([("12.0049999999", "0.125", None), ("12,50 €", "€ -5", "GBP")], "plain string, strict string, currency string")
    rows = df.select(price_expr("plain").cast("double"), strict_price("strict", "currency").cast("double")).collect()
    assert [tuple(r) for r in rows] == [(12.0, 0.13), (12.5, -5.0)]
