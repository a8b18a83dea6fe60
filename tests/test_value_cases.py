"""Value cases of every standardisation rule, including awkward inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidyspark.operators import standardize as S

CASES = {
    "email": (S.email_expr, [
        (" Ana@Example.COM\t", "ana@example.com"), ("élise@example.com", "élise@example.com"),
        ("a..b@-.c", "a..b@-.c"), ("a+b@example.com", None), ("a@b", None), ("a@@b.com", None),
        ("a b@example.com", None), (" x@y.fr ", "x@y.fr"), (None, None),
    ]),
    "country": (S.country_expr, [
        (" FR ", "France"), ("French Republic", "France"), ("be", "Belgique"), ("CH", "suisse"),
        ("suisse", "Suisse"), ("USA", "Usa"), (" espagne ", " Espagne "), ("états-unis", "États-Unis"),
        ("côte d'ivoire", "Côte D'Ivoire"), (None, None),
    ]),
    "phone": (S.phone_expr, [
        ("6 12 34 56 78", "33612345678"), ("06.12.34.56.78", "0612345678"),
        ("+33 6 12 34 56 78", "33612345678"), ("123", "33123"), ("inconnu", "33"), (None, None),
    ]),
    "phone_strict": (S.phone_international_expr, [
        ("6 12 34 56 78", "33612345678"), ("06.12.34.56.78", "33612345678"),
        ("+33 6 12 34 56 78", "33612345678"), ("0033612345678", "33612345678"),
        ("06-1234-5678", "33612345678"), ("123", None), ("inconnu", None), (None, None),
    ]),
    "birth_date": (S.birth_date_expr, [
        ("03/04/1990", dt.date(1990, 4, 3)), ("12/31/1990", dt.date(1990, 12, 31)),
        (" 1990-4-3 ", dt.date(1990, 4, 3)), ("3-4-1990", dt.date(1990, 4, 3)),
        ("29/02/2000", dt.date(2000, 2, 29)), ("29/02/1900", None), ("12-31-1990", None),
        ("03/04/90", None), ("1990/04/03", None), ("1990-04-03 10:00:00", None),
        ("003/04/1990", None), ("03/04/19900", None), ("0000-01-01", None), ("inconnue", None),
        (None, None),
    ]),
    "order_time": (S.order_time_expr, [
        ("2025-01-01 10:00:00", dt.datetime(2025, 1, 1, 10)), ("01/02/2025", None),
        ("2025-02-30 00:00:00", None), ("2025-01-01 25:00:00", None), ("2025-01-01 10:00:60", None),
        ("2025-01-15T10:00:00", None), ("15/01/2025 10:00", None), ("bad-date", None),
        (" 2025-01-01 10:00:00", None), (None, None),
    ]),
    "weight_text": (S.weight_from_text_expr, [
        ("1.5 KG", 1.5), ("500g", 0.5), ("2 lbs", 0.907184), ("500", 500.0), ("-2kg", -2.0),
        ("-2lb", 0.907184), ("1,5lb", 6.80388), ("1,5kg", None), ("5mg", None), ("500 grams", None),
        ("16oz", None), ("1d", None), ("NAN", None), ("inf", None), ("1e3", 1000.0), (None, None),
    ]),
    "price": (S.price_expr, [
        ("12,50 €", Decimal("12.5")), ("$100", Decimal("92")), ("19.99 Usd", Decimal("18.39")),
        ("100", Decimal("100")), ("-5", Decimal("5")), ("1 299,00", Decimal("1299")),
        ("1,299", Decimal("1.3")), ("1,299.00", None), ("gratuit", None), ("2.675", Decimal("2.68")),
        (None, None),
    ]),
    "sku": (S.sku_expr, [(" ab-1 ", "AB-1"), (" ", ""), (None, "NAN")]),
}

PAIR_CASES = {
    "weight_unit": (S.weight_from_unit_expr, [
        ("500", " G ", 0.5), ("2", "lbs", 0.907184), ("-2", "lb", -0.907184), ("1.5", "kg", 1.5),
        ("2", "oz", None), ("2kg", "kg", None), ("2", None, None), (" 3 ", "KG", 3.0),
    ]),
    "amount": (lambda a, c: S.amount_expr(a, c), [
        ("100", " usd ", Decimal("92")), ("-50", "$", Decimal("-46")), ("12,50", "EUR", Decimal("1250")),
        ("1,299.00", "EUR", Decimal("1299")), ("1.234", "EUR", Decimal("1.234")), ("$10", "EUR", Decimal("10")),
        ("10", "GBP", Decimal("10")), ("10", None, Decimal("10")), ("5-", "EUR", None), ("abc", "EUR", None),
        ("12.5.1", "EUR", None), ("1e3", "EUR", Decimal("13")), ("-0.125", "USD", Decimal("-0.12")),
    ]),
    "amount_unsigned": (lambda a, c: S.amount_expr(a, c, signed=False), [
        ("-50", "USD", Decimal("46")), ("5-", "EUR", Decimal("5")), ("abc", "USD", None),
    ]),
}


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(b, float):
        return abs(a - b) < 1e-9
    return a == b


@pytest.mark.parametrize("rule", sorted(CASES))
def test_single_column_rule(spark, rule):
    fn, cases = CASES[rule]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r.i: r.out for r in df.select("i", fn(F.col("v")).alias("out")).collect()}
    bad = [(v, got[i], want) for i, (v, want) in enumerate(cases) if not _close(got[i], want)]
    assert not bad


@pytest.mark.parametrize("rule", sorted(PAIR_CASES))
def test_two_column_rule(spark, rule):
    fn, cases = PAIR_CASES[rule]
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)], "i int, a string, b string")
    got = {r.i: r.out for r in df.select("i", fn(F.col("a"), F.col("b")).alias("out")).collect()}
    bad = [(a, b, got[i], want) for i, (a, b, want) in enumerate(cases) if not _close(got[i], want)]
    assert not bad


def test_email_is_idempotent_and_ignores_case_and_padding(spark):
    df = spark.createDataFrame([(" Élise.B@Mail.FR ",), ("x@y.fr",), ("bad",)], "v string")
    once = df.select(S.email_expr("v").alias("v"))
    twice = once.select(S.email_expr("v").alias("v"))
    assert once.collect() == twice.collect()
    assert once.first().v == "élise.b@mail.fr"


def test_birth_dates_equal_trying_each_layout_in_order(spark):
    """The shape-directed parser gives what trying every layout in order with a date
    parser gives, on awkward dates and on every birth date text of the smallest table."""
    import os

    from tidyspark.functions.dates import BIRTH_DATE_FORMATS, BIRTH_DATE_SHAPE, parse_day_first_date
    from tidyspark.functions.text import strip

    def by_layouts(c):
        s = strip(c)
        parsed = F.coalesce(*[F.try_to_date(s, fmt) for fmt in BIRTH_DATE_FORMATS])
        return F.when(s.rlike(BIRTH_DATE_SHAPE) & (F.year(parsed) >= 1), parsed)

    awkward = ["29/02/2020", "29/02/2021", "02/29/2021", "13/13/2020", "0/5/2020", "31/04/2020",
               "04/31/2020", "2020-2-30", "0000-01-01", "01-01-0000", " 1/2/2020 ", "1/2/20201",
               "2020-1-1", "12/11/2010", "00/01/2020", "1-13-2020", "1990-04-03 10:00:00", "",
               None, "2020/01/02", "2020-001-01", "1/1/1", " 12-11-1999\t"]
    values = spark.createDataFrame([(v,) for v in awkward], "naissance string")
    root = os.environ.get("TEST_DATA_DIR")
    if root:
        values = values.unionByName(
            spark.read.parquet(f"{root}/sf0.001/customer_records.parquet").select("naissance"))
    rows = values.select(by_layouts(F.col("naissance")).alias("a"),
                         parse_day_first_date(F.col("naissance")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert sum(r.b is not None for r in rows) > 10
