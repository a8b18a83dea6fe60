"""The three jobs on small hand-made tables where every row's outcome is known."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidyspark.plans.catalog import clean_catalog
from tidyspark.plans.clients import clean_clients
from tidyspark.plans.sales import clean_sales, revenue_by_day, sales_row_status

CLIENT_SCHEMA = ("rec_id long, id string, nom string, prenom string, email string, "
                 "telephone string, pays string, naissance string")
CATALOG_SCHEMA = ("source string, source_rank int, row_no long, sku string, name string, "
                  "category string, weight string, weight_unit string, price string, currency string")
SALES_SCHEMA = ("line_id long, order_id string, customer_email string, order_date string, "
                "amount string, currency string")


def test_clients(spark):
    # Made-up client records for the test.
    rows = [
        (1, "1", "Roy", "Ana", " A@Example.com ", "612345678", "fr", "03/04/1990"),
        (2, "2", "Roy", "Ana", "a@example.com", "0612345678", "be", "1990-04-03"),
        (3, "3", "Lee", "Lou", "not-an-email", "612345678", "fr", "1985-01-01"),
        (4, "4", "Paz", "Max", "b@example.com", "612345678", "fr", "31/02/1990"),
        (5, "5", "Paz", "Max", "b@example.com", "inconnu", "ch", "12/31/1990"),
        (6, "6", None, "Eli", "c@example.com", "612345678", "fr", "2000-01-01"),
    ]
    t = clean_clients(spark.createDataFrame(rows, CLIENT_SCHEMA))
    assert tuple(t.kpi.first()) == (6, 2, 4, 3, 0, 0.0)
    clean = {r.email: r for r in t.clean.collect()}
    assert clean["a@example.com"].id == "1" and clean["a@example.com"].naissance == dt.date(1990, 4, 3)
    assert clean["b@example.com"].id == "5" and clean["b@example.com"].telephone == "33"
    assert clean["b@example.com"].pays == "suisse"
    assert sorted(r.rec_id for r in t.missing.collect()) == [3, 4, 6]


def test_catalog(spark):
    # Made-up catalog rows and the category mapping (audio is listed twice).
    mapping = spark.createDataFrame([
        ("informatique", "Informatique"), ("accessoires", "Accessoires"), ("gaming", "Gaming"),
        ("audio", "Audio"), ("video", "Vidéo"), ("smartphone", "Smartphone"),
        ("computing", "Computing"), ("audio", "Audio"), ("accessories", "Accessories"),
    ], "source_category string, target_category string").withColumn("map_seq", F.monotonically_increasing_id())
    rows = [
        ("fr", 0, 1, " a1 ", "Casque", "audio", "500g", "g", "12,50 €", "EUR"),
        ("fr", 0, 2, "b2", "Ballon", "jouets", "1", "kg", "5", "EUR"),
        ("fr", 0, 3, None, "Souris", "gaming", "1", "kg", "9", "EUR"),
        ("us", 1, 1, "A1", "Headset", "accessories", "1 lb", "lb", "$20", "USD"),
        ("us", 1, 2, "B2", "Ball", "gaming", "2", "lb", "100", "USD"),
        ("us", 1, 3, "C3", "Speaker", "audio", "16oz", "oz", "$50", "USD"),
        ("us", 1, 4, None, "Mouse", "gaming", "1", "kg", "$9", "USD"),
    ]
    t = clean_catalog(spark.createDataFrame(rows, CATALOG_SCHEMA), mapping)
    assert tuple(t.kpi.first()) == (9, 3, 6, 3)
    clean = {r.sku: r for r in t.clean.collect()}
    assert set(clean) == {"A1", "NAN", "B2"}
    assert clean["A1"].name == "Casque" and clean["A1"].weight == 0.5 and clean["A1"].price == Decimal("12.5")
    assert clean["B2"].weight == 2.0 and clean["B2"].price == Decimal("100") and clean["B2"].currency == "€"
    assert clean["NAN"].name == "Souris"


def test_sales(spark):
    # Made-up sales lines for the test.
    rows = [
        (1, "O1", "a@example.com", "2025-01-01 10:00:00", "100", "USD"),
        (2, " O1 ", "A@EXAMPLE.COM", "2025-01-01 10:00:00", "70", "EUR"),
        (3, "O1", "b@example.com", "2025-01-01 10:00:00", "8", "EUR"),
        (4, "O2", "not-an-email", "2025-01-01 11:00:00", "0", "EUR"),
        (5, "O3", "C@example.com", "2025-01-02 09:00:00", "-50", "$"),
        (6, "O3", "C@example.com", "2025-01-02 09:00:00", "-50", "$"),
        (7, "O4", "d@example.com", "bad-date", "30", "EUR"),
        (8, "O5", "e@example.com", "2025-01-02 09:00:00", "abc", "EUR"),
        (9, "O6", None, "2025-01-02 09:00:00", "10", "USD"),
    ]
    feed = spark.createDataFrame(rows, SALES_SCHEMA)
    t = clean_sales(feed)
    assert tuple(t.kpi.first()) == (9, 4, 2, 1, 1, 0, 2)
    revenue = [(r.order_date, r.daily_revenue) for r in t.revenue.collect()]
    assert revenue == [(dt.datetime(2025, 1, 1, 10), Decimal("100")), (dt.datetime(2025, 1, 1, 11), Decimal("0"))]
    assert [(r.order_date, r.daily_revenue) for r in revenue_by_day(t.clean).collect()] == \
        [(dt.date(2025, 1, 1), Decimal("100"))]
    refunds = t.refunds.collect()
    assert [r.amount for r in refunds] == [Decimal("-46"), Decimal("-46")]
    assert refunds[0].customer_email == "C@example.com"
    missing = t.missing.collect()
    assert [(r.line_id, r.amount, r.currency) for r in missing] == [(9, "10", "USD")]
    status = dict((r.line_id, r.status) for r in sales_row_status(feed.withColumn("ingested_at", F.current_timestamp())).collect())
    assert status == {1: "clean", 2: "duplicate", 3: "clean", 4: "clean", 5: "refund", 6: "refund",
                      7: "clean", 8: "invalid_amount", 9: "missing"}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from tidyspark.sources.tables import read_sales
    feed = read_sales(spark, f"{data_root}/odd")
    a = sorted(tuple(r) for r in clean_sales(feed).clean.collect())
    b = sorted(tuple(r) for r in clean_sales(feed.repartition(13)).clean.collect())
    assert a == b


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_one_pass_sales_figures_equal_figures_from_the_clean_table(spark, data_root, scale):
    from tidyspark.plans.sales import kept_sales, converted_lines, sales_kpi, sales_kpi_from_lines, tag_sales
    from tidyspark.sources.tables import read_sales
    tagged = tag_sales(read_sales(spark, f"{data_root}/{scale}"))
    clean = kept_sales(converted_lines(tagged)).select("order_id", "customer_email", "order_date", "amount")
    assert sales_kpi(tagged, clean).first() == sales_kpi_from_lines(tagged).first()


def test_keep_first_with_a_condition_equals_filter_then_keep_first(spark):
    from tidyspark.operators.quality import keep_first
    # Made-up rows: key "a" has its earliest row failing the condition, key "b" only
    # failing or null values, key "c" several passing rows.
    rows = [(1, "a", -5), (2, "a", 3), (3, "a", 4), (4, "b", -1), (5, "b", None),
            (6, "c", 0), (7, "c", 9), (8, None, 2), (9, None, 1)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = keep_first(df.repartition(3), ["k"], ["seq"], where=F.col("v") >= 0)
    want = keep_first(df.filter(F.col("v") >= 0), ["k"], ["seq"])
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert sorted(r.seq for r in got.collect()) == [2, 6, 8]


def test_clean_clients_and_catalog_do_not_depend_on_partitioning(spark, data_root):
    from tidyspark.sources.tables import read_catalogs, read_category_map, read_clients
    records = read_clients(spark, f"{data_root}/odd")
    a = sorted(map(tuple, clean_clients(records).clean.collect()), key=str)
    b = sorted(map(tuple, clean_clients(records.repartition(7)).clean.collect()), key=str)
    assert a == b and len(a) > 0
    catalogs, mapping = read_catalogs(spark, f"{data_root}/odd"), read_category_map(spark, f"{data_root}/odd")
    c = sorted(map(tuple, clean_catalog(catalogs, mapping).clean.collect()), key=str)
    d = sorted(map(tuple, clean_catalog(catalogs.repartition(5), mapping).clean.collect()), key=str)
    assert c == d and len(c) > 0
