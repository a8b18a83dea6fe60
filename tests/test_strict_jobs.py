"""The jobs under their documented intent, and the jobs over whole delivered files, against
expected rows and plain Python."""

import csv
import io
from collections import Counter

import pytest

from tidyspark.plans.catalog import weight_unit_conflicts
from tidyspark.plans.deliveries import clean_deliveries, records
from tidyspark.plans.sales import reconciled_refunds, refund_reconciliation, refunds_deduplicated
from tidyspark.plans.strict import check_catalog, cleaning_run_strict, run_clients_strict, run_sales_strict
from tidyspark.sources.export_lines import EXPECTED_COLUMNS
from tidyspark.sources.tables import nullify_tokens, read_category_map, read_sales

CATALOG = ("source string, source_rank int, row_no long, sku string, name string, category string, weight string, "
           "weight_unit string, price string, currency string")


def figures(kpi):
    return kpi.first().asDict()


def test_catalog_faults(spark, data_root):
    # Made-up values: weight, its unit, price and currency, and the columns that fail.
    cases = [
        ("2 KG", None, "1 299,00", "EUR", []), ("500g", "lb", "€ -5", "GBP", []), ("3", " LBS ", "$5", None, []),
        ("1,8kg", None, "1,299.00", "EUR", ["weight", "price"]), ("16oz", None, "5", "GBP", ["weight", "price"]),
        ("3", "oz", "gratuit", None, ["weight", "price"]), ("1e3 g", None, "5 usd", "GBP", []),
        ("", None, "$5€", None, ["weight", "price"]), (None, None, None, None, ["weight", "price"]),
    ]
    rows = [("fr", 0, i, "a", "n", "jardin", *case[:4]) for i, case in enumerate(cases)]
    checked = {r.row_no: r for r in check_catalog(
        spark.createDataFrame(rows, CATALOG), read_category_map(spark, f"{data_root}/odd")).collect()}
    assert [checked[i].failed for i in range(len(cases))] == [case[4] for case in cases]
    assert [float(checked[i].clean.price) for i in (0, 1, 2, 6)] == [1299.0, -5.0, 4.6, 4.6]
    assert [checked[i].clean.weight for i in (0, 1, 6)] == [2.0, 0.5, 1.0]


def test_weight_unit_conflicts(spark):
    # Made-up weights with another unit in the column, or the same.
    rows = [("fr", 0, 1, None, None, None, "16oz", "g", None, None), ("fr", 0, 2, None, None, None, "2 KG", "lbs", None, None),
            ("fr", 0, 3, None, None, None, "500g", " G ", None, None), ("fr", 0, 4, None, None, None, "2 lb", "lbs", None, None)]
    found = {r.row_no: (r.text_kg, r.unit_kg) for r in weight_unit_conflicts(spark.createDataFrame(rows, CATALOG)).collect()}
    assert found == {1: (None, 0.016), 2: (2.0, pytest.approx(0.907184))}


def test_strict_clients(spark, tmp_path):
    # Made-up records: 1 and 2 share an address, 3 has an invalid one, 4 a blank country.
    cols = "rec_id long, id string, nom string, prenom string, email string, telephone string, pays string, naissance string"
    rows = [(2, "b", "N", "P", "A@x.org ", "+33 6 12 34 56 78", "france", "1990-04-03"),
            (1, "a", "N", "P", "a@x.org", "06.12.34.56.78", " ch ", "03/04/1990"),
            (3, "c", "N", "P", "nowhere", "0612345678", "fr", "03/04/1990"), (4, "d", "N", "P", "d@x.org", "0612345678", " ", "03/04/1990")]
    records_ = spark.createDataFrame(rows, cols)
    tables = run_clients_strict(records_, str(tmp_path))
    assert [(r.id, r.telephone, r.pays) for r in tables.clean.collect()] == [("a", "33612345678", "Suisse")]
    assert figures(tables.kpi) == {"rows_before": 4, "rows_after": 1, "duplicates_removed": 1, "missing_rows": 2,
                                   "invalid_emails": 1, "pct_invalid_emails": 25.0}
    tables = run_clients_strict(records_.limit(0), str(tmp_path))  # replaces the outputs
    assert tables.clean.count() == 0 and tables.clean.columns[0] == "id"


def test_strict_sales_and_refunds(spark, tmp_path):
    # Made-up lines; the last one repeats another.
    day, cols = "2025-01-01 10:00:00", "line_id long, order_id string, customer_email string, order_date string, amount string, currency string"
    lines = [(1, "A", "x@x.org", day, "10", "EUR"), (2, " A", "X@x.org", day, "9", "EUR"), (3, "A", "x@x.org", day, "-4", "EUR"),
             (4, "B", "x@x.org", day, "-4", "$"), (5, "C", "x@x.org", "soon", "1", "EUR"), (6, "D", "x@x.org", day, "abc", "EUR"),
             (7, "E", "x@x.org", day, "1", "GBP"), (8, None, "x@x.org", day, "1", "EUR"), (9, "F", "x@x.org", day, "5", "EUR"),
             (10, "F", "x@x.org", day, "-6", "EUR"), (1, "A", "x@x.org", day, "10", "EUR")]
    sales = spark.createDataFrame(lines, cols)
    clean, kpi = run_sales_strict(sales, str(tmp_path))
    assert {(r.order_id, float(r.amount)) for r in clean.collect()} == {("A", 10.0), ("F", 5.0)}
    assert figures(kpi) == {"rows_before": 11, "rows_after": 2, "refund_rows": 3, "duplicates_removed": 2, "missing_rows": 1,
                            "invalid_amounts": 1, "invalid_dates": 1, "unknown_currencies": 1}
    assert {(r.order_id, r.outcome) for r in refund_reconciliation(sales).collect()} == {
        ("A", "partial"), ("B", "unmatched"), ("F", "excess")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_figures_add_up(spark, data_root, scale, tmp_path):
    run = lambda: {(r.dataset, r.metric): r.value for r in cleaning_run_strict(spark, f"{data_root}/{scale}", str(tmp_path)).collect()}
    found = run()
    assert len(found) == 20 and found == run()
    for dataset in ("clients", "sales", "catalog"):
        own = {m: v for (d, m), v in found.items() if d == dataset and m not in
               ("invalid_emails", "missing_category", "missing_weight", "missing_price")}
        assert own.pop("rows_before") == sum(own.values())
    refunds = refunds_deduplicated(read_sales(spark, f"{data_root}/{scale}"))
    assert reconciled_refunds(spark, f"{data_root}/{scale}").count() == refunds.count()


def test_delivered_files_are_read_as_python_reads_them(spark, data_root):
    table = nullify_tokens(spark.read.parquet(f"{data_root}/odd/delivered_files.parquet"), ["file_name"])
    for kind, columns in EXPECTED_COLUMNS.items():
        want = Counter()
        for f in table.collect():
            if f"/{kind}_" not in f.file_name:
                continue
            head, *rows = [r for r in csv.reader(io.StringIO(f.content, newline="")) if r]
            head = [h.strip().lower() for h in head]
            if sorted(head) == sorted(columns):
                want.update((f.file_id, i, *(dict(zip(head, r)).get(c) for c in columns)) for i, r in enumerate(rows, 1))
        frame = spark.createDataFrame([(*w,) for w in want], "file_id long, position int, " + ", ".join(f"{c} string" for c in columns))
        want = Counter(map(tuple, nullify_tokens(frame).collect()))
        got = Counter((r.file_id, r.position, *(r[c] for c in columns)) for r in records(table, kind).collect())
        assert got == want and got


def test_every_delivered_record_is_accounted_for(spark, data_root, tmp_path):
    # Made-up file whose second record spans lines, beside the given ones.
    made = 'NOM,prenom,id,email,telephone,pays,naissance\r\nA,B,1,new@x.org,0612345678,fr,03/04/1990\r\n\r\n"A ""x""\r\nb",B,2,New@x.org,0612345678,fr,03/04/1990'
    extra = spark.createDataFrame([(-1, "deliveries/00/clients_1.csv", made), (-2, "notes_1.csv", ""), (-3, "clients_2.csv", "")],
                                  "file_id long, file_name string, content string")
    files = spark.read.parquet(f"{data_root}/sf0.001/delivered_files.parquet").unionByName(extra)
    rows = clean_deliveries(files, read_category_map(spark, f"{data_root}/sf0.001"), str(tmp_path)).collect()
    assert len(rows) == files.count()
    by_id = {r.file_id: tuple(r)[2:] for r in rows}
    assert by_id[-1] == (False, 2, 0, 0, 1) and by_id[-2] == by_id[-3] == (True, 0, 0, 0, 0)
    for kind, table in (("/clients_", "clients/clients_clean"), ("/catalog_", "catalog/catalog_canonique"), ("/sales_", "sales/sales_clean")):
        assert sum(r.kept for r in rows if kind in r.file_name) == spark.read.parquet(f"{tmp_path}/{table}").count()
