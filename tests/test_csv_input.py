"""Headed CSV files as input: header clean-up, null tokens, quoting and file order."""

import csv
import os
import random
import tempfile

import pytest

from tidyspark.__main__ import main
from tidyspark.plans.sales import clean_sales
from tidyspark.sources.sink import CSV_READ_OPTIONS
from tidyspark.sources.csv_files import files_with_broken_lines, normalize_headers, read_csv_table


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_csv_table(spark):
    folder = tempfile.mkdtemp(prefix="tidyspark-csvin-")
    # Made-up sales lines for the test: padded and upper-case headers, a quoted field with a
    # comma and doubled quotes, null tokens, an outer space kept.
    path = _write(folder, "sales.csv",
                  " Order_ID ,CUSTOMER_EMAIL,order_date,amount,currency\n"
                  'O1,a@example.com,2025-01-01 10:00:00,"12,50",EUR\n'
                  'O2,"b""q@example.com",2025-01-01 11:00:00,N/A,USD\n'
                  " O3 ,c@example.com,2025-01-01 12:00:00,5,\n")
    df = read_csv_table(spark, path)
    assert df.columns == ["order_id", "customer_email", "order_date", "amount", "currency", "_seq"]
    rows = df.orderBy("_seq").collect()
    assert [r.amount for r in rows] == ["12,50", None, "5"]
    assert rows[1].customer_email == 'b"q@example.com'
    assert rows[2].order_id == " O3 " and rows[2].currency is None
    kept = clean_sales(df, seq=("_seq",)).clean.collect()
    assert sorted(r.order_id for r in kept) == ["O1"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_read_as_the_csv_module_reads_them(spark, line_end):
    """Made-up files, some with line breaks inside quotes and some without, in a folder whose name
    holds a space."""
    folder = tempfile.mkdtemp(prefix="tidyspark csvin-")
    draw = random.Random(5)
    pieces = ["a", "é", '"', ",", "\n", "\n\n", " ", "x y", "'", ";"]
    for number in range(6):
        with open(os.path.join(folder, f"part {number}.csv"), "w", newline="", encoding="utf-8") as fh:
            out = csv.writer(fh, lineterminator=line_end)
            out.writerow(["id", " Name ", "note"])
            for i in range(40):
                text = lambda: "".join(p for p in draw.choices(pieces, k=4) if number % 2 or "\n" not in p)
                out.writerow([f"{number}-{i}", text(), text()])
    expected = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), newline="", encoding="utf-8") as fh:
            expected += [tuple(v or None for v in row) for row in list(csv.reader(fh))[1:]]
    table = read_csv_table(spark, folder)
    assert table.columns == ["id", "name", "note", "_seq"]
    assert [tuple(row)[:3] for row in table.orderBy("_seq").collect()] == expected


def test_only_files_with_quoted_line_breaks_are_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="tidyspark-csvin-")
    _write(folder, "plain.csv", 'id,note\n1,"a, ""b"""\n2,c"d\n')
    assert files_with_broken_lines(spark.read.text(folder)) == []
    _write(folder, "broken.csv", 'id,note\n3,"a\nb"\n')
    assert [f.rpartition("/")[2] for f in files_with_broken_lines(spark.read.text(folder))] == ["broken.csv"]
    assert {r.note for r in read_csv_table(spark, folder).collect()} == {'a, "b"', 'c"d', "a\nb"}


def test_header_collision_is_rejected(spark):
    df = spark.createDataFrame([("a", "b")], "Email string, ` email ` string")
    with pytest.raises(ValueError):
        normalize_headers(df)


def test_command_line_on_csv_files(spark, capsys):
    folder = tempfile.mkdtemp(prefix="tidyspark-cli-")
    # Made-up input files for the test.
    clients = _write(folder, "clients.csv", "id,nom,prenom,email,telephone,pays,naissance\n"
                     "1,\"Roy\nRoi\",Ana,a@example.com,612345678,fr,03/04/1990\n"
                     "2,Roy,Ana,A@example.com,612345678,fr,03/04/1990\n")
    fr = _write(folder, "fr.csv", "sku,name,category,weight,weight_unit,price,currency\n"
                "a1,Casque,audio,500g,g,\"12,50 €\",EUR\n")
    us = _write(folder, "us.csv", "sku,name,category,weight,weight_unit,price,currency\n"
                "A1,Headset,audio,1 lb,lb,$20,USD\n")
    mapping = _write(folder, "map.csv", "source_category,target_category\naudio,Audio\n")
    sales = _write(folder, "sales.csv", "order_id,customer_email,order_date,amount,currency\n"
                   "O1,a@example.com,2025-01-01 10:00:00,10,EUR\n")
    out = os.path.join(folder, "out")
    main(["csv", "--clients", clients, "--catalog-fr", fr, "--catalog-us", us,
          "--mapping", mapping, "--sales", sales, out])
    printed = capsys.readouterr().out
    assert "clients  rows_after           1" in printed
    assert "catalog  duplicates_removed   1" in printed
    assert os.path.isdir(os.path.join(out, "sales", "daily_revenue"))
    clean = spark.read.options(**CSV_READ_OPTIONS).csv(os.path.join(out, "clients", "clients_clean")).collect()
    assert [r.nom for r in clean] == ["Roy\nRoi"]
