"""CSV outputs read back to the values written."""

import datetime as dt
import os
import tempfile

from tidyspark.plans.clients import CLIENT_TEXT_SCHEMA, write_clients_csv

SCHEMA = "id string, nom string, prenom string, email string, telephone string, pays string, naissance date"


def _rows():
    # Made-up client rows for the test, with awkward text: outer spaces, commas, quotes,
    # a blank value, a null, non-ASCII letters. (Empty strings never reach the clean table:
    # the empty string is a null token.)
    return [
        ("1", " Roy ", "Ana", "a@example.com", "33612345678", "France", dt.date(1990, 4, 3)),
        ("2", 'O"Neil, Jr', "Lou", "b@example.com", "0612345678", " Espagne ", dt.date(1985, 1, 1)),
        ("3", " ", None, "c@example.com", "33", "États-Unis", dt.date(2000, 2, 29)),
        ("4", "\tTab", "Éli", "d@example.com", "33", "suisse", dt.date(1, 1, 1)),
    ]


def test_round_trip_keeps_values(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    out = tempfile.mkdtemp(prefix="tidyspark-csv-")
    back = write_clients_csv(df, f"{out}/clients")
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(v if not isinstance(v, dt.date) else v.strftime("%Y-%m-%d") for v in r)
                  for r in _rows())
    want = [tuple("0001-01-01" if x == "1-01-01" else x for x in r) for r in want]
    assert got == want


def test_overwrite_replaces_earlier_rows(spark):
    out = tempfile.mkdtemp(prefix="tidyspark-csv-")
    write_clients_csv(spark.createDataFrame(_rows(), SCHEMA), f"{out}/clients")
    back = write_clients_csv(spark.createDataFrame(_rows()[:1], SCHEMA), f"{out}/clients")
    assert back.count() == 1


def test_empty_table_still_has_header(spark):
    out = tempfile.mkdtemp(prefix="tidyspark-csv-")
    back = write_clients_csv(spark.createDataFrame([], SCHEMA), f"{out}/clients")
    assert back.count() == 0
    parts = [f for f in os.listdir(f"{out}/clients") if f.endswith(".csv")]
    assert parts, "no CSV part written"
    with open(f"{out}/clients/{parts[0]}", encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(f.name for f in CLIENT_TEXT_SCHEMA.fields)
