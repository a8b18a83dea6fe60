"""The split writer: a table written by completeness reads back whole, in column order."""

import pytest

from tidyspark.sources.sink import write_split


def test_split_table_reads_back_whole_with_column_order(spark, tmp_path):
    # Made-up rows for the test, with a null and both flag values.
    rows = [(1, "a", True, 1.5), (2, None, False, None), (3, "c", False, 2.0)]
    df = spark.createDataFrame(rows, "id long, name string, _missing boolean, x double")
    back = write_split(df, str(tmp_path / "split"))
    assert back.columns == df.columns
    assert sorted(back.collect()) == sorted(df.collect())
    assert [r.id for r in back.filter("_missing").collect()] == [1]


@pytest.mark.parametrize("flag_values", [[], [True], [False]])
def test_split_table_with_an_empty_side(spark, tmp_path, flag_values):
    rows = [(i, v) for i, v in enumerate(flag_values)]
    df = spark.createDataFrame(rows, "id long, _missing boolean")
    back = write_split(df, str(tmp_path / f"split{len(flag_values)}"))
    assert back.schema == df.schema or [f.name for f in back.schema] == df.columns
    assert back.count() == len(rows)
    assert back.filter("_missing").count() == sum(flag_values)
