"""Category suggestion: held-out accuracy and the shape of the suggestions."""

import pytest
from pyspark.sql import functions as F

from tidyspark.plans.categories import holdout_accuracy, labelled_rows, suggest
from tidyspark.sources.tables import read_catalogs, read_category_map


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_held_out_accuracy_is_at_least_ninety_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    row = holdout_accuracy(labelled_rows(read_catalogs(spark, folder), read_category_map(spark, folder))).first()
    assert row.held_out_rows > 0
    assert row.accuracy >= 0.9


def test_suggestions_cover_exactly_the_unmapped_rows(spark, data_root):
    folder = f"{data_root}/odd"
    catalogs, mapping = read_catalogs(spark, folder), read_category_map(spark, folder)
    got = suggest(labelled_rows(catalogs, mapping))
    keys = [r.source_category for r in mapping.collect() if r.source_category is not None]
    unmapped = catalogs.filter(F.col("category").isNull() | ~F.col("category").isin(keys))
    assert got.count() == unmapped.count()
    assert got.join(unmapped, ["source", "row_no"], "left_anti").count() == 0
    targets = {r.target_category for r in mapping.collect()}
    assert {r.suggested_category for r in got.select("suggested_category").distinct().collect()} <= targets
