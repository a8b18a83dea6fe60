"""Physical plans keep the properties the jobs rely on at scale."""
from tidyspark.plans.catalog import catalog_outputs, merge_catalogs
from tidyspark.plans.clients import client_outputs, standardize_clients
from tidyspark.plans.sales import converted_lines, kept_sales, tag_sales
from tidyspark.sources.export_lines import read_export_lines, records
from tidyspark.sources.sink import write_split
from tidyspark.sources.tables import read_catalogs, read_category_map, read_clients, read_sales


def plan_of(df) -> str:
    """The formatted physical plan, with every condition printed in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_sales_dedup_limits_rows_before_the_shuffle(spark, data_root):
    kept = kept_sales(converted_lines(tag_sales(read_sales(spark, f"{data_root}/sf0.001"))))
    plan = plan_of(kept)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_export_lines_join_their_headers_by_broadcast(spark, data_root):
    lines = read_export_lines(spark, f"{data_root}/sf0.001")
    plan = plan_of(records(lines, "sales"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "hashpartitioning(file_name" not in plan


def test_clean_tables_leave_out_the_quarantined_partition(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    clients = write_split(standardize_clients(read_clients(spark, small)), f"{tmp_path}/clients")
    catalog = write_split(merge_catalogs(read_catalogs(spark, small), read_category_map(spark, small)), f"{tmp_path}/catalog")
    for clean in (client_outputs(clients, split=True).clean, catalog_outputs(catalog, split=True).clean):
        plan = plan_of(clean)
        filters = next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))
        assert "NOT incomplete" in filters and "WindowGroupLimit" in plan
