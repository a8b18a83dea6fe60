"""Reference SQL (DuckDB dialect) for the long figures table and the raw null profile."""

from tidyspark.functions import sql_rules as R
from tidyspark.operators.reports import SERIES_METRICS
from tidyspark.plans.catalog_sql import KPI_CATALOG_SQL
from tidyspark.plans.clients_sql import KPI_CLIENTS_SQL
from tidyspark.plans.sales_sql import KPI_SALES_SQL

_KPIS = {"clients": KPI_CLIENTS_SQL, "catalog": KPI_CATALOG_SQL, "sales": KPI_SALES_SQL}

KPI_SERIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ds}' AS dataset, CAST({i + 1} AS INTEGER) AS position, '{m}' AS metric, "
    f"CAST({m} AS BIGINT) AS value FROM ({_KPIS[ds]})"
    for ds, metrics in SERIES_METRICS.items() for i, m in enumerate(metrics)
)

_PROFILED = {
    "customer_records": ["id", "nom", "prenom", "email", "telephone", "pays", "naissance"],
    "catalog_fr": ["sku", "name", "category", "weight", "weight_unit", "price", "currency"],
    "catalog_us": ["sku", "name", "category", "weight", "weight_unit", "price", "currency"],
    "sales_feed": ["order_id", "customer_email", "order_date", "amount", "currency"],
}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_values, "
    f"CAST(count(*) FILTER (WHERE {R.is_token(c)}) AS BIGINT) AS token_values, "
    f"CAST(count(*) FILTER (WHERE {R.is_blank(c)}) AS BIGINT) AS blank_values, "
    f"CAST(count(*) FILTER (WHERE {R.is_padded(c)} AND NOT {R.is_token(c)}) AS BIGINT) AS padded_values "
    f"FROM {t}"
    for t, cols in _PROFILED.items() for c in cols
)
