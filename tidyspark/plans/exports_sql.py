"""Reference SQL (DuckDB dialect) for the export-file queries, over ``export_lines`` and
``category_map`` registered as views under their own names."""

from tidyspark.functions import sql_rules as R
from tidyspark.plans.catalog_sql import catalog_steps
from tidyspark.plans.clients_sql import client_steps
from tidyspark.plans.sales_sql import sales_steps
from tidyspark.sources.tables import CATALOG_COLUMNS, CLIENT_COLUMNS, SALES_COLUMNS

# Fields of a line (RE2 has no look-ahead; the files hold well-formed quoted fields).
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def _unquote(f: str) -> str:
    return (f"(CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
            f"THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END)")


_PARSED = f"""
parsed AS (
  SELECT file_name, line_no, regexp_extract(file_name, '([^/]+)_[0-9]+\\.csv$', 1) AS kind,
         regexp_extract_all(',' || line, '{_FIELD}', 1) AS fields
  FROM export_lines
),
heads AS (
  SELECT file_name, kind, list_transform(fields, lambda f: lower({R.strip(_unquote("f"))})) AS header
  FROM parsed WHERE line_no = 0
)"""


def _scan(kinds: list[str], columns: list[str], extra: str = "") -> str:
    kind_list = ", ".join(f"'{k}'" for k in kinds)
    expected = ", ".join(f"'{c}'" for c in columns)
    cols = ", ".join(
        f"{R.nt(_unquote(f'p.fields[list_position(h.header, {chr(39)}{c}{chr(39)})]'))} AS {c}"
        for c in columns)
    return f"""SELECT p.file_name, p.line_no{extra}, {cols}
FROM parsed p JOIN heads h ON p.file_name = h.file_name
WHERE p.line_no > 0 AND h.kind IN ({kind_list}) AND list_sort(h.header) = list_sort([{expected}])"""


SCAN_CLIENTS_EXPORT_SQL = f"WITH {_PARSED} {_scan(['clients'], CLIENT_COLUMNS)}"
SCAN_SALES_EXPORT_SQL = f"WITH {_PARSED} {_scan(['sales'], SALES_COLUMNS)}"
SCAN_CATALOG_EXPORT_SQL = f"""WITH {_PARSED} {_scan(['catalog_fr', 'catalog_us'], CATALOG_COLUMNS,
    ", CASE WHEN h.kind = 'catalog_fr' THEN 'fr' ELSE 'us' END AS source")}"""

EXPORT_FILE_INVENTORY_SQL = f"""WITH {_PARSED}
SELECT h.file_name, h.kind, h.header,
       CAST(count(p.line_no) AS BIGINT) AS data_lines,
       CAST(count(p.line_no) FILTER (WHERE len(p.fields) < len(h.header)) AS BIGINT) AS short_lines,
       CAST(count(p.line_no) FILTER (WHERE len(p.fields) > len(h.header)) AS BIGINT) AS long_lines
FROM heads h LEFT JOIN parsed p ON p.file_name = h.file_name AND p.line_no > 0
GROUP BY h.file_name, h.kind, h.header"""

_SEQ = "file_name, line_no"

CLIENTS_EXPORT_CLEANING_JOB_SQL = f"""WITH {_PARSED},
scanned AS ({_scan(['clients'], CLIENT_COLUMNS)}),
{client_steps("scanned", _SEQ)}
SELECT {", ".join(CLIENT_COLUMNS)} FROM kept"""

SALES_EXPORT_CLEANING_JOB_SQL = f"""WITH {_PARSED},
scanned AS ({_scan(['sales'], SALES_COLUMNS)}),
{sales_steps("scanned", _SEQ)}
SELECT * FROM kept"""

CATALOG_EXPORT_CLEANING_JOB_SQL = f"""WITH {_PARSED},
scanned AS ({_scan(['catalog_fr', 'catalog_us'], CATALOG_COLUMNS, ", h.kind")}),
fr_rows AS (SELECT * FROM scanned WHERE kind = 'catalog_fr'),
us_rows AS (SELECT * FROM scanned WHERE kind = 'catalog_us'),
{catalog_steps("fr_rows", "us_rows", _SEQ)}
SELECT {", ".join(CATALOG_COLUMNS)} FROM kept"""
