"""Reference SQL (DuckDB dialect) for the client queries, over the raw tables registered as
views under their own names."""

from tidyspark.functions import sql_rules as R

_COLS = ["id", "nom", "prenom", "email", "telephone", "pays", "naissance"]


def client_steps(source: str = "customer_records", seq: str = "rec_id") -> str:
    """Shared steps over raw records of ``source`` ordered by ``seq``."""
    return f"""
records AS (
  SELECT {seq}, {", ".join(f"{R.nt(c)} AS {c}" for c in _COLS)} FROM {source}
),
std AS (
  SELECT {seq}, id, nom, prenom, {R.email("email")} AS email, {R.phone("telephone")} AS telephone,
         {R.country("pays")} AS pays, {R.birth_date("naissance")} AS naissance,
         email AS raw_email
  FROM records
),
tagged AS (
  SELECT *, ({" OR ".join(f"{c} IS NULL" for c in _COLS)}) AS is_missing FROM std
),
kept AS (
  SELECT * FROM tagged WHERE NOT is_missing
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY {seq}) = 1
)"""


CLIENT_STEPS = client_steps()

CLEAN_CLIENTS_SQL = f"WITH {CLIENT_STEPS} SELECT {', '.join(_COLS)} FROM kept"

CLIENTS_MISSING_SQL = f"WITH {CLIENT_STEPS} SELECT rec_id, {', '.join(_COLS)} FROM tagged WHERE is_missing"

KPI_CLIENTS_SQL = f"""WITH {CLIENT_STEPS},
a AS (SELECT count(*) AS rows_before, count(*) FILTER (WHERE is_missing) AS missing_rows FROM tagged),
b AS (SELECT count(*) AS rows_after, count(*) FILTER (WHERE email IS NULL) AS invalid_emails FROM kept)
SELECT CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_before - rows_after AS BIGINT) AS duplicates_removed,
       CAST(missing_rows AS BIGINT) AS missing_rows, CAST(invalid_emails AS BIGINT) AS invalid_emails,
       CASE WHEN rows_after > 0 THEN round(100.0 * invalid_emails / rows_after, 2) END AS pct_invalid_emails
FROM a, b"""

KPI_CLIENTS_STRICT_SQL = f"""WITH {CLIENT_STEPS},
a AS (SELECT count(*) AS rows_before, count(*) FILTER (WHERE is_missing) AS missing_rows,
             count(*) FILTER (WHERE raw_email IS NOT NULL AND email IS NULL) AS invalid_emails FROM tagged),
b AS (SELECT count(*) AS rows_after FROM kept)
SELECT CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_before - missing_rows - rows_after AS BIGINT) AS duplicates_removed,
       CAST(missing_rows AS BIGINT) AS missing_rows, CAST(invalid_emails AS BIGINT) AS invalid_emails,
       CASE WHEN rows_before > 0
            THEN CAST(round(CAST(invalid_emails AS DECIMAL(20,0)) * 100 / rows_before, 2) AS DOUBLE)
       END AS pct_invalid_emails
FROM a, b"""

CLIENTS_QUARANTINE_REASONS_SQL = f"""WITH {CLIENT_STEPS}
SELECT rec_id, list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _COLS)}],
                           lambda x: x IS NOT NULL) AS failed
FROM tagged WHERE is_missing"""

CLIENT_DUPLICATE_GROUPS_SQL = f"""WITH {CLIENT_STEPS}
SELECT email, CAST(count(*) AS BIGINT) AS records, min(rec_id) AS kept_rec_id,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids
FROM tagged WHERE NOT is_missing GROUP BY email HAVING count(*) >= 2"""

STANDARDIZE_EMAILS_SQL = f"WITH {CLIENT_STEPS} SELECT rec_id, email FROM std"
STANDARDIZE_COUNTRIES_SQL = f"WITH {CLIENT_STEPS} SELECT rec_id, pays FROM std"
STANDARDIZE_PHONES_SQL = f"WITH {CLIENT_STEPS} SELECT rec_id, telephone FROM std"
STANDARDIZE_DATES_SQL = f"WITH {CLIENT_STEPS} SELECT rec_id, naissance FROM std"
STANDARDIZE_PHONES_STRICT_SQL = f"""WITH {CLIENT_STEPS}
SELECT rec_id, {R.phone_strict("telephone")} AS telephone FROM records"""

CLEAN_CLIENTS_CSV_SQL = f"""WITH {CLIENT_STEPS}
SELECT id, nom, prenom, email, telephone, pays, strftime(naissance, '%Y-%m-%d') AS naissance FROM kept"""
