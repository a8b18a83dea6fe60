"""Reference SQL (DuckDB dialect) for the catalog queries, over the raw tables registered
as views under their own names."""

from tidyspark.functions import sql_rules as R

_COLS = ["sku", "name", "category", "weight", "weight_unit", "price", "currency"]
_OUT = ["sku", "name", "category", "weight", "weight_unit", "price", "currency"]


def catalog_steps(fr: str = "catalog_fr", us: str = "catalog_us", seq: str = "row_no") -> str:
    """Shared steps over the raw French and US rows ordered by ``seq`` within a source."""
    return f"""
catalog_rows AS (
  SELECT 'fr' AS source, 0 AS source_rank, {seq}, {", ".join(f"{R.nt(c)} AS {c}" for c in _COLS)} FROM {fr}
  UNION ALL
  SELECT 'us' AS source, 1 AS source_rank, {seq}, {", ".join(f"{R.nt(c)} AS {c}" for c in _COLS)} FROM {us}
),
mapping AS (
  SELECT {R.nt("source_category")} AS source_category, {R.nt("target_category")} AS target_category,
         row_number() OVER () AS map_seq
  FROM category_map
),
mapped AS (
  SELECT r.source, r.source_rank, {", ".join("r." + x.strip() for x in seq.split(","))}, {R.sku("r.sku")} AS sku, r.name,
         r.category AS raw_category, m.target_category AS category,
         {R.weight_text("r.weight")} AS weight, r.weight_unit, {R.price("r.price")} AS price,
         '€' AS currency, m.map_seq
  FROM catalog_rows r LEFT JOIN mapping m ON r.category IS NOT DISTINCT FROM m.source_category
),
tagged AS (
  SELECT *, (name IS NULL OR category IS NULL OR weight IS NULL OR price IS NULL) AS is_missing
  FROM mapped
),
kept AS (
  SELECT * FROM tagged WHERE NOT is_missing
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY source_rank, {seq}, map_seq) = 1
)"""


CATALOG_STEPS = catalog_steps()

CLEAN_CATALOG_SQL = f"WITH {CATALOG_STEPS} SELECT {', '.join(_OUT)} FROM kept"

CATALOG_MISSING_SQL = f"""WITH {CATALOG_STEPS}
SELECT source, row_no, {', '.join(_OUT)} FROM tagged WHERE is_missing"""

KPI_CATALOG_SQL = f"""WITH {CATALOG_STEPS},
a AS (SELECT count(*) AS rows_before, count(*) FILTER (WHERE is_missing) AS missing_rows FROM tagged),
b AS (SELECT count(*) AS rows_after FROM kept)
SELECT CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_before - rows_after AS BIGINT) AS duplicates_removed,
       CAST(missing_rows AS BIGINT) AS missing_rows
FROM a, b"""

MAP_CATEGORIES_SQL = f"WITH {CATALOG_STEPS} SELECT source, row_no, raw_category, category FROM mapped"

UNMAPPED_CATEGORIES_SQL = f"""WITH {CATALOG_STEPS}
SELECT source, category AS raw_category, CAST(count(*) AS BIGINT) AS rows FROM catalog_rows r
WHERE NOT EXISTS (SELECT 1 FROM mapping m WHERE r.category IS NOT DISTINCT FROM m.source_category)
GROUP BY 1, 2"""

CATALOG_PRICE_BY_CATEGORY_SQL = f"""WITH {CATALOG_STEPS}
SELECT category, CAST(count(*) AS BIGINT) AS products, CAST(avg(price) AS DOUBLE) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, avg(weight) AS avg_weight
FROM kept GROUP BY category"""

CATALOG_CROSS_SOURCE_CONFLICTS_SQL = f"""WITH {CATALOG_STEPS},
firsts AS (
  SELECT * FROM tagged WHERE NOT is_missing AND sku <> 'NAN'
  QUALIFY row_number() OVER (PARTITION BY sku, source ORDER BY row_no, map_seq) = 1
)
SELECT f.sku, f.price AS fr_price, u.price AS us_price, f.weight AS fr_weight, u.weight AS us_weight,
       f.category AS fr_category, u.category AS us_category,
       (f.price <> u.price OR f.weight <> u.weight OR f.category <> u.category) AS differs
FROM firsts f JOIN firsts u ON f.sku = u.sku AND f.source = 'fr' AND u.source = 'us'"""

WEIGHTS_FROM_TEXT_SQL = f"""WITH {CATALOG_STEPS}
SELECT source, row_no, {R.weight_text("weight")} AS weight FROM catalog_rows"""

WEIGHTS_FROM_UNIT_SQL = f"""WITH {CATALOG_STEPS}
SELECT source, row_no, {R.weight_unit("weight", "weight_unit")} AS weight FROM catalog_rows"""

STANDARDIZE_PRICES_SQL = f"""WITH {CATALOG_STEPS}
SELECT source, row_no, {R.price("price")} AS price FROM catalog_rows"""

NORMALIZE_SKUS_SQL = f"""WITH {CATALOG_STEPS}
SELECT source, row_no, {R.sku("sku")} AS sku FROM catalog_rows"""
