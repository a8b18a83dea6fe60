"""Reference SQL (DuckDB dialect) for the sales queries, over the raw tables registered as
views under their own names. Each constant states what the query of the same purpose in
``tidyspark.plans.sales`` returns; tests compare the two."""

from tidyspark.functions import sql_rules as R

_COLS = ["order_id", "customer_email", "order_date", "amount", "currency"]


def sales_steps(source: str = "sales_feed", seq: str = "line_id") -> str:
    """Shared steps over raw lines of ``source`` ordered by ``seq``: null tokens removed,
    tagged, converted, sale lines and kept sales."""
    return f"""
lines AS (
  SELECT {seq}, {", ".join(f"{R.nt(c)} AS {c}" for c in _COLS)} FROM {source}
),
tagged AS (
  SELECT *, ({" OR ".join(f"{c} IS NULL" for c in _COLS)}) AS is_missing,
         {R.order_time("order_date")} AS order_ts,
         {R.amount("amount", "currency")} AS amount_eur
  FROM lines
),
converted AS (
  SELECT {seq}, order_id, customer_email, order_ts AS order_date, amount_eur AS amount,
         '€' AS currency
  FROM tagged WHERE NOT is_missing
),
sale_lines AS (
  SELECT {seq}, {R.strip("order_id")} AS order_id, lower({R.strip("customer_email")}) AS customer_email,
         order_date, amount, currency
  FROM converted WHERE amount >= 0
),
kept AS (
  SELECT order_id, customer_email, order_date, amount, currency FROM sale_lines
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_email ORDER BY {seq}) = 1
)"""


SALES_STEPS = sales_steps()

CLEAN_SALES_SQL = f"WITH {SALES_STEPS} SELECT * FROM kept"

SALES_MISSING_SQL = f"""WITH {SALES_STEPS}
SELECT line_id, order_id, customer_email, order_date, amount, currency FROM tagged WHERE is_missing"""

SALES_REFUNDS_SQL = f"WITH {SALES_STEPS} SELECT * FROM converted WHERE amount < 0"

REVENUE_BY_TIMESTAMP_SQL = f"""WITH {SALES_STEPS}
SELECT order_date, CAST(sum(amount) AS DECIMAL(38,8)) AS daily_revenue FROM kept
WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date"""

REVENUE_BY_DAY_SQL = f"""WITH {SALES_STEPS}
SELECT CAST(order_date AS DATE) AS order_date, CAST(sum(amount) AS DECIMAL(38,8)) AS daily_revenue
FROM kept WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

REVENUE_BY_HOUR_SQL = f"""WITH {SALES_STEPS}
SELECT date_trunc('hour', order_date) AS order_hour, CAST(sum(amount) AS DECIMAL(38,8)) AS revenue
FROM kept WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

KPI_SALES_SQL = f"""WITH {SALES_STEPS},
l AS (SELECT count(*) AS rows_before,
             count(*) FILTER (WHERE is_missing) AS missing_rows,
             count(*) FILTER (WHERE NOT is_missing AND amount_eur < 0) AS refund_rows FROM tagged),
k AS (SELECT count(*) AS rows_after,
             count(*) FILTER (WHERE order_date IS NULL) AS invalid_dates,
             count(*) FILTER (WHERE amount IS NULL) AS invalid_amounts FROM kept)
SELECT CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(rows_before - rows_after - missing_rows - refund_rows AS BIGINT) AS duplicates_removed,
       CAST(missing_rows AS BIGINT) AS missing_rows, CAST(invalid_dates AS BIGINT) AS invalid_dates,
       CAST(invalid_amounts AS BIGINT) AS invalid_amounts, CAST(refund_rows AS BIGINT) AS refund_rows
FROM l, k"""

CONVERT_AMOUNTS_SQL = f"""WITH {SALES_STEPS}
SELECT line_id, {R.amount("amount", "currency")} AS amount FROM lines"""

CONVERT_AMOUNTS_UNSIGNED_SQL = f"""WITH {SALES_STEPS}
SELECT line_id, {R.amount("amount", "currency", signed=False)} AS amount, '€' AS currency FROM lines"""

PARSE_TIMESTAMPS_SQL = f"""WITH {SALES_STEPS}
SELECT line_id, {R.order_time("order_date")} AS order_date FROM lines"""

NORMALIZE_SALES_KEYS_SQL = f"""WITH {SALES_STEPS}
SELECT line_id, {R.strip("order_id")} AS order_id, lower({R.strip("customer_email")}) AS customer_email
FROM lines"""

SALES_QUARANTINE_STRICT_SQL = f"""WITH {SALES_STEPS},
r AS (SELECT line_id, CASE WHEN is_missing THEN 'missing'
                           WHEN amount_eur IS NULL THEN 'invalid_amount'
                           WHEN order_ts IS NULL THEN 'invalid_date'
                           WHEN upper({R.strip("currency")}) NOT IN ('EUR', '€', 'USD', '$')
                           THEN 'unknown_currency' END AS reason FROM tagged)
SELECT line_id, reason FROM r WHERE reason IS NOT NULL"""

REFUNDS_DEDUPLICATED_SQL = f"""WITH {SALES_STEPS},
r AS (SELECT line_id, {R.strip("order_id")} AS order_id, lower({R.strip("customer_email")}) AS customer_email,
             order_date, amount, currency FROM converted WHERE amount < 0)
SELECT order_id, customer_email, order_date, amount, currency FROM r
QUALIFY row_number() OVER (PARTITION BY order_id, customer_email ORDER BY line_id) = 1"""

SALES_DUPLICATE_GROUPS_SQL = f"""WITH {SALES_STEPS}
SELECT order_id, customer_email, CAST(count(*) AS BIGINT) AS lines, min(line_id) AS kept_line_id,
       min(amount) <> max(amount) AS amounts_differ
FROM sale_lines GROUP BY order_id, customer_email HAVING count(*) >= 2"""

SALES_CURRENCY_MIX_SQL = f"""WITH {SALES_STEPS}
SELECT upper({R.strip("currency")}) AS currency, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(amount_eur) AS BIGINT) AS converted_lines,
       CAST(sum(amount_eur) AS DECIMAL(38,8)) AS converted_total,
       CASE WHEN upper({R.strip("currency")}) IN ('USD', '$') THEN 'usd' ELSE 'as_is' END AS treated_as
FROM tagged WHERE NOT is_missing GROUP BY 1"""

SALES_LATENESS_BY_DAY_SQL = f"""WITH {SALES_STEPS},
t AS (SELECT CAST(f.ingested_at AS TIMESTAMP) AS ing, t.order_ts AS od
      FROM tagged t JOIN (SELECT DISTINCT line_id, ingested_at FROM sales_feed) f USING (line_id))
SELECT CAST(ing AS DATE) AS ingest_day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(od) AS BIGINT) AS dated_lines,
       CAST(count(*) FILTER (WHERE CAST(od AS DATE) < CAST(ing AS DATE)) AS BIGINT) AS late_lines,
       max(CAST(trunc(epoch_us(ing - od) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM t GROUP BY 1"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""WITH {SALES_STEPS},
c AS (SELECT customer_email, CAST(sum(amount) AS DECIMAL(38,8)) AS revenue,
             CAST(count(*) AS BIGINT) AS orders FROM kept GROUP BY customer_email)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_email) AS INTEGER) AS rank,
       customer_email, revenue, orders
FROM c ORDER BY revenue DESC, customer_email LIMIT 20"""

SALES_ROW_STATUS_SQL = f"""WITH {SALES_STEPS},
kept_ids AS (
  SELECT line_id FROM sale_lines
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_email ORDER BY line_id) = 1
),
numbered AS (
  SELECT t.line_id, t.is_missing, t.amount_eur, k.line_id IS NOT NULL AS is_kept,
         row_number() OVER (PARTITION BY t.line_id) AS copy_no
  FROM tagged t LEFT JOIN kept_ids k ON t.line_id = k.line_id
)
SELECT line_id,
       CASE WHEN is_missing THEN 'missing'
            WHEN amount_eur IS NULL THEN 'invalid_amount'
            WHEN amount_eur < 0 THEN 'refund'
            WHEN is_kept AND copy_no = 1 THEN 'clean'
            ELSE 'duplicate' END AS status
FROM numbered"""

CUSTOMER_ORDER_BURSTS_SQL = f"""WITH {SALES_STEPS},
marked AS (
  SELECT *, coalesce(order_date > lag(order_date) OVER w + INTERVAL 10 MINUTE, true) AS begins
  FROM kept WHERE order_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_email ORDER BY order_date)
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY customer_email ORDER BY order_date) AS burst FROM marked
)
SELECT customer_email, min(order_date) AS first_order, max(order_date) AS last_order,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,8)) AS amount
FROM numbered GROUP BY customer_email, burst HAVING count(*) > 1"""
