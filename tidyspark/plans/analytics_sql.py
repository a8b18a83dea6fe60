"""Reference SQL (DuckDB dialect) for the analyses joining clean sales and clean clients."""

from tidyspark.plans.clients_sql import CLIENT_STEPS
from tidyspark.plans.sales_sql import SALES_STEPS

_STEPS = SALES_STEPS + ",\n" + CLIENT_STEPS.replace("\nkept AS", "\nclient_kept AS").replace(
    "tagged", "client_tagged")

CLIENT_REVENUE_SQL = f"""WITH {_STEPS},
per_email AS (SELECT customer_email AS email, count(*) AS orders, sum(amount) AS revenue,
                     min(order_date) AS first_order, max(order_date) AS last_order
              FROM kept GROUP BY 1)
SELECT c.email, c.id, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(38,8)) AS revenue, p.first_order, p.last_order
FROM client_kept c LEFT JOIN per_email p ON c.email = p.email"""

REVENUE_BY_COUNTRY_SQL = f"""WITH {_STEPS}
SELECT c.pays, CAST(count(*) AS BIGINT) AS orders, CAST(sum(s.amount) AS DECIMAL(38,8)) AS revenue
FROM kept s LEFT JOIN client_kept c ON s.customer_email = c.email GROUP BY c.pays"""

ORPHAN_SALES_SQL = f"""WITH {_STEPS}
SELECT * FROM kept s WHERE NOT EXISTS (SELECT 1 FROM client_kept c WHERE c.email = s.customer_email)"""


# Scores by counting the clients with a smaller value; in five parts of equal size.
CLIENT_VALUE_SCORES_SQL = f"""WITH revenue AS ({CLIENT_REVENUE_SQL})
SELECT email, id, last_order, orders, revenue,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_order) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS INTEGER) AS revenue_score
FROM revenue WHERE last_order IS NOT NULL"""
