"""Reference SQL (DuckDB dialect) for the product marts, over the landed shop tables."""

from __future__ import annotations

from stratum.plans.commerce_sql import ORDERS_CTE, PRODUCTS_CTE

_BOTH = PRODUCTS_CTE + ",\n" + ORDERS_CTE.replace("WITH landed_orders", "landed_orders", 1)

PRODUCT_PAIRS = (
    ORDERS_CTE
    + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM silver_order_items WHERE product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
  p.n / a.n AS confidence_a_to_b, p.n / b.n AS confidence_b_to_a,
  p.n * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs p JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b"""
)

SALES_BY_PRODUCT_VERSION = (
    _BOTH
    + """,
dated AS (
  SELECT * FROM silver_products WHERE effective_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, effective_date ORDER BY product_key DESC) = 1
),
sold AS (
  SELECT i.*, v.effective_date, v.category_name, v.price AS list_price
  FROM silver_order_items i ASOF LEFT JOIN dated v ON i.product_id = v.product_id AND i.order_date >= v.effective_date
)
SELECT product_id, effective_date, category_name, list_price, count(DISTINCT order_id) AS order_count,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, CAST(sum(line_total) AS DECIMAL(20,2)) AS total_revenue,
  CAST(sum(quantity * list_price - line_total) AS DECIMAL(20,2)) AS total_discount
FROM sold GROUP BY 1, 2, 3, 4"""
)

STOCK_COVER = (
    _BOTH
    + """,
sold AS (
  SELECT i.product_id, sum(i.quantity) AS units
  FROM silver_order_items i JOIN valid_orders USING (order_id)
  WHERE i.order_date >= DATE '2026-02-01' - INTERVAL 30 DAY AND i.order_date < DATE '2026-02-01' GROUP BY 1
)
SELECT p.product_id, name, category_name, stock_quantity, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
  CAST(CASE WHEN stock_quantity <= 0 THEN 0 WHEN units > 0
    THEN CAST((2 * stock_quantity * 300 + units) // (2 * units) AS DECIMAL(20,1)) / 10 END AS DECIMAL(20,1)) AS days_left
FROM current_products p LEFT JOIN sold s ON s.product_id = p.product_id"""
)
