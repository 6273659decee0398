"""Reference SQL (DuckDB dialect) for the shop's silver tables and gold marts.

Independent of the Spark code path: the silver tables are stated with window
functions over the daily runs (run time = the midnight after a file landed),
not with the single-pass merge operators. Views are the landed tables under
their own names (``shop_orders``, ``shop_customers``, ``shop_products``).
"""

from __future__ import annotations


def _avg6(col: str) -> str:
    """Mean of a DECIMAL(10,2) column, half away from zero to 6 places, as DECIMAL(14,6)."""
    s = f"sum(CAST({col} * 100 AS BIGINT))"
    n = f"count({col})"
    r = f"((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * ((2 * abs({s}) * 10000 + {n}) // (2 * {n})))"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({r} AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(14,6)) END"


_RUN = "CAST(CAST(landed_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)"

_VALID = "status IS NOT NULL AND status NOT IN ('cancelled', 'refunded', 'failed')"

_ORDERS = f"""
WITH landed_orders AS (
  SELECT *, {_RUN} AS run FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at) = 1
),
typed_orders AS (
  SELECT order_id, customer_id, TRY_CAST(order_date AS TIMESTAMP) AS order_date, status,
         TRY_CAST(total AS DECIMAL(10,2)) AS total, currency, payment_method, billing_address, line_items,
         run, landed_at, source_file
  FROM landed_orders
),
silver_orders AS (
  SELECT order_id, customer_id, order_date,
         CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
         status, total, currency, payment_method,
         billing_address.first_name AS billing_first_name, billing_address.last_name AS billing_last_name,
         billing_address.city AS billing_city, billing_address.state AS billing_state,
         billing_address.country AS billing_country, billing_address.email AS billing_email,
         CAST(len(line_items) AS INTEGER) AS item_count, run AS _updated_at
  FROM typed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC) = 1
),
valid_orders AS (SELECT * FROM silver_orders WHERE {_VALID}),
order_run_winners AS (
  SELECT * FROM typed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id, run ORDER BY landed_at DESC, source_file DESC) = 1
),
run_lines AS (
  SELECT order_id, customer_id, order_date, run, UNNEST(line_items) AS line FROM order_run_winners
),
silver_order_items AS (
  SELECT order_id, concat_ws('-', order_id, line.product_id) AS order_item_id, customer_id, order_date,
         line.product_id AS product_id, line.name AS product_name, line.sku AS sku,
         TRY_CAST(line.quantity AS INTEGER) AS quantity,
         TRY_CAST(line.price AS DECIMAL(10,2)) AS unit_price,
         TRY_CAST(TRY_CAST(line.quantity AS INTEGER) * TRY_CAST(line.price AS DECIMAL(10,2)) AS DECIMAL(10,2)) AS line_total,
         run AS _updated_at
  FROM run_lines
  QUALIFY run = max(run) OVER (PARTITION BY concat_ws('-', order_id, line.product_id))
)"""

_CUSTOMERS = f"""
WITH landed_customers AS (
  SELECT *, {_RUN} AS run FROM shop_customers
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at) = 1
),
typed_customers AS (
  SELECT customer_id, email, first_name, last_name, concat_ws(' ', first_name, last_name) AS full_name, username,
         billing.address_1 AS billing_address, billing.city AS billing_city, billing.state AS billing_state,
         billing.postcode AS billing_postcode, billing.country AS billing_country, billing.phone AS billing_phone,
         shipping.address_1 AS shipping_address, shipping.city AS shipping_city, shipping.state AS shipping_state,
         shipping.postcode AS shipping_postcode, shipping.country AS shipping_country,
         TRY_CAST(date_created AS TIMESTAMP) AS date_created, TRY_CAST(date_modified AS TIMESTAMP) AS date_modified,
         run, landed_at, source_file
  FROM landed_customers
),
customer_run_winners AS (
  SELECT * FROM typed_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id, run
                             ORDER BY date_modified DESC NULLS LAST, landed_at DESC, source_file DESC) = 1
),
first_versions AS (
  SELECT * FROM customer_run_winners QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY run) = 1
),
best_versions AS (
  SELECT * FROM customer_run_winners WHERE date_modified IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY date_modified DESC, run ASC) = 1
),
chosen AS (
  SELECT f.customer_id, f.date_created AS first_created,
         CASE WHEN f.date_modified IS NULL THEN f.source_file ELSE b.source_file END AS chosen_file
  FROM first_versions f LEFT JOIN best_versions b USING (customer_id)
),
silver_customers AS (
  SELECT w.customer_id, w.email, w.first_name, w.last_name, w.full_name, w.username,
         w.billing_address, w.billing_city, w.billing_state, w.billing_postcode, w.billing_country, w.billing_phone,
         w.shipping_address, w.shipping_city, w.shipping_state, w.shipping_postcode, w.shipping_country,
         c.first_created AS date_created, w.date_modified, w.run AS _updated_at, true AS _is_current
  FROM chosen c JOIN customer_run_winners w ON w.customer_id = c.customer_id AND w.source_file = c.chosen_file
)"""

_PRODUCTS = f"""
WITH landed_products AS (
  SELECT *, {_RUN} AS run FROM shop_products
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at) = 1
),
typed_products AS (
  SELECT product_id, name, slug, sku, TRY_CAST(price AS DECIMAL(10,2)) AS price,
         TRY_CAST(regular_price AS DECIMAL(10,2)) AS regular_price, TRY_CAST(sale_price AS DECIMAL(10,2)) AS sale_price,
         TRY_CAST(stock_quantity AS INTEGER) AS stock_quantity, stock_status,
         categories[1].id AS category_id, categories[1].name AS category_name,
         TRY_CAST(date_modified AS TIMESTAMP) AS date_modified, run, landed_at, source_file
  FROM landed_products
),
product_run_winners AS (
  SELECT * FROM typed_products
  QUALIFY row_number() OVER (PARTITION BY product_id, run
                             ORDER BY date_modified DESC NULLS LAST, landed_at DESC, source_file DESC) = 1
),
flagged AS (
  SELECT *, lag(price) OVER w AS prev_price, lag(stock_quantity) OVER w AS prev_stock,
         row_number() OVER w AS pos
  FROM product_run_winners WINDOW w AS (PARTITION BY product_id ORDER BY run)
),
product_versions AS (
  SELECT * FROM flagged
  WHERE pos = 1 OR price IS DISTINCT FROM prev_price OR stock_quantity IS DISTINCT FROM prev_stock
),
silver_products AS (
  SELECT CAST(row_number() OVER (ORDER BY run, product_id) AS BIGINT) AS product_key,
         product_id, name, slug, sku, price, regular_price, sale_price, stock_quantity, stock_status,
         category_id, category_name, date_modified AS effective_date,
         lead(run) OVER (PARTITION BY product_id ORDER BY run) AS end_date,
         lead(run) OVER (PARTITION BY product_id ORDER BY run) IS NULL AS is_current,
         coalesce(lead(run) OVER (PARTITION BY product_id ORDER BY run), run) AS _updated_at
  FROM product_versions
),
current_products AS (SELECT * FROM silver_products WHERE is_current)"""

SILVER_ORDERS = _ORDERS + "\nSELECT * FROM silver_orders"

SILVER_ORDER_ITEMS = _ORDERS + "\nSELECT * FROM silver_order_items"

SILVER_CUSTOMERS = _CUSTOMERS + "\nSELECT * FROM silver_customers"

SILVER_PRODUCTS_SCD2 = _PRODUCTS + "\nSELECT * FROM silver_products"

CURRENT_PRODUCTS = _PRODUCTS + "\nSELECT * FROM current_products"

PRODUCT_VERSION_COUNTS = (
    _PRODUCTS
    + """
SELECT count(*) AS total_versions, count(*) FILTER (WHERE is_current) AS current_versions,
       count(*) FILTER (WHERE NOT is_current) AS historical_versions
FROM silver_products"""
)

PRODUCT_PRICE_HISTORY = (
    _PRODUCTS
    + """
SELECT product_id, name, price, stock_quantity, effective_date, end_date, is_current FROM silver_products
ORDER BY product_id, effective_date NULLS FIRST, is_current, end_date NULLS FIRST LIMIT 20"""
)

_ORDER_MEASURES = f"""count(order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
  CAST(sum(total) AS DECIMAL(20,2)) AS gross_revenue, {_avg6('total')} AS avg_order_value"""

GOLD_DAILY_SALES = (
    _ORDERS
    + f"""
SELECT CAST(order_date AS DATE) AS sale_date, {_ORDER_MEASURES},
  CAST(sum(item_count) AS BIGINT) AS total_items_sold
FROM valid_orders GROUP BY 1 ORDER BY 1 DESC NULLS LAST"""
)

GOLD_SALES_BY_COUNTRY = (
    _ORDERS
    + f"""
SELECT billing_country AS country, {_ORDER_MEASURES},
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM valid_orders GROUP BY 1 ORDER BY gross_revenue DESC NULLS LAST"""
)

GOLD_MONTHLY_TRENDS = (
    _ORDERS
    + f""",
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month, {_ORDER_MEASURES}
  FROM valid_orders GROUP BY 1
),
with_prev AS (SELECT *, lag(gross_revenue) OVER (ORDER BY month ASC NULLS FIRST) AS prev FROM monthly)
SELECT month, total_orders, unique_customers, gross_revenue, avg_order_value,
  CAST(gross_revenue - prev AS DECIMAL(21,2)) AS revenue_change,
  CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE
    CAST((CASE WHEN (gross_revenue - prev) * prev < 0 THEN -1 ELSE 1 END)
      * ((2 * abs(CAST((gross_revenue - prev) * 100 AS BIGINT)) * 10000 + abs(CAST(prev * 100 AS BIGINT)))
         // (2 * abs(CAST(prev * 100 AS BIGINT)))) AS DOUBLE) / 100.0 END AS revenue_change_pct
FROM with_prev ORDER BY month DESC NULLS LAST"""
)

ORDER_STATUS_SUMMARY = (
    _ORDERS
    + """
SELECT status, count(*) AS order_count, CAST(sum(total) AS DECIMAL(20,2)) AS total_revenue
FROM silver_orders GROUP BY status ORDER BY total_revenue DESC NULLS LAST"""
)

_ITEMS_WITH_PRODUCTS = (
    _ORDERS.replace("WITH landed_orders", "landed_orders", 1)
    + """,
items_joined AS (
  SELECT i.*, p.category_name, p.price AS current_price
  FROM silver_order_items i LEFT JOIN current_products p ON p.product_id = i.product_id
)"""
)

GOLD_PRODUCT_PERFORMANCE = (
    _PRODUCTS
    + ",\n"
    + _ITEMS_WITH_PRODUCTS
    + f"""
SELECT product_id, product_name, category_name, current_price,
  count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
  CAST(sum(line_total) AS DECIMAL(20,2)) AS total_revenue, {_avg6('unit_price')} AS avg_selling_price
FROM items_joined GROUP BY product_id, product_name, category_name, current_price
ORDER BY total_revenue DESC NULLS LAST"""
)

GOLD_SALES_BY_CATEGORY = (
    _PRODUCTS
    + ",\n"
    + _ITEMS_WITH_PRODUCTS
    + """
SELECT coalesce(category_name, 'Unknown') AS category, count(DISTINCT order_id) AS order_count,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, CAST(sum(line_total) AS DECIMAL(20,2)) AS total_revenue,
  count(DISTINCT product_id) AS unique_products
FROM items_joined GROUP BY category_name ORDER BY total_revenue DESC NULLS LAST"""
)

_CUSTOMERS_AND_ORDERS = _CUSTOMERS + ",\n" + _ORDERS.replace("WITH landed_orders", "landed_orders", 1)

GOLD_CUSTOMER_LTV = (
    _CUSTOMERS_AND_ORDERS
    + f""",
per_customer AS (
  SELECT customer_id, count(order_id) AS total_orders, CAST(sum(total) AS DECIMAL(20,2)) AS lifetime_value,
         {_avg6('total')} AS avg_order_value, min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM valid_orders GROUP BY customer_id
)
SELECT c.customer_id, c.full_name, c.email, c.billing_country, c.billing_city, c.date_created AS customer_since,
  coalesce(p.total_orders, 0) AS total_orders, p.lifetime_value, p.avg_order_value,
  p.first_order_date, p.last_order_date,
  CAST(datediff('day', CAST(p.first_order_date AS DATE), CAST(p.last_order_date AS DATE)) AS INTEGER) AS customer_tenure_days,
  CAST(datediff('day', CAST(p.last_order_date AS DATE), DATE '2026-02-01') AS INTEGER) AS days_since_last_order,
  CASE WHEN datediff('day', CAST(p.last_order_date AS DATE), DATE '2026-02-01') <= 30 THEN 'Active'
       WHEN datediff('day', CAST(p.last_order_date AS DATE), DATE '2026-02-01') <= 90 THEN 'At Risk'
       WHEN datediff('day', CAST(p.last_order_date AS DATE), DATE '2026-02-01') <= 180 THEN 'Dormant'
       ELSE 'Churned' END AS customer_status
FROM silver_customers c LEFT JOIN per_customer p USING (customer_id)
ORDER BY p.lifetime_value DESC NULLS LAST"""
)

_RFM = (
    _CUSTOMERS_AND_ORDERS
    + """,
rfm_base AS (
  SELECT customer_id,
         CAST(datediff('day', CAST(max(order_date) AS DATE), DATE '2026-02-01') AS INTEGER) AS recency,
         count(order_id) AS frequency, CAST(sum(total) AS DECIMAL(20,2)) AS monetary
  FROM valid_orders GROUP BY customer_id
),
scored AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency DESC NULLS LAST, customer_id) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
  FROM rfm_base
),
gold_customer_rfm AS (
  SELECT s.customer_id, c.full_name, c.email, c.billing_country, s.recency AS days_since_last_purchase,
    s.frequency AS total_orders, s.monetary AS total_spend, s.r_score, s.f_score, s.m_score,
    CAST(s.r_score AS VARCHAR) || CAST(s.f_score AS VARCHAR) || CAST(s.m_score AS VARCHAR) AS rfm_score,
    CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
         WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal Customers'
         WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
         WHEN r_score >= 3 AND f_score >= 3 THEN 'Potential Loyalists'
         WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
         WHEN r_score <= 2 AND f_score <= 2 AND m_score >= 4 THEN 'Cant Lose Them'
         WHEN r_score <= 2 AND f_score <= 2 THEN 'Hibernating'
         ELSE 'Need Attention' END AS customer_segment
  FROM scored s JOIN silver_customers c USING (customer_id)
)"""
)

GOLD_CUSTOMER_RFM = _RFM + "\nSELECT * FROM gold_customer_rfm ORDER BY total_spend DESC NULLS LAST"

RFM_SEGMENT_SUMMARY = (
    _RFM
    + """
SELECT customer_segment, count(*) AS customer_count, CAST(sum(total_spend) AS DECIMAL(30,2)) AS total_revenue
FROM gold_customer_rfm GROUP BY customer_segment ORDER BY total_revenue DESC NULLS LAST"""
)

GOLD_CUSTOMER_COHORTS = (
    _ORDERS
    + """,
firsts AS (
  SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS TIMESTAMP) AS cohort_month
  FROM valid_orders GROUP BY customer_id
),
grid AS (
  SELECT f.cohort_month,
    CAST((year(date_trunc('month', o.order_date)) - year(f.cohort_month)) * 12
         + (month(date_trunc('month', o.order_date)) - month(f.cohort_month)) AS INTEGER) AS months_since_first,
    count(DISTINCT o.customer_id) AS active_customers
  FROM valid_orders o JOIN firsts f USING (customer_id)
  GROUP BY 1, 2
)
SELECT cohort_month, months_since_first, active_customers,
  CAST(sum(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since_first ASC NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_customers
FROM grid ORDER BY cohort_month NULLS FIRST, months_since_first NULLS FIRST"""
)

GOLD_CUSTOMER_GEOGRAPHY = (
    _CUSTOMERS
    + """
SELECT billing_country AS country, billing_state AS state, billing_city AS city,
  count(DISTINCT customer_id) AS customer_count,
  count(DISTINCT CASE WHEN _is_current THEN customer_id END) AS active_customers
FROM silver_customers GROUP BY 1, 2, 3 ORDER BY customer_count DESC"""
)

CUSTOMER_COUNTRY_COUNTS = (
    _CUSTOMERS
    + "\nSELECT billing_country, count(*) AS count FROM silver_customers GROUP BY 1 ORDER BY count DESC"
)

CUSTOMER_KEY_UNIQUENESS = (
    _CUSTOMERS
    + """
SELECT count(*) AS total_rows,
  count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys
FROM silver_customers"""
)


# Bronze rows but for the time of the run that read them.
_BRONZE_AUDIT = "source_file AS _source_file"


def _one_per_file(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at) = 1)"


BRONZE_ORDERS_INGEST = f"""SELECT order_id, customer_id, TRY_CAST(order_date AS TIMESTAMP) AS order_date, status,
  TRY_CAST(total AS DECIMAL(10,2)) AS total, currency, payment_method, billing_address,
  list_transform(line_items, lambda x: struct_pack(product_id := x.product_id, name := x.name,
    quantity := TRY_CAST(x.quantity AS INTEGER), price := TRY_CAST(x.price AS DECIMAL(10,2)), sku := x.sku)) AS line_items,
  {_BRONZE_AUDIT}
FROM {_one_per_file('shop_orders')}"""

BRONZE_CUSTOMERS_INGEST = f"""SELECT customer_id, email, first_name, last_name, username,
  TRY_CAST(date_created AS TIMESTAMP) AS date_created, TRY_CAST(date_modified AS TIMESTAMP) AS date_modified,
  billing, shipping, {_BRONZE_AUDIT}
FROM {_one_per_file('shop_customers')}"""

BRONZE_PRODUCTS_INGEST = f"""SELECT product_id, name, slug, sku, TRY_CAST(price AS DECIMAL(10,2)) AS price,
  TRY_CAST(regular_price AS DECIMAL(10,2)) AS regular_price, TRY_CAST(sale_price AS DECIMAL(10,2)) AS sale_price,
  TRY_CAST(stock_quantity AS INTEGER) AS stock_quantity, stock_status, categories,
  TRY_CAST(date_created AS TIMESTAMP) AS date_created, TRY_CAST(date_modified AS TIMESTAMP) AS date_modified,
  {_BRONZE_AUDIT}
FROM {_one_per_file('shop_products')}"""

COMMERCE_LANDING_INVENTORY = """
WITH files AS (
  SELECT DISTINCT 'orders' AS entity, source_file FROM shop_orders WHERE source_file IS NOT NULL
  UNION SELECT DISTINCT 'customers', source_file FROM shop_customers WHERE source_file IS NOT NULL
  UNION SELECT DISTINCT 'products', source_file FROM shop_products WHERE source_file IS NOT NULL
),
per AS (SELECT entity, count(*) AS file_count, list(source_file ORDER BY source_file)[1:10] AS first_files
        FROM files GROUP BY entity),
names AS (SELECT unnest(['orders', 'customers', 'products']) AS entity)
SELECT n.entity, CAST(coalesce(p.file_count, 0) AS BIGINT) AS file_count,
       coalesce(p.first_files, CAST([] AS VARCHAR[])) AS first_files
FROM names n LEFT JOIN per p USING (entity)
UNION ALL
SELECT 'all', CAST(coalesce(sum(file_count), 0) AS BIGINT), CAST([] AS VARCHAR[]) FROM per"""


def _counts(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in parts.items()
    )


COMMERCE_DAILY_JOB = _counts(
    {
        "commerce_landing_inventory": COMMERCE_LANDING_INVENTORY,
        "bronze_orders_ingest": BRONZE_ORDERS_INGEST,
        "bronze_customers_ingest": BRONZE_CUSTOMERS_INGEST,
        "bronze_products_ingest": BRONZE_PRODUCTS_INGEST,
        "silver_customers": SILVER_CUSTOMERS,
        "silver_orders": SILVER_ORDERS,
        "silver_order_items": SILVER_ORDER_ITEMS,
        "silver_products_scd2": SILVER_PRODUCTS_SCD2,
        "gold_daily_sales": GOLD_DAILY_SALES,
        "gold_sales_by_country": GOLD_SALES_BY_COUNTRY,
        "gold_product_performance": GOLD_PRODUCT_PERFORMANCE,
        "gold_sales_by_category": GOLD_SALES_BY_CATEGORY,
        "gold_monthly_trends": GOLD_MONTHLY_TRENDS,
        "gold_customer_ltv": GOLD_CUSTOMER_LTV,
        "gold_customer_rfm": GOLD_CUSTOMER_RFM,
        "gold_customer_cohorts": GOLD_CUSTOMER_COHORTS,
        "gold_customer_geography": GOLD_CUSTOMER_GEOGRAPHY,
    }
)

# Every order's state at every month's end, compared with the month before.
SALES_RESTATEMENT = (
    _ORDERS
    + f""",
months AS (SELECT month, row_number() OVER (ORDER BY month) AS n FROM (SELECT DISTINCT date_trunc('month', landed_at) AS month FROM typed_orders)),
states AS (
  SELECT m.n, m.month, o.* FROM months m JOIN typed_orders o ON date_trunc('month', o.landed_at) <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.n, order_id ORDER BY landed_at DESC, source_file DESC) = 1
),
booked AS (SELECT n, order_id, CAST(date_trunc('month', order_date) AS DATE) AS sale_month, coalesce(total, 0) AS total FROM states WHERE {_VALID}),
changes AS (
  SELECT coalesce(a.n, b.n + 1) AS n, CASE WHEN a.n IS NULL THEN b.sale_month ELSE a.sale_month END AS sale_month,
    (a.n IS NOT NULL)::INT - (b.n IS NOT NULL)::INT AS orders, coalesce(a.total, 0) - coalesce(b.total, 0) AS revenue
  FROM booked a FULL JOIN booked b ON a.n = b.n + 1 AND a.order_id = b.order_id AND a.sale_month IS NOT DISTINCT FROM b.sale_month
  WHERE a.total IS DISTINCT FROM b.total
)
SELECT sale_month, CAST(month AS DATE) AS booking_month, CAST(sum(orders) AS BIGINT) AS orders_change,
  CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue_change,
  CAST((SELECT coalesce(sum(total), 0) FROM booked k WHERE k.n = months.n AND k.sale_month IS NOT DISTINCT FROM changes.sale_month) AS DECIMAL(20,2)) AS revenue_to_date
FROM changes JOIN months USING (n) GROUP BY sale_month, month, months.n"""
)

ORDER_STATUS_FLOW = """
WITH versions AS (
  SELECT order_id, status,
         lag(status) OVER (PARTITION BY order_id ORDER BY landed_at, source_file) AS from_status,
         row_number() OVER (PARTITION BY order_id ORDER BY landed_at, source_file) AS pos
  FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at) = 1)
)
SELECT from_status, status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM versions WHERE pos > 1 GROUP BY 1, 2 ORDER BY transitions DESC"""

PRODUCT_PRICE_CHANGES = (
    _PRODUCTS
    + """,
paired AS (
  SELECT product_id, name, effective_date, price AS new_price,
         lag(price) OVER w AS old_price, row_number() OVER w AS pos
  FROM silver_products WINDOW w AS (PARTITION BY product_id ORDER BY product_key)
)
SELECT product_id, name, effective_date AS changed_at, old_price, new_price,
  CAST(new_price - old_price AS DECIMAL(11,2)) AS price_change,
  CASE WHEN old_price IS NULL OR old_price = 0 OR new_price IS NULL THEN NULL ELSE
    CAST((CASE WHEN (new_price - old_price) * old_price < 0 THEN -1 ELSE 1 END)
      * ((2 * abs(CAST((new_price - old_price) * 100 AS BIGINT)) * 10000 + abs(CAST(old_price * 100 AS BIGINT)))
         // (2 * abs(CAST(old_price * 100 AS BIGINT)))) AS DOUBLE) / 100.0 END AS price_change_pct
FROM paired WHERE pos > 1 AND old_price IS DISTINCT FROM new_price
ORDER BY product_id, changed_at NULLS FIRST"""
)

# For the reference SQL of other marts over the same silver tables.
ORDERS_CTE, PRODUCTS_CTE = _ORDERS, _PRODUCTS
