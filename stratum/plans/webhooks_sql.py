"""Reference SQL (DuckDB dialect) for the webhook path, over the ``webhook_requests`` view.

DuckDB's JSON functions read the request bodies directly; the Spark side goes
through the landed envelope text, so agreement also checks the envelope round trip.
"""

from __future__ import annotations

_ACCEPTED = r"""
WITH judged AS (
  SELECT *, CASE WHEN NOT json_valid(body) THEN 400
                 WHEN NOT regexp_matches(body, '^[ \t\n\r]*\{') THEN 500 ELSE 200 END AS status_code
  FROM webhook_requests
),
env AS (
  SELECT request_id, body, received_at,
         coalesce(headers['x-wc-webhook-topic'], 'unknown') AS webhook_topic,
         coalesce(headers['x-wc-webhook-source'], 'unknown') AS webhook_source
  FROM judged WHERE status_code = 200
),
keyed AS (
  SELECT *, split_part(webhook_topic, '.', 1) AS entity_type,
         CASE WHEN position('.' IN webhook_topic) = 0 THEN 'unknown' ELSE split_part(webhook_topic, '.', 2) END AS action,
         coalesce(json_extract_string(body, '$.id'), 'unknown') AS entity_id
  FROM env
),
envelopes AS (
  SELECT *, CASE entity_type WHEN 'order' THEN 'orders' WHEN 'customer' THEN 'customers'
                             WHEN 'product' THEN 'products' ELSE 'unknown' END AS prefix
  FROM keyed
),
order_events AS (
  SELECT json_extract_string(body, '$.id') AS order_id,
         json_extract_string(body, '$.customer_id') AS customer_id,
         TRY_CAST(json_extract_string(body, '$.date_created') AS TIMESTAMP) AS order_date,
         json_extract_string(body, '$.status') AS status,
         TRY_CAST(json_extract_string(body, '$.total') AS DECIMAL(10,2)) AS total,
         json_extract_string(body, '$.currency') AS currency,
         json_extract_string(body, '$.payment_method') AS payment_method,
         json_extract_string(body, '$.billing.first_name') AS billing_first_name,
         json_extract_string(body, '$.billing.last_name') AS billing_last_name,
         json_extract_string(body, '$.billing.city') AS billing_city,
         json_extract_string(body, '$.billing.country') AS billing_country,
         json_extract_string(body, '$.billing.email') AS billing_email,
         CASE WHEN json_type(body, '$.line_items') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.line_items') AS INTEGER) END AS item_count,
         webhook_topic AS _webhook_topic, received_at,
         TIMESTAMP '2026-02-02 00:00:00' AS _ingest_timestamp,
         prefix || '/' || entity_type || '_' || entity_id || '_' || action || '_'
           || strftime(received_at, '%Y%m%d_%H%M%S_%f') || '.json' AS object_key,
         body
  FROM envelopes WHERE prefix = 'orders'
),
webhook_orders AS (
  SELECT * EXCLUDE (object_key, body) FROM order_events WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, object_key) = 1
),
webhook_order_items AS (
  SELECT order_id, json_extract_string(l, '$.id') AS line_item_id,
         json_extract_string(l, '$.product_id') AS product_id, json_extract_string(l, '$.name') AS product_name,
         json_extract_string(l, '$.sku') AS sku, TRY_CAST(json_extract_string(l, '$.quantity') AS INTEGER) AS quantity,
         TRY_CAST(json_extract_string(l, '$.price') AS DECIMAL(10,2)) AS unit_price,
         TRY_CAST(json_extract_string(l, '$.total') AS DECIMAL(10,2)) AS line_total
  FROM (SELECT order_id, UNNEST(json_extract(body, '$.line_items[*]')) AS l FROM order_events
        WHERE order_id IS NOT NULL AND json_type(body, '$.line_items') = 'ARRAY')
)"""


def _avg6(col: str) -> str:
    s = f"sum(CAST({col} * 100 AS BIGINT))"
    n = f"count({col})"
    r = f"((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * ((2 * abs({s}) * 10000 + {n}) // (2 * {n})))"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({r} AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(14,6)) END"


_VALID = "status IS NOT NULL AND status NOT IN ('cancelled', 'refunded', 'failed')"
_MEASURES = f"""count(order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
  CAST(sum(total) AS DECIMAL(20,2)) AS gross_revenue, {_avg6('total')} AS avg_order_value"""

WEBHOOK_REJECTS = r"""
SELECT request_id, CAST(status_code AS INTEGER) AS status_code,
  CASE WHEN status_code = 400 THEN 'Invalid JSON payload' ELSE 'Payload is not a JSON object' END AS error
FROM (SELECT request_id, CASE WHEN NOT json_valid(body) THEN 400
                              WHEN NOT regexp_matches(body, '^[ \t\n\r]*\{') THEN 500 ELSE 200 END AS status_code
      FROM webhook_requests)
WHERE status_code <> 200"""

WEBHOOK_ORDERS = _ACCEPTED + "\nSELECT * FROM webhook_orders"

WEBHOOK_ORDER_ITEMS = _ACCEPTED + "\nSELECT * FROM webhook_order_items"

WEBHOOK_DAILY_SALES = (
    _ACCEPTED
    + f"\nSELECT CAST(CAST(order_date AS DATE) AS TIMESTAMP) AS sale_date, {_MEASURES}"
    + f"\nFROM webhook_orders WHERE {_VALID} GROUP BY 1 ORDER BY 1 DESC NULLS LAST"
)

WEBHOOK_SALES_BY_COUNTRY = (
    _ACCEPTED
    + f"\nSELECT billing_country, {_MEASURES}"
    + f"\nFROM webhook_orders WHERE {_VALID} GROUP BY 1 ORDER BY gross_revenue DESC NULLS LAST"
)

WEBHOOK_PRODUCT_SALES = (
    _ACCEPTED
    + f"""
SELECT product_id, product_name, sku, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
  CAST(sum(line_total) AS DECIMAL(20,2)) AS total_revenue, count(order_id) AS order_count,
  {_avg6('unit_price')} AS avg_unit_price
FROM webhook_order_items GROUP BY 1, 2, 3 ORDER BY total_revenue DESC NULLS LAST"""
)


def _counts(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in parts.items()
    )


WEBHOOK_STREAM_JOB = _counts(
    {
        "webhook_rejects": WEBHOOK_REJECTS,
        "webhook_envelopes": _ACCEPTED + "\nSELECT * FROM envelopes",
        "webhook_bronze": _ACCEPTED + "\nSELECT * FROM order_events",
        "webhook_orders": WEBHOOK_ORDERS,
        "webhook_order_items": WEBHOOK_ORDER_ITEMS,
        "webhook_daily_sales": WEBHOOK_DAILY_SALES,
        "webhook_sales_by_country": WEBHOOK_SALES_BY_COUNTRY,
        "webhook_product_sales": WEBHOOK_PRODUCT_SALES,
    }
)
