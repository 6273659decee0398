"""Reference SQL (DuckDB dialect) for the form intake jobs.

RE2, DuckDB's regular-expression engine, has an ASCII-only ``\\s``; the class
below spells out the Unicode White_Space characters instead, which is what the
Spark rules use through Java's ``(?U)\\s``.
"""

from __future__ import annotations

# The Unicode White_Space characters, as the body of a regular-expression class.
_WS = (
    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def _blank(col: str) -> str:
    return f"({col} IS NULL OR regexp_full_match({col}, '[{_WS}]*'))"


def _empty(col: str) -> str:
    return f"({col} IS NULL OR {col} = '')"


_EMAIL_OK = f"coalesce(regexp_full_match(email, '[^{_WS}@]+@[^{_WS}@]+\\.[^{_WS}@]+'), false)"

_CONTACT_REASON = f"""CASE WHEN {_blank('full_name')} THEN 'Full Name is required'
       WHEN {_blank('email')} THEN 'Email is required'
       WHEN NOT {_EMAIL_OK} THEN 'Please enter a valid email'
       WHEN {_blank('message')} THEN 'Message is required' END"""

CONTACT_VALIDATE = f"""SELECT submission_id, reason IS NULL AS accepted, reason
FROM (SELECT submission_id, {_CONTACT_REASON} AS reason FROM contact_submissions)"""

CONTACT_INTAKE_JOB = f"""SELECT CAST(row_number() OVER (ORDER BY submission_id) AS BIGINT) AS id, full_name, email,
  CASE WHEN mobile = '' THEN NULL ELSE mobile END AS mobile, message, submitted_at AS created_at, submission_id
FROM (SELECT *, {_CONTACT_REASON} AS reason FROM contact_submissions) WHERE reason IS NULL"""

_SALE_REASON = f"""CASE WHEN {_blank('CustomerName')} THEN 'First Name is required'
       WHEN {_blank('CustomerLastName')} THEN 'Last Name is required'
       WHEN {_empty('DOB')} THEN 'Date of Birth is required'
       WHEN NOT (regexp_full_match(DOB, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(DOB AS DATE) IS NOT NULL)
         THEN 'Date of Birth is invalid'
       WHEN {_blank('Suburb')} THEN 'Suburb is required'
       WHEN {_empty('State')} THEN 'State is required'
       WHEN {_empty('ProductModel')} THEN 'Product Model is required'
       WHEN {_empty('Color')} THEN 'Color is required'
       WHEN BasePrice IS NULL OR NOT (BasePrice > 0) THEN 'Base Price must be greater than 0' END"""

SALE_VALIDATE = f"""SELECT submission_id, reason IS NULL AS accepted, reason
FROM (SELECT submission_id, {_SALE_REASON} AS reason FROM sale_submissions)"""

_ACCEPTED = f"""accepted AS (
  SELECT * EXCLUDE (reason, DOB), TRY_CAST(DOB AS DATE) AS DOB,
    CAST(BasePrice AS DECIMAL(18,2)) AS base, CAST(coalesce(OptionsPrice, 0) AS DECIMAL(18,2)) AS options
  FROM (SELECT *, {_SALE_REASON} AS reason FROM sale_submissions) WHERE reason IS NULL
),
priced AS (
  SELECT *, base + options AS purchase, round((base + options) * 0.10, 2) AS gst,
    base + options + round((base + options) * 0.10, 2) AS total
  FROM accepted
)"""

SALE_PRICING = f"""WITH {_ACCEPTED}
SELECT submission_id, CAST(base AS DOUBLE) AS BasePrice, CAST(options AS DOUBLE) AS OptionsPrice,
  CAST(purchase AS DOUBLE) AS PurchaseAmount, CAST(gst AS DOUBLE) AS GSTAmount, CAST(total AS DOUBLE) AS TotalPurchase
FROM priced"""

_MATCHED = f"""WITH {_ACCEPTED},
known AS (
  SELECT CustomerName, CustomerLastName, DOB, min(CustomerID) AS known_id FROM buyer_registry
  WHERE CustomerName IS NOT NULL AND CustomerLastName IS NOT NULL AND DOB IS NOT NULL GROUP BY 1, 2, 3
),
matched AS (SELECT p.*, k.known_id FROM priced p LEFT JOIN known k USING (CustomerName, CustomerLastName, DOB)),
firsts AS (
  SELECT CustomerName, CustomerLastName, DOB, min(submission_id) AS first_sub FROM matched
  WHERE known_id IS NULL GROUP BY 1, 2, 3
),
new_ids AS (
  SELECT *, (SELECT coalesce(max(CustomerID), 0) FROM buyer_registry) + row_number() OVER (ORDER BY first_sub) AS new_id
  FROM firsts
),
resolved AS (
  SELECT m.*, CAST(coalesce(m.known_id, n.new_id) AS BIGINT) AS customer_id,
    CASE WHEN m.known_id IS NULL AND m.submission_id = n.first_sub THEN 'new' ELSE 'existing' END AS customer_status
  FROM matched m LEFT JOIN new_ids n USING (CustomerName, CustomerLastName, DOB)
)"""

SALE_MATCH_CUSTOMERS = _MATCHED + "\nSELECT submission_id, customer_id, customer_status FROM resolved"

SALE_INTAKE_JOB = (
    _MATCHED
    + """
SELECT submission_id, customer_id, customer_status,
  CAST(row_number() OVER (ORDER BY submission_id) AS BIGINT) AS sales_id,
  CustomerName || ' ' || CustomerLastName AS customer_name, ProductModel AS product_model,
  CAST(total AS DOUBLE) AS total_purchase
FROM resolved"""
)

SALE_TAX_REPORT = f"""WITH {_ACCEPTED},
dated AS (
  SELECT *, CAST(date_trunc('month', coalesce(
    CASE WHEN regexp_full_match(DatePurchase, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(DatePurchase AS DATE) END,
    CAST(submitted_at AS DATE))) AS DATE) AS month
  FROM priced
)
SELECT CAST(3 - GROUPING(month) - GROUPING(State) - GROUPING(ProductModel) AS INTEGER) AS level, month, State AS state,
  ProductModel AS product_model, count(*) AS sales, CAST(sum(purchase) AS DECIMAL(20,2)) AS purchase_amount,
  CAST(sum(gst) AS DECIMAL(20,2)) AS gst_amount, CAST(sum(total) AS DECIMAL(20,2)) AS total_purchase
FROM dated GROUP BY ROLLUP (month, State, ProductModel)"""
