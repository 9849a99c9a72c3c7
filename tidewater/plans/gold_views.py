"""SQL text of the three gold views (Spark SQL dialect).

A stored view must be SQL over catalog tables, so the dimension builds are
restated here over the silver tables. Surrogate keys are numbered without an
unpartitioned window over the rows: rows are numbered inside buckets that
never decrease along the key order (customer id ranges; product start dates),
and each bucket's offset is the running total of the earlier buckets' sizes,
a window over one row per bucket. The order and tie-breaks equal those of the
DataFrame builds, so views and tables give the same keys.
"""

from __future__ import annotations

CUSTOMER_ID_BUCKET = 65536

_CUSTOMERS = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
  c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
  CASE WHEN c.cst_gndr = 'n/a' AND e.gen IS NOT NULL AND upper(rtrim(e.gen)) <> 'N/A' THEN e.gen
       ELSE c.cst_gndr END AS gender,
  e.bdate AS birth_date, c.cst_create_date AS create_date
FROM {silver}.silver_customers c
LEFT JOIN {silver}.silver_erp_customers e ON upper(rtrim(c.cst_key)) = upper(rtrim(e.cid))
LEFT JOIN {silver}.silver_erp_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
"""

DIM_CUSTOMERS_VIEW = (
    """
WITH joined AS ("""
    + _CUSTOMERS
    + f"""),
bucketed AS (SELECT *, customer_id DIV {CUSTOMER_ID_BUCKET} AS _bucket FROM joined),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY _bucket ORDER BY customer_id ASC NULLS FIRST,
      customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
      country ASC NULLS FIRST, marital_status ASC NULLS FIRST, gender ASC NULLS FIRST,
      birth_date ASC NULLS FIRST, create_date ASC NULLS FIRST) AS _pos
  FROM bucketed
),
offsets AS (
  SELECT _bucket, coalesce(sum(_n) OVER (ORDER BY _bucket ASC NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset
  FROM (SELECT _bucket, count(1) AS _n FROM bucketed GROUP BY _bucket) s
)
SELECT CAST(o._offset + n._pos AS BIGINT) AS customer_key, n.customer_id, n.customer_number, n.first_name,
  n.last_name, n.country, n.marital_status, n.gender, n.birth_date, n.create_date
FROM numbered n JOIN offsets o ON n._bucket <=> o._bucket
"""
)

DIM_PRODUCTS_VIEW = """
WITH joined AS (
  SELECT p.prd_id AS product_id, p.sls_prd_key AS product_number, p.prd_nm AS product_name,
    p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
    p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date, p.prd_end_dt AS end_date
  FROM {silver}.silver_products p
  LEFT JOIN {silver}.silver_erp_categories c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
  WHERE p.prd_end_dt IS NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY start_date ORDER BY upper(rtrim(product_number)) ASC NULLS FIRST,
      product_id ASC NULLS FIRST, product_number ASC NULLS FIRST, product_name ASC NULLS FIRST,
      category_id ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST,
      maintenance ASC NULLS FIRST, cost ASC NULLS FIRST, product_line ASC NULLS FIRST,
      end_date ASC NULLS FIRST) AS _pos
  FROM joined
),
offsets AS (
  SELECT start_date AS _bucket, coalesce(sum(_n) OVER (ORDER BY start_date ASC NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset
  FROM (SELECT start_date, count(1) AS _n FROM joined GROUP BY start_date) s
)
SELECT CAST(o._offset + n._pos AS BIGINT) AS product_key, n.product_id, n.product_number, n.product_name,
  n.category_id, n.category, n.subcategory, n.maintenance, n.cost, n.product_line, n.start_date, n.end_date
FROM numbered n JOIN offsets o ON n.start_date <=> o._bucket
"""

FACT_SALES_VIEW = """
SELECT s.sls_ord_num AS order_number, c.customer_key, p.product_key, s.sls_order_dt AS order_date,
  s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales, s.sls_quantity AS quantity,
  s.sls_price AS price
FROM {silver}.silver_sales s
LEFT JOIN {gold}.dim_customers c ON s.sls_cust_id = c.customer_id
LEFT JOIN {gold}.dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
"""
