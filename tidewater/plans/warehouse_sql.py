"""The warehouse's tables and reports restated in plain SQL (DuckDB dialect).

Each constant computes one table or report from the bronze tables registered
as views under their own names. They restate the rules independently of the
Spark code, so the tests can run both and compare results. Surrogate keys are
numbered with a single ordered ``row_number()``, which is fine for a check on
small data but is exactly what the Spark build avoids at scale.

Time-dependent rules use the default run date, 2026-01-01.
"""

from __future__ import annotations

_SILVER = """
silver_customers_all AS (
  SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
    CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
      AS cst_marital_status,
    CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
    cst_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
        cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) t
  WHERE rn = 1
),
silver_customers AS (
  SELECT * FROM silver_customers_all
  WHERE coalesce(length(cst_key) > 15, false) = false
    AND coalesce(length(cst_firstname) > 20, false) = false
    AND coalesce(length(cst_lastname) > 20, false) = false
),
products_shaped AS (
  SELECT prd_id,
    replace(substr(trim(prd_key), 1, 5), '-', '_') AS cat_id,
    substr(trim(prd_key), 7) AS sls_prd_key,
    prd_nm,
    CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
    CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
      WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    prd_start_dt,
    upper(rtrim(prd_key)) AS grp
  FROM crm_prd_info
),
silver_products AS (
  SELECT prd_id, cat_id, sls_prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
    lead(prd_start_dt) OVER (
      PARTITION BY grp
      ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, cat_id ASC NULLS FIRST,
        sls_prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST,
        prd_line ASC NULLS FIRST) - 1 AS prd_end_dt
  FROM products_shaped
  QUALIFY coalesce(length(prd_nm) > 50, false) = false
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
      THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8
      THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8
      THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
           OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
         THEN abs(CAST(sls_price AS BIGINT)) * sls_quantity ELSE sls_sales END AS INTEGER) AS sls_sales,
    sls_quantity,
    CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0) ELSE sls_price END AS INTEGER)
      AS sls_price
  FROM crm_sales_details
),
silver_erp_customers AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
    CASE WHEN gen IS NULL OR trim(gen) = '' THEN 'n/a'
         WHEN upper(trim(gen)) = 'F' THEN 'Female'
         WHEN upper(trim(gen)) = 'M' THEN 'Male'
         ELSE gen END AS gen
  FROM erp_cust_az12
),
silver_erp_locations AS (
  SELECT replace(cid, '-', '') AS cid,
    CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
         WHEN upper(trim(cntry)) IN ('USA', 'US', 'UNITED STATES') THEN 'United States'
         WHEN upper(trim(cntry)) IN ('DE', 'GERMANY') THEN 'Germany'
         ELSE trim(cntry) END AS cntry
  FROM erp_loc_a101
),
silver_erp_categories AS (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2)"""

_GOLD = """,
customers_joined AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
    CASE WHEN c.cst_gndr = 'n/a' AND e.gen IS NOT NULL AND upper(rtrim(e.gen)) <> 'N/A' THEN e.gen
         ELSE c.cst_gndr END AS gender,
    e.bdate AS birth_date, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_erp_customers e ON upper(rtrim(c.cst_key)) = upper(rtrim(e.cid))
  LEFT JOIN silver_erp_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
),
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
      first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
      gender NULLS FIRST, birth_date NULLS FIRST, create_date NULLS FIRST) AS customer_key, *
  FROM customers_joined
),
products_joined AS (
  SELECT p.prd_id AS product_id, p.sls_prd_key AS product_number, p.prd_nm AS product_name,
    p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
    p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date, p.prd_end_dt AS end_date
  FROM silver_products p
  LEFT JOIN silver_erp_categories c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
  WHERE p.prd_end_dt IS NULL
),
dim_products AS (
  SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, upper(rtrim(product_number)) NULLS FIRST,
      product_id NULLS FIRST, product_number NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST,
      category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST,
      product_line NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST) AS product_key, *
  FROM products_joined
),
fact_wide AS (
  SELECT s.sls_ord_num AS order_number, c.customer_key, p.product_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date, s.sls_sales AS sales,
    s.sls_quantity AS quantity, s.sls_price AS price,
    c.customer_id, c.country, c.gender, c.marital_status,
    p.product_number, p.product_name, p.category, p.subcategory, p.product_line
  FROM silver_sales s
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
),
fact_sales AS (
  SELECT order_number, customer_key, product_key, order_date, ship_date, due_date, sales, quantity, price
  FROM fact_wide
)"""


def with_layers(body: str, gold: bool = False) -> str:
    return "WITH " + _SILVER + (_GOLD if gold else "") + "\n" + body


SILVER_CUSTOMERS_SQL = with_layers("SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = with_layers("SELECT * FROM silver_products")
SILVER_SALES_SQL = with_layers("SELECT * FROM silver_sales")
SILVER_ERP_CUSTOMERS_SQL = with_layers("SELECT * FROM silver_erp_customers")
SILVER_ERP_LOCATIONS_SQL = with_layers("SELECT * FROM silver_erp_locations")
SILVER_ERP_CATEGORIES_SQL = with_layers("SELECT * FROM silver_erp_categories")
DIM_CUSTOMERS_SQL = with_layers("SELECT * FROM dim_customers", gold=True)
DIM_PRODUCTS_SQL = with_layers("SELECT * FROM dim_products", gold=True)
FACT_SALES_SQL = with_layers("SELECT * FROM fact_sales", gold=True)

CHECK_PRIMARY_KEY_SQL = with_layers("""
SELECT 'silver_customers' AS table_name, cst_id AS key_value, count(*) AS row_count
FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'silver_products', prd_id, count(*) FROM silver_products
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
UNION ALL
SELECT 'crm_cust_info', cst_id, count(*) FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', prd_id, count(*) FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL""")

CHECK_UNIQUE_KEY_SQL = with_layers("""
SELECT 'dim_customers' AS table_name, customer_key AS key_value, count(*) AS duplicate_count
FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM dim_products
WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1""", gold=True)

PROFILE_DOMAIN_SQL = with_layers("""
SELECT 'silver_customers' AS table_name, 'cst_marital_status' AS column_name,
  cst_marital_status AS value, count(*) AS row_count FROM silver_customers GROUP BY ALL
UNION ALL SELECT 'silver_customers', 'cst_gndr', cst_gndr, count(*) FROM silver_customers GROUP BY ALL
UNION ALL SELECT 'silver_products', 'prd_line', prd_line, count(*) FROM silver_products GROUP BY ALL
UNION ALL SELECT 'silver_erp_customers', 'gen', gen, count(*) FROM silver_erp_customers GROUP BY ALL
UNION ALL SELECT 'silver_erp_locations', 'cntry', cntry, count(*) FROM silver_erp_locations GROUP BY ALL
UNION ALL SELECT 'silver_erp_categories', 'maintenance', maintenance, count(*)
  FROM silver_erp_categories GROUP BY ALL""")

CHECK_WHITESPACE_SQL = with_layers("""
SELECT 'silver_customers' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM silver_customers
WHERE cst_key LIKE ' %' OR cst_key LIKE '% '
UNION ALL SELECT 'silver_products', 'prd_nm', prd_nm FROM silver_products
WHERE prd_nm LIKE ' %' OR prd_nm LIKE '% '
UNION ALL SELECT 'silver_erp_categories', 'cat', cat FROM silver_erp_categories
WHERE cat LIKE ' %' OR cat LIKE '% '
UNION ALL SELECT 'silver_erp_categories', 'subcat', subcat FROM silver_erp_categories
WHERE subcat LIKE ' %' OR subcat LIKE '% '
UNION ALL SELECT 'silver_erp_categories', 'maintenance', maintenance FROM silver_erp_categories
WHERE maintenance LIKE ' %' OR maintenance LIKE '% '""")

CHECK_NON_NEGATIVE_SQL = with_layers("SELECT * FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL")

CHECK_DATE_ORDER_SQL = with_layers("""
SELECT 'silver_products' AS table_name, 'start_after_end' AS rule, CAST(prd_id AS VARCHAR) AS row_ref,
  prd_start_dt AS earlier_date, prd_end_dt AS later_date
FROM silver_products WHERE prd_start_dt > prd_end_dt
UNION ALL
SELECT 'silver_sales', 'order_after_ship', sls_ord_num, sls_order_dt, sls_ship_dt
FROM silver_sales WHERE sls_order_dt > sls_ship_dt
UNION ALL
SELECT 'silver_sales', 'order_after_due', sls_ord_num, sls_order_dt, sls_due_dt
FROM silver_sales WHERE sls_order_dt > sls_due_dt""")

CHECK_INT_DATES_SQL = """
SELECT 'sls_order_dt' AS column_name, CAST(NULLIF(sls_order_dt, 0) AS INTEGER) AS value FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8
  OR sls_order_dt > 20500101 OR sls_order_dt < 19000101
UNION ALL
SELECT 'sls_ship_dt', CAST(NULLIF(sls_ship_dt, 0) AS INTEGER) FROM crm_sales_details
WHERE sls_ship_dt <= 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8
  OR sls_ship_dt > 20500101 OR sls_ship_dt < 19000101
UNION ALL
SELECT 'sls_due_dt', CAST(NULLIF(sls_due_dt, 0) AS INTEGER) FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
  OR sls_due_dt > 20500101 OR sls_due_dt < 19000101"""

CHECK_MEASURE_IDENTITY_SQL = with_layers("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
  OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
  OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price""")

CHECK_DATE_RANGE_SQL = with_layers("""
SELECT DISTINCT bdate FROM silver_erp_customers
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'""")

CHECK_REFERENTIAL_INTEGRITY_SQL = with_layers("""
SELECT f.* FROM fact_sales f
WHERE f.customer_key IS NULL OR f.product_key IS NULL
  OR NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_key = f.customer_key)
  OR NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_key = f.product_key)""", gold=True)

CHECK_GOLD_RULES_SQL = with_layers("""
SELECT 'null_key' AS rule, * FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL
UNION ALL
SELECT 'measure', * FROM fact_sales
WHERE sales IS NULL OR quantity IS NULL OR price IS NULL OR sales <= 0 OR quantity <= 0 OR price <= 0
  OR CAST(sales AS BIGINT) <> CAST(quantity AS BIGINT) * price
UNION ALL
SELECT 'date_order', * FROM fact_sales WHERE order_date > ship_date OR order_date > due_date""", gold=True)

CHECK_PRODUCT_CATEGORIES_SQL = with_layers("""
SELECT cat_id, count(*) AS versions, count(DISTINCT sls_prd_key) AS products,
  count(DISTINCT CASE WHEN prd_end_dt IS NULL THEN sls_prd_key END) AS current_products
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_erp_categories c WHERE upper(rtrim(c.id)) = upper(rtrim(p.cat_id)))
GROUP BY cat_id""")

CHECK_FANOUT_KEYS_SQL = with_layers("""
SELECT 'silver_erp_customers' AS table_name, upper(rtrim(cid)) AS key_value, count(*) AS row_count,
  count(DISTINCT (cid, bdate, gen)) AS distinct_rows
FROM silver_erp_customers WHERE cid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'silver_erp_locations', upper(rtrim(cid)), count(*), count(DISTINCT (cid, cntry))
FROM silver_erp_locations WHERE cid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'silver_erp_categories', upper(rtrim(id)), count(*), count(DISTINCT (id, cat, subcat, maintenance))
FROM silver_erp_categories WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1""")


def _over_length(table: str, limits: dict[str, int]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value, "
        f"CAST(length({c}) AS INTEGER) AS value_length, count(*) AS row_count "
        f"FROM {table} WHERE length({c}) > {n} GROUP BY {c}"
        for c, n in limits.items()
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_DECLARED_LENGTHS_SQL = "\nUNION ALL\n".join(
    [
        _over_length(
            "crm_cust_info",
            {"cst_key": 15, "cst_firstname": 20, "cst_lastname": 20, "cst_marital_status": 10, "cst_gndr": 10},
        ),
        _over_length("crm_prd_info", {"prd_key": 50, "prd_nm": 50, "prd_line": 50}),
        _over_length("crm_sales_details", {"sls_ord_num": 50, "sls_prd_key": 50}),
        _over_length("erp_cust_az12", {"cid": 50, "gen": 10}),
        _over_length("erp_loc_a101", {"cid": 50, "cntry": 50}),
        _over_length("erp_px_cat_g1v2", {"id": 50, "cat": 50, "subcat": 50, "maintenance": 50}),
    ]
)

UNMATCHED_SALES_KEYS_SQL = with_layers("""
SELECT 'customer' AS kind, CAST(sls_cust_id AS VARCHAR) AS key_value, count(*) AS lines,
  CAST(sum(sls_sales) AS BIGINT) AS total_sales
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = s.sls_cust_id)
GROUP BY sls_cust_id
UNION ALL
SELECT 'product', sls_prd_key, count(*), CAST(sum(sls_sales) AS BIGINT)
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_products d
                  WHERE upper(rtrim(d.product_number)) = upper(rtrim(s.sls_prd_key)))
GROUP BY sls_prd_key""", gold=True)

SALES_BY_MONTH_SQL = with_layers("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
  count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
  CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales GROUP BY 1""", gold=True)

SALES_BY_COUNTRY_SQL = with_layers("""
SELECT country, count(*) AS lines, count(DISTINCT customer_key) AS customers,
  count(DISTINCT order_number) AS orders, CAST(sum(sales) AS BIGINT) AS total_sales
FROM fact_wide GROUP BY country""", gold=True)

SALES_BY_CATEGORY_SQL = with_layers("""
SELECT category, subcategory, count(*) AS lines, count(DISTINCT product_key) AS products,
  CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_wide GROUP BY category, subcategory""", gold=True)

SALES_BY_PRODUCT_LINE_SQL = with_layers("""
SELECT product_line, count(*) AS lines, CAST(sum(sales) AS BIGINT) AS total_sales,
  avg(price) AS avg_price
FROM fact_wide GROUP BY product_line""", gold=True)

SALES_BY_GENDER_MARITAL_SQL = with_layers("""
SELECT gender, marital_status, count(DISTINCT customer_key) AS customers, count(*) AS lines,
  CAST(sum(sales) AS BIGINT) AS total_sales
FROM fact_wide GROUP BY gender, marital_status""", gold=True)

CUSTOMER_ORDER_SUMMARY_SQL = with_layers("""
SELECT customer_key, customer_id, count(DISTINCT order_number) AS orders, count(*) AS lines,
  CAST(sum(sales) AS BIGINT) AS total_sales, min(order_date) AS first_order_date,
  max(order_date) AS last_order_date
FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY customer_key, customer_id""", gold=True)

TOP_PRODUCTS_SQL = with_layers("""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_key) AS INTEGER) AS rank, *
FROM (
  SELECT product_key, product_number, product_name, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
  FROM fact_wide WHERE product_key IS NOT NULL GROUP BY product_key, product_number, product_name
) t ORDER BY total_sales DESC, product_key LIMIT 10""", gold=True)

TOP_CUSTOMERS_SQL = with_layers("""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_key) AS INTEGER) AS rank, *
FROM (
  SELECT customer_key, customer_id, country, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales,
    count(DISTINCT order_number) AS orders
  FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY customer_key, customer_id, country
) t ORDER BY total_sales DESC, customer_key LIMIT 10""", gold=True)

NEW_CUSTOMERS_BY_MONTH_SQL = with_layers("""
SELECT CAST(date_trunc('month', create_date) AS DATE) AS month, count(DISTINCT customer_id) AS new_customers
FROM dim_customers GROUP BY 1""", gold=True)

SHIPPING_LEAD_TIMES_SQL = with_layers("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
  avg(ship_date - order_date) AS avg_ship_days, avg(due_date - order_date) AS avg_due_days,
  count(*) FILTER (WHERE ship_date > due_date) AS shipped_after_due,
  count(*) FILTER (WHERE ship_date < order_date) AS shipped_before_order
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""", gold=True)

RUNNING_MONTHLY_SALES_SQL = with_layers("""
SELECT month, month_sales,
  CAST(sum(month_sales) OVER (PARTITION BY year(month) ORDER BY month) AS BIGINT) AS year_to_date
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
    CAST(coalesce(sum(sales), 0) AS BIGINT) AS month_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
) m""", gold=True)

FIRST_ORDER_COHORTS_SQL = with_layers("""
SELECT cohort_month, months_since, count(*) AS customers,
  max(count(*)) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size
FROM (
  SELECT customer_key, month, min(month) OVER (PARTITION BY customer_key) AS cohort_month,
    CAST(date_diff('month', min(month) OVER (PARTITION BY customer_key), month) AS INTEGER) AS months_since
  FROM (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
  ) a
) c GROUP BY cohort_month, months_since""", gold=True)

REPEAT_CUSTOMERS_BY_COUNTRY_SQL = with_layers("""
SELECT country, count(*) AS buyers, count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
  CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM (
  SELECT customer_key, country, count(DISTINCT order_number) AS orders
  FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY customer_key, country
) b GROUP BY country""", gold=True)

ORDER_TOTALS_SQL = with_layers("""
SELECT order_number, count(*) AS lines, CAST(sum(sales) AS BIGINT) AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity, min(order_date) AS order_date,
  count(DISTINCT customer_key) AS customer_keys
FROM fact_sales GROUP BY order_number""", gold=True)

PRODUCT_COST_HISTORY_SQL = with_layers("""
SELECT sls_prd_key, count(*) AS versions,
  max(prd_cost) FILTER (WHERE rn_first = 1) AS first_cost,
  max(prd_cost) FILTER (WHERE rn_last = 1) AS current_cost,
  min(prd_cost) AS min_cost, max(prd_cost) AS max_cost,
  CAST(max(prd_cost) FILTER (WHERE rn_last = 1) AS BIGINT)
    - max(prd_cost) FILTER (WHERE rn_first = 1) AS cost_change
FROM (
  SELECT *,
    row_number() OVER (PARTITION BY sls_prd_key
      ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_cost ASC NULLS FIRST) AS rn_first,
    row_number() OVER (PARTITION BY sls_prd_key
      ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST) AS rn_last
  FROM silver_products
) v GROUP BY sls_prd_key""")

BASKET_SIZE_DISTRIBUTION_SQL = with_layers("""
SELECT lines_per_order, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT order_number, count(*) AS lines_per_order FROM fact_sales GROUP BY order_number) o
GROUP BY lines_per_order""", gold=True)

CUSTOMER_COUNTRY_COVERAGE_SQL = with_layers("""
SELECT country, count(*) AS dim_rows, count(DISTINCT customer_id) AS customers,
  count(birth_date) AS with_birth_date, count(*) FILTER (WHERE gender = 'n/a') AS gender_unknown
FROM dim_customers GROUP BY country""", gold=True)

SALES_ROLLUP_SQL = with_layers("""
SELECT CASE grouping(order_year, country, category)
         WHEN 0 THEN 'year_country_category' WHEN 1 THEN 'year_country' WHEN 3 THEN 'year' ELSE 'all' END
         AS level,
  order_year, country, category, count(*) AS lines, CAST(sum(sales) AS BIGINT) AS total_sales
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, country, category, sales FROM fact_wide) f
GROUP BY ROLLUP (order_year, country, category)""", gold=True)


def _over(source_table: str, cte: str, expr: str) -> str:
    """The silver and gold CTEs with one bronze table replaced by ``expr``."""
    return _SILVER.replace(f"FROM {source_table}\n", f"FROM {cte}\n").replace(
        f"FROM {source_table} ", f"FROM {cte} "
    ), f"{cte} AS ({expr})"


def _landed(spec_table: str, landed_sql: str) -> str:
    silver_sql, union = _over(spec_table, "all_rows", landed_sql)
    return "WITH " + union + ",\n" + silver_sql + _GOLD + "\n"


def incremental_customers_sql(landed_customers: str) -> str:
    """Silver customers over the bronze rows plus ``landed_customers`` (a
    SELECT of the customer columns)."""
    body = f"SELECT * FROM crm_cust_info UNION ALL {landed_customers}"
    return _landed("crm_cust_info", body) + "SELECT * FROM silver_customers"


def incremental_fact_sql(landed_sales: str) -> str:
    """The sales fact over the bronze sales plus ``landed_sales``."""
    body = f"SELECT * FROM crm_sales_details UNION ALL {landed_sales}"
    return _landed("crm_sales_details", body) + "SELECT * FROM fact_sales"


LOAD_SILVER_SQL = with_layers("""
SELECT 'silver_customers' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows_in,
  (SELECT count(*) FROM silver_customers) AS rows_written,
  (SELECT count(*) FROM silver_customers_all) - (SELECT count(*) FROM silver_customers) AS rows_rejected,
  'ok' AS status
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products),
  (SELECT count(*) FROM crm_prd_info) - (SELECT count(*) FROM silver_products), 'ok'
UNION ALL SELECT 'silver_sales', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales), 0, 'ok'
UNION ALL SELECT 'silver_erp_customers', (SELECT count(*) FROM erp_cust_az12),
  (SELECT count(*) FROM silver_erp_customers), 0, 'ok'
UNION ALL SELECT 'silver_erp_locations', (SELECT count(*) FROM erp_loc_a101),
  (SELECT count(*) FROM silver_erp_locations), 0, 'ok'
UNION ALL SELECT 'silver_erp_categories', (SELECT count(*) FROM erp_px_cat_g1v2),
  (SELECT count(*) FROM silver_erp_categories), 0, 'ok'""")

_GOLD_COUNTS = """
SELECT 'dim_customers' AS {name}, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)"""

PUBLISH_GOLD_TABLES_SQL = with_layers(_GOLD_COUNTS.format(name="table_name"), gold=True)
PUBLISH_GOLD_VIEWS_SQL = with_layers(_GOLD_COUNTS.format(name="view_name"), gold=True)

# (check, table, statement of the check's rows, filter on its table_name column)
_REPORT = [
    ("check_primary_key", "silver_customers", CHECK_PRIMARY_KEY_SQL, True),
    ("check_primary_key", "silver_products", CHECK_PRIMARY_KEY_SQL, True),
    ("check_unique_key", "dim_customers", CHECK_UNIQUE_KEY_SQL, True),
    ("check_unique_key", "dim_products", CHECK_UNIQUE_KEY_SQL, True),
    ("check_whitespace", "silver_customers", CHECK_WHITESPACE_SQL, True),
    ("check_whitespace", "silver_products", CHECK_WHITESPACE_SQL, True),
    ("check_whitespace", "silver_erp_categories", CHECK_WHITESPACE_SQL, True),
    ("check_non_negative", "silver_products", CHECK_NON_NEGATIVE_SQL, False),
    ("check_date_order", "silver_products", CHECK_DATE_ORDER_SQL, True),
    ("check_date_order", "silver_sales", CHECK_DATE_ORDER_SQL, True),
    ("check_int_dates", "crm_sales_details", CHECK_INT_DATES_SQL, False),
    ("check_measure_identity", "silver_sales", CHECK_MEASURE_IDENTITY_SQL, False),
    ("check_date_range", "silver_erp_customers", CHECK_DATE_RANGE_SQL, False),
    ("check_referential_integrity", "fact_sales", CHECK_REFERENTIAL_INTEGRITY_SQL, False),
    ("check_gold_rules", "fact_sales", CHECK_GOLD_RULES_SQL, False),
]


def _report_body() -> str:
    parts = []
    for check, table, statement, by_table in _REPORT:
        where = f" WHERE table_name = '{table}'" if by_table else ""
        parts.append(
            f"SELECT '{check}' AS check_name, '{table}' AS table_name, "
            f"(SELECT count(*) FROM ({statement}) r{where}) AS violations"
        )
    return (
        "SELECT check_name, table_name, violations, violations = 0 AS passed FROM (\n"
        + "\nUNION ALL\n".join(parts)
        + "\n) q"
    )


QUALITY_REPORT_SQL = _report_body()


def warehouse_refresh_sql(bronze_ctes: str) -> str:
    """The quality report over the bronze tables defined by ``bronze_ctes``
    (CTEs named like the bronze tables, which hide the views of those names)."""
    return "WITH " + bronze_ctes + "\n" + _report_body()


CUSTOMER_VERSIONS_SQL = """
WITH cleaned AS (
  SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
    CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
    CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr, cst_create_date AS start_date
  FROM crm_cust_info WHERE cst_id IS NOT NULL
), versions AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY cst_id, start_date ORDER BY cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
    cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) = 1
), dated AS (SELECT *, lead(start_date) OVER (PARTITION BY cst_id ORDER BY start_date NULLS FIRST) - 1 AS end_date FROM versions)
SELECT * FROM dated
WHERE coalesce(length(cst_key), 0) <= 15 AND coalesce(length(cst_firstname), 0) <= 20 AND coalesce(length(cst_lastname), 0) <= 20
"""

SALES_RECONCILIATION_SQL = with_layers("""
, silver AS (SELECT year(sls_order_dt) AS y, count(*) AS n, CAST(sum(sls_sales) AS BIGINT) AS s FROM silver_sales GROUP BY 1),
raw AS (
  SELECT year(CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END) AS y,
    CAST(sum(sls_sales) AS BIGINT) AS s,
    count(*) FILTER (sls_sales IS DISTINCT FROM CASE WHEN sls_sales IS NULL OR sls_sales <= 0
      OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
      THEN abs(CAST(sls_price AS BIGINT)) * sls_quantity ELSE sls_sales END) AS repaired
  FROM crm_sales_details GROUP BY 1),
fact AS (SELECT year(order_date) AS y, count(*) AS n, CAST(sum(sales) AS BIGINT) AS s FROM fact_sales GROUP BY 1)
SELECT silver.y AS order_year, silver.n AS bronze_lines, raw.s AS bronze_sales, raw.repaired AS repaired_lines, silver.s AS silver_sales,
  fact.n AS fact_lines, fact.s AS fact_sales
FROM silver JOIN raw ON silver.y IS NOT DISTINCT FROM raw.y JOIN fact ON silver.y IS NOT DISTINCT FROM fact.y
""", gold=True)

PUBLISH_REPORTS_SQL = with_layers("""
SELECT 'report_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS row_count, count(*) AS lines, CAST(sum(sales) AS BIGINT) AS total_sales
FROM fact_sales WHERE customer_key IS NOT NULL
UNION ALL
SELECT 'report_sales_monthly', count(DISTINCT coalesce(date_trunc('month', order_date), DATE '0001-01-01')), count(*), CAST(sum(sales) AS BIGINT)
FROM fact_sales
""", gold=True)
