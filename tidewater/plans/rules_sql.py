"""The single-rule jobs restated in plain SQL (DuckDB dialect) over the source
tables registered as views; the tests compare each with its Spark job."""

from __future__ import annotations

from tidewater.plans.warehouse_sql import (
    FACT_SALES_SQL,
    SILVER_PRODUCTS_SQL,
    with_layers,
)
from tidewater.sources.schemas import SOURCES

_MARITAL = "CASE upper(trim({c})) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END"
_GENDER = "CASE upper(trim({c})) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END"
_LINE = (
    "CASE upper(trim({c})) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' "
    "WHEN 'T' THEN 'Touring' ELSE 'n/a' END"
)
_DATE = (
    "CASE WHEN length(CAST({c} AS VARCHAR)) = 8 "
    "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
)

DROP_NULL_KEYS_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL"
TRIM_STRINGS_SQL = """
SELECT cst_id, cst_firstname, cst_lastname, trim(cst_firstname) AS firstname_trimmed,
  trim(cst_lastname) AS lastname_trimmed FROM crm_cust_info"""
DECODE_MARITAL_STATUS_SQL = (
    f"SELECT cst_id, cst_marital_status, {_MARITAL.format(c='cst_marital_status')} AS decoded FROM crm_cust_info"
)
DECODE_GENDER_SQL = f"SELECT cst_id, cst_gndr, {_GENDER.format(c='cst_gndr')} AS decoded FROM crm_cust_info"
DECODE_PRODUCT_LINE_SQL = f"SELECT prd_id, prd_line, {_LINE.format(c='prd_line')} AS decoded FROM crm_prd_info"
SPLIT_COMPOSITE_KEY_SQL = """
SELECT prd_id, prd_key, replace(substr(trim(prd_key), 1, 5), '-', '_') AS cat_id,
  substr(trim(prd_key), 7) AS sls_prd_key FROM crm_prd_info"""
FILL_NULL_COST_SQL = "SELECT prd_id, prd_cost, CAST(coalesce(prd_cost, 0) AS INTEGER) AS filled FROM crm_prd_info"
INT_TO_DATE_SQL = f"""
SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt, {_DATE.format(c='sls_order_dt')} AS order_date,
  {_DATE.format(c='sls_ship_dt')} AS ship_date, {_DATE.format(c='sls_due_dt')} AS due_date
FROM crm_sales_details"""
REPAIR_SALES_SQL = """
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
  CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
         OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
       THEN abs(CAST(sls_price AS BIGINT)) * sls_quantity ELSE sls_sales END AS INTEGER) AS repaired_sales
FROM crm_sales_details"""
REPAIR_PRICE_SQL = """
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
  CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
       THEN CAST(sls_sales AS BIGINT) // NULLIF(CAST(sls_quantity AS BIGINT), 0) ELSE sls_price END AS INTEGER)
    AS repaired_price
FROM crm_sales_details"""
STRIP_KEY_PREFIX_SQL = """
SELECT cid, CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS stripped
FROM erp_cust_az12"""
NULL_FUTURE_DATES_SQL = """
SELECT cid, bdate, CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS cleaned FROM erp_cust_az12"""
NORMALIZE_GENDER_SQL = """
SELECT cid, gen,
  CASE WHEN gen IS NULL OR trim(gen) = '' THEN 'n/a' WHEN upper(trim(gen)) = 'F' THEN 'Female'
       WHEN upper(trim(gen)) = 'M' THEN 'Male' ELSE gen END AS normalized
FROM erp_cust_az12"""
STRIP_KEY_SEPARATORS_SQL = "SELECT cid, replace(cid, '-', '') AS stripped FROM erp_loc_a101"
NORMALIZE_COUNTRY_SQL = """
SELECT cid, cntry,
  CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
       WHEN upper(trim(cntry)) IN ('USA', 'US', 'UNITED STATES') THEN 'United States'
       WHEN upper(trim(cntry)) IN ('DE', 'GERMANY') THEN 'Germany' ELSE trim(cntry) END AS normalized
FROM erp_loc_a101"""
SOURCE_PRECEDENCE_SQL = with_layers("""
SELECT c.cst_id, c.cst_gndr AS crm_gender, e.gen AS erp_gender,
  CASE WHEN c.cst_gndr = 'n/a' AND e.gen IS NOT NULL AND upper(rtrim(e.gen)) <> 'N/A' THEN e.gen ELSE c.cst_gndr END
    AS gender
FROM silver_customers c LEFT JOIN silver_erp_customers e ON upper(rtrim(c.cst_key)) = upper(rtrim(e.cid))""")
CURRENT_VERSIONS_SQL = with_layers("SELECT * FROM silver_products WHERE prd_end_dt IS NULL")
BUSINESS_RENAME_SQL = with_layers("""
SELECT sls_ord_num AS order_number, sls_cust_id AS customer_id, sls_prd_key AS product_number,
  sls_order_dt AS order_date, sls_ship_dt AS ship_date, sls_due_dt AS due_date, sls_sales AS sales,
  sls_quantity AS quantity, sls_price AS price
FROM silver_sales""")
ENRICH_CUSTOMERS_SQL = with_layers("SELECT * FROM customers_joined", gold=True)
ENRICH_PRODUCTS_SQL = with_layers("SELECT * FROM products_joined", gold=True)
DEDUP_LATEST_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
      cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1"""
DERIVE_END_DATES_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt AS source_end_dt,
  lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key))
    ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
      prd_end_dt ASC NULLS FIRST) - 1 AS derived_end_dt
FROM crm_prd_info"""
SURROGATE_KEYS_SQL = with_layers("""
SELECT 'dim_customers' AS table_name, customer_key AS surrogate_key, CAST(customer_id AS VARCHAR) AS natural_key
FROM dim_customers
UNION ALL
SELECT 'dim_products', product_key, product_number FROM dim_products""", gold=True)


def _contract(spec) -> str:
    limits = [f for f in spec.fields if f.max_length is not None]
    bad = " OR ".join(f"coalesce(length({f.name}) > {f.max_length}, false)" for f in limits) or "false"
    return (
        f"SELECT '{spec.table}' AS table_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE NOT ({bad})) AS conforming, count(*) FILTER (WHERE {bad}) AS set_aside "
        f"FROM {spec.table}"
    )


SCHEMA_CONTRACT_SQL = "\nUNION ALL\n".join(_contract(s) for s in SOURCES)
_STACKED = "\nUNION ALL BY NAME\n".join(
    f"SELECT '{t}' AS table_name, * FROM {t}"
    for t in (
        "silver_customers",
        "silver_products",
        "silver_sales",
        "silver_erp_customers",
        "silver_erp_locations",
        "silver_erp_categories",
    )
)
AUDIT_COLUMNS_SQL = with_layers(f"""
SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date, CAST(NULL AS TIMESTAMP) AS dwh_update_date
FROM ({_STACKED})""")
SURROGATE_LOOKUP_SQL = FACT_SALES_SQL
FULL_REFRESH_SQL = with_layers(_STACKED)
SCHEMA_REPLACE_SQL = SILVER_PRODUCTS_SQL
