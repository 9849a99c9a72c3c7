"""The landed-file jobs restated in plain SQL (DuckDB dialect), over a view
named ``landing_lines``. The tests compare each with its Spark job."""

from __future__ import annotations

from tidewater.sources.landing import MAX_BAD_LINES
from tidewater.sources.schemas import CUSTOMERS, PRODUCTS, SALES, SOURCES, Field, SourceSpec

_STEMS = "|".join(s.stem for s in SOURCES)


def _value(i: int) -> str:
    return f"nullif(parts[{i + 1}], '')"


def _type_ok(i: int, f: Field) -> str:
    v = _value(i)
    if f.dtype in ("int", "bigint"):
        t = "INTEGER" if f.dtype == "int" else "BIGINT"
        return f"({v} IS NULL OR (regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {t}) IS NOT NULL))"
    if f.dtype == "date":
        return (
            f"({v} IS NULL OR (regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND TRY_CAST({v} AS DATE) IS NOT NULL))"
        )
    return "true"


def _length_ok(i: int, f: Field) -> str:
    if f.dtype == "string":
        return f"({_value(i)} IS NULL OR length({_value(i)}) <= {f.max_length})"
    return "true"


def _reason(spec: SourceSpec) -> str:
    types = " AND ".join(_type_ok(i, f) for i, f in enumerate(spec.fields))
    lengths = " AND ".join(_length_ok(i, f) for i, f in enumerate(spec.fields))
    return (
        f"CASE WHEN len(parts) <> {len(spec.fields)} THEN 'field_count' "
        f"WHEN NOT ({types}) THEN 'type' WHEN NOT ({lengths}) THEN 'length' END"
    )


def _parsed(landing: str) -> str:
    """CTEs ``chosen`` (one landing per file) and ``parsed`` (judged data lines)."""
    agg = "max" if landing == "latest" else "min"
    cases = " ".join(f"WHEN source = '{s.stem}' THEN {_reason(s)}" for s in SOURCES)
    return f"""
chosen AS (
  SELECT l.* FROM landing_lines l
  JOIN (SELECT file_name, {agg}(landed_at) AS landed_at FROM landing_lines GROUP BY file_name) c
    USING (file_name, landed_at)
),
split_lines AS (
  SELECT file_name, line_no, line, landed_at,
    nullif(regexp_extract(file_name, '^(?:.*/)?({_STEMS})(?:_[^/]*)?\\.csv$', 1), '') AS source,
    string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS parts
  FROM chosen
  WHERE line_no > 1 AND (CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END) <> ''
),
parsed AS (
  SELECT *, CASE WHEN source IS NULL THEN 'source' {cases} END AS reason FROM split_lines
)"""


def _typed(spec: SourceSpec) -> str:
    cols = []
    for i, f in enumerate(spec.fields):
        v = _value(i)
        t = {"int": "INTEGER", "bigint": "BIGINT", "date": "DATE", "string": "VARCHAR"}[f.dtype]
        cols.append(f"TRY_CAST({v} AS {t}) AS {f.name}")
    return ", ".join(cols)


CSV_INGEST_SALES_SQL = (
    "WITH " + _parsed("latest") + f"""
SELECT file_name, line_no, {_typed(SALES)}
FROM parsed WHERE source = '{SALES.stem}' AND reason IS NULL"""
)

CSV_REJECTS_SQL = (
    "WITH " + _parsed("latest") + """
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL AND source IS NOT NULL"""
)

LANDING_FILE_STATUS_SQL = (
    "WITH " + _parsed("first") + f""",
deliveries AS (
  SELECT file_name, count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed_at
  FROM landing_lines GROUP BY file_name
),
counts AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
  FROM parsed GROUP BY file_name
)
SELECT d.file_name,
  nullif(regexp_extract(d.file_name, '^(?:.*/)?({_STEMS})(?:_[^/]*)?\\.csv$', 1), '') AS source,
  d.deliveries, d.first_landed_at, coalesce(c.data_lines, 0) AS data_lines,
  coalesce(c.bad_lines, 0) AS bad_lines,
  CASE WHEN coalesce(c.bad_lines, 0) > {MAX_BAD_LINES} THEN 'refused' ELSE 'accepted' END AS status
FROM deliveries d LEFT JOIN counts c USING (file_name)"""
)

LATE_FILE_REPORT_SQL = """
SELECT file_name, file_date, first_landed_at,
  CAST(date_diff('day', file_date + 1, CAST(first_landed_at AS DATE)) AS INTEGER) AS days_late
FROM (
  SELECT file_name, min(landed_at) AS first_landed_at,
    CAST(try_strptime(nullif(regexp_extract(file_name, '(?:^|[^0-9])([0-9]{8})\\.csv$', 1), ''), '%Y%m%d') AS DATE)
      AS file_date
  FROM landing_lines GROUP BY file_name
) f
WHERE file_date IS NOT NULL AND date_diff('day', file_date + 1, CAST(first_landed_at AS DATE)) >= 1"""

REDELIVERED_FILES_SQL = """
WITH d AS (
  SELECT file_name, landed_at, list(line_no::VARCHAR || chr(0) || line ORDER BY line_no) AS content
  FROM landing_lines GROUP BY file_name, landed_at
),
f AS (
  SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    arg_min(content, landed_at) AS first_content
  FROM d GROUP BY file_name HAVING count(*) >= 2
)
SELECT f.file_name, f.deliveries, f.first_landed_at, f.last_landed_at,
  bool_and(d.content = f.first_content) AS identical
FROM f JOIN d USING (file_name)
GROUP BY f.file_name, f.deliveries, f.first_landed_at, f.last_landed_at"""


def _accepted(spec: SourceSpec, with_landed_at: bool = False) -> str:
    """Typed good rows of one source from files with at most MAX_BAD_LINES bad lines."""
    extra = ", landed_at" if with_landed_at else ""
    return f"""
  SELECT file_name, line_no, {_typed(spec)}{extra}
  FROM parsed
  WHERE source = '{spec.stem}' AND reason IS NULL
    AND file_name IN (
      SELECT file_name FROM parsed WHERE source = '{spec.stem}'
      GROUP BY file_name HAVING count(*) FILTER (WHERE reason IS NOT NULL) <= {MAX_BAD_LINES})"""


LANDING_STREAM_INGEST_SQL = "WITH " + _parsed("first") + "\n" + _accepted(SALES, with_landed_at=True)

LANDED_SALES_DAILY_TOTALS_SQL = (
    "WITH "
    + _parsed("first")
    + ",\nrows AS ("
    + _accepted(SALES)
    + """)
SELECT CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date,
  count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales, count(DISTINCT file_name) AS files
FROM rows GROUP BY 1"""
)


def bronze_from_landing_ctes() -> str:
    """CTEs named like the six bronze tables, holding what a bronze load of the
    latest landing of every file writes (refused files left out)."""
    parts = [_parsed("latest")]
    for spec in SOURCES:
        cols = ", ".join(spec.columns)
        parts.append(f"{spec.table} AS (SELECT {cols} FROM ({_accepted(spec)}) a)")
    return ",\n".join(parts)


LOAD_BRONZE_SQL = (
    "WITH "
    + _parsed("latest")
    + f""",
per_file AS (
  SELECT source, file_name, count(*) FILTER (WHERE reason IS NOT NULL) AS bad,
    count(*) FILTER (WHERE reason IS NULL) AS good
  FROM parsed WHERE source IS NOT NULL GROUP BY source, file_name
),
sources(source, ord) AS (VALUES {", ".join(f"('{s.stem}', {i})" for i, s in enumerate(SOURCES))})
SELECT s.source, count(p.file_name) AS files,
  count(p.file_name) FILTER (WHERE p.bad > {MAX_BAD_LINES}) AS files_refused,
  CAST(coalesce(sum(p.good) FILTER (WHERE p.bad <= {MAX_BAD_LINES}), 0) AS BIGINT) AS rows_loaded,
  CAST(coalesce(sum(p.bad), 0) AS BIGINT) AS rows_rejected,
  CASE WHEN count(p.file_name) FILTER (WHERE p.bad > {MAX_BAD_LINES}) = 0 THEN 'ok' ELSE 'partial' END AS status
FROM sources s LEFT JOIN per_file p USING (source)
GROUP BY s.source, s.ord"""
)


LANDED_CUSTOMER_ROWS_SQL = "(WITH " + _parsed("first") + "\n" + \
    f"SELECT {', '.join(CUSTOMERS.columns)} FROM ({_accepted(CUSTOMERS)}) a)"
LANDED_SALES_ROWS_SQL = "(WITH " + _parsed("first") + "\n" + \
    f"SELECT {', '.join(SALES.columns)} FROM ({_accepted(SALES)}) a)"

# Store files of two landing tables: one row for each store and day up to the latest day of any store.
LANDED_SALES_BY_STORE_SQL = (
    "WITH every_line AS (SELECT * FROM landing_lines UNION ALL SELECT * FROM store_landing_lines),"
    + _parsed("latest").replace("FROM landing_lines", "FROM every_line")
    + f"""
, files AS (
  SELECT DISTINCT file_name, regexp_extract(file_name, '_([0-9]+)_[0-9]{{8}}\\.csv$', 1) AS store,
    CAST(try_strptime(regexp_extract(file_name, '_([0-9]{{8}})\\.csv$', 1), '%Y%m%d') AS DATE) AS sales_date
  FROM every_line WHERE regexp_full_match(file_name, 'source_crm/sales_details_[0-9]+_[0-9]{{8}}\\.csv')
), calendar AS (
  SELECT store, CAST(unnest(generate_series(min(sales_date), (SELECT max(sales_date) FROM files), INTERVAL 1 DAY)) AS DATE) AS sales_date
  FROM files WHERE sales_date IS NOT NULL GROUP BY store
), totals AS (
  SELECT file_name, count(*) FILTER (reason IS NULL) AS lines, count(*) FILTER (reason IS NOT NULL) AS bad,
    count(DISTINCT nullif(parts[1], '')) FILTER (reason IS NULL) AS orders,
    CAST(sum(TRY_CAST(nullif(parts[7], '') AS BIGINT)) FILTER (reason IS NULL) AS BIGINT) AS sales
  FROM parsed GROUP BY file_name
), days AS (
  SELECT *, CASE WHEN file_name IS NULL THEN 'missing' WHEN bad > {MAX_BAD_LINES} THEN 'refused' ELSE 'loaded' END AS status
  FROM calendar LEFT JOIN files USING (store, sales_date) LEFT JOIN totals USING (file_name)
)
SELECT store, sales_date, status, CASE WHEN status = 'loaded' THEN coalesce(lines, 0) ELSE 0 END AS lines,
  CASE WHEN status = 'loaded' THEN coalesce(orders, 0) ELSE 0 END AS orders, CASE WHEN status = 'loaded' THEN sales END AS total_sales
FROM days
"""
)

# Keys of the first load, then those of each landed file, numbered in the order in which they came.
DURABLE_KEYS_SQL = (
    "WITH "
    + _parsed("first")
    + f""",
people AS (
  SELECT cst_id, NULL AS landed_at, NULL AS file_name FROM crm_cust_info
  UNION ALL SELECT cst_id, landed_at, file_name FROM ({_accepted(CUSTOMERS, with_landed_at=True)})
),
goods AS (
  SELECT prd_key, NULL AS landed_at, NULL AS file_name FROM crm_prd_info
  UNION ALL SELECT prd_key, landed_at, file_name FROM ({_accepted(PRODUCTS, with_landed_at=True)})
),
keys AS (
  SELECT 'customer' AS entity, CAST(cst_id AS VARCHAR) AS natural_key, cst_id AS number, landed_at, file_name FROM people WHERE cst_id IS NOT NULL
  UNION ALL
  SELECT 'product', upper(rtrim(substr(trim(prd_key, ' '), 7), ' ')), NULL, landed_at, file_name FROM goods WHERE prd_key IS NOT NULL
),
firsts AS (
  SELECT * FROM keys QUALIFY row_number() OVER (PARTITION BY entity, natural_key ORDER BY landed_at NULLS FIRST, file_name NULLS FIRST) = 1
)
SELECT entity, natural_key,
  row_number() OVER (PARTITION BY entity ORDER BY landed_at NULLS FIRST, file_name NULLS FIRST, number, natural_key) AS surrogate_key, file_name AS first_file
FROM firsts"""
)
