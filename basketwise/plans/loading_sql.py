"""DuckDB reference SQL for the export and catalogue queries."""

from basketwise.plans.common_sql import PRODUCT_NAMES, REQUESTS

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_UNQUOTED = """CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END"""

_FIELDS = f"""(
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line || ',', '(?:{_FIELD},){{9}}')
                THEN [{_UNQUOTED} FOR x IN regexp_extract_all(line || ',', '{_FIELD},', 1)] END AS f
    FROM (SELECT DISTINCT * FROM export_lines WHERE line_no <> 1)
)"""

_VALID_LINES = f"""(
    SELECT file_name, line_no, try_cast(f[1] AS TIMESTAMP) AS sale_date_date,
           try_cast(f[2] AS BIGINT) AS contact_id, try_cast(f[3] AS BIGINT) AS shop_id,
           try_cast(f[4] AS BIGINT) AS product_id, f[5] AS name, try_cast(f[6] AS BIGINT) AS product_sub_category_id,
           try_cast(f[7] AS BIGINT) AS product_category_id, try_cast(f[8] AS BIGINT) AS brand_id,
           try_cast(replace(f[9], ',', '.') AS DOUBLE) AS quantity
    FROM {_FIELDS}
    WHERE (f[1] = '' OR regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                        AND year(try_cast(f[1] AS DATE)) > 0)
      AND list_bool_and([regexp_full_match(f[i], '-?[0-9]{{1,18}}') FOR i IN [2, 3, 4, 6, 7, 8]])
      AND regexp_full_match(f[9], '(-?[0-9]+([.,][0-9]+)?)?')
)"""

CLEANED_EXPORT_LINES = f"""
SELECT * EXCLUDE (name) FROM {_VALID_LINES}
WHERE quantity IS DISTINCT FROM -1 AND -1 NOT IN (product_id, product_sub_category_id, product_category_id)
"""

CLEANED_SALES = f"SELECT * EXCLUDE (file_name, line_no) FROM ({CLEANED_EXPORT_LINES})"

WEEKLY_STORE_TOTALS = f"""
SELECT date_trunc('week', sale_date_date)::DATE AS week_start, count(*) AS n_lines,
       count(*) FILTER (is_new) AS n_new_lines, count(DISTINCT contact_id) AS n_customers
FROM (
    SELECT sale_date_date, contact_id, false AS is_new FROM receipt_lines
    UNION ALL SELECT sale_date_date, contact_id, true FROM ({CLEANED_EXPORT_LINES})
)
GROUP BY ALL
"""

EXPORT_FIELD_PROFILE = f"""
WITH header AS (
    SELECT unnest(range(1, 10))::INT AS position,
           unnest(['sale_date_date', 'contact_id', 'shop_id', 'product_id', 'name', 'product_sub_category_id',
                   'product_category_id', 'brand_id', 'quantity']) AS column_name
), classed AS (
    SELECT position, value,
           CASE WHEN value = '' THEN 'empty'
                WHEN regexp_full_match(value, '-?[0-9]{{1,18}}') THEN 'integer'
                WHEN regexp_full_match(value, '-?[0-9]+[.,][0-9]+') THEN 'decimal'
                WHEN regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND year(try_cast(value AS DATE)) > 0 THEN 'date'
                ELSE 'text' END AS kind
    FROM (SELECT unnest(range(1, 10)) AS position, unnest(f) AS value FROM {_FIELDS} WHERE f IS NOT NULL)
), counts AS (
    SELECT position, column_name, count(*) FILTER (kind = 'empty') AS n_empty,
           count(*) FILTER (kind = 'integer') AS n_integer, count(*) FILTER (kind = 'decimal') AS n_decimal,
           count(*) FILTER (kind = 'date') AS n_date, count(*) FILTER (kind = 'text') AS n_text,
           count(DISTINCT nullif(value, '')) AS n_distinct
    FROM header LEFT JOIN classed USING (position) GROUP BY ALL
)
SELECT position, column_name,
       CASE WHEN n_distinct = 0 OR n_text > 0 THEN 'string' WHEN n_decimal + n_date = 0 THEN 'bigint'
            WHEN n_date = 0 THEN 'double' WHEN n_integer + n_decimal = 0 THEN 'date' ELSE 'string' END AS data_type,
       * EXCLUDE (position, column_name)
FROM counts
"""

FILE_AUDIT = f"""
WITH files AS (
    SELECT file_name, count(*) - count(DISTINCT line_no) AS n_resent, count(DISTINCT nullif(line_no, 1)) AS n_lines
    FROM export_lines GROUP BY ALL
), valid AS (
    SELECT file_name, count(*) AS n_valid FROM {_VALID_LINES} GROUP BY ALL
), kept AS (
    SELECT file_name, count(*) AS n, min(sale_date_date)::DATE AS first_day, max(sale_date_date)::DATE AS last_day
    FROM ({CLEANED_EXPORT_LINES}) GROUP BY ALL
)
SELECT files.*, n_lines - coalesce(n_valid, 0) AS n_invalid, coalesce(n_valid, 0) - coalesce(n, 0) AS n_missing,
       coalesce(n, 0) AS n_kept, first_day, last_day
FROM files LEFT JOIN valid USING (file_name) LEFT JOIN kept USING (file_name)
"""

DERIVED_DICTIONARY = f"""
SELECT product_id, first(name ORDER BY n DESC, name) AS name, count(*) AS n_names, sum(n)::BIGINT AS n_lines,
       product_id IN (SELECT product_id FROM product_catalog) AS in_catalog
FROM (SELECT product_id, name, count(*) AS n FROM {_VALID_LINES} WHERE product_id <> -1 AND name <> '' GROUP BY ALL)
GROUP BY product_id
"""

CATALOG_WITH_DELIVERY_TIMES = """
SELECT product_id, name, exported_at
FROM (
    SELECT index_level_0 AS product_id, name, exported_at, true AS delivered FROM product_dict
    UNION ALL SELECT product_id, name, NULL, false FROM product_catalog
)
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY delivered DESC, exported_at DESC NULLS LAST, name DESC NULLS LAST
) = 1
"""

UPSERTED_CATALOG = f"SELECT product_id, name FROM ({CATALOG_WITH_DELIVERY_TIMES})"

DISPLAY_NAMES = f"SELECT * FROM {PRODUCT_NAMES}"

REQUESTED_NAMES = f"SELECT request_id, product_id, name FROM {REQUESTS} JOIN {PRODUCT_NAMES} USING (product_id)"
