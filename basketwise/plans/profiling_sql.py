"""DuckDB SQL equivalents of the exact profiling queries."""

from basketwise.operators.exports import SALE_COLUMNS
from basketwise.plans.common_sql import DATED_LINES, RECENT_LINES

_TYPES = {"sale_date_date": "timestamp", "quantity": "double"}

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position, '{_TYPES.get(name, "bigint")}' AS data_type,
           count(*) AS n_rows, count(*) - count({name}) AS n_nulls,
           count(*) FILTER ({name}::VARCHAR IN ('-1', '-1.0')) AS n_sentinels, count(DISTINCT {name}) AS n_distinct,
           avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT *, CASE WHEN '{name}' = 'quantity' THEN quantity END AS x FROM receipt_lines)
    """ for position, name in enumerate(("line_id", *SALE_COLUMNS), 1))

_MATRIX_SIZE = """count(*) AS n_rows, count(DISTINCT contact_id) AS n_users, count(DISTINCT product_id) AS n_items,
                  count(DISTINCT (contact_id, product_id)) AS n_pairs"""

MATRIX_STATS = f"""
SELECT *, 100 * (1 - n_rows / nullif(n_users * n_items, 0)) AS sparsity,
       100 * (1 - n_pairs / nullif(n_users * n_items, 0)) AS pair_sparsity,
       replace(format('{{:,}}', n_rows), ',', '''') AS rows_text,
       left(sparsity::VARCHAR, 5) || '% empty' AS sparsity_text
FROM (
    SELECT 'all' AS scope, {_MATRIX_SIZE} FROM receipt_lines
    UNION ALL SELECT 'recent', {_MATRIX_SIZE} FROM {RECENT_LINES}
)
"""

MATRIX_REPORT = f"""
SELECT scope, unnest(['total number of rows', 'number of users', 'number of items', 'sparsity']) AS statistic,
       unnest([replace(format('{{:,}}', n), ',', '''') FOR n IN [n_rows, n_users, n_items]] || [sparsity_text]) AS value
FROM ({MATRIX_STATS})
"""

EARLIEST_RECENT_LINES = f"""
SELECT row_number() OVER (ORDER BY sale_date_date, line_id)::INT AS position, line_id, sale_date_date, contact_id,
       product_id, weekofyear(sale_date_date)::INT AS week_of_year
FROM {RECENT_LINES} QUALIFY position <= 3
"""

WEEKLY_COVERAGE = f"""
SELECT week_start, count(*) AS n_lines, count(c.contact_id) FILTER (p.product_id IS NOT NULL) AS n_scorable,
       count(v.product_id) AS n_with_vector, count(k.product_id) AS n_catalogued,
       count(DISTINCT l.contact_id) AS n_customers,
       count(DISTINCT l.contact_id) FILTER (c.contact_id IS NULL) AS n_cold_customers,
       count(DISTINCT l.product_id) FILTER (p.product_id IS NULL) AS n_cold_products
FROM {DATED_LINES} l
LEFT JOIN customer_factors c ON c.contact_id = l.contact_id
LEFT JOIN product_factors p ON p.product_id = l.product_id
LEFT JOIN product_vectors v ON v.product_id = l.product_id
LEFT JOIN product_catalog k ON k.product_id = l.product_id
GROUP BY ALL
"""
