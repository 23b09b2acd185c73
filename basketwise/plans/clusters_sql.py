"""Brute-force DuckDB reference SQL for the queries on saved clusters."""

from basketwise.plans.common_sql import PRODUCT_NAMES

NEAREST_CENTERS = """
SELECT product_id, cluster_id, list_sum([(x[1] - x[2]) ** 2 FOR x IN list_zip(vector, center)]) AS squared_distance
FROM product_vectors, cluster_centers
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY squared_distance, cluster_id) = 1
"""

_ASSIGNMENTS_WITH_CLUSTER_SIZE = f"(SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM ({NEAREST_CENTERS}))"

FIRST_PRODUCTS_BY_NAME = f"""
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY name NULLS FIRST, product_id)::INT AS position,
       product_id, name, cluster_size
FROM {_ASSIGNMENTS_WITH_CLUSTER_SIZE} LEFT JOIN {PRODUCT_NAMES} USING (product_id) QUALIFY position <= 15
"""

FIRST_CATALOGUED_PRODUCTS = f"""
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY product_id)::INT AS position,
       product_id, name, cluster_size
FROM {_ASSIGNMENTS_WITH_CLUSTER_SIZE} JOIN {PRODUCT_NAMES} USING (product_id) QUALIFY position <= 6
"""

SILHOUETTES = f"""
WITH points AS (
    SELECT product_id, cluster_id, vector::DOUBLE[] AS vector
    FROM ({NEAREST_CENTERS}) JOIN product_vectors USING (product_id)
), distances AS (
    SELECT p.product_id, p.cluster_id, q.cluster_id AS other,
           avg(list_distance(p.vector, q.vector) ** 2) FILTER (p.product_id <> q.product_id) AS mean
    FROM points p, points q GROUP BY ALL
), products AS (
    SELECT cluster_id, min(mean) FILTER (other = cluster_id) AS a, min(mean) FILTER (other <> cluster_id) AS b,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS value
    FROM distances GROUP BY product_id, cluster_id
)
SELECT cluster_id, count(*) AS n_products, avg(value) AS silhouette,
       (SELECT avg(value) FROM products) AS overall_silhouette
FROM products GROUP BY cluster_id
"""

CATEGORY_PROFILE = f"""
WITH assigned AS ({NEAREST_CENTERS}), lines AS (SELECT * FROM receipt_lines JOIN assigned USING (product_id)),
leaders AS (
    SELECT cluster_id, product_category_id AS top_category_id, count(*) AS n FROM lines GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, top_category_id) = 1
)
SELECT cluster_id, (SELECT count(*) FROM assigned WHERE cluster_id = c.cluster_id) AS n_products,
       count(line_id) AS n_lines, count(DISTINCT contact_id) AS n_customers, top_category_id,
       n / n_lines AS top_category_share
FROM cluster_centers c LEFT JOIN lines USING (cluster_id) LEFT JOIN leaders USING (cluster_id)
GROUP BY cluster_id, top_category_id, n
"""

TOP_CUSTOMER_CLUSTERS = f"""
SELECT contact_id, row_number() OVER (PARTITION BY contact_id ORDER BY count(*) DESC, cluster_id)::INT AS rank,
       cluster_id, count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY contact_id) AS share
FROM receipt_lines JOIN ({NEAREST_CENTERS}) USING (product_id)
GROUP BY contact_id, cluster_id QUALIFY rank <= 3
"""
