"""Brute-force DuckDB reference SQL for the related-product queries."""

from basketwise.plans.common_sql import (
    BASKET_MEMBERS,
    DATED_LINES,
    NONZERO_VECTORS,
    RANKED_NEIGHBOURS,
    REQUESTS,
)

_VECTOR_ELEMENTS = "(SELECT product_id, generate_subscripts(vector, 1) AS i, unnest(vector)::DOUBLE AS x FROM product_vectors)"

VOCABULARY = f"""
SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS position, count(*) AS n_lines,
       count(DISTINCT (sale_day, shop_id, contact_id)) AS n_baskets,
       product_id IN (SELECT product_id FROM product_vectors) AS has_vector
FROM {DATED_LINES} GROUP BY product_id HAVING count(*) >= 5
"""

FIVE_NEAREST_PRODUCTS = f"SELECT * FROM {RANKED_NEIGHBOURS} WHERE rank <= 5"

ADDON_OFFERS = f"""
WITH counters AS (
    SELECT request_id, list(x ORDER BY i) AS total
    FROM (
        SELECT request_id, i, sum(x) AS x
        FROM (SELECT request_id, unnest(scanned_products) AS product_id FROM {REQUESTS})
        JOIN {_VECTOR_ELEMENTS} USING (product_id) GROUP BY ALL
    )
    GROUP BY ALL HAVING max(abs(x)) > 0
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, product_id)::INT AS rank,
       product_id, similarity
FROM (
    SELECT request_id, v.product_id, round(list_cosine_similarity(total, vector), 6) AS similarity
    FROM counters JOIN {REQUESTS} r USING (request_id), {NONZERO_VECTORS} v
    WHERE NOT list_contains(scanned_products, v.product_id)
)
QUALIFY rank <= 3
"""

MEAN_CUSTOMER_VECTORS = f"""
SELECT contact_id, n_lines, list(x ORDER BY i) AS vector
FROM (
    SELECT contact_id, i, count(*) AS n_lines, avg(x) AS x
    FROM receipt_lines JOIN {_VECTOR_ELEMENTS} USING (product_id) GROUP BY ALL
)
GROUP BY ALL
"""

NEIGHBOUR_HIT_RATES = f"""
SELECT product_id, count(*) AS n_baskets, count(*) FILTER (list_has_any(products, nearest)) AS n_hits,
       n_hits / n_baskets AS hit_rate
FROM (
    SELECT product_id, list(product_id) OVER (PARTITION BY sale_day, shop_id, contact_id) AS products
    FROM {BASKET_MEMBERS}
)
JOIN {NONZERO_VECTORS} USING (product_id)
LEFT JOIN (
    SELECT product_id, list(neighbour_id) AS nearest FROM {RANKED_NEIGHBOURS} WHERE rank <= 3 GROUP BY ALL
) USING (product_id)
WHERE len(products) > 1 GROUP BY product_id
"""

TOP_PARTNERS = f"""
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY n_together DESC, partner_id)::INT AS rank,
       partner_id, n_together, n_together / n_baskets AS share
FROM (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS n_together
    FROM {BASKET_MEMBERS} a JOIN {BASKET_MEMBERS} b USING (sale_day, shop_id, contact_id)
    WHERE a.product_id <> b.product_id GROUP BY ALL
)
JOIN (SELECT product_id, count(*) AS n_baskets FROM {BASKET_MEMBERS} GROUP BY ALL) USING (product_id)
QUALIFY rank <= 3
"""

FREQUENT_SETS = f"""
WITH RECURSIVE members AS (
    SELECT dense_rank() OVER (ORDER BY sale_day, shop_id, contact_id) AS basket, product_id FROM {BASKET_MEMBERS}
), held AS (
    SELECT basket, [product_id] AS products, max(basket) OVER () AS total FROM members
    UNION ALL
    SELECT basket, list_append(h.products, product_id), total
    FROM held h JOIN members USING (basket) WHERE product_id > h.products[-1]
    QUALIFY count(*) OVER (PARTITION BY h.products, product_id) >= greatest(10, total / 5000)
)
SELECT array_to_string(products, ',') AS product_set, len(products)::INT AS n_products, count(*) AS n_baskets,
       count(*) / total AS support
FROM held WHERE len(products) > 1 GROUP BY products, total
"""

NEW_PRODUCT_VECTORS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY sale_day, shop_id, contact_id ORDER BY line_id) AS place
    FROM {DATED_LINES}),
elements AS (
    SELECT a.product_id, generate_subscripts(v.vector, 1) AS i, unnest(v.vector)::DOUBLE AS x
    FROM placed a JOIN placed b USING (sale_day, shop_id, contact_id)
    JOIN product_vectors v ON v.product_id = b.product_id
    WHERE abs(a.place - b.place) <= 3 AND a.product_id NOT IN (SELECT product_id FROM product_vectors)),
new AS (
    SELECT product_id, any_value(n) AS n_contexts, list(x ORDER BY i) AS vector
    FROM (SELECT product_id, i, count(*) AS n, avg(x) AS x FROM elements GROUP BY ALL) GROUP BY product_id),
nearest AS (
    SELECT new.product_id,
           list(v.product_id ORDER BY round(list_cosine_similarity(new.vector, v.vector), 6) DESC, v.product_id) AS ids
    FROM new, {NONZERO_VECTORS} v WHERE list_dot_product(new.vector, new.vector) > 0 GROUP BY ALL)
SELECT new.*,
       (SELECT first(cluster_id ORDER BY list_distance(center, vector), cluster_id) FROM cluster_centers) AS cluster_id,
       coalesce(ids[:3], []) AS neighbours
FROM new LEFT JOIN nearest USING (product_id)
"""
