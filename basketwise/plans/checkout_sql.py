"""Brute-force DuckDB reference SQL for the checkout request and offer queries."""

from basketwise.plans.common_sql import (
    DATED_LINES,
    PRODUCT_NAMES,
    NONZERO_VECTORS,
    OFFERS,
    RANKED_NEIGHBOURS,
    RANKED_PRODUCTS,
    RECENT_LINES,
    REQUESTS,
)

_BASKETS = f"""(
    SELECT sale_day, shop_id, contact_id, count(*) AS n_lines, list(DISTINCT product_id) AS products
    FROM {DATED_LINES} GROUP BY ALL
)"""

CUSTOMER_LISTS = f"""
SELECT request_id, r.contact_id, coalesce(list(p.product_id ORDER BY rank) FILTER (rank > 0), []) AS recommendations
FROM {REQUESTS} r LEFT JOIN {RANKED_PRODUCTS} p ON p.contact_id = r.contact_id AND rank <= coalesce(n_recs, 5)
WHERE r.contact_id IS NOT NULL GROUP BY ALL
"""

NAMED_NEIGHBOURS = f"""
SELECT request_id, rank, neighbour_id AS product_id, offered.name, similarity, asked.name AS requested_name
FROM {REQUESTS} r JOIN {RANKED_NEIGHBOURS} n ON n.product_id = r.product_id AND rank <= coalesce(n_recs, 5)
JOIN {PRODUCT_NAMES} offered ON offered.product_id = neighbour_id
LEFT JOIN {PRODUCT_NAMES} asked ON asked.product_id = r.product_id
"""

UNNAMED_CHECKOUT_OFFERS = f"""
SELECT request_id, 'customer' AS kind, rank, p.product_id, score
FROM {REQUESTS} r JOIN {RANKED_PRODUCTS} p USING (contact_id) WHERE rank <= 3
UNION ALL
SELECT request_id, 'product', rank, neighbour_id, similarity
FROM {REQUESTS} JOIN {RANKED_NEIGHBOURS} USING (product_id) WHERE rank <= 3
"""

CHECKOUT_OFFERS = f"""
SELECT request_id, kind, rank, product_id, name, score
FROM ({UNNAMED_CHECKOUT_OFFERS}) LEFT JOIN {PRODUCT_NAMES} USING (product_id)
"""

BEST_SELLER_OFFERS = f"""
WITH tops AS (
    SELECT shop_id, product_id, count(*) AS n_lines,
           row_number() OVER (PARTITION BY shop_id ORDER BY count(*) DESC, product_id)::INT AS rank
    FROM {RECENT_LINES} GROUP BY GROUPING SETS ((shop_id, product_id), (product_id)) QUALIFY rank <= 3
), cold AS (
    SELECT request_id, CASE WHEN shop_id IN (SELECT shop_id FROM tops) THEN shop_id END AS shop_id
    FROM {REQUESTS} ANTI JOIN customer_factors USING (contact_id)
)
SELECT request_id, rank, product_id, n_lines, CASE WHEN tops.shop_id IS NULL THEN 'chain' ELSE 'shop' END AS scope
FROM cold JOIN tops ON cold.shop_id IS NOT DISTINCT FROM tops.shop_id
"""

OFFER_RANKING_METRICS = f"""
SELECT date_trunc('week', sale_day)::DATE AS week_start, kind, count(*) AS n_offers,
       avg(coalesce(list_sum(hits[:5]) / 5, 0)) AS precision_at_5,
       avg(coalesce(list_sum([h / log2(i + 1) FOR h, i IN hits[:5]]) / ideal, 0)) AS ndcg_at_5,
       avg(coalesce(list_sum([h * list_sum(hits[:i]) / i FOR h, i IN hits]) / n, 0)) AS mean_average_precision
FROM (
    SELECT sale_day, kind, [list_contains(products, p)::INT FOR p IN recommendations] AS hits, len(products) AS n,
           list_sum([1 / log2(i + 2) FOR i IN range(least(5, len(products)))]) AS ideal
    FROM {OFFERS} LEFT JOIN {_BASKETS} USING (sale_day, shop_id, contact_id)
)
GROUP BY ALL
"""

CONVERSION_BY_PRODUCT = f"""
SELECT product_id, name, count(*) AS n_shown, count(*) FILTER (list_contains(products, product_id)) AS n_bought,
       n_bought / n_shown AS conversion
FROM (
    SELECT unnest(list_distinct(recommendations)) AS product_id, products
    FROM {OFFERS} LEFT JOIN {_BASKETS} USING (sale_day, shop_id, contact_id)
)
LEFT JOIN {PRODUCT_NAMES} USING (product_id) GROUP BY product_id, name
"""

BASKET_SIZES_BY_OUTCOME = f"""
SELECT date_trunc('week', sale_day)::DATE AS week_start, outcome, count(*) AS n_baskets,
       avg(n_lines) AS mean_lines, avg(n_products) AS mean_products
FROM (
    SELECT sale_day, shop_id, contact_id, n_lines, len(products) AS n_products,
           CASE WHEN count(offer_id) = 0 THEN 'none'
                WHEN bool_or(list_has_any(products, recommendations)) THEN 'taken' ELSE 'declined' END AS outcome
    FROM {_BASKETS} LEFT JOIN {OFFERS} USING (sale_day, shop_id, contact_id) GROUP BY ALL
)
GROUP BY ALL
"""

EXPOSURE = f"""
WITH entries AS (
    SELECT 'customer' AS kind, product_id FROM {RANKED_PRODUCTS} WHERE rank <= 3
    UNION ALL SELECT 'product', neighbour_id FROM {RANKED_NEIGHBOURS} WHERE rank <= 3),
counts AS (
    SELECT kind, coalesce(n, 0) AS n, n_lines IS NULL AS unsold,
           row_number() OVER (PARTITION BY kind ORDER BY n_lines DESC NULLS LAST, product_id)
               <= ceil(count(*) OVER (PARTITION BY kind) / 100) AS best
    FROM (SELECT 'customer' AS kind, product_id FROM product_factors
          UNION ALL SELECT 'product', product_id FROM product_vectors)
    LEFT JOIN (SELECT kind, product_id, count(*) AS n FROM entries GROUP BY ALL) USING (kind, product_id)
    LEFT JOIN (SELECT product_id, count(*) AS n_lines FROM receipt_lines GROUP BY ALL) USING (product_id)),
gaps AS (SELECT kind, sum(abs(a.n - b.n)) / 2 AS gap FROM counts a JOIN counts b USING (kind) GROUP BY kind)
SELECT kind, count(n) AS n_products, count(*) FILTER (n > 0) AS n_offered, coalesce(sum(n), 0)::BIGINT AS n_entries,
       any_value(gap) / nullif(count(n) * sum(n), 0) AS gini,
       sum(n * best::INT) / nullif(sum(n), 0) AS bestseller_share,
       sum(n * unsold::INT) / nullif(sum(n), 0) AS unsold_share
FROM (VALUES ('customer'), ('product')) kinds(kind) LEFT JOIN counts USING (kind) LEFT JOIN gaps USING (kind)
GROUP BY kind
"""

# All output columns except the predicted probability.
ACCEPTANCE_FEATURES = f"""
WITH listed AS (
    SELECT DISTINCT offer_id, offered_at::DATE AS sale_day, shop_id, contact_id, product_id AS made_for,
           unnest(recommendations) AS product_id
    FROM offer_log),
counted AS (
    SELECT o.*,
           count(*) FILTER (l.sale_day = o.sale_day AND l.contact_id = o.contact_id AND l.shop_id = o.shop_id) AS n,
           count(*) FILTER (l.sale_day < o.sale_day AND l.contact_id = o.contact_id) AS n_own_lines,
           count(*) FILTER (l.sale_day < o.sale_day) AS n_chain_lines
    FROM listed o LEFT JOIN {DATED_LINES} l ON l.product_id = o.product_id
    WHERE o.product_id IS NOT NULL GROUP BY ALL)
SELECT offer_id, o.product_id,
       if((SELECT max(offered_at)::DATE FROM offer_log) - sale_day < 28, 'test', 'train') AS side, n > 0 AS bought,
       coalesce(list_dot_product(c.features::DOUBLE[], p.features::DOUBLE[]), 0) AS score,
       coalesce(list_cosine_similarity(a.vector, b.vector), 0) AS similarity, n_own_lines, n_chain_lines
FROM counted o
LEFT JOIN customer_factors c ON c.contact_id = o.contact_id
LEFT JOIN product_factors p ON p.product_id = o.product_id
LEFT JOIN {NONZERO_VECTORS} a ON a.product_id = o.product_id
LEFT JOIN {NONZERO_VECTORS} b ON b.product_id = o.made_for
"""
