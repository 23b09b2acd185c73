"""Brute-force DuckDB SQL equivalents of the queries on the saved recommender."""

from basketwise.plans.common_sql import RANKED_PRODUCTS, RECENT_LINES, SCORES

PURCHASE_SCORES = f"""
SELECT line_id, contact_id, product_id, score AS prediction
FROM receipt_lines JOIN {SCORES} USING (contact_id, product_id)
"""

TOP_FIVE_PRODUCTS = f"SELECT * FROM {RANKED_PRODUCTS} WHERE rank <= 5"

TOP_UNBOUGHT_PRODUCTS = f"""
SELECT contact_id, row_number() OVER (PARTITION BY contact_id ORDER BY score DESC, product_id)::INT AS rank,
       product_id, score
FROM {SCORES} ANTI JOIN receipt_lines USING (contact_id, product_id) QUALIFY rank <= 3
"""

_TOP_FIVE_LISTS = f"""(
    SELECT contact_id, coalesce(list(product_id ORDER BY rank) FILTER (rank > 0), []) AS recommendations
    FROM customer_factors LEFT JOIN ({TOP_FIVE_PRODUCTS}) USING (contact_id) GROUP BY ALL
)"""

PURCHASES_WITH_RECOMMENDATIONS = f"""
SELECT contact_id, actual, recommendations, len(list_intersect(actual, recommendations))::INT AS n_hits,
       list_position([list_contains(actual, p) FOR p IN recommendations], true) AS first_hit
FROM (SELECT contact_id, list(DISTINCT product_id ORDER BY product_id) AS actual FROM {RECENT_LINES} GROUP BY ALL)
JOIN {_TOP_FIVE_LISTS} USING (contact_id)
"""

# Mean ranking metrics. Expects a ``ranking`` table with contact_id, i (position), hit and n_relevant.
_RANKING_METRICS = """
    SELECT unnest(['precision@k', 'ndcg@k', 'meanAVGPrecision']) AS metric,
           round(unnest([avg(hits / 5), avg(gain / ideal), avg(precisions / n_relevant)]), 5) AS value
    FROM (
        SELECT n_relevant, sum(hit) FILTER (i <= 5) AS hits, sum(hit / log2(i + 1)) FILTER (i <= 5) AS gain,
               list_sum([1 / log2(j + 2) FOR j IN range(least(5, n_relevant))]) AS ideal,
               sum(hit * so_far / i) AS precisions
        FROM (SELECT *, sum(hit) OVER (PARTITION BY contact_id ORDER BY i) AS so_far FROM ranking)
        GROUP BY contact_id, n_relevant
    )
"""

QUALITY_REPORT = f"""
WITH lines AS (SELECT * FROM {RECENT_LINES} WHERE quantity IS NOT NULL),
ranking AS (
    SELECT contact_id, i, coalesce(list_contains(actual, recommendations[i])::INT, 0) AS hit, len(actual) AS n_relevant
    FROM (SELECT *, unnest(range(1, 6)) AS i FROM {_TOP_FIVE_LISTS})
    JOIN (SELECT contact_id, list(DISTINCT product_id) AS actual FROM lines GROUP BY ALL) USING (contact_id)
)
{_RANKING_METRICS}
UNION ALL
SELECT 'RMSE', round(sqrt(avg((1 - score) ** 2)), 5) FROM lines JOIN {SCORES} USING (contact_id, product_id)
"""

SWAPPED_QUALITY_REPORT = f"""
WITH ranking AS (
    SELECT contact_id, row_number() OVER (PARTITION BY contact_id ORDER BY line_id) AS i,
           list_contains(recommendations, product_id)::INT AS hit, len(recommendations) AS n_relevant
    FROM {RECENT_LINES} JOIN {_TOP_FIVE_LISTS} USING (contact_id)
    WHERE quantity IS NOT NULL AND len(recommendations) > 0
)
{_RANKING_METRICS}
"""
