"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from basketwise.plans.checkout_sql import UNNAMED_CHECKOUT_OFFERS
from basketwise.plans.common_sql import DATED_LINES, OFFERS, REQUESTS, SCORES

FINAL_BASKETS = f"""
SELECT sale_day, shop_id, contact_id, list(product_id ORDER BY line_id) AS product_ids, count(*) AS n_lines,
       max(line_id) AS last_line_id
FROM {DATED_LINES} GROUP BY ALL
"""

INTERACTION_MATRIX = """
SELECT contact_id AS user_id, product_id AS item_id, count(*) AS n_lines,
       min(sale_date_date)::DATE AS first_day, max(sale_date_date)::DATE AS last_day
FROM receipt_lines WHERE quantity IS NOT NULL GROUP BY ALL
"""

DAILY_PROFILE = """
SELECT sale_date_date::DATE AS sale_day, count(*) AS n_lines, count(*) - count(quantity) AS n_null_quantities,
       count(*) FILTER (brand_id = -1) AS n_missing_brands, avg(quantity) AS mean_quantity,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM receipt_lines GROUP BY ALL
"""

WEEKLY_MODEL_ERROR = f"""
SELECT week_start, count(score) AS n_scored, count(*) - count(score) AS n_cold, sqrt(avg((1 - score) ** 2)) AS rmse
FROM {DATED_LINES} LEFT JOIN {SCORES} USING (contact_id, product_id) WHERE quantity IS NOT NULL GROUP BY ALL
"""

RESPONSES = f"""
SELECT request_id, coalesce(list(o.product_id ORDER BY rank) FILTER (kind = 'customer'), []) AS customer_offers,
       coalesce(list(o.product_id ORDER BY rank) FILTER (kind = 'product'), []) AS product_offers
FROM {REQUESTS} LEFT JOIN ({UNNAMED_CHECKOUT_OFFERS}) o USING (request_id) GROUP BY ALL
"""

OFFER_MATCHES = f"""
SELECT offer_id, line_id, kind, product_id, list_position(recommendations, product_id) AS position
FROM {OFFERS} JOIN {DATED_LINES} USING (sale_day, shop_id, contact_id)
WHERE list_contains(recommendations, product_id)
"""
