"""Shared subqueries for the DuckDB reference SQL."""

PRODUCT_NAMES = r"(SELECT product_id, regexp_replace(name, '\([0-9]+\) ', '', 'g') AS name FROM product_catalog)"

REQUESTS = "(SELECT DISTINCT * FROM checkout_requests)"

RECENT_LINES = """(
    SELECT * FROM receipt_lines
    WHERE weekofyear(sale_date_date) >= (SELECT max(weekofyear(sale_date_date)) FROM receipt_lines) - 15
)"""

DATED_LINES = """(
    SELECT *, sale_date_date::DATE AS sale_day, date_trunc('week', sale_date_date)::DATE AS week_start
    FROM receipt_lines WHERE sale_date_date IS NOT NULL
)"""

BASKET_MEMBERS = (
    f"(SELECT DISTINCT sale_day, shop_id, contact_id, product_id FROM {DATED_LINES})"
)

OFFERS = """(
    SELECT DISTINCT offer_id, offered_at::DATE AS sale_day, shop_id, contact_id, recommendations,
           CASE WHEN product_id IS NULL THEN 'customer' ELSE 'product' END AS kind
    FROM offer_log
)"""

SCORES = """(
    SELECT contact_id, product_id, list_dot_product(c.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM customer_factors c, product_factors p
)"""

RANKED_PRODUCTS = f"""(
    SELECT contact_id, row_number() OVER (PARTITION BY contact_id ORDER BY score DESC, product_id)::INT AS rank,
           product_id, score
    FROM {SCORES}
)"""

NONZERO_VECTORS = """(
    SELECT product_id, vector::DOUBLE[] AS vector FROM product_vectors
    WHERE list_max(vector) > 0 OR list_min(vector) < 0
)"""

RANKED_NEIGHBOURS = f"""(
    SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, neighbour_id)::INT AS rank,
           neighbour_id, similarity
    FROM (
        SELECT a.product_id, b.product_id AS neighbour_id,
               round(list_cosine_similarity(a.vector, b.vector), 6) AS similarity
        FROM {NONZERO_VECTORS} a JOIN {NONZERO_VECTORS} b ON a.product_id <> b.product_id
    )
)"""
