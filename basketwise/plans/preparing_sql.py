"""DuckDB reference SQL for time-based splits, purchase histories and baskets."""

from basketwise.plans.common_sql import DATED_LINES, RECENT_LINES

INTERACTIONS_BY_WEEK_NUMBER = """
SELECT line_id, sale_date_date, contact_id AS user_id, product_id AS item_id,
       CASE WHEN quantity IS NOT NULL THEN 1::DOUBLE END AS quantity, weekofyear(sale_date_date)::INT AS week_of_year,
       CASE week_of_year >= max(week_of_year) OVER () - 15 WHEN true THEN 'after' WHEN false THEN 'before' END AS period
FROM receipt_lines
"""

LINES_BY_CALENDAR_WEEK = f"""
SELECT line_id, week_start, ((max(week_start) OVER () - week_start) // 7)::INT AS weeks_back,
       CASE WHEN weeks_back < 15 THEN 'after' ELSE 'before' END AS period
FROM {DATED_LINES}
"""

SALES_OF_REQUESTED_CUSTOMERS = """
SELECT * FROM receipt_lines WHERE contact_id IN (SELECT contact_id FROM checkout_requests)
"""

PURCHASE_HISTORIES = f"""
SELECT contact_id AS user_id, list(product_id ORDER BY product_id) AS actual, count(*) AS n_lines,
       count(DISTINCT product_id) AS n_products
FROM {RECENT_LINES} GROUP BY ALL
"""

BASKETS = f"""
SELECT concat_ws('_', sale_day, shop_id, contact_id) AS order_id, sale_day, shop_id, contact_id,
       list(product_id::VARCHAR ORDER BY line_id) AS actual_products
FROM {DATED_LINES} GROUP BY ALL
"""
