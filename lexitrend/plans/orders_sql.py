"""Reference SQL (DuckDB) for the order-line queries. Views: order_lines, products."""

_LINES_CTE = """
lines AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM order_lines)
"""

DEDUPE_ORDER_LINES_SQL = f"WITH {_LINES_CTE} SELECT * FROM lines"

ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_lines
WHERE product_id NOT IN (SELECT product_id FROM products)
"""

PRODUCT_ORDER_COUNTS_SQL = f"""
WITH {_LINES_CTE}
SELECT l.product_id, any_value(p.product_name) AS product_name,
       count(*) AS n_lines, count(DISTINCT l.order_id) AS n_orders
FROM lines l LEFT JOIN products p USING (product_id) GROUP BY l.product_id
"""

REORDER_RATE_BY_PRODUCT_SQL = f"""
WITH {_LINES_CTE}
SELECT product_id, count(*) AS n_known, count(*) FILTER (WHERE reordered = 1) AS n_reordered,
       count(*) FILTER (WHERE reordered = 1) / count(*) AS reorder_rate
FROM lines WHERE reordered IS NOT NULL GROUP BY product_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_LINES_CTE}, sizes AS (SELECT order_id, count(*) AS size FROM lines GROUP BY order_id)
SELECT size, count(*) AS n_orders FROM sizes GROUP BY size
"""

DEPARTMENT_LINE_SHARE_SQL = f"""
WITH {_LINES_CTE},
d AS (SELECT p.department, count(*) AS n_lines FROM lines l JOIN products p USING (product_id) GROUP BY 1)
SELECT department, n_lines, n_lines / sum(n_lines) OVER () AS share FROM d
"""

ORDER_BASKETS_SQL = f"""
WITH {_LINES_CTE}
SELECT l.order_id,
       list_sort(coalesce(list(p.product_name) FILTER (WHERE p.product_name IS NOT NULL), [])) AS basket,
       count(*) AS n_lines
FROM lines l LEFT JOIN products p USING (product_id) GROUP BY l.order_id
"""

ORDERS_SQL = {
    "dedupe_order_lines": DEDUPE_ORDER_LINES_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "product_order_counts": PRODUCT_ORDER_COUNTS_SQL,
    "reorder_rate_by_product": REORDER_RATE_BY_PRODUCT_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "department_line_share": DEPARTMENT_LINE_SHARE_SQL,
    "order_baskets": ORDER_BASKETS_SQL,
}
