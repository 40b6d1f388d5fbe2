"""Reference SQL (DuckDB dialect) for the per-order rollups of the raw tables."""

ORDER_ITEM_ROLLUP_SQL = """
SELECT order_id, count(*) AS items_cnt, count(DISTINCT seller_id) AS sellers_cnt,
       sum(CAST(price AS DECIMAL(18,2))) AS items_value,
       sum(CAST(freight_value AS DECIMAL(18,2))) AS freight_value
FROM order_lines GROUP BY order_id"""

ORDER_PAYMENT_ROLLUP_SQL = """
SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS gmv,
       string_agg(DISTINCT payment_type, '+' ORDER BY payment_type) AS payment_method,
       CAST(max(CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END) AS INTEGER) AS is_voucher_user
FROM order_payments GROUP BY order_id"""

ORDER_REVIEW_ROLLUP_SQL = """
SELECT order_id, min(CAST(review_score AS INTEGER)) AS review_score
FROM order_reviews GROUP BY order_id"""
