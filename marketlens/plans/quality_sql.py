"""Reference SQL (DuckDB dialect) for the row check of the buyer metrics and for raw profiles."""

from ..sources.raw import RAW_COLUMNS

DQ_USER_METRICS_ROWS_SQL = """
SELECT (SELECT count(*) FROM metrics) AS metrics_rows,
       (SELECT count(DISTINCT user_id) FROM obt) AS obt_users"""

ORDER_STATUS_FUNNEL_SQL = """
SELECT order_status,
       count(*) AS orders,
       count(order_delivered_customer_date) AS with_delivery_date,
       CASE WHEN order_status = 'delivered' THEN count(order_delivered_customer_date) ELSE 0 END AS in_models,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM shop_orders) AS share
FROM shop_orders GROUP BY order_status"""


def _profile_one(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) - count(\"{c}\") AS nulls, count(DISTINCT \"{c}\") AS distinct_values, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) "
            f"AS duplicate_rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_one(t, cols) for t, cols in RAW_COLUMNS.items())
