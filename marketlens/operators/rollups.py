"""Per-order rollups of the child tables.

Each child table is aggregated to one row per order *before* it is joined to
orders, so a join can never fan out.  All three aggregates are algebraic
(count, sum, min, max, set union), so Spark combines them map-side and only one
partial row per order and map task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flag, to_int, to_money


def order_item_rollup(lines: DataFrame) -> DataFrame:
    """Per order of the line table: lines, distinct sellers, summed price and freight.

    An order's distinct sellers are bounded by its lines and by the number of
    sellers (even a hot order holds a small set), so they are
    counted from a per-order set: one map-side combined shuffle of the line
    table instead of the two a distinct count needs.
    """
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_cnt"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("sellers_cnt"),
        F.sum(to_money("price")).alias("items_value"),
        F.sum(to_money("freight_value")).alias("freight_value"),
    )


def order_payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order of the payment table: paid total, sorted '+'-joined distinct
    payment types (NULL when every type is NULL) and a voucher flag."""
    types = F.array_sort(F.collect_set("payment_type"))
    return (
        payments.groupBy("order_id")
        .agg(
            F.sum(to_money("payment_value")).alias("gmv"),
            types.alias("_types"),
            F.max(flag(F.col("payment_type") == F.lit("voucher"))).alias("is_voucher_user"),
        )
        .select(
            "order_id",
            "gmv",
            F.when(F.size("_types") > 0, F.array_join("_types", "+")).alias("payment_method"),
            F.col("is_voucher_user").cast("int").alias("is_voucher_user"),
        )
    )


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Per reviewed order: the lowest score, whatever review it came from."""
    return reviews.groupBy("order_id").agg(F.min(to_int("review_score")).alias("review_score"))
