"""Order- and line-level models: the order wide table and the line table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    delivery_status,
    iso_weekday,
    span_days,
    span_hours,
    to_int,
    to_money,
    to_ts,
    year_month,
)
from ..operators.rollups import order_item_rollup, order_payment_rollup, order_review_rollup

DELIVERED = "delivered"

OBT_COLUMNS = (
    "user_id", "order_id", "customer_state",
    "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts", "estimated_ts",
    "approve_hours", "handling_days", "shipping_days", "total_fulfill_days", "delay_days",
    "delivery_status", "items_cnt", "sellers_cnt", "items_value", "freight_value",
    "is_voucher_user", "gmv", "freight_ratio", "avg_item_price", "payment_method",
    "review_score", "has_review", "purchase_month", "purchase_dow",
)

ITEMS_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "price", "category",
    "review_score", "has_review", "delay_days", "is_late",
)


def delivered_filter(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered' and that carry a delivery date."""
    return orders.filter(
        (F.col("order_status") == F.lit(DELIVERED)) & F.col("order_delivered_customer_date").isNotNull()
    )


def delivered_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with the buyer (customer_unique_id) and state attached.

    A left join keeps orders whose buyer record is missing (NULL user); k buyer
    records with the same customer_id give k rows, as the raw data says.
    """
    buyers = customers.select(
        "customer_id",
        F.col("customer_unique_id").alias("user_id"),
        "customer_state",
    )
    base = delivered_filter(orders).select(
        "order_id",
        "customer_id",
        to_ts("order_purchase_timestamp").alias("purchase_ts"),
        to_ts("order_approved_at").alias("approved_ts"),
        to_ts("order_delivered_carrier_date").alias("carrier_ts"),
        to_ts("order_delivered_customer_date").alias("delivered_ts"),
        to_ts("order_estimated_delivery_date").alias("estimated_ts"),
    )
    return base.join(buyers, "customer_id", "left")


def fulfillment_durations(base: DataFrame, severe_after_days: int = 3) -> DataFrame:
    """Signed fractional spans between the milestones (NULL when an end is
    missing) and the delivery status."""
    return base.withColumns({
        "approve_hours": span_hours("purchase_ts", "approved_ts"),
        "handling_days": span_days("approved_ts", "carrier_ts"),
        "shipping_days": span_days("carrier_ts", "delivered_ts"),
        "total_fulfill_days": span_days("purchase_ts", "delivered_ts"),
        "delay_days": span_days("estimated_ts", "delivered_ts"),
        "delivery_status": delivery_status("delivered_ts", "estimated_ts", severe_after_days),
    })


def order_value_features(joined: DataFrame) -> DataFrame:
    """Basket, payment and review fields after the rollup joins.

    Counts, money and the voucher flag are zero-filled; the two ratios use the
    values *before* zero-filling (no payments: freight ratio 0 and no average
    price; payments but no lines: both NULL).  A missing payment method is
    'unknown'; has_review says whether any review exists.
    """
    gmv_raw = F.col("gmv")
    return joined.withColumns({
        "freight_ratio": F.when(gmv_raw > 0, F.col("freight_value").cast("double") / gmv_raw.cast("double"))
        .otherwise(F.lit(0.0)),
        "avg_item_price": F.try_divide(gmv_raw.cast("double"),
                                       F.nullif(F.col("items_cnt"), F.lit(0)).cast("double")),
    }).withColumns({
        "items_cnt": F.coalesce(F.col("items_cnt"), F.lit(0).cast("bigint")),
        "sellers_cnt": F.coalesce(F.col("sellers_cnt"), F.lit(0).cast("bigint")),
        "items_value": F.coalesce(F.col("items_value"), F.lit(0).cast("decimal(28,2)")),
        "freight_value": F.coalesce(F.col("freight_value"), F.lit(0).cast("decimal(28,2)")),
        "is_voucher_user": F.coalesce(F.col("is_voucher_user"), F.lit(0)).cast("int"),
        "gmv": F.coalesce(gmv_raw, F.lit(0).cast("decimal(28,2)")),
        "payment_method": F.coalesce(F.col("payment_method"), F.lit("unknown")),
        "review_score": F.col("review_score").cast("int"),
        "has_review": F.when(F.col("review_score").isNull(), F.lit(0)).otherwise(F.lit(1)),
    })


def purchase_calendar(df: DataFrame) -> DataFrame:
    """Purchase month as 'yyyy-MM' and ISO weekday (Monday = 1)."""
    return df.withColumns({
        "purchase_month": year_month("purchase_ts"),
        "purchase_dow": iso_weekday("purchase_ts"),
    })


def orders_obt(orders: DataFrame, customers: DataFrame, lines: DataFrame,
               payments: DataFrame, reviews: DataFrame, severe_after_days: int = 3) -> DataFrame:
    """The order wide table: one row per delivered order row (see OBT_COLUMNS).

    The three child tables are rolled up per order first, then left-joined on
    order_id, so no join can fan out.
    """
    base = delivered_orders(orders, customers)
    joined = (
        base.join(order_item_rollup(lines), "order_id", "left")
        .join(order_payment_rollup(payments), "order_id", "left")
        .join(order_review_rollup(reviews), "order_id", "left")
    )
    wide = purchase_calendar(order_value_features(fulfillment_durations(joined, severe_after_days)))
    return wide.select(*OBT_COLUMNS)


def english_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """product_id -> English category by exact label match (NULL when unmapped).

    The translation table has a few dozen labels, which Spark sees and broadcasts.
    """
    names = category_names.select("product_category_name", "product_category_name_english")
    return products.select("product_id", "product_category_name").join(
        names, "product_category_name", "left"
    ).select("product_id", F.col("product_category_name_english").alias("category"))


def items_atomic(lines: DataFrame, obt: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Lines of delivered orders with English category, and the order's lowest
    review score and delay; is_late is 1 only for a positive delay."""
    order_side = obt.select("order_id", "review_score", "has_review", "delay_days")
    cats = english_categories(products, category_names)
    joined = (
        lines.select("order_id", "order_item_id", "product_id", "seller_id", "price")
        .join(order_side, "order_id", "inner")
        .join(cats, "product_id", "left")
    )
    return joined.select(
        "order_id",
        to_int("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        to_money("price").alias("price"),
        "category",
        "review_score",
        "has_review",
        "delay_days",
        F.when(F.col("delay_days") > 0, F.lit(1)).otherwise(F.lit(0)).alias("is_late"),
    )
