"""Late delivery: orders that need attention now, and where lateness comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import span_days, to_money, to_ts
from ..sources.raw import RawTables
from .catalog import lazy_models
from .reviews import BAD_REVIEW_MAX_SCORE

CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def overdue_order_watchlist(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders still under way past their promised date, as of the latest purchase, with the stage they are stuck in.

    Repeated order rows count once. An order without lines has no sellers and a value of 0.
    """
    as_of = orders.agg(F.max(to_ts("order_purchase_timestamp")).alias("as_of"))
    promised = to_ts("order_estimated_delivery_date")
    status = F.lower(F.trim(F.coalesce("order_status", F.lit(""))))
    late = orders.where(F.col("order_delivered_customer_date").isNull() & ~status.isin(*CLOSED_STATUSES)).distinct().crossJoin(
        F.broadcast(as_of)).where(promised < F.col("as_of"))
    # Only lines of such orders are grouped.
    basket = lines.join(late.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.array_sort(F.collect_set("seller_id")).alias("seller_ids"), F.sum(to_money("price")).alias("items_value"))
    stage = (F.when(F.col("order_delivered_carrier_date").isNotNull(), "in_transit")
             .when(F.col("order_approved_at").isNotNull(), "awaiting_handoff").otherwise("awaiting_approval"))
    return late.join(basket, "order_id", "left").select(
        "order_id", "order_status", stage.alias("stage"), span_days(promised, "as_of").alias("days_overdue"),
        F.coalesce("seller_ids", F.array().cast("array<string>")).alias("seller_ids"),
        F.coalesce("items_value", F.lit(0)).cast("decimal(28,2)").alias("items_value"))


def late_cause_split(obt: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, durations and reviews per delivery status, apart for orders that a seller handed over late.

    An order is handed over late if its hand-off came after the earliest shipping limit of its lines.
    """
    limits = lines.groupBy("order_id").agg(F.min(to_ts("shipping_limit_date")).alias("limit"))
    handed = F.max("carrier_ts").over(Window.partitionBy("order_id"))
    rows = obt.join(limits, "order_id", "left").withColumn("seller_late", F.when(handed > F.col("limit"), 1).otherwise(0))
    per = rows.groupBy("delivery_status", "seller_late").agg(
        F.count("*").alias("orders"), F.avg("handling_days").alias("mean_handling_days"), F.avg("shipping_days").alias("mean_shipping_days"),
        F.avg("review_score").alias("mean_review_score"),
        F.avg((F.col("review_score") <= BAD_REVIEW_MAX_SCORE).cast("int")).alias("bad_review_share"))
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("delivery_status"))
    return per.select("delivery_status", "seller_late", "orders", share.alias("status_share"), "mean_handling_days", "mean_shipping_days",
                      "mean_review_score", "bad_review_share")


def run_overdue_order_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders past their promised delivery date."""
    raw = RawTables(spark, data_dir)
    return overdue_order_watchlist(raw.orders, raw.lines)


def run_late_cause_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late delivery after late and after punctual hand-off."""
    models = lazy_models(spark, data_dir)
    return late_cause_split(models.obt, models.raw.lines)
