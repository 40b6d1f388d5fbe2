"""Operational indicators: monthly, per state, per category, per seller, per
cohort, per RFM cell and per payment mix.  All are single grouped aggregates
over a model, combined map-side before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import LATE_SEVERE, ON_TIME, span_days, to_ts
from ..operators.quantiles import exact_quantiles
from .catalog import kept_models, lazy_models


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def monthly_order_kpis(obt: DataFrame) -> DataFrame:
    """Per purchase month: orders, buyers, GMV, late share, delay, reviews."""
    return obt.groupBy("purchase_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
        _share(F.col("delivery_status") != F.lit(ON_TIME)).alias("late_share"),
        F.avg("delay_days").alias("mean_delay_days"),
        _share(F.col("has_review") == 1).alias("review_coverage"),
        F.avg("review_score").alias("mean_review_score"),
    )


def state_delivery_kpis(obt: DataFrame) -> DataFrame:
    """Per buyer state: orders, fulfilment time, delay, severe-late share, review."""
    return obt.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("total_fulfill_days").alias("mean_fulfill_days"),
        F.avg("delay_days").alias("mean_delay_days"),
        _share(F.col("delivery_status") == F.lit(LATE_SEVERE)).alias("severe_late_share"),
        F.avg("review_score").alias("mean_review_score"),
    )


def category_performance(items: DataFrame) -> DataFrame:
    """Per category of delivered lines: lines, orders, revenue, late share, review."""
    return items.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.avg("is_late").cast("double").alias("late_share"),
        F.avg("review_score").alias("mean_review_score"),
    )


def seller_review_profile(items: DataFrame) -> DataFrame:
    """Per seller of delivered lines: volume, revenue, late share, reviews."""
    scored = F.col("review_score").isNotNull()
    return items.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.avg("is_late").cast("double").alias("late_share"),
        F.avg("review_score").alias("mean_review_score"),
        F.avg(F.when(scored, F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0))).alias("bad_review_share"),
    )


def cohort_repurchase_by_month(rfm: DataFrame) -> DataFrame:
    """Per first-order month: buyers, eligible, repurchased, rate, 90-day value."""
    eligible = F.col("eligible_repurchase_90d") == 1
    per = rfm.groupBy(F.date_format("first_order_date", "yyyy-MM").alias("cohort")).agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(eligible).cast("bigint").alias("eligible_users"),
        F.count_if(eligible & (F.col("repurchase_within_90d") == 1)).cast("bigint").alias("repurchased_users"),
        F.avg(F.col("monetary_90d").cast("double")).alias("mean_ltv_90d"),
    )
    return per.select(
        "cohort", "users", "eligible_users", "repurchased_users",
        F.try_divide(F.col("repurchased_users").cast("double"), F.col("eligible_users").cast("double"))
        .alias("repurchase_rate"),
        "mean_ltv_90d",
    )


def rfm_segment_matrix(rfm: DataFrame) -> DataFrame:
    """Buyers and spend per (R score, F score) cell."""
    return rfm.groupBy("r_score", "f_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.sum("monetary").cast("decimal(38,2)").alias("total_monetary"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
    )


def payment_method_mix(obt: DataFrame) -> DataFrame:
    """Per payment-method combination: orders, GMV, order share, bad-review share."""
    total = obt.agg(F.count(F.lit(1)).alias("_total"))
    reviewed = F.col("has_review") == 1
    per = obt.groupBy("payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
        F.avg(F.when(reviewed, F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0))).alias("bad_review_share"),
    )
    return per.crossJoin(F.broadcast(total)).select(
        "payment_method", "orders", "gmv",
        (F.col("orders") / F.col("_total")).cast("double").alias("order_share"),
        "bad_review_share",
    )


def route_delivery_kpis(lines: DataFrame, obt: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per shipping route (seller state, buyer state) of delivered lines:
    lines, orders, mean delay, severe-late share and shipping-limit breaches.
    A missing state on either side forms its own route."""
    orders = obt.select("order_id", "customer_state", "carrier_ts", "delay_days", "delivery_status")
    rows = lines.select("order_id", "seller_id", "shipping_limit_date").join(orders, "order_id", "inner").join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left")
    breach = F.col("carrier_ts") > to_ts("shipping_limit_date")
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.avg("delay_days").alias("mean_delay_days"),
        _share(F.col("delivery_status") == F.lit(LATE_SEVERE)).alias("severe_late_share"),
        _share(breach).alias("sla_breach_rate"),
    )


def review_lag_profile(reviews: DataFrame, obt: DataFrame) -> DataFrame:
    """Days from delivery to review creation per delivery status, over the
    reviews of delivered orders: count, mean, exact median and 90th
    percentile, and reviews written more than 30 days after delivery."""
    orders = obt.select("order_id", "delivered_ts", "delivery_status")
    lag = span_days(F.col("delivered_ts"), to_ts("review_creation_date"))
    rows = reviews.select("order_id", "review_creation_date").join(orders, "order_id", "inner").select(
        "delivery_status", lag.alias("lag_days"))
    stats = rows.groupBy("delivery_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.count_if(F.col("lag_days") > 30).cast("bigint").alias("reviews_after_30_days"),
    )
    quants = exact_quantiles(rows, ["delivery_status"], "lag_days", [0.5, 0.9], ["p50_lag_days", "p90_lag_days"])
    return stats.join(quants.drop("n"), "delivery_status", "left").select(
        "delivery_status", "reviews", "mean_lag_days", "p50_lag_days", "p90_lag_days", "reviews_after_30_days")


def run_monthly_order_kpis(spark, data_dir: str) -> DataFrame:
    """Monthly delivered-order indicators."""
    return monthly_order_kpis(lazy_models(spark, data_dir).obt)


def run_state_delivery_kpis(spark, data_dir: str) -> DataFrame:
    """Delivery and satisfaction per buyer state."""
    return state_delivery_kpis(lazy_models(spark, data_dir).obt)


def run_category_performance(spark, data_dir: str) -> DataFrame:
    """Per category of delivered lines."""
    return category_performance(lazy_models(spark, data_dir).items)


def run_seller_review_profile(spark, data_dir: str) -> DataFrame:
    """Per seller of delivered lines."""
    return seller_review_profile(lazy_models(spark, data_dir).items)


def run_cohort_repurchase_by_month(spark, data_dir: str) -> DataFrame:
    """Repurchase and early value per acquisition month."""
    return cohort_repurchase_by_month(lazy_models(spark, data_dir).metrics)


def run_rfm_segment_matrix(spark, data_dir: str) -> DataFrame:
    """Buyers and spend per R and F score."""
    return rfm_segment_matrix(kept_models(spark, data_dir, "user_metrics").buyer_rows)


def run_payment_method_mix(spark, data_dir: str) -> DataFrame:
    """Orders, GMV and bad reviews per payment mix."""
    return payment_method_mix(lazy_models(spark, data_dir).obt)


def run_route_delivery_kpis(spark, data_dir: str) -> DataFrame:
    """Delivery and shipping-limit performance per (seller state, buyer state)."""
    m = lazy_models(spark, data_dir)
    return route_delivery_kpis(m.raw.lines, m.obt, m.raw.sellers)


def run_review_lag_profile(spark, data_dir: str) -> DataFrame:
    """Days from delivery to review per delivery status."""
    m = lazy_models(spark, data_dir)
    return review_lag_profile(m.raw.reviews, m.obt)
