"""Entry ("hook") categories: what buyers' first orders held, and who came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .catalog import kept_models, lazy_models
from .repurchase import repurchase_rate


def _join_buyer(cats: DataFrame, rfm_side: DataFrame) -> DataFrame:
    """Match category rows to RFM rows on user_id, the NULL buyer included."""
    side = rfm_side.withColumnRenamed("user_id", "_uid")
    return cats.join(side, cats["user_id"].eqNullSafe(side["_uid"]), "inner").drop("_uid")


def first_order_pool(cats: DataFrame, rfm: DataFrame) -> DataFrame:
    """First-order (buyer, category) pairs of eligible buyers with their outcome."""
    eligible = rfm.filter(F.col("eligible_repurchase_90d") == 1).select(
        "user_id", F.col("repurchase_within_90d").cast("int").alias("repurchased"))
    return _join_buyer(cats, eligible).select("user_id", "category", "repurchased")


def _top(per: DataFrame, value: str, key: str, k: int) -> DataFrame:
    order = [F.col(value).desc(), F.col(key).asc()]
    return per.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def repurchaser_top_categories(pool: DataFrame, k: int = 10) -> DataFrame:
    """Categories held by the most repurchasing buyers' first orders."""
    per = pool.filter(F.col("repurchased") == 1).groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("repurchased_users"))
    return _top(per, "repurchased_users", "category", k)


def hook_sample_check(top: DataFrame, min_users: int = 30) -> DataFrame:
    """The leading category and whether its repurchaser count is large enough."""
    first = top.filter(F.col("rank") == 1).agg(
        F.first("category").alias("top_category"), F.first("repurchased_users").alias("top_users"))
    return first.select(
        F.coalesce(F.col("top_category"), F.lit("N/A")).alias("top_category"),
        F.coalesce(F.col("top_users"), F.lit(0)).cast("bigint").alias("top_users"),
    ).withColumn("sufficient", F.col("top_users") >= F.lit(min_users))


def hook_category_screen(pool: DataFrame, rfm: DataFrame, min_users: int = 500, k: int = 10) -> DataFrame:
    """Categories with more than ``min_users`` eligible buyers, ranked by their
    90-day repurchase rate, beside the buyer-level baseline rate."""
    per = pool.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("acquisition_users"),
        F.count_if(F.col("repurchased") == 1).cast("bigint").alias("repurchased_users_90d"),
    ).filter(F.col("acquisition_users") > F.lit(min_users)).withColumn(
        "repurchase_rate_90d", F.col("repurchased_users_90d") / F.col("acquisition_users"))
    top = _top(per, "repurchase_rate_90d", "category", k)
    baseline = repurchase_rate(rfm).select(F.col("repurchase_rate").alias("baseline_rate"))
    return top.crossJoin(F.broadcast(baseline)).select(
        "category", "acquisition_users", "repurchased_users_90d", "repurchase_rate_90d", "baseline_rate", "rank")


def entry_category_ltv(cats: DataFrame, rfm: DataFrame) -> DataFrame:
    """Value and repurchase of buyers per category of their first order."""
    side = rfm.select("user_id", "monetary_90d", "monetary_365d", "monetary_long",
                      "eligible_repurchase_90d", "repurchase_within_90d")
    pairs = _join_buyer(cats, side)
    eligible = F.col("eligible_repurchase_90d") == 1
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.avg(F.col("monetary_90d").cast("double")).alias("mean_ltv_90d"),
        F.avg(F.col("monetary_365d").cast("double")).alias("mean_ltv_365d"),
        F.avg(F.col("monetary_long").cast("double")).alias("mean_ltv_long"),
        F.count_if(eligible).cast("bigint").alias("eligible_users"),
        F.count_if(eligible & (F.col("repurchase_within_90d") == 1)).alias("_rep"),
    ).select(
        "category", "users", "mean_ltv_90d", "mean_ltv_365d", "mean_ltv_long", "eligible_users",
        F.try_divide(F.col("_rep").cast("double"), F.col("eligible_users").cast("double")).alias("repurchase_rate"),
    )


def second_order_categories(obt: DataFrame, items: DataFrame, metrics: DataFrame, first_categories: DataFrame) -> DataFrame:
    """What buyers who return within 90 days buy next, per category of their first order.

    The second order is the earliest one on a later date than the first, ties by order id.
    """
    buyers = metrics.where("repurchase_within_90d = 1 and user_id is not null").select("user_id", "first_order_date")
    second = obt.select("user_id", "order_id", "purchase_ts").join(buyers, "user_id").where(
        F.to_date("purchase_ts") > F.col("first_order_date")).groupBy("user_id").agg(
        F.min(F.struct("purchase_ts", "order_id"))["order_id"].alias("order_id"))
    bought = items.groupBy("order_id").agg(F.collect_set(F.coalesce("category", F.lit("unknown"))).alias("bought"))
    entries = first_categories.join(buyers, "user_id").select("user_id", F.col("category").alias("first_category"))
    totals = entries.groupBy("first_category").agg(F.count("*").alias("entered"))
    pairs = entries.join(second.join(bought, "order_id"), "user_id").select("first_category", F.explode("bought").alias("second_category"))
    return pairs.groupBy("first_category", "second_category").agg(F.count("*").alias("buyers")).join(totals, "first_category").select(
        "first_category", "second_category", "buyers", (F.col("buyers") / F.col("entered")).alias("share"))


def run_second_order_categories(spark, data_dir: str) -> DataFrame:
    """Categories of returning buyers' second orders per category of the first."""
    m = kept_models(spark, data_dir)
    return second_order_categories(m.obt, m.items, m.metrics, m.first_categories)


def _pool(spark, data_dir: str) -> tuple[DataFrame, DataFrame]:
    m = kept_models(spark, data_dir, "user_metrics")
    return first_order_pool(m.first_categories, m.metrics), m.metrics


def run_first_order_pool(spark, data_dir: str) -> DataFrame:
    """First-order categories of eligible buyers with their outcome."""
    return _pool(spark, data_dir)[0]


def run_repurchaser_top_categories(spark, data_dir: str, k: int = 10) -> DataFrame:
    """Top first-order categories among repurchasers."""
    return repurchaser_top_categories(_pool(spark, data_dir)[0], k)


def run_hook_sample_check(spark, data_dir: str, min_users: int = 30) -> DataFrame:
    """Whether the leading repurchaser category is large enough."""
    return hook_sample_check(repurchaser_top_categories(_pool(spark, data_dir)[0]), min_users)


def run_hook_category_screen(spark, data_dir: str, min_users: int = 500, k: int = 10) -> DataFrame:
    """Entry categories by 90-day repurchase rate against the baseline."""
    pool, rfm = _pool(spark, data_dir)
    return hook_category_screen(pool, rfm, min_users, k)


def run_entry_category_ltv(spark, data_dir: str) -> DataFrame:
    """Value and repurchase by first-order category."""
    m = lazy_models(spark, data_dir)
    return entry_category_ltv(m.first_categories, m.metrics)
