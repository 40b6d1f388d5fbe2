"""Approximate dashboard aggregates: sketches with bounded memory per group.

``percentile_approx`` keeps a Greenwald-Khanna summary whose size depends on
the accuracy, not on the rows; ``theta_sketch_agg`` keeps a
bounded set of hashes.  Both merge map-side, so a category or status
holding most rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .catalog import lazy_models

# Rank error 1/ACCURACY: 1e-4 of the rows, well inside a 1% budget.
ACCURACY = 10000
# Entries of the distinct-count sketch as a power of two: errors beyond 5% are about six deviations away.
LOG_ENTRIES = 14


def approx_delay_quantiles(obt: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """p10, p25, p50, p75, p90 of delay per delivery status, rank error <= 1%."""
    qs = [0.10, 0.25, 0.50, 0.75, 0.90]
    per = obt.filter(F.col("delay_days").isNotNull()).groupBy("delivery_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("delay_days", qs, accuracy).alias("_q"),
    )
    return per.select("delivery_status", "n", *[F.col("_q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(qs)])


def _line_categories(items: DataFrame) -> DataFrame:
    return items.withColumn("category", F.coalesce(F.col("category"), F.lit("unknown")))


def approx_category_price_quantiles(items: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of line price per category."""
    per = _line_categories(items).groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per.select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_category_buyers(items: DataFrame, obt: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """Lines (exact) and distinct buyers (sketch) per category of delivered lines.

    A theta sketch keeps the smallest hashes of its values, so a category with fewer
    buyers than entries is counted exactly by the same sketch.
    """
    buyers = obt.select("order_id", "user_id").distinct()
    rows = _line_categories(items).select("order_id", "category").join(buyers, "order_id", "inner")
    lines = _line_categories(items).groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    sketch = rows.where("user_id is not null").groupBy("category").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries)).alias("_est"))
    return lines.join(sketch, "category", "left").select(
        "category", "lines", F.coalesce(F.col("_est"), F.lit(0)).cast("bigint").alias("approx_buyers"))


def run_approx_delay_quantiles(spark, data_dir: str) -> DataFrame:
    """Approximate delay quantiles per delivery status."""
    return approx_delay_quantiles(lazy_models(spark, data_dir).obt)


def run_approx_category_price_quantiles(spark, data_dir: str) -> DataFrame:
    """Approximate price median and p90 per category."""
    return approx_category_price_quantiles(lazy_models(spark, data_dir).items)


def run_approx_category_buyers(spark, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per category."""
    m = lazy_models(spark, data_dir)
    return approx_category_buyers(m.items, m.obt)
