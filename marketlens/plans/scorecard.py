"""Headline figures on reviews, repurchase and seller governance, all from one stored build of the models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import LATE_SEVERE, LATE_SMALL, ON_TIME
from ..operators.ranking import materialized
from . import repurchase, reviews, sellers
from .catalog import kept_models


def _figures(row: DataFrame, **values: str | Column) -> DataFrame:
    """(metric, value) for each named column of a one-row result."""
    pairs = [F.struct(F.lit(metric).alias("metric"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("value"))
             for metric, c in values.items()]
    return row.select(F.inline(F.array(*pairs)))


def headline_scorecard(obt: DataFrame, metrics: DataFrame, lines: DataFrame, seller_rows: DataFrame) -> DataFrame:
    """One row per headline figure. A figure without a value is null."""
    medians = reviews.review_by_delivery_status(obt).agg(
        *(F.max(F.when(F.col("delivery_status") == s, F.col("median_score"))).alias(s) for s in (ON_TIME, LATE_SMALL, LATE_SEVERE)))
    stats = sellers.seller_stats(sellers.sla_breach_items(lines, obt), seller_rows)
    # One row per seller, read by two figures.
    segments = materialized(sellers.seller_segments(sellers.seller_performance_gap(materialized(stats))))
    return reduce(DataFrame.unionByName, [
        _figures(reviews.review_coverage(obt), review_coverage="coverage"),
        _figures(reviews.delay_review_pearson(obt), delay_review_pearson="pearson"),
        _figures(reviews.delay_review_spearman(obt), delay_review_spearman="spearman"),
        _figures(medians, median_score_ontime=ON_TIME, median_score_late_small=LATE_SMALL, median_score_late_severe=LATE_SEVERE),
        _figures(repurchase.repurchase_rate(metrics), repurchase_rate_90d="repurchase_rate"),
        _figures(repurchase.ltv_comparison(metrics), mean_ltv_90d="mean_ltv_90d", mean_ltv_long="mean_ltv_long"),
        _figures(sellers.breach_concentration(segments), active_sellers="kept_sellers", bad_sellers="bad_sellers",
                 breach_concentration="concentration"),
        _figures(sellers.risk_exposure(segments), bad_seller_exposure="exposure", bad_seller_breach_rate="mean_breach_rate"),
    ])


def run_headline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures of all analyses in one table."""
    models = kept_models(spark, data_dir)
    return headline_scorecard(models.obt, models.metrics, models.raw.lines, models.raw.sellers)
