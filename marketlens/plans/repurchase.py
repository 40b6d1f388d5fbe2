"""Repurchase diagnosis over the RFM table: rates, value, Welch tests, bootstrap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import student_t_two_sided_p
from .catalog import kept_models, lazy_models

# Ranges of the hash by which a sample is cut.
HASH_RANGE_BITS = 12


def is_eligible() -> Column:
    return F.col("eligible_repurchase_90d") == 1


def is_repurchased() -> Column:
    return F.col("repurchase_within_90d") == 1


def is_churned() -> Column:
    return F.col("repurchase_within_90d") == 0


def repurchase_rate(rfm: DataFrame) -> DataFrame:
    """Repurchase and churn rate among eligible buyers; NULL when none is eligible."""
    counts = rfm.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_users"),
        F.count_if(is_eligible()).cast("bigint").alias("eligible_users"),
        F.count_if(is_eligible() & is_repurchased()).cast("bigint").alias("repurchased_users"),
    )
    rate = F.try_divide(F.col("repurchased_users").cast("double"), F.col("eligible_users").cast("double"))
    return counts.select("*", rate.alias("repurchase_rate")).withColumn(
        "churn_rate", F.lit(1.0) - F.col("repurchase_rate"))


def ltv_comparison(rfm: DataFrame) -> DataFrame:
    """Mean 90-day and lifetime value over all buyers."""
    return rfm.agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.avg(F.col("monetary_90d").cast("double")).alias("mean_ltv_90d"),
        F.avg(F.col("monetary_long").cast("double")).alias("mean_ltv_long"),
    )


def ltv_sample(rfm: DataFrame, n: int = 20000, seed: int = 42) -> DataFrame:
    """Seeded uniform sample of exactly min(n, rows) buyers without replacement.

    Every buyer has a seeded hash; the n smallest are taken. Buyers are first
    counted per hash range, and only the ranges needed to reach n are sorted,
    so the final merge sees little more than n rows at any size.
    """
    complete = rfm.filter(F.col("monetary_90d").isNotNull() & F.col("monetary_long").isNotNull()).select(
        "user_id", "monetary_90d", "monetary_long", F.xxhash64(F.lit(seed), F.col("user_id")).alias("_pick")
    ).withColumn("_range", F.shiftright("_pick", 64 - HASH_RANGE_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    needed = complete.groupBy("_range").count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    picked = (complete.join(F.broadcast(needed.where(F.col("_before") < n).select("_range")), "_range", "left_semi")
              .orderBy("_pick", F.col("user_id").asc_nulls_last()).limit(n).drop("_pick", "_range"))
    whole = Window.partitionBy()
    return picked.withColumn(
        "max_value",
        F.greatest(F.max("monetary_90d").over(whole), F.max("monetary_long").over(whole)).cast("decimal(38,2)"),
    )


def welch_columns(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column, v2: Column,
                  null_when: Column) -> list[Column]:
    """t, Welch-Satterthwaite df, two-sided p and p < 0.05, NULL when ``null_when``."""
    div = F.try_divide
    a = div(v1, n1)
    b = div(v2, n2)
    t = div(m1 - m2, F.sqrt(a + b))
    df = div((a + b) * (a + b), div(a * a, n1 - 1) + div(b * b, n2 - 1))
    p = student_t_two_sided_p(t, df)
    return [
        F.when(~null_when, t).alias("t"),
        F.when(~null_when, df).alias("df"),
        F.when(~null_when, p).alias("p_value"),
        F.when(~null_when, p < F.lit(0.05)).alias("significant"),
    ]


def _welch(rows: DataFrame, group_cols: list[str], null_on_zero_var: str) -> DataFrame:
    x = F.col("avg_delay_days")
    stats = rows.groupBy(*group_cols).agg(
        F.count_if(is_churned()).cast("bigint").alias("n_churned"),
        F.count_if(is_repurchased()).cast("bigint").alias("n_repurchased"),
        F.avg(F.when(is_churned(), x)).alias("mean_churned"),
        F.avg(F.when(is_repurchased(), x)).alias("mean_repurchased"),
        F.var_samp(F.when(is_churned(), x)).alias("_v1"),
        F.var_samp(F.when(is_repurchased(), x)).alias("_v2"),
    )
    n1, n2 = F.col("n_churned").cast("double"), F.col("n_repurchased").cast("double")
    v1, v2 = F.col("_v1"), F.col("_v2")
    too_small = (F.col("n_churned") < 2) | (F.col("n_repurchased") < 2)
    if null_on_zero_var == "sum":
        degenerate = too_small | ((F.try_divide(v1, n1) + F.try_divide(v2, n2)) == 0)
    else:
        degenerate = too_small | ((v1 == 0) & (v2 == 0))
    degenerate = F.coalesce(degenerate, F.lit(True))
    return stats.select(
        *group_cols, "n_churned", "n_repurchased", "mean_churned", "mean_repurchased",
        *welch_columns(n1, n2, F.col("mean_churned"), F.col("mean_repurchased"), v1, v2, degenerate),
    )


def eligible_delays(rfm: DataFrame) -> DataFrame:
    return rfm.filter(is_eligible() & F.col("avg_delay_days").isNotNull())


def welch_delay_test(rfm: DataFrame) -> DataFrame:
    """Welch test of mean delay, churned minus repurchased, over eligible buyers."""
    rows = eligible_delays(rfm)
    # A global aggregate always yields one row, even over no input.
    return _welch(rows, [], "sum")


def welch_delay_test_by_state(rfm: DataFrame) -> DataFrame:
    """The same test within each non-NULL primary state."""
    rows = eligible_delays(rfm).filter(F.col("primary_state").isNotNull())
    return _welch(rows, ["primary_state"], "both")


def top_states(rfm: DataFrame, k: int = 3) -> DataFrame:
    """States with the most eligible buyers (ties by state code), with repurchasers."""
    per = rfm.filter(is_eligible() & F.col("primary_state").isNotNull()).groupBy("primary_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("eligible_users"),
        F.count_if(is_repurchased()).cast("bigint").alias("repurchased_users"),
    )
    order = [F.col("eligible_users").desc(), F.col("primary_state").asc()]
    top = per.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def exponential_weight(seed: int, *key: Column) -> Column:
    """An exponential draw with mean one from a seeded hash of ``key``."""
    u = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)).cast("double") + 0.5) / F.lit(float(1 << 52))
    return -F.log(u)


def state_delay_bootstrap_ci(rfm: DataFrame, k: int = 3, replicates: int = 1000, level: float = 0.95,
                             seed: int = 42, bags: int = 500) -> DataFrame:
    """Mean buyer delay per top state and repurchase outcome with a percentile
    bootstrap interval.

    Buyers are dealt by a hash into random bags, and each bag is summed once.
    The replicates then reweigh the bags (Bayesian bootstrap), so their cost
    does not depend on the number of buyers.
    """
    states = top_states(rfm, k).select("primary_state", "rank")
    rows = eligible_delays(rfm).join(F.broadcast(states), "primary_state", "inner").select(
        "primary_state", "rank", F.col("repurchase_within_90d").alias("repurchased"),
        F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(bags)).alias("bag"), F.col("avg_delay_days").alias("x"))
    group = ["primary_state", "rank", "repurchased"]
    summed = rows.groupBy(*group, "bag").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("total"))
    point = summed.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_delay"))
    reps = summed.select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("b"))
    w = exponential_weight(seed, F.col("b"), *map(F.col, group), F.col("bag"))
    rep_means = reps.groupBy("primary_state", "repurchased", "b").agg((F.sum(w * F.col("total")) / F.sum(w * F.col("n"))).alias("m"))
    alpha = (1.0 - level) / 2.0
    ci = rep_means.groupBy("primary_state", "repurchased").agg(
        F.percentile("m", F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("_ci"))
    return point.join(ci, ["primary_state", "repurchased"], "left").select(
        "primary_state", "rank", "repurchased", "n", "mean_delay",
        F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"),
    )


def repurchase_time_curve(obt: DataFrame) -> DataFrame:
    """Kaplan-Meier share of buyers who have bought again, by day after their first purchase date.

    A buyer without a later purchase date counts as observed until the last date of the table.
    Orders without a buyer only help to find that date.
    """
    day = F.to_date("purchase_ts")
    buyers = obt.where("user_id is not null").groupBy("user_id").agg(F.array_sort(F.collect_set(day)).alias("dates"))
    last = obt.agg(F.max(day).alias("last"))
    first, again = F.try_element_at("dates", F.lit(1)), F.try_element_at("dates", F.lit(2))
    per_day = buyers.crossJoin(F.broadcast(last)).where(first.isNotNull()).groupBy(
        F.date_diff(F.coalesce(again, "last"), first).alias("day")).agg(
        F.count("*").alias("leaving"), F.count_if(again.isNotNull()).alias("repurchased"))
    # One row per calendar day at most, so windows over all rows are small.
    onward = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_day.withColumn("at_risk", F.sum("leaving").over(onward))
    staying = F.product(F.lit(1.0) - F.col("repurchased") / F.col("at_risk")).over(so_far)
    return at_risk.withColumn("repurchase_share", F.lit(1.0) - staying).where("repurchased > 0").select(
        "day", "at_risk", "repurchased", "repurchase_share")


def run_repurchase_time_curve(spark, data_dir: str) -> DataFrame:
    """Share of buyers who have bought again by each day after their first order."""
    return repurchase_time_curve(lazy_models(spark, data_dir).obt)


def run_repurchase_rate(spark, data_dir: str) -> DataFrame:
    """90-day repurchase and churn rate over eligible buyers."""
    return repurchase_rate(lazy_models(spark, data_dir).metrics)


def run_ltv_comparison(spark, data_dir: str) -> DataFrame:
    """Mean 90-day and lifetime value per buyer."""
    return ltv_comparison(lazy_models(spark, data_dir).metrics)


def run_ltv_sample(spark, data_dir: str, n: int = 20000, seed: int = 42) -> DataFrame:
    """Seeded sample of buyers' 90-day and lifetime value."""
    return ltv_sample(kept_models(spark, data_dir, "user_metrics").metrics, n, seed)


def run_welch_delay_test(spark, data_dir: str) -> DataFrame:
    """Welch test of delay, churned versus repurchased."""
    return welch_delay_test(lazy_models(spark, data_dir).metrics)


def run_welch_delay_test_by_state(spark, data_dir: str) -> DataFrame:
    """Welch test of delay within each primary state."""
    return welch_delay_test_by_state(lazy_models(spark, data_dir).metrics)


def run_top_states_by_eligible_users(spark, data_dir: str, k: int = 3) -> DataFrame:
    """States with the most eligible buyers."""
    return top_states(lazy_models(spark, data_dir).metrics, k)


def run_state_delay_bootstrap_ci(spark, data_dir: str) -> DataFrame:
    """Bootstrap intervals of mean delay for the top states."""
    return state_delay_bootstrap_ci(kept_models(spark, data_dir, "user_metrics").metrics)
