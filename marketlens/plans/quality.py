"""Data-quality reports on the models, a pass/fail gate, and raw-load profiles.

Each report is one row of counters computed with a handful of aggregates (one
scan per model, not one per counter); joins used by reference checks are
semi/anti joins, so no check can fan out.
"""

from __future__ import annotations

from decimal import Decimal

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import LATE_SEVERE, LATE_SMALL, ON_TIME
from ..sources.raw import RAW_TABLES, RawTables
from .catalog import Models, kept_models, lazy_models
from .orders import delivered_filter

DQ_OBT_COLUMNS = (
    "obt_rows", "raw_rows", "obt_gmv", "raw_gmv", "duplicate_orders", "null_users", "null_delays",
    "invalid_has_review", "invalid_review_score_domain", "has_review_mismatch",
    "ontime_but_positive_delay", "late_but_non_positive_delay",
)

DQ_FIRST_ORDER_COLUMNS = (
    "obt_users", "first_order_rows", "first_order_users", "first_order_duplicate_users",
    "first_order_categories_duplicate_pairs", "first_order_null_required",
    "first_order_categories_null_required", "first_order_missing_in_obt",
    "first_order_categories_orphan_users", "first_order_not_min_purchase_ts",
    "first_order_fk_mismatch", "first_order_tie_break_mismatch",
    "users_missing_first_order_categories",
)


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def _rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def dq_obt_report(obt: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Row and GMV reconciliation with the raw tables, duplicates, missing
    values, review consistency and delay/status consistency of the wide table."""
    score, has = F.col("review_score"), F.col("has_review")
    delay, status = F.col("delay_days"), F.col("delivery_status")
    obt_side = obt.agg(
        F.count(F.lit(1)).cast("bigint").alias("obt_rows"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(38,2)").alias("obt_gmv"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).cast("bigint").alias("duplicate_orders"),
        _count_if(F.col("user_id").isNull()).alias("null_users"),
        _count_if(delay.isNull()).alias("null_delays"),
        _count_if(has.isNull() | ~has.isin(0, 1)).alias("invalid_has_review"),
        _count_if(score.isNotNull() & ~score.between(1, 5)).alias("invalid_review_score_domain"),
        _count_if(((has == 1) & score.isNull()) | ((has == 0) & score.isNotNull())).alias("has_review_mismatch"),
        _count_if((status == ON_TIME) & (delay > 0)).alias("ontime_but_positive_delay"),
        _count_if(status.isin(LATE_SMALL, LATE_SEVERE) & (delay <= 0)).alias("late_but_non_positive_delay"),
    )
    raw_rows = _rows(delivered_filter(orders), "raw_rows")
    obt_orders = obt.select("order_id").distinct()
    raw_gmv = (
        payments.join(obt_orders, "order_id", "left_semi")
        .agg(F.coalesce(F.sum(F.col("payment_value").cast("decimal(18,2)")), F.lit(0))
             .cast("decimal(38,2)").alias("raw_gmv"))
    )
    return obt_side.crossJoin(raw_rows).crossJoin(raw_gmv).select(*DQ_OBT_COLUMNS)


def dq_first_order_report(obt: DataFrame, first: DataFrame, cats: DataFrame) -> DataFrame:
    """Coverage, uniqueness, required fields, references and the first-order
    definition of the first-order models, checked against the wide table
    independently of how the first-order model is built.

    The wide table is moved twice: once by buyer, combined before it moves, for
    the expected first orders, and once by order for the references.
    """
    # The earliest known time and the smallest known order id at that time; unknown ones count only where there is no other.
    dated = F.when(F.col("purchase_ts").isNotNull(), F.struct("purchase_ts", F.col("order_id").isNull().alias("unknown"), "order_id"))
    per_user = obt.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(dated).alias("_first")).select(
        "user_id", F.col("_first.purchase_ts").alias("min_ts"), F.col("_first.order_id").alias("expected_order_id"))
    obt_users = per_user.agg(F.count(F.lit(1)).cast("bigint").alias("obt_users"))

    c_users = cats.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("_in_c", F.lit(True))
    f_rows = first.join(per_user, "user_id", "left").join(c_users, "user_id", "left")
    f_side = f_rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("first_order_rows"),
        F.count_distinct("user_id").cast("bigint").alias("first_order_users"),
        (F.count("user_id") - F.count_distinct("user_id")).cast("bigint").alias("first_order_duplicate_users"),
        _count_if(F.col("user_id").isNull() | F.col("first_order_id").isNull()
                  | F.col("first_purchase_ts").isNull()).alias("first_order_null_required"),
        _count_if(F.col("first_purchase_ts") != F.col("min_ts")).alias("first_order_not_min_purchase_ts"),
        _count_if(F.col("first_order_id") != F.col("expected_order_id")).alias("first_order_tie_break_mismatch"),
        _count_if(F.col("_in_c").isNull()).alias("users_missing_first_order_categories"),
    )
    o_keys = obt.select(F.col("order_id").alias("first_order_id"), F.col("user_id").alias("o_user"),
                        F.col("purchase_ts").alias("o_ts"), F.lit(True).alias("_in_obt"))
    mismatch = (F.col("user_id") != F.col("o_user")) | (F.col("first_purchase_ts") != F.col("o_ts"))
    f_refs = first.join(o_keys, "first_order_id", "left").agg(
        _count_if(F.col("_in_obt").isNull()).alias("first_order_missing_in_obt"),
        _count_if(mismatch).alias("first_order_fk_mismatch"),
    )
    f_users = first.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("_in_f", F.lit(True))
    c_side = cats.join(f_users, "user_id", "left").agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct("user_id", "category")))
        .cast("bigint").alias("first_order_categories_duplicate_pairs"),
        _count_if(F.col("user_id").isNull() | F.col("category").isNull())
        .alias("first_order_categories_null_required"),
        _count_if(F.col("_in_f").isNull()).alias("first_order_categories_orphan_users"),
    )
    return obt_users.crossJoin(f_side).crossJoin(f_refs).crossJoin(c_side).select(*DQ_FIRST_ORDER_COLUMNS)


def dq_user_metrics_rows(obt: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rows of the buyer metrics against distinct non-NULL buyers of the wide table."""
    return _rows(metrics, "metrics_rows").crossJoin(
        obt.agg(F.count_distinct("user_id").cast("bigint").alias("obt_users")))


# Checks whose counter only needs to be "near zero" (at most ``near_zero``).
NEAR_ZERO_CHECKS = ("null_users", "null_delays", "users_missing_first_order_categories")
# Checks whose counter must equal another counter of the reports.
PAIRED_CHECKS = {
    "obt_rows": "raw_rows",
    "obt_gmv": "raw_gmv",
    "first_order_rows": "obt_users",
    "first_order_users": "obt_users",
}
EXPECTATION_COLUMNS = ("raw_rows", "raw_gmv", "obt_users")


def dq_gate(obt_report: DataFrame, first_report: DataFrame, near_zero: float = 0,
            gmv_tolerance: float = 0) -> DataFrame:
    """One verdict row per check: observed, expected and passed."""
    wide = obt_report.crossJoin(first_report)
    checks = [c for c in (*DQ_OBT_COLUMNS, *DQ_FIRST_ORDER_COLUMNS) if c not in EXPECTATION_COLUMNS]
    dec = "decimal(38,2)"
    rows = []
    for name in checks:
        observed = F.col(name).cast(dec)
        if name in PAIRED_CHECKS:
            expected = F.col(PAIRED_CHECKS[name]).cast(dec)
            if name == "obt_gmv":
                passed = F.abs(observed - expected) <= F.lit(Decimal(str(gmv_tolerance))).cast(dec)
            else:
                passed = observed == expected
        else:
            expected = F.lit(0).cast(dec)
            if name in NEAR_ZERO_CHECKS:
                passed = observed <= F.lit(Decimal(str(near_zero))).cast(dec)
            else:
                passed = observed == expected
        rows.append(F.struct(
            F.lit(name).alias("check"),
            observed.alias("observed"),
            expected.alias("expected"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("_c")).select("_c.*")


def raw_table_profile(raw: RawTables, tables=RAW_TABLES) -> DataFrame:
    """Per raw table column: rows, NULLs, distinct non-NULL values, and the
    table's surplus repeated rows (the same on each of its columns).

    Each table is stacked to (column, value) and counted per distinct value
    (combined map-side, so a value held by most rows costs one partial row per
    task); repeated rows come from one grouping on all columns.  The result is
    driven by the list of columns, so an empty table still lists them.
    """
    spark = raw.spark
    per_cols, dups, names = [], [], []
    for name in tables:
        df = raw.table(name)
        cols = df.columns
        names += [(name, c) for c in cols]
        dups.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k")).agg(
            F.coalesce(F.sum(F.col("_k") - F.lit(1)), F.lit(0)).alias("duplicate_rows")
        ).select(F.lit(name).alias("table_name"), "duplicate_rows"))
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("_kv")).select("_kv.*")
        per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_k"))
        # Every row lands in exactly one value group of each column, so the
        # group sizes of a column add up to the table's row count.
        per_cols.append(per_value.groupBy("column_name").agg(
            F.sum("_k").alias("rows"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_k"))), F.lit(0)).alias("nulls"),
        ).select(F.lit(name).alias("table_name"), "*"))

    def union(parts):
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    listed = spark.createDataFrame(names, "table_name string, column_name string")
    return (
        F.broadcast(listed)
        .join(union(per_cols), ["table_name", "column_name"], "left")
        .join(F.broadcast(union(dups)), "table_name", "left")
        .select(
            "table_name",
            "column_name",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
            F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        )
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per exact raw status, with delivery dates and model entry."""
    total = orders.agg(F.count(F.lit(1)).alias("_total"))
    per = orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("with_delivery_date"),
    )
    return per.crossJoin(F.broadcast(total)).select(
        "order_status",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("with_delivery_date").cast("bigint").alias("with_delivery_date"),
        F.when(F.col("order_status") == F.lit("delivered"), F.col("with_delivery_date"))
        .otherwise(F.lit(0)).cast("bigint").alias("in_models"),
        (F.col("orders") / F.col("_total")).cast("double").alias("share"),
    )


def _reports(models: Models) -> tuple[DataFrame, DataFrame]:
    r = models.raw
    return (dq_obt_report(models.obt, r.orders, r.payments),
            dq_first_order_report(models.obt, models.first_order, models.first_categories))


def run_dq_obt_report(spark, data_dir: str) -> DataFrame:
    """One-row quality report on the order wide table."""
    m = kept_models(spark, data_dir)
    return dq_obt_report(m.obt, m.raw.orders, m.raw.payments)


def run_dq_first_order_report(spark, data_dir: str) -> DataFrame:
    """One-row quality report on the first-order models."""
    m = kept_models(spark, data_dir)
    return dq_first_order_report(m.obt, m.first_order, m.first_categories)


def run_dq_user_metrics_rows(spark, data_dir: str) -> DataFrame:
    """Buyer metrics rows against wide-table buyers."""
    m = lazy_models(spark, data_dir)
    return dq_user_metrics_rows(m.obt, m.metrics)


def run_dq_gate(spark, data_dir: str, near_zero: float = 0, gmv_tolerance: float = 0) -> DataFrame:
    """Pass/fail verdicts for both quality reports."""
    obt_report, first_report = _reports(kept_models(spark, data_dir))
    return dq_gate(obt_report, first_report, near_zero, gmv_tolerance)


def run_raw_table_profile(spark, data_dir: str) -> DataFrame:
    """Column profile of the eight raw tables."""
    return raw_table_profile(RawTables(spark, data_dir))


def run_order_status_funnel(spark, data_dir: str) -> DataFrame:
    """Orders per raw status and how many enter the models."""
    return order_status_funnel(RawTables(spark, data_dir).orders)


def user_value_gate(obt: DataFrame, metrics: DataFrame, rfm: DataFrame) -> DataFrame:
    """Nine pass or fail checks on repurchase and value figures of the buyer models.

    Expected totals are worked out from the wide table alone. Checks of faulty rows expect 0.
    """
    day = F.to_date("purchase_ts")
    buyers = obt.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("gmv").alias("gmv"), F.array_sort(F.collect_set(day)).alias("dates"))
    first, again = F.try_element_at("dates", F.lit(1)), F.try_element_at("dates", F.lit(2))
    limit = F.date_add(first, 90)
    returned = F.col("user_id").isNotNull() & (again <= limit) & (limit <= F.col("last"))
    wide = buyers.crossJoin(F.broadcast(obt.agg(F.max(day).alias("last")))).agg(
        F.count("*").alias("buyers"), F.sum("n").alias("wide_rows"), F.sum("gmv").alias("wide_gmv"), F.count_if(returned).alias("returned"))

    eligible, outcome = F.col("eligible_repurchase_90d") == 1, F.col("repurchase_within_90d")
    ordered = (F.col("monetary_90d") <= F.col("monetary_365d")) & (F.col("monetary_365d") <= F.col("monetary_long"))
    held = metrics.agg(
        F.count("*").alias("metrics_rows"), F.sum("frequency").alias("orders"), F.sum("monetary_long").alias("lifetime_value"),
        F.count_if(outcome == 1).alias("repurchasers"), F.count_if(eligible == outcome.isNull()).alias("repurchase_censoring"),
        F.count_if(~F.coalesce(ordered, F.lit(False))).alias("value_windows"))

    tiles = ("m_score", "ltv90_score", "ltv365_score", "ltvlong_score")
    valid = [F.coalesce(F.col(c).between(1, 5), F.lit(False)) for c in ("r_score", "f_score", *tiles)]
    scores = rfm.agg(
        F.count("*").alias("rfm_rows"), F.count_if(~reduce(and_, valid)).alias("score_domain"),
        *(F.count_if(F.col(c) == k).alias(f"{c}_{k}") for c in tiles for k in range(1, 6)))
    sizes = [[F.col(f"{c}_{k}") for k in range(1, 6)] for c in tiles]
    uneven = sum((F.when(F.greatest(*s) - F.least(*s) > 1, 1).otherwise(0) for s in sizes), F.lit(0))

    checks = {
        "metrics_rows": ("metrics_rows", "buyers"), "rfm_rows": ("rfm_rows", "metrics_rows"), "orders": ("orders", "wide_rows"),
        "lifetime_value": ("lifetime_value", "wide_gmv"), "repurchasers": ("repurchasers", "returned"),
        "repurchase_censoring": ("repurchase_censoring", None), "value_windows": ("value_windows", None),
        "score_domain": ("score_domain", None), "quintile_balance": ("uneven", None),
    }

    def amount(name):
        return F.coalesce(F.col(name) if name else F.lit(0), F.lit(0)).cast("decimal(38,2)")

    rows = [F.struct(F.lit(check).alias("check"), amount(a).alias("observed"), amount(b).alias("expected")) for check, (a, b) in checks.items()]
    totals = wide.crossJoin(held).crossJoin(scores.withColumn("uneven", uneven))
    return totals.select(F.inline(F.array(*rows))).withColumn("passed", F.col("observed") == F.col("expected"))


def run_user_value_gate(spark, data_dir: str) -> DataFrame:
    """Checks on the stored buyer models."""
    models = kept_models(spark, data_dir)
    return user_value_gate(models.obt, models.metrics, models.rfm)
