"""Buyer-level models: first order, first-order categories, metrics and RFM.

Skew: one buyer may hold a large share of all orders.  Nothing here sorts or
collects a buyer's orders in one task.  First orders and primary states are
``min``/``max`` of structs (map-side combined aggregates), and the repurchase
and value windows work on a buyer-by-day table, which has at most one row per
calendar day per buyer however many orders that buyer places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import LATE_SEVERE
from ..operators.ranking import global_row_number, tile_of_position
from ..session import shared_dir

FIRST_ORDER_COLUMNS = ("user_id", "first_order_id", "first_purchase_ts")

METRICS_COLUMNS = (
    "user_id", "first_order_date", "last_order_date", "frequency", "monetary",
    "avg_delay_days", "severe_late_rate", "primary_state", "eligible_repurchase_90d",
    "repurchase_within_90d", "monetary_90d", "monetary_365d", "monetary_long",
)

RFM_SCORE_COLUMNS = ("recency_days", "r_score", "f_score", "m_score", "ltv90_score",
                     "ltv365_score", "ltvlong_score")


def user_first_order(obt: DataFrame) -> DataFrame:
    """Each buyer's earliest delivered order; ties on purchase time go to the
    smallest order id.  The NULL buyer forms one group like any other."""
    first = obt.groupBy("user_id").agg(F.min(F.struct("purchase_ts", "order_id")).alias("_first"))
    return first.select(
        "user_id",
        F.col("_first.order_id").alias("first_order_id"),
        F.col("_first.purchase_ts").alias("first_purchase_ts"),
    )


def first_order_categories(first: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct categories of the lines of each buyer's first order; a missing
    category is the ordinary category 'unknown'.

    Lines are first reduced to each order's set of categories (at most the
    number of categories, however many lines repeat), so the join moves one
    row per order.  The first-order table has one row per buyer, so the
    exploded pairs are already distinct.
    """
    per_order = items.groupBy("order_id").agg(
        F.collect_set(F.coalesce(F.col("category"), F.lit("unknown"))).alias("_cats"))
    return (
        first.select("user_id", F.col("first_order_id").alias("order_id"))
        .join(per_order, "order_id", "inner")
        .select("user_id", F.explode("_cats").alias("category"))
    )


def user_day_summary(obt: DataFrame) -> DataFrame:
    """Buyer-by-purchase-date rollup of the order wide table."""
    return obt.groupBy("user_id", F.to_date("purchase_ts").alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gmv").alias("gmv"),
        F.sum("delay_days").alias("delay_sum"),
        F.count("delay_days").alias("delay_n"),
        F.sum(F.when(F.col("delivery_status") == F.lit(LATE_SEVERE), 1).otherwise(0)).alias("severe_n"),
        F.max(
            F.when(F.col("customer_state").isNotNull(), F.struct("purchase_ts", "order_id", "customer_state"))
        ).alias("latest_state"),
    )


def dataset_end_date(obt: DataFrame) -> DataFrame:
    """One row: the latest purchase date of the wide table (censoring point)."""
    return obt.agg(F.max(F.to_date("purchase_ts")).alias("end_date"))


def buyer_history(obt: DataFrame, window_days: int = 90, horizons: tuple[int, int] = (90, 365)) -> DataFrame:
    """Per buyer: what follows from their own orders alone, whatever others buy later.

    Order summary, primary state, repurchase and windowed value all come from
    one pass: the buyer-by-day rollup, one shuffle on user_id, a window for
    the first date inside it, and one aggregate. `returned` tells whether a later
    date lies within the window after the first. The NULL buyer never matches anything, so
    it gets no state, no repurchase and zero windowed value.
    """
    h_short, h_long = horizons
    days = user_day_summary(obt)
    by_user = Window.partitionBy("user_id")
    first_d = F.col("first_d")
    with_first = days.withColumn("first_d", F.min("d").over(by_user))
    agg = with_first.groupBy("user_id").agg(
        F.min("d").alias("first_order_date"),
        F.max("d").alias("last_order_date"),
        F.sum("n").alias("frequency"),
        F.sum("gmv").alias("monetary"),
        F.try_divide(F.sum("delay_sum"), F.sum("delay_n").cast("double")).alias("avg_delay_days"),
        (F.sum("severe_n") / F.sum("n")).cast("double").alias("severe_late_rate"),
        F.max("latest_state").alias("latest_state"),
        F.max(
            F.when((F.col("d") > first_d) & (F.col("d") <= F.date_add(first_d, window_days)), 1).otherwise(0)
        ).alias("_rep"),
        F.sum(F.when(F.col("d") <= F.date_add(first_d, h_short), F.col("gmv")).otherwise(F.lit(0))).alias("_m_short"),
        F.sum(F.when(F.col("d") <= F.date_add(first_d, h_long), F.col("gmv")).otherwise(F.lit(0))).alias("_m_long"),
    )
    known = F.col("user_id").isNotNull()
    zero = F.lit(0).cast("decimal(38,2)")
    return agg.select(
        "user_id",
        "first_order_date",
        "last_order_date",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("decimal(38,2)").alias("monetary"),
        F.col("avg_delay_days").cast("double").alias("avg_delay_days"),
        "severe_late_rate",
        F.when(known, F.col("latest_state.customer_state")).alias("primary_state"),
        F.when(known, F.col("_rep")).otherwise(0).cast("int").alias("returned"),
        F.when(known, F.col("_m_short")).otherwise(zero).cast("decimal(38,2)").alias("monetary_90d"),
        F.when(known, F.col("_m_long")).otherwise(zero).cast("decimal(38,2)").alias("monetary_365d"),
        F.coalesce(F.col("monetary"), zero).cast("decimal(38,2)").alias("monetary_long"),
    )


def metrics_at(history: DataFrame, end: DataFrame, window_days: int = 90) -> DataFrame:
    """The buyer metrics as seen on the date in `end` (one row, end_date).

    A buyer is eligible when that date is at least first date + 90 days;
    a repurchase is a later *date* within (first, first + 90]; ineligible
    buyers get NULL.
    """
    eligible = F.col("end_date") >= F.date_add(F.col("first_order_date"), window_days)
    return history.crossJoin(F.broadcast(end)).withColumns({
        "eligible_repurchase_90d": F.when(eligible, 1).otherwise(0),
        "repurchase_within_90d": F.when(eligible, F.col("returned")),
    }).select(*METRICS_COLUMNS)


def user_metrics(obt: DataFrame, window_days: int = 90, horizons: tuple[int, int] = (90, 365)) -> DataFrame:
    """Per buyer: dates, frequency, spend, delay, severe-late share, primary
    state, censored 90-day repurchase and 90-day, 365-day and lifetime value."""
    return metrics_at(buyer_history(obt, window_days, horizons), dataset_end_date(obt), window_days)


def recency_frequency_scores(metrics: DataFrame) -> DataFrame:
    """recency_days against the latest last-order date, R score by 30/90/180/365
    day cut-offs, F score = frequency capped at 5."""
    latest = metrics.agg(F.max("last_order_date").alias("_latest"))
    recency = (F.datediff(F.col("_latest"), F.col("last_order_date")) + F.lit(1)).cast("int")
    r = F.col("recency_days")
    return (
        metrics.crossJoin(F.broadcast(latest))
        .withColumn("recency_days", recency)
        .withColumn(
            "r_score",
            F.when(r <= 30, 5).when(r <= 90, 4).when(r <= 180, 3).when(r <= 365, 2).otherwise(1),
        )
        .withColumn("f_score", F.greatest(F.lit(1), F.least(F.lit(5), F.col("frequency"))).cast("int"))
        .drop("_latest")
    )


def value_quintiles(df: DataFrame, value_cols: dict[str, str], tiles: int = 5,
                    num_partitions: int | None = None) -> DataFrame:
    """Equal-count tiles of each value column (ascending, ties by user_id with
    the NULL user last), as NTILE would assign them.

    All value columns are stacked into one (metric, value, user) table and
    numbered by a single distributed sort; each metric holds exactly N rows,
    so a row's position inside its metric is its global position minus
    metric_index * N.  The scores are pivoted back per buyer and joined on
    user_id with NULL-safe equality, so the NULL buyer keeps its scores.
    """
    metrics = list(value_cols.items())
    stacked = df.select(
        "user_id",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("_m"), F.col(value).cast("decimal(38,2)").alias("_v"))
            for i, (value, _) in enumerate(metrics)
        ])).alias("_kv"),
    ).select("user_id", "_kv._m", "_kv._v")
    order = [F.col("_m").asc(), F.col("_v").asc_nulls_first(), F.col("user_id").asc_nulls_last()]
    numbered = global_row_number(stacked, order, "_pos", num_partitions)
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    tiled = numbered.crossJoin(F.broadcast(total)).withColumn(
        "_tile", tile_of_position(F.col("_pos") - F.col("_m") * F.col("_n"), F.col("_n"), tiles))
    scores = tiled.groupBy(F.col("user_id").alias("_uid")).agg(
        *[F.max(F.when(F.col("_m") == i, F.col("_tile"))).alias(score) for i, (_, score) in enumerate(metrics)]
    )
    return df.join(scores, df["user_id"].eqNullSafe(scores["_uid"]), "left").drop("_uid")


def user_rfm(metrics: DataFrame, num_partitions: int | None = None, checkpoint_input: bool = True) -> DataFrame:
    """The recency-frequency-monetary table: metrics plus scores.

    Unless they are already a stored or cached table (``checkpoint_input``
    False), the metrics are checkpointed to the shared folder first: the
    distributed sort samples its input before it runs, and the checkpoint
    keeps that sample (and any retried task) from recomputing the model chain.
    """
    if checkpoint_input:
        shared_dir(metrics.sparkSession)
        metrics = metrics.checkpoint(eager=True)
    scored = recency_frequency_scores(metrics)
    scored = value_quintiles(
        scored,
        {
            "monetary": "m_score",
            "monetary_90d": "ltv90_score",
            "monetary_365d": "ltv365_score",
        },
        num_partitions=num_partitions,
    ).withColumn("ltvlong_score", F.col("m_score"))  # lifetime value is all spend
    return scored.select(*METRICS_COLUMNS, *RFM_SCORE_COLUMNS)
