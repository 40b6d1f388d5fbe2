"""Seller governance: shipping-limit breaches, segments, exposure scenarios.

One seller may hold a tenth of all lines.  Per-seller figures are aggregates
that Spark combines map-side (the distinct order count runs as a two-phase
aggregate keyed by (seller, order)), so the hot seller never lands whole in
one task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import to_money, to_ts
from ..operators.quantiles import exact_quantiles
from ..session import shared_dir
from ..sources.raw import RawTables, read_raw_table
from .catalog import kept_models, lazy_models

# Recovery rates and margins of the profit-sensitivity grid.
RECOVERY_RATES = (0.05, 0.10, 0.15, 0.20, 0.25, 0.30)
MARGINS = (0.10, 0.15, 0.20)

SEGMENT_BAD = "Bad"
SEGMENT_POTENTIAL = "Potential"
SEGMENT_GOOD = "Good"
SEGMENT_STANDARD = "Standard"


def sla_breach_items(lines: DataFrame, obt: DataFrame, *extra: str) -> DataFrame:
    """Per delivered line: 1 when the carrier hand-off came strictly after the
    seller's shipping limit; a missing time counts as no breach. Columns of the
    wide table named in `extra` follow."""
    carrier = obt.select("order_id", "carrier_ts", *extra)
    joined = lines.select("order_id", "order_item_id", "seller_id", "shipping_limit_date", "price").join(
        carrier, "order_id", "inner")
    limit = to_ts("shipping_limit_date")
    return joined.select(
        "order_id", "order_item_id", "seller_id",
        limit.alias("shipping_limit_date"),
        to_money("price").alias("price"),
        "carrier_ts",
        F.when(F.col("carrier_ts") > limit, 1).otherwise(0).alias("is_sla_breach"),
        *extra,
    )


def seller_stats(audit: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: distinct orders, summed price, line breach rate and state."""
    per = audit.groupBy("seller_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("order_volume"),
        F.sum("price").alias("price"),
        F.avg("is_sla_breach").cast("double").alias("sla_breach_rate"),
    )
    states = sellers.select("seller_id", "seller_state")
    return per.join(states, "seller_id", "left").select(
        "seller_id", "order_volume", F.col("price").cast("decimal(28,2)").alias("price"),
        "sla_breach_rate", "seller_state")


def seller_performance_gap(stats: DataFrame) -> DataFrame:
    """Breach rate minus the unweighted mean rate of the seller's state."""
    states = stats.filter(F.col("seller_state").isNotNull()).groupBy("seller_state").agg(
        F.avg("sla_breach_rate").alias("state_avg_breach_rate"))
    return stats.join(states, "seller_state", "left").select(
        "seller_id", "order_volume", "price", "sla_breach_rate", "seller_state", "state_avg_breach_rate",
        (F.col("sla_breach_rate") - F.col("state_avg_breach_rate")).alias("performance_gap"),
    )


def seller_segments(gaps: DataFrame, min_orders: int = 30, gap: float = 0.05) -> DataFrame:
    """Bad (slow, small), Potential (slow, large), Good (large), Standard."""
    kept = gaps.filter(F.col("order_volume") > F.lit(min_orders))
    median = exact_quantiles(kept, [], "price", [0.5], ["median_price"]).select("median_price")
    slow = F.coalesce(F.col("performance_gap") > F.lit(gap), F.lit(False))
    large = F.coalesce(F.col("price").cast("double") > F.col("median_price"), F.lit(False))
    segment = (
        F.when(slow & ~large, F.lit(SEGMENT_BAD))
        .when(slow & large, F.lit(SEGMENT_POTENTIAL))
        .when(large, F.lit(SEGMENT_GOOD))
        .otherwise(F.lit(SEGMENT_STANDARD))
    )
    return kept.crossJoin(F.broadcast(median)).select(
        "seller_id", "order_volume", "price", "sla_breach_rate", "seller_state", "state_avg_breach_rate",
        "performance_gap", segment.alias("segment"))


def breach_concentration(segments: DataFrame) -> DataFrame:
    """Bad sellers' count, share and share of breached line volume."""
    weight = F.col("order_volume") * F.col("sla_breach_rate")
    bad = F.col("segment") == F.lit(SEGMENT_BAD)
    agg = segments.agg(
        F.count(F.lit(1)).cast("bigint").alias("kept_sellers"),
        F.count_if(bad).cast("bigint").alias("bad_sellers"),
        F.sum(F.when(bad, weight).otherwise(0.0)).alias("_bad_w"),
        F.sum(weight).alias("_all_w"),
    )
    return agg.select(
        "kept_sellers", "bad_sellers",
        F.try_divide(F.col("bad_sellers").cast("double"), F.col("kept_sellers").cast("double")).alias("bad_share"),
        F.coalesce(F.try_divide(F.col("_bad_w"), F.col("_all_w")), F.lit(0.0)).alias("concentration"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: sellers, total price and mean breach rate, by price."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("sellers"),
        F.sum("price").cast("decimal(38,2)").alias("total_price"),
        F.avg("sla_breach_rate").alias("mean_breach_rate"),
    )
    # At most four segments: a global window over them is trivially small.
    order = Window.orderBy(F.col("total_price").desc(), F.col("segment").asc())
    return per.withColumn("rank", F.row_number().over(order).cast("int"))


def risk_exposure(segments: DataFrame) -> DataFrame:
    """The Bad sellers, their summed price and mean breach rate."""
    bad = segments.filter(F.col("segment") == F.lit(SEGMENT_BAD))
    return bad.agg(
        F.array_sort(F.collect_list("seller_id")).alias("bad_seller_ids"),
        F.count(F.lit(1)).cast("bigint").alias("bad_sellers"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("exposure"),
        F.avg("sla_breach_rate").alias("mean_breach_rate"),
    )


def roi_sensitivity(exposure: DataFrame, recovery=RECOVERY_RATES, margins=MARGINS) -> DataFrame:
    """Recoverable profit = exposure x recovery x margin over the grid."""
    spark = exposure.sparkSession
    grid = spark.createDataFrame([(float(r), float(m)) for r in recovery for m in margins],
                                 "recovery double, margin double")
    return F.broadcast(grid).crossJoin(exposure.select("exposure")).select(
        "recovery", "margin",
        (F.col("exposure").cast("double") * F.col("recovery") * F.col("margin")).alias("saved_profit"),
    )


def seller_breach_trend(audit: DataFrame, obt: DataFrame, segments: DataFrame) -> DataFrame:
    """Monthly shipping-limit breach rate of delivered lines per seller
    segment, to see whether governed sellers improve after review.  Lines of
    sellers outside the segmented set (too few orders) form the segment
    'Unsegmented'."""
    months = obt.select("order_id", "purchase_month").distinct()
    seg = segments.select("seller_id", "segment")
    rows = audit.select("order_id", "seller_id", "is_sla_breach").join(months, "order_id", "inner").join(
        seg, "seller_id", "left")
    return rows.groupBy("purchase_month", F.coalesce(F.col("segment"), F.lit("Unsegmented")).alias("segment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("seller_id").cast("bigint").alias("sellers"),
        F.avg("is_sla_breach").cast("double").alias("sla_breach_rate"),
    )


def governance_followup(audit: DataFrame, sellers: DataFrame, segments: DataFrame, governance: DataFrame) -> DataFrame:
    """Breach rate of each Bad or governed seller before and after its first governance talk,
    next to the change in its state at the same date.

    `audit` are checked lines with their purchase_ts. For the states, lines are counted between
    neighbouring talk dates, so they meet a state's list of dates and never each seller.
    Dates of talks are few, as people hold them.
    """
    talks = governance.groupBy("seller_id").agg(F.min(to_ts("governance_date")).alias("governance_date"))
    states = sellers.select("seller_id", "seller_state")
    lines = audit.select("seller_id", "purchase_ts", "is_sla_breach").join(talks, "seller_id", "left").join(states, "seller_id", "left")
    before, after = F.col("purchase_ts") < F.col("governance_date"), F.col("purchase_ts") >= F.col("governance_date")
    governed = F.col("governance_date").isNotNull()

    def count(part):
        return F.when(governed, F.count_if(part)).cast("bigint")

    own = lines.groupBy("seller_id", "seller_state", "governance_date").agg(
        count(before).alias("lines_before"), F.avg(F.when(before, F.col("is_sla_breach"))).alias("breach_rate_before"),
        count(after).alias("lines_after"), F.avg(F.when(after, F.col("is_sla_breach"))).alias("breach_rate_after"))

    cuts = talks.join(states, "seller_id").where("seller_state is not null and governance_date is not null").groupBy("seller_state").agg(
        F.array_sort(F.collect_set("governance_date")).alias("cuts"))
    spans = lines.join(cuts, "seller_state").groupBy(
        "seller_state", F.expr("size(filter(cuts, c -> c <= purchase_ts))").alias("span")).agg(
        F.count("*").alias("n"), F.sum("is_sla_breach").alias("breaches"))
    dates = cuts.select("seller_state", F.posexplode("cuts").alias("place", "governance_date"))
    earlier = F.col("span") <= F.col("place")

    def rate(part):
        return F.try_divide(F.sum(F.when(part, F.col("breaches"))), F.sum(F.when(part, F.col("n"))))

    changes = dates.join(spans, "seller_state").groupBy("seller_state", "governance_date").agg(
        (rate(~earlier) - rate(earlier)).alias("state_breach_change"))
    return (own.join(segments.select("seller_id", "segment"), "seller_id", "left")
            .where(governed | (F.col("segment") == SEGMENT_BAD))
            .join(changes, ["seller_state", "governance_date"], "left")
            .select("seller_id", "segment", "seller_state", "governance_date", "lines_before", "breach_rate_before", "lines_after",
                    "breach_rate_after", (F.col("breach_rate_after") - F.col("breach_rate_before")).alias("breach_change"), "state_breach_change"))


class SellerChain:
    """The seller steps over one set of raw tables. What they share, one row a seller, is worked out once."""

    def __init__(self, spark, data_dir: str, min_orders: int = 30, gap: float = 0.05):
        self.models = lazy_models(spark, data_dir)
        self.raw: RawTables = self.models.raw
        self.min_orders, self.gap = min_orders, gap

    def audit(self):
        return sla_breach_items(self.raw.lines, self.models.obt)

    def stats(self):
        return seller_stats(self.audit(), self.raw.sellers)

    @cached_property
    def kept_stats(self) -> DataFrame:
        shared_dir(self.raw.spark)
        return self.stats().checkpoint(eager=True)

    def gaps(self):
        return seller_performance_gap(self.kept_stats)

    def segments(self):
        return seller_segments(self.gaps(), self.min_orders, self.gap)


def run_sla_breach_items(spark, data_dir: str) -> DataFrame:
    """Shipping-limit breach flag per delivered line."""
    return SellerChain(spark, data_dir).audit()


def run_seller_stats(spark, data_dir: str) -> DataFrame:
    """Per-seller orders, price, breach rate and state."""
    return SellerChain(spark, data_dir).stats()


def run_seller_performance_gap(spark, data_dir: str) -> DataFrame:
    """Breach rate against the state average."""
    return SellerChain(spark, data_dir).gaps()


def run_seller_segments(spark, data_dir: str, min_orders: int = 30, gap: float = 0.05) -> DataFrame:
    """Seller segments by breach gap and price exposure."""
    return SellerChain(spark, data_dir, min_orders, gap).segments()


def run_breach_concentration(spark, data_dir: str) -> DataFrame:
    """Bad sellers' share of breached volume."""
    return breach_concentration(SellerChain(spark, data_dir).segments())


def run_segment_summary(spark, data_dir: str) -> DataFrame:
    """Sellers, price and breach rate per segment."""
    return segment_summary(SellerChain(spark, data_dir).segments())


def run_risk_exposure(spark, data_dir: str) -> DataFrame:
    """Bad sellers and their price exposure."""
    return risk_exposure(SellerChain(spark, data_dir).segments())


def run_roi_sensitivity(spark, data_dir: str) -> DataFrame:
    """Recoverable profit over recovery and margin rates."""
    return roi_sensitivity(risk_exposure(SellerChain(spark, data_dir).segments()))


def run_seller_breach_trend(spark, data_dir: str) -> DataFrame:
    """Monthly breach rate per seller segment."""
    chain = SellerChain(spark, data_dir)
    return seller_breach_trend(chain.audit(), chain.models.obt, chain.segments())


def run_seller_governance_followup(spark, data_dir: str) -> DataFrame:
    """Breach rates before and after a seller's first governance talk."""
    models = kept_models(spark, data_dir)
    audit = sla_breach_items(models.raw.lines, models.obt, "purchase_ts")
    segments = seller_segments(seller_performance_gap(seller_stats(audit, models.raw.sellers)))
    return governance_followup(audit, models.raw.sellers, segments, read_raw_table(spark, data_dir, "seller_governance"))
