"""Exact, linearly interpolated quantiles and numeric summaries at scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here values are first counted per distinct value (a
map-side combined aggregate), then cumulative counts come from the distributed
running total, and each quantile is picked by a conditional aggregate, so no
task ever holds a whole group.  The grouping columns must have few distinct
values (column names, statuses): their per-group totals are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import running_total


def _qname(q: float) -> str:
    text = f"{q * 100:g}".replace(".", "_")
    return f"p{text}"


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], names: Sequence[str] | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Per group: ``n`` non-NULL values and the quantile at each prob, using
    linear interpolation at position q * (n - 1) of the ascending values."""
    names = list(names or [_qname(q) for q in probs])
    group_cols = list(group_cols)
    vals = (
        df.select(*group_cols, F.col(value_col).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*group_cols, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    totals = vals.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    order = Window.orderBy(*group_cols) if group_cols else Window.orderBy(F.lit(0))
    totals = totals.withColumn(
        "_before", F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    for q, name in zip(probs, names):
        pos = F.lit(float(q)) * (F.col("_n") - F.lit(1))
        totals = totals.withColumn(f"{name}_pos", pos).withColumn(
            f"{name}_lo", F.floor(pos).cast("long")).withColumn(f"{name}_hi", F.ceil(pos).cast("long"))

    order_keys = [F.col(c).asc_nulls_first() for c in group_cols] + [F.col("_v").asc()]
    cum = running_total(vals, order_keys, ["_c"], num_partitions=num_partitions)
    if group_cols:
        cond = None
        for c in group_cols:
            part = cum[c].eqNullSafe(totals[c])
            cond = part if cond is None else cond & part
        joined = cum.join(F.broadcast(totals), cond).drop(*[totals[c] for c in group_cols])
    else:
        joined = cum.crossJoin(F.broadcast(totals))
    # 0-based index range [first, last] of this distinct value inside its group.
    joined = joined.withColumn("_last", F.col("_c_cum") - F.col("_before") - F.lit(1)).withColumn(
        "_first", F.col("_last") - F.col("_c") + F.lit(1))

    def pick(idx: str):
        return F.max(F.when((F.col("_first") <= F.col(idx)) & (F.col(idx) <= F.col("_last")), F.col("_v")))

    aggs = [F.first("_n").alias("n")]
    for name in names:
        aggs += [
            pick(f"{name}_lo").alias(f"{name}_vlo"),
            pick(f"{name}_hi").alias(f"{name}_vhi"),
            F.first(f"{name}_pos").alias(f"{name}_pos"),
        ]
    picked = joined.groupBy(*group_cols).agg(*aggs)
    out = [*group_cols, F.col("n")]
    for name in names:
        lo, hi, pos = F.col(f"{name}_vlo"), F.col(f"{name}_vhi"), F.col(f"{name}_pos")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return picked.select(*out)


def describe_numeric(df: DataFrame, columns: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per column, over its
    non-NULL values; every statistic NULL (count 0) for an all-NULL column."""
    columns = list(columns)
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                for c in columns
            ])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    moments = stacked.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quants = exact_quantiles(stacked, ["column_name"], "value", [0.25, 0.5, 0.75],
                             ["p25", "p50", "p75"], num_partitions)
    wanted = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                             "column_name string, _order int")
    return (
        F.broadcast(wanted)
        .join(moments, "column_name", "left")
        .join(quants.drop("n"), "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "mean", "std", "min", "p25", "p50", "p75", "max",
        )
    )
