"""Exact global ranks, running totals and tiles without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  These
helpers instead range-partition the rows on the sort key (Spark samples the key
to pick boundaries), number or sum rows inside each ordered range, and add the
total of all earlier ranges, taken from a table with one row per range.  Only
that small per-range table is broadcast; its size is the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_range_id"


def materialized(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder (eagerly).

    Range boundaries are sampled anew whenever a plan is evaluated, and two
    branches of one plan may be evaluated apart. So rows are stored after they
    are ranged, with their range id, and all branches read that table.
    """
    from ..session import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _num_ranges(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _range_offsets(per_range: DataFrame, totals: Sequence[str]) -> DataFrame:
    """Sum of each total over all earlier ranges (one row per range)."""
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select(
        _PID,
        *[F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"{t}_before") for t in totals],
    )


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) so that the
    numbering is reproducible.  Rows are range-partitioned and sorted on the
    key; the position inside a range comes from the row's sequence number in
    its sorted partition, so no second shuffle is needed.
    """
    n = _num_ranges(df, num_partitions)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    numbered = materialized(ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        "_local",
        F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33) + F.lit(1),
    ))
    per_range = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = _range_offsets(per_range, ["_rows"])
    return (
        numbered.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_rows_before") + F.col("_local"))
        .drop(_PID, "_local", "_rows_before")
    )


def running_total(df: DataFrame, order_by: Sequence[Column], weights: Sequence[str],
                  suffix: str = "_cum", num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums ``<weight><suffix>`` of each weight column in
    the order ``order_by`` (which should be unique per row, e.g. after
    aggregating to distinct keys)."""
    n = _num_ranges(df, num_partitions)
    ranged = materialized(df.repartitionByRange(n, *order_by).withColumn(_PID, F.spark_partition_id()))
    within = Window.partitionBy(_PID).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(w).over(within).alias(f"_{w}_local") for w in weights])
    per_range = ranged.groupBy(_PID).agg(*[F.sum(w).alias(f"_{w}_tot") for w in weights])
    offsets = _range_offsets(per_range, [f"_{w}_tot" for w in weights])
    out = local.join(F.broadcast(offsets), _PID)
    for w in weights:
        out = out.withColumn(f"{w}{suffix}", F.col(f"_{w}_local") + F.col(f"_{w}_tot_before"))
    return out.drop(_PID, *[f"_{w}_local" for w in weights], *[f"_{w}_tot_before" for w in weights])


def tile_of_position(position: Column, total: Column, tiles: int) -> Column:
    """NTILE arithmetic: with q = N div k and r = N mod k the first r tiles hold
    q + 1 rows and the rest q; ``position`` is 1-based."""
    q = F.floor(total / F.lit(tiles)).cast("long")
    r = (total - q * F.lit(tiles)).cast("long")
    big = r * (q + F.lit(1))
    return (
        F.when(position <= big, F.floor((position - F.lit(1)) / (q + F.lit(1))) + F.lit(1))
        .otherwise(r + F.floor(F.try_divide(position - big - F.lit(1), q)) + F.lit(1))
        .cast("int")
    )


def mid_ranks(values: DataFrame, value_col: str, count_col: str = "_c", name: str = "rank",
              num_partitions: int | None = None) -> DataFrame:
    """Ranks with ties averaged, from a table of distinct values and their counts.

    rank = rows below the value + (rows equal to it + 1) / 2.
    """
    cum = running_total(values, [F.col(value_col).asc()], [count_col], num_partitions=num_partitions)
    return cum.select(
        value_col,
        count_col,
        (F.col(f"{count_col}_cum") - F.col(count_col)
         + (F.col(count_col) + F.lit(1)) / F.lit(2.0)).alias(name),
    )
