"""Structured Streaming jobs over raw exports arriving as files.

Every job reads a folder of Parquet files as a stream (files are the unit of
arrival), keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` the current rows of the keys that a batch changed. A retried
batch writes the same rows again, and the checkpoint
makes a restart resume exactly after the last committed batch: nothing is
lost and nothing is counted twice.  No watermark is set, because late rows
(reviews months after delivery, orders at the end of an export) must still
count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.columns import to_int, to_ts
from ..plans.incremental import OBT_SOURCES, RAW_COLUMNS, OrderTable
from ..sources.versions import TableVersions

# Name of the table that a job maintains.
TABLE = "current"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, scales
    to one entry per order) unless the session already chose a provider."""
    if not spark.conf.get(STATE_STORE_KEY, ""):
        spark.conf.set(STATE_STORE_KEY, STATE_STORE)


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def raw_stream(spark: SparkSession, source_dir: str, columns, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(text_schema(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _keep_latest(spark: SparkSession, work_dir: str, key: str):
    """Writer of a table that has the latest row of each key, whatever the number of batches so far."""
    tables = _tables(spark, work_dir)

    def write(batch: DataFrame, _: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            tables.publish({TABLE: tables.change(TABLE, batch, batch.select(key))})
        batch.unpersist()
    return write


def _tables(spark: SparkSession, work_dir: str) -> TableVersions:
    return TableVersions(spark, os.path.join(work_dir, "tables"))


def _run(query_builder, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


# --- daily order counts ----------------------------------------------------

ORDER_COLUMNS = RAW_COLUMNS["shop_orders"]


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Orders, delivered orders and late deliveries per purchase date (stream or batch)."""
    delivered = (F.col("order_status") == F.lit("delivered")) & F.col("order_delivered_customer_date").isNotNull()
    late = delivered & (to_ts("order_delivered_customer_date") > to_ts("order_estimated_delivery_date"))
    return orders.groupBy(F.to_date(to_ts("order_purchase_timestamp")).alias("purchase_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(delivered).cast("bigint").alias("delivered_orders"),
        F.count_if(late).cast("bigint").alias("late_orders"),
    )


def stream_daily_orders(spark: SparkSession, source_dir: str, work_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True):
    """Maintain daily counts as order files arrive.  Per-date counts live in
    the streaming state store (one entry per calendar day) and every batch
    replaces the rows of the dates it changed."""
    use_rocksdb_state(spark)
    counts = daily_order_counts(raw_stream(spark, source_dir, ORDER_COLUMNS, files_per_batch))
    builder = counts.writeStream.outputMode("update").foreachBatch(_keep_latest(spark, work_dir, "purchase_date"))
    return _run(builder, os.path.join(work_dir, "checkpoint"), available_now)


def daily_orders_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return _tables(spark, work_dir).read(TABLE)


# --- review rollup ----------------------------------------------------------

REVIEW_COLUMNS = RAW_COLUMNS["order_reviews"]


def review_rollup(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(
        F.min(to_int("review_score")).alias("review_score"),
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
    )


def stream_review_rollup(spark: SparkSession, source_dir: str, work_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Maintain each order's lowest score and review count as reviews arrive;
    state is one entry per order in the RocksDB state store."""
    use_rocksdb_state(spark)
    rolled = review_rollup(raw_stream(spark, source_dir, REVIEW_COLUMNS, files_per_batch))
    builder = rolled.writeStream.outputMode("update").foreachBatch(_keep_latest(spark, work_dir, "order_id"))
    return _run(builder, os.path.join(work_dir, "checkpoint"), available_now)


def review_rollup_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return _tables(spark, work_dir).read(TABLE)


# --- order wide table -------------------------------------------------------

def stream_obt_refresh(spark: SparkSession, source_dirs: dict[str, str], work_dir: str,
                       files_per_batch: int | None = None, available_now: bool = True, buckets: int = 64):
    """Keep the order wide table current from five raw streams.

    The five sources are merged into one stream, each row with the name of its
    table, so that a single query applies batches one after another; each batch is
    landed and the orders it touches are built anew (``OrderTable``).
    A child row arriving before its order is landed and picked up when the
    order arrives; one arriving long after rebuilds its order then.
    """
    store = OrderTable(spark, os.path.join(work_dir, "store"), buckets)
    parts = []
    for table in OBT_SOURCES:
        cols = RAW_COLUMNS[table]
        s = raw_stream(spark, source_dirs[table], cols, files_per_batch)
        parts.append(s.select(F.lit(table).alias("table"), *cols))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        present = {t for (t,) in batch.select("table").distinct().collect()}
        store.apply({t: batch.where(F.col("table") == t).select(*RAW_COLUMNS[t]) for t in present}, str(batch_id))
        batch.unpersist()

    builder = merged.writeStream.foreachBatch(apply)
    query = _run(builder, os.path.join(work_dir, "checkpoint"), available_now)
    return query, store

