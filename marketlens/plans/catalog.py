"""The six analysis models over one set of raw tables.

A model is either a lazy DataFrame over the raw scans, or is written once as
Parquet below the shared folder and scanned from there. One Catalyst plan is best
when a job reads a model once: it then reads only the raw tables and columns that the
job needs. Jobs that read a model in several branches (quality
reports, ranks, model fits) store it: Spark only reuses an exchange
when two branches are identical, and each branch prunes different columns,
so without storing, every branch would rebuild the wide table from raw rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path, shared_dir
from ..sources.raw import RawTables
from ..sources.store import MODEL_ORDER, ModelStore, VersionedModelStore
from . import orders as orders_mod
from . import users as users_mod


class Models:
    """Lazily built models over ``raw``. Those in ``kept`` are written to ``store`` when they are first used."""

    def __init__(self, raw: RawTables, num_partitions: int | None = None, store: ModelStore | None = None, kept: Sequence[str] = MODEL_ORDER):
        self.raw = raw
        self.num_partitions = num_partitions
        self.store = store
        self.kept = kept if store else ()

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.write(name, df) if name in self.kept else df

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    @cached_property
    def obt(self) -> DataFrame:
        r = self.raw
        return self._keep("orders_obt", orders_mod.orders_obt(r.orders, r.customers, r.lines, r.payments, r.reviews))

    @cached_property
    def items(self) -> DataFrame:
        r = self.raw
        return self._keep("items_atomic", orders_mod.items_atomic(r.lines, self.obt, r.products, r.category_names))

    @cached_property
    def first_order(self) -> DataFrame:
        return self._keep("user_first_order", users_mod.user_first_order(self.obt))

    @cached_property
    def first_categories(self) -> DataFrame:
        return self._keep("user_first_order_categories", users_mod.first_order_categories(self.first_order, self.items))

    @cached_property
    def metrics(self) -> DataFrame:
        return self._keep("user_metrics", users_mod.user_metrics(self.obt))

    @cached_property
    def buyer_rows(self) -> DataFrame:
        """The RFM table without its value quintiles: the same rows (one per
        buyer) with every metric, recency and the R and F scores.  Jobs that
        read no quintile use it and skip the four global sorts."""
        return users_mod.recency_frequency_scores(self.metrics)

    @cached_property
    def rfm(self) -> DataFrame:
        return self._keep("user_rfm", users_mod.user_rfm(self.metrics, self.num_partitions, checkpoint_input="user_metrics" not in self.kept))


def lazy_models(spark: SparkSession, data_dir: str) -> Models:
    """Models for a job that reads each of them once."""
    return Models(RawTables(spark, data_dir))


def kept_models(spark: SparkSession, data_dir: str, *names: str) -> Models:
    """Models for a job that reads the named ones, or by default all it uses, in several branches.

    These are written once to a new place in the shared folder. Each branch then scans only the columns it needs.
    """
    return Models(RawTables(spark, data_dir), store=ModelStore(spark, scratch_path(spark, "models")), kept=names or MODEL_ORDER)


def model_store(spark: SparkSession, data_dir: str) -> VersionedModelStore:
    """The stored models of one data set, in a folder of the shared folder that no other data set uses."""
    return VersionedModelStore(spark, os.path.join(shared_dir(spark), "models", sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]))


def _built(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """A model built anew and stored as a new version of the data set's models, which leaves the others as they are."""
    store = model_store(spark, data_dir)
    lazy = lazy_models(spark, data_dir)
    df = {"orders_obt": lambda: lazy.obt, "items_atomic": lambda: lazy.items, "user_first_order": lambda: lazy.first_order,
          "user_first_order_categories": lambda: lazy.first_categories, "user_metrics": lambda: lazy.metrics, "user_rfm": lambda: lazy.rfm}[model]()
    stored = store.write(model, df)
    store.publish()
    return stored


def run_build_orders_obt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order wide table of delivered orders."""
    return _built(spark, data_dir, "orders_obt")


def run_build_items_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line table of delivered orders with category, review and delay."""
    return _built(spark, data_dir, "items_atomic")


def run_build_user_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's first delivered order."""
    return _built(spark, data_dir, "user_first_order")


def run_build_first_order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories in each buyer's first delivered order."""
    return _built(spark, data_dir, "user_first_order_categories")


def run_build_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer metrics with censored 90-day repurchase and value windows."""
    return _built(spark, data_dir, "user_metrics")


def run_build_user_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-frequency-monetary table."""
    return _built(spark, data_dir, "user_rfm")


def run_order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order of the line table: lines, sellers, price and freight."""
    from ..operators.rollups import order_item_rollup
    return order_item_rollup(RawTables(spark, data_dir).lines)


def run_order_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order of the payment table: paid total, payment types, voucher flag."""
    from ..operators.rollups import order_payment_rollup
    return order_payment_rollup(RawTables(spark, data_dir).payments)


def run_order_review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed order: the lowest score."""
    from ..operators.rollups import order_review_rollup
    return order_review_rollup(RawTables(spark, data_dir).reviews)
