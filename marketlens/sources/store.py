"""Materialised models: the six analysis tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..plans import orders as orders_mod
from ..plans import users as users_mod
from .ingest import read_catalog_table, write_catalog_table
from .raw import RawTables
from .versions import TableVersions, version_changes

MODEL_ORDER = (
    "orders_obt",
    "items_atomic",
    "user_first_order",
    "user_first_order_categories",
    "user_metrics",
    "user_rfm",
)


class ModelStore:
    """A folder holding one Parquet table per model."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, model: str) -> str:
        return os.path.join(self.root, model)

    def read(self, model: str, require_rows: bool = False) -> DataFrame:
        df = self.spark.read.parquet(self.path(model))
        if require_rows and df.isEmpty():
            raise ValueError(f"model {model} is empty")
        return df

    def write(self, model: str, df: DataFrame) -> DataFrame:
        """Replace the stored model whole and return the stored table."""
        df.write.mode("overwrite").parquet(self.path(model))
        return self.read(model)

    def materialize(self, raw: RawTables) -> DataFrame:
        """Rebuild the six models in dependency order; each later model reads
        the stored earlier ones, so no step recomputes its inputs.  Every model
        is replaced whole, so a rerun (also after a stop) yields the same
        tables.  Returns one row per model with its stored row count."""
        obt = self.write("orders_obt", orders_mod.orders_obt(
            raw.orders, raw.customers, raw.lines, raw.payments, raw.reviews))
        items = self.write("items_atomic", orders_mod.items_atomic(
            raw.lines, obt, raw.products, raw.category_names))
        first = self.write("user_first_order", users_mod.user_first_order(obt))
        self.write("user_first_order_categories", users_mod.first_order_categories(first, items))
        metrics = self.write("user_metrics", users_mod.user_metrics(obt))
        # The metrics were just stored: a fixed table, so no extra checkpoint.
        self.write("user_rfm", users_mod.user_rfm(metrics, checkpoint_input=False))
        counts = [(m, self.read(m).count()) for m in MODEL_ORDER]
        return self.spark.createDataFrame(counts, "model string, rows bigint")


class NamedModelStore(ModelStore):
    """The models as tables of a schema in the session catalog; `root` is the schema's name."""

    def read(self, model: str, require_rows: bool = False) -> DataFrame:
        return read_catalog_table(self.spark, self.root, model, require_rows)

    def write(self, model: str, df: DataFrame) -> DataFrame:
        write_catalog_table(df, self.root, model)
        return self.read(model)


class VersionedModelStore(ModelStore):
    """The models as versions below a folder: each build adds one, and earlier ones stay readable.

    Tables written since the last `publish` are read by this store alone.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = TableVersions(spark, root)
        self._written: dict[str, dict] = {}

    def read(self, model: str, require_rows: bool = False, version: int | None = None) -> DataFrame:
        df = self.tables.read(model, self._written.get(model) if version is None else None, version)
        if require_rows and df.isEmpty():
            raise ValueError(f"model {model} is empty")
        return df

    def write(self, model: str, df: DataFrame) -> DataFrame:
        self._written[model] = self.tables.replace(model, df)
        return self.read(model)

    def publish(self) -> int:
        """Make all tables written so far the current version."""
        number = self.tables.publish(self._written)
        self._written = {}
        return number

    def materialize(self, raw: RawTables) -> DataFrame:
        counts = super().materialize(raw)
        self.publish()
        return counts

    def changes(self, before: int, after: int) -> DataFrame:
        """Per model: rows of both versions, and how many are unchanged, removed and added."""
        return version_changes(self.tables, MODEL_ORDER, before, after)
