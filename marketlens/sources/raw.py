"""The eight raw marketplace tables, stored as text columns."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# File stems of the raw exports, in load order.
RAW_TABLES = (
    "shop_orders",
    "shop_customers",
    "order_lines",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "category_names",
)


# Columns of each raw export, in stored order; every column is text.
RAW_COLUMNS = {
    "shop_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date"),
    "shop_customers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                       "customer_state"),
    "order_lines": ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                    "freight_value"),
    "order_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments",
                       "payment_value"),
    "order_reviews": ("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                      "review_creation_date", "review_answer_timestamp"),
    "products": ("product_id", "product_category_name", "product_name_length", "product_description_length",
                 "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                 "product_width_cm"),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "category_names": ("product_category_name", "product_category_name_english"),
}


def text_schema_ddl(columns) -> str:
    return ", ".join(f"`{c}` string" for c in columns)


def raw_table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored raw table (Parquet, every column text).

    The known text schema is given up front, so opening a table reads no
    file footers on the Spark driver; unknown tables fall back to inference.
    """
    path = raw_table_path(data_dir, name)
    if name in RAW_COLUMNS:
        return spark.read.schema(text_schema_ddl(RAW_COLUMNS[name])).parquet(path)
    return spark.read.parquet(path)


@dataclass
class RawTables:
    """Lazily scanned raw tables of one folder.

    Each attribute is a plain Parquet scan; Catalyst prunes columns and pushes
    filters into it, so holding the DataFrames costs nothing until an action.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def category_names(self) -> DataFrame:
        return self.table("category_names")

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "RawTables":
        """Wrap already-built DataFrames (for example a batch or a test input)."""
        raw = cls(spark, "")
        raw._cache.update(frames)
        return raw
