"""Helpers shared by the corpus operators: column-wise Python steps and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import scratch_path
from .words import SLICE_BYTES, slices


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back, so that later steps, retries
    and lost executors never repeat the work before it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fields(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], ddl: str,
                text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """All columns of `df` and those that `compute` returns for each slice of rows.

    An input column with the name of a new one is replaced.
    """
    new = fields(ddl)
    kept = df.drop(*new.names)
    schema = T.StructType([*kept.schema.fields, *new.fields])
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                out = compute(part)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(part.num_columns)), *(pa.array(out[c]) for c in new.names)],
                    names=[*names, *new.names])

    return kept.mapInArrow(run, schema)


def emit_rows(df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], ddl: str,
              text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Only the rows that `compute` returns for each slice, any number of them."""
    schema = fields(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                out = compute(part)
                yield pa.RecordBatch.from_arrays([pa.array(out[c]) for c in schema.names], names=schema.names)

    return df.mapInArrow(run, schema)
