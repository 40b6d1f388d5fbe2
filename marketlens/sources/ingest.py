"""Loading the raw exports: preflight, then one distributed read and write per file."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from .csv import read_raw_csv
from .raw import RAW_TABLES, raw_table_path

# Exports whose quoted fields hold line breaks. These take a pass more to read.
MULTI_LINE_TABLES = ("order_reviews",)

WRITE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class MissingRawFiles(FileNotFoundError):
    """Raised before any write when required export files are absent."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def export_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.csv")


def missing_exports(spark: SparkSession, source_dir: str, tables=RAW_TABLES) -> list[str]:
    """Every required export absent from ``source_dir`` (checked on the cluster file system)."""
    return [export_path(source_dir, t) for t in tables if not _exists(spark, export_path(source_dir, t))]


def write_table(df: DataFrame, path: str, if_exists: str = "replace") -> None:
    """Write one table as Parquet; ``if_exists`` is replace, append or fail."""
    if if_exists not in WRITE_MODES:
        raise ValueError(f"if_exists must be one of {sorted(WRITE_MODES)}, got {if_exists!r}")
    df.write.mode(WRITE_MODES[if_exists]).parquet(path)


_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def checked_identifier(name: str) -> str:
    """A database or table name, accepted only as a plain identifier (so a name
    can never carry a second SQL statement)."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def write_catalog_table(df: DataFrame, database: str, table: str, if_exists: str = "replace") -> str:
    """Write ``df`` as ``database.table`` in the session catalog, creating the
    database when needed; ``if_exists`` is replace, append or fail."""
    if if_exists not in WRITE_MODES:
        raise ValueError(f"if_exists must be one of {sorted(WRITE_MODES)}, got {if_exists!r}")
    db, name = checked_identifier(database), checked_identifier(table)
    df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    df.write.mode(WRITE_MODES[if_exists]).saveAsTable(f"`{db}`.`{name}`")
    return f"{db}.{name}"


def read_catalog_table(spark: SparkSession, database: str, table: str, require_rows: bool = False) -> DataFrame:
    """Scan ``database.table``; optionally reject an empty table."""
    df = spark.table(f"`{checked_identifier(database)}`.`{checked_identifier(table)}`")
    if require_rows and df.isEmpty():
        raise ValueError(f"table {database}.{table} is empty")
    return df


def ingest_dataset(spark: SparkSession, source_dir: str, target_dir: str, tables=RAW_TABLES,
                   if_exists: str = "replace", mode: str = "FAILFAST",
                   multi_line=MULTI_LINE_TABLES) -> DataFrame:
    """Load ``<table>.csv`` for every table into ``target_dir/<table>.parquet``.

    All missing files are reported together before anything is written.  A
    malformed record fails the job.  Replacing is the default, so a rerun
    (also after a stop part way) rewrites every table from its file.
    Returns one row per table with the records loaded.
    """
    missing = missing_exports(spark, source_dir, tables)
    if missing:
        raise MissingRawFiles("missing raw export files: " + ", ".join(missing))
    counts = []
    for table in tables:
        frame = read_raw_csv(spark, export_path(source_dir, table), mode=mode, multi_line=table in multi_line)
        target = raw_table_path(target_dir, table)
        write_table(frame, target, if_exists)
        if if_exists == "append":
            # The stored table also holds earlier loads; count this file's records.
            counts.append((table, frame.count()))
        else:
            # Parquet footers hold row counts, so this count reads no data pages.
            counts.append((table, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")
