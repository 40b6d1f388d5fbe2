"""Mixing of sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, up to a limit on how often its texts may
repeat. All documents of a source have the same expected number of copies. Laid end to end
they form a line, and every whole number on it, shifted by one random offset, is a copy
of the document that it falls on. Documents lie on the line by size, so that
the words taken differ from the target by little more than the largest document holds.

Everything is a DataFrame expression. A source of any size is numbered in ranges, never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number, running_total
from .frames import stored, table

# Expected copies are counted in whole parts of one copy, so that sums are exact up to eight billion documents a source.
PARTS = 1 << 28


def word_count(text: Column) -> Column:
    """Words of a text, parted by white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, source_size, target, docs_before) for each source in `sized` (source, size).

    Sources in code point order, null last, take `weights` in turn. Targets are shares of all sizes by
    weight. None exceeds `most` times its source's size; what is over goes to the others by weight.
    """
    own = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"), F.lit(1).alias("one"))
    placed = running_total(own, [F.col("source").asc_nulls_last()], ["one", "docs"])
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("one_cum") - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = placed.select("source", "source_size", (F.col("docs_cum") - F.col("docs")).alias("docs_before"), weight.alias("weight"),
                            (most * F.col("source_size")).cast("double").alias("limit"))
    # The sources with the lowest limit for their weight reach it first. Of the levels that remain for the rest, the highest one holds.
    filled = running_total(limited, [F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()], ["limit", "weight"])
    sums = limited.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    level = ((F.col("words") - (F.col("limit_cum") - F.col("limit"))) / (F.col("weights") - (F.col("weight_cum") - F.col("weight"))))
    levels = filled.crossJoin(F.broadcast(sums)).agg(F.max(level).alias("level"))
    return limited.crossJoin(F.broadcast(levels)).select(
        "source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"), "docs_before")


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """Add `source_size`, `target` and `copies` to `docs` (doc_id, source, size, ...): how often each document is in the mix.

    No document has more than `most` copies. Runs with one `seed` agree. Documents without words lie
    on the line like others, whatever their copies add. Null is a source of its own. Repeated rows and rows
    without `doc_id` are documents of their own. Columns named like the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    targets = stored(source_targets(docs.select("source", "size"), weights, most), "source-targets")
    line = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    placed = global_row_number(docs, line, "_place").join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    share = F.least(F.lit(most * PARTS), F.round(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) * PARTS).cast("bigint"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(PARTS))
    after = (F.col("_place") - F.col("docs_before")) * share + offset
    crossed = F.shiftright(after, 28) - F.shiftright(after - share, 28)
    return placed.withColumn("copies", crossed.cast("int")).drop("_place", "_source", "docs_before")


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row once for every copy, numbered from 1 in `copy`."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2 and 3 in turn, takes from each document."""
    sized = stored(table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
