"""From raw documents to packed training sequences.

Toxic documents and those in no known language go first. Of near copies one stays, then
passages that an earlier document holds are cut, and the rest is packed. Each stage reads
what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import language, packing, repeats, simhash, toxicity
from marketlens.llm.frames import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    field = toxicity.fit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return toxicity.detect(docs, field).where("toxicity < 0.5").select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents close enough to a language that the labelled documents hold."""
    model = language.fit(table(spark, sf_dir, "documents").select("doc_id", "text", "lang"))
    return language.identify(docs, model).where("not lang_rejected").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once if its row is repeated. Of documents without an id, one of each text stays."""
    copies = simhash.near_duplicates(docs.where("doc_id is not null")).where("doc_id <> component_id").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Ids are unique as a rule, so few texts are moved to be compared.
    shared = left.groupBy(F.col("doc_id").alias("shared_id")).count().where("count > 1").select("shared_id")
    same = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    return left.join(shared, same, "left_anti").unionByName(left.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of thirteen words that a document with a smaller id holds. Texts without any keep their white space."""
    found = repeats.remove_repeats(docs).where("n_removed > 0").select("doc_id", "kept").distinct()
    cut = docs.join(found, "doc_id", "left").withColumn("text", F.coalesce("kept", "text")).where("kept is null or kept <> ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack(stored(packing.token_pieces(docs, packing.default_tokenizer()), "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
