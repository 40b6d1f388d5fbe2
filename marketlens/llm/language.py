"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed character trigrams, weighted by inverse document
frequency and scaled to length one. Each language has a few centroids,
clustered from a bounded sample of its labelled texts. A text takes the language
of the centroid with the largest cosine. It is rejected if it lies further
from every centroid than nearly all labelled texts of like length do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import add_columns, emit_rows, table
from .words import mix, slices

UNKNOWN = "und"
_LETTER = r"\p{L}"


@dataclass
class Counts:
    """Distinct trigram buckets of several texts: text index, bucket and count of each, and per text its trigrams."""

    owner: np.ndarray
    bucket: np.ndarray
    count: np.ndarray
    total: np.ndarray


def trigrams(texts: pa.Array, buckets: int) -> Counts:
    """Trigrams of lower-cased letters; every run of other characters counts as one space."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    cleaned = pc.replace_substring_regex(lowered, r"[^\p{L}]+", " ")
    points = np.frombuffer("\n".join(["", *cleaned.to_pylist(), ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.cumsum(points == 10) - 1
    a, b, c = points[:-2], points[1:-1], points[2:]
    inside = (b != 10) & (a != 10) & (c != 10)
    keys = (a << np.uint64(42)) | (b << np.uint64(21)) | c
    bucket = (mix(keys[inside]) % np.uint64(buckets)).astype(np.int64)
    cells, count = np.unique(owner[1:-1][inside] * buckets + bucket, return_counts=True)
    owner = cells // buckets
    return Counts(owner, cells % buckets, count, np.bincount(owner, count, len(texts)).astype(np.int64))


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    language_of: np.ndarray
    floor: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[Counts, np.ndarray]:
        """Trigrams of the texts and the value of each in its text's vector of length one."""
        counts = trigrams(texts, len(self.weights))
        values = (1 + np.log(counts.count)) * self.weights[counts.bucket]
        length = np.sqrt(np.bincount(counts.owner, values**2, len(texts)))
        return counts, values / np.maximum(length[counts.owner], 1e-12)

    def dense(self, rows: list) -> np.ndarray:
        """Vectors of length one of rows (language, pairs of bucket and count) that have a trigram."""
        out = np.zeros((sum(len(r[1]) > 0 for r in rows), len(self.weights)), np.float32)
        for vector, (_, cells) in zip(out, (r for r in rows if len(r[1]))):
            vector[cells[:, 0]] = (1 + np.log(cells[:, 1])) * self.weights[cells[:, 0]]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)

    def cosines(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cosine of each text with each centroid, and the texts' numbers of trigrams."""
        counts, values = self.vectors(texts)
        found = [np.bincount(counts.owner, values * c[counts.bucket], len(texts)) for c in self.centroids]
        return np.stack(found, axis=1), counts.total


def _size_class(total: np.ndarray, classes: int) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(total, 1)).astype(np.int64), classes - 1)


def _document_frequencies(docs: DataFrame, buckets: int) -> np.ndarray:
    """Number of documents per trigram bucket and, last, of all documents. One row of `buckets` counts leaves each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for part in slices(batch):
                found[:-1] += np.bincount(trigrams(part.column("text"), buckets).bucket, minlength=buckets)
                found[-1] += part.num_rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["bucket", "docs"])

    sums = docs.select("text").mapInArrow(count, "bucket bigint, docs bigint").groupBy("bucket").agg(F.sum("docs").alias("docs"))
    out = np.zeros(buckets + 1, np.int64)
    for bucket, docs_with in sums.collect():
        out[bucket] = docs_with
    return out


def _trigram_rows(docs: DataFrame, buckets: int) -> DataFrame:
    """(lang, cells) of each text; cells packs pairs of bucket and count."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        counts = trigrams(batch.column("text"), buckets)
        ends = np.searchsorted(counts.owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        cells = np.stack([counts.bucket, counts.count], axis=1).astype(np.int32)
        return {"lang": batch.column("lang"), "cells": pa.array([cells[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())}

    return emit_rows(docs, compute, "lang string, cells binary")


def _cluster(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; returns centroids of length one."""
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit(labelled: DataFrame, sample: int = 600, clusters: int = 4, buckets: int = 8192, slack: float = 0.6, seed: int = 7) -> Model:
    """Learn from rows (doc_id, text, lang); rows without a language or text are passed over.

    Document frequencies cover every row. Centroids and rejection distances come
    from at most `sample` texts per language, those with the smallest hashed id.
    A text is rejected below `slack` times the lowest cosine seen in the sample among texts
    with about as many trigrams. With no labelled rows every text is unknown.
    """
    labelled = labelled.where("lang is not null and text is not null")
    frequency = _document_frequencies(labelled, buckets)
    # Sixty-four parts a language, so that no task ranks all texts of a common one.
    rank = F.expr("row_number() over (partition by lang, part order by pick, doc_id)")
    some = (labelled.select("doc_id", "lang", F.xxhash64(F.lit(seed), "doc_id").alias("pick"))
            .withColumn("part", F.pmod("pick", F.lit(64))).withColumn("rank", rank).where(f"rank <= {-(-sample // 64)}"))
    chosen = labelled.join(F.broadcast(some.select("doc_id", "lang")), ["doc_id", "lang"])
    rows = [(r[0], np.frombuffer(r[1], np.int32).reshape(-1, 2)) for r in _trigram_rows(chosen, buckets).toLocalIterator()]
    weights = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1
    languages = sorted({r[0] for r in rows})
    model = Model(languages, weights, np.zeros((0, buckets)), np.zeros(0, np.int64), np.zeros(24))
    rng, centroids, own = np.random.default_rng(seed), [], []
    for i, language in enumerate(languages):
        dense = model.dense([r for r in rows if r[0] == language])
        found = _cluster(dense, clusters, rng) if len(dense) else dense
        centroids.append(found)
        own += [i] * len(found)
    if own:
        model.centroids, model.language_of = np.concatenate(centroids), np.array(own)
        lowest = np.full(len(model.floor), np.inf)
        for language in languages:
            some_rows = [r for r in rows if r[0] == language and len(r[1])]
            sizes = _size_class(np.array([r[1][:, 1].sum() for r in some_rows], np.int64), len(lowest))
            np.minimum.at(lowest, sizes, (model.dense(some_rows) @ model.centroids.T).max(axis=1))
        # Longer texts are never nearer the limit than shorter ones were seen to be.
        model.floor = slack * np.minimum.accumulate(np.where(np.isinf(lowest), 1, lowest)[::-1])[::-1]
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add `lang_pred`, `lang_score` (0 to 1) and `lang_rejected` to rows with a text.

    A null text or one without a letter is `und`, with score 0, and is rejected.
    The score compares the best cosine with the best of any other language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        model, texts = shared.value, batch.column("text")
        letters = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False).to_numpy(zero_copy_only=False)
        if not len(model.centroids):
            return {"lang_pred": pa.array([UNKNOWN] * len(texts)), "lang_score": pa.array(np.zeros(len(texts))), "lang_rejected": pa.array([True] * len(texts))}
        cosines, total = model.cosines(texts)
        best = np.stack([cosines[:, model.language_of == i].max(axis=1, initial=0) for i in range(len(model.languages))], axis=1)
        chosen, top = best.argmax(axis=1), best.max(axis=1)
        weight = np.exp(20 * (best - top[:, None]))
        names = np.where(letters, np.array(model.languages, object)[chosen], UNKNOWN)
        far = top < model.floor[_size_class(total, len(model.floor))]
        return {"lang_pred": pa.array(names, pa.string()), "lang_score": pa.array(np.where(letters, 1 / weight.sum(axis=1), 0.0)),
                "lang_rejected": pa.array(far | ~letters)}

    return add_columns(docs, compute, "lang_pred string, lang_score double, lang_rejected boolean")


def held_out(remainder: int = 1, parts: int = 3) -> Column:
    """Rows kept apart from learning: a fixed share by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))
