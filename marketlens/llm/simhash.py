"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

A fingerprint has one bit per position, set if most shingle hashes have it
set. Copies share a fingerprint, so only distinct fingerprints are
compared. They lie in tiles by the population counts of their four 16-bit
quarters. Two fingerprints can only be within the radius if those counts
differ by no more than the radius in sum, so only such pairs of tiles are
compared, each by exclusive-or and bit counts of whole arrays. A pair of tiles
yields links that connect the same documents as all its close pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .components import components
from .frames import add_columns, stored, table
from .words import LOWER, Words

SEED = 42


def fingerprint(text: bytes, shingle: int, seed: int = SEED) -> int:
    """SimHash of the runs of `shingle` words of a lower-cased text whose words are joined by one space."""
    if not text:
        return 0
    cuts = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    size = min(shingle, len(cuts) + 1)
    starts = [0, *(cuts[: len(cuts) + 1 - size] + 1).tolist()]
    ends = [*cuts[size - 1 :].tolist(), len(text)]
    hashes = np.fromiter((xxh64_intdigest(text[a:b], seed) for a, b in zip(starts, ends)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each text as a signed 64-bit integer. No words (or a null text): 0."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        held, bounds = Words.of(batch.column("text"), LOWER).joined()
        prints = [fingerprint(held[a : max(a, b - 1)], shingle) for a, b in zip(bounds, bounds[1:])]
        return {into: pa.array(np.array(prints, np.uint64).view(np.int64))}

    return add_columns(docs, compute, f"{into} bigint")


def close_links(left: np.ndarray, right: np.ndarray, radius: int, block: int = 256) -> list[tuple[int, int]]:
    """Links among values at most `radius` bits apart that leave the same values connected as all such pairs.

    A pair is skipped if earlier links already connect it, so a dense group gives
    about one link per value, not one per pair.
    """
    links: list[tuple[int, int]] = []
    values = root = None
    for at in range(0, len(left), block):
        i, j = np.nonzero(np.bitwise_count(left[at : at + block, None] ^ right[None, :]) <= radius)
        if not len(i):
            continue
        if values is None:
            values = np.concatenate([left, right])
            root = np.arange(len(values))
        i, j = i + at, j + len(left)
        apart = values[i] != values[j]
        while apart.any():
            i, j = i[apart], j[apart]
            # One pair for each group on the right; the others are looked at again.
            for k in np.unique(root[j], return_index=True)[1].tolist():
                x, y = sorted((root[i[k]], root[j[k]]))
                if x != y:
                    root[root == y] = x
                    links.append((int(values[i[k]]), int(values[j[k]])))
            apart = root[i] != root[j]
    return links


def fingerprint_links(prints: DataFrame, radius: int = 3, tile_rows: int = 4096) -> DataFrame:
    """(a, b) links between the distinct values of column `fingerprint` (no nulls) within `radius` bits.

    A tile holds at most about `tile_rows` values; a fuller one is split by a hash and
    its parts are compared with each other too. A tile travels to the tiles
    that it is compared with as one array, never as single values.
    """

    def quarters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("fingerprint")
            counts = np.bitwise_count(held.to_numpy().astype("<i8").view("<u2").reshape(-1, 4)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([held, *(pa.array(counts[:, i]) for i in range(4))], names=["fingerprint", *"pqrs"])

    values = stored(prints.select("fingerprint").distinct().mapInArrow(quarters, "fingerprint bigint, p int, q int, r int, s int"),
                    "fingerprints")
    parts = values.groupBy(*"pqrs").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    tiles = stored(values.join(parts, [*"pqrs"])
                   .groupBy(*"pqrs", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
                   .agg(F.collect_list("fingerprint").alias("held")), "tiles")

    span = range(-radius, radius + 1)
    steps = [d for d in product(span, repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    visits = tiles.select("part", F.col("held").alias("visitor"), *"pqrs",
                          F.explode(F.array(*(F.array(*map(F.lit, d)) for d in steps))).alias("step"))
    visits = visits.select("visitor", F.col("part").alias("from_part"), F.expr("step = array(0, 0, 0, 0)").alias("own"),
                           *((F.col(c) + F.col("step")[i]).alias(c) for i, c in enumerate("pqrs")))
    pairs = tiles.join(visits, [*"pqrs"]).where("not own or from_part >= part").select("held", "visitor")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(c.flatten().to_numpy().view(np.uint64), (c.offsets.to_numpy() - c.offsets[0].as_py()).tolist())
                     for c in (batch.column("held"), batch.column("visitor"))]
            (left, l_at), (right, r_at) = sides
            links = [x for k in range(batch.num_rows)
                     for x in close_links(left[l_at[k] : l_at[k + 1]], right[r_at[k] : r_at[k + 1]], radius)]
            out = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], names=["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document.

    `component_id` is the smallest doc_id that can be reached over fingerprints
    at most `radius` bits apart. Documents without words share fingerprint 0.
    Rows repeated in `docs` stay repeated.
    """
    prints = stored(with_fingerprints(docs.select("doc_id", "text"), shingle).drop("text"), "document-fingerprints")
    # Components are settled over distinct fingerprints. Stored, they meet the documents in a join that Spark can split where copies abound.
    found = components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(found, "fingerprint", "left")
    first = stored(first.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "fingerprint-components")
    smallest = stored(first.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-ids")
    groups = stored(first.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document: three-word shingles, three bits."""
    return near_duplicates(table(spark, folder, "documents")).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
