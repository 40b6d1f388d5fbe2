"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are whole numbers. Their inner products are worked out exactly with fast matrix
products in single precision: each component is taken modulo several small primes, the
products modulo each prime stay small enough to be exact, and the Chinese remainder theorem
puts the true score together. Anchors in blocks meet all rows in tiles, and a pair of both keeps
only the best rows of each anchor.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import stored, table

# Primes below 256, largest first: a residue, taken from the middle, has at most seven bits and a sign.
PRIMES = [p for p in range(255, 2, -1) if all(p % q for q in range(2, isqrt(p) + 1))]
# So many products of two residues add up exactly in single precision.
_EXACT = (1 << 24) // 128**2


@dataclass(frozen=True)
class Residues:
    """Matrix products through residues; every true score must lie within `bound` on either side of zero."""

    primes: tuple[int, ...]

    @classmethod
    def within(cls, bound: int) -> Residues:
        if bound >= 1 << 54:
            raise ValueError("the components are too large for exact scores")
        return cls(tuple(PRIMES[: next(n for n in range(1, len(PRIMES)) if prod(PRIMES[:n]) > 2 * bound)]))

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The vectors modulo each prime, from minus to plus half of it."""
        return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in self.primes]

    def products(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Exact inner products of all rows of two split matrices."""
        total, step = None, 1
        for p, a, b in zip(self.primes, left, right):
            found = np.zeros((len(a), len(b)), np.int64)
            for at in range(0, a.shape[1], _EXACT):
                found += (a[:, at : at + _EXACT] @ b[:, at : at + _EXACT].T).astype(np.int64)
            total = found % p if total is None else total + step * ((found - total) % p * pow(step, -1, p) % p)
            step *= p
        return np.zeros((len(left[0]), len(right[0])), np.int64) if total is None else np.where(total > step // 2, total - step, total)


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, vector) with components floor(scale * x), of the rows in (id, label, vector) that have all of them and only finite components."""
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
            .select(F.col("id").cast("bigint"), F.col("label").cast("bigint"),
                    F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("bigint")).alias("vector")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row a vector; shorter ones end in zeros."""
    held = vectors.combine_chunks()
    sizes = np.diff(held.offsets.to_numpy())
    out = np.zeros((len(held), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = held.flatten().to_numpy()
    return out


def _firsts(group: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the `k` highest scores of each group, earlier ones first among equals."""
    order = np.lexsort((-scores, group))
    begins = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - begins < k]


def _paired(anchors: DataFrame, rows: DataFrame, find, schema: str, tile_rows: int, block_rows: int) -> DataFrame:
    """Rows that `find(anchors, rows)` returns for each pair of a block of anchors and a tile of all rows, both as Arrow tables."""
    tiles = max(1, -(-rows.count() // tile_rows))
    blocks = max(1, -(-anchors.count() // block_rows))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    everywhere = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = anchors.select("*", dealt(blocks).alias("block"), everywhere("tile", tiles))
    right = rows.select("*", everywhere("block", blocks), dealt(tiles).alias("tile"))
    return left.groupBy("block", "tile").cogroup(right.groupBy("block", "tile")).applyInArrow(find, schema)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   tile_rows: int = 2048, block_rows: int = 2048) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of `rows` (id, label, vector) that `anchors` names.

    Vectors hold whole numbers, and a score is an inner product. An anchor's positives are the highest-scoring rows of its label.
    For each, the highest-scoring rows of other labels follow whose score lies between `low` and `high` hundredths of the positive's.
    Equal scores are ranked by id. Vectors shorter than others end in zeros. Rows with the anchor's own id are no
    partners of it. A row that is repeated counts each time as a partner, once as an anchor; ids should name one row each.
    """
    bounds = rows.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    width, residues = bounds[0] or 0, Residues.within(int((bounds[1] or 0) * (1 + 1e-9)) + 1)
    chosen = stored(rows.select("id", "label", "vector").where(anchors).dropDuplicates(), "anchors")

    def pairs(left: pa.Table, right: pa.Table):
        """Blocks of anchors with their exact scores against all rows of the tile, in order of id."""
        right = right.sort_by("id")
        ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
        parts = residues.split(_matrix(right["vector"], width))
        for at in range(0, left.num_rows if right.num_rows else 0, 256):
            part = left.slice(at, 256)
            same = part["label"].to_numpy()[:, None] == labels
            yield part, ids, same, residues.products(residues.split(_matrix(part["vector"], width)), parts)

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for part, ids, same, scores in pairs(left, right):
            own = part["id"].to_numpy()
            anchor, row = np.nonzero(same & (own[:, None] != ids))
            kept = _firsts(anchor, scores[anchor, row], positives)
            out.append((own[anchor[kept]], ids[row[kept]], scores[anchor[kept], row[kept]]))
        return _columns(out, ("anchor_id", "positive_id", "positive_score"))

    def hardest(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for part, ids, same, scores in pairs(left, right):
            near = _matrix(part["scores"], positives)
            held = np.diff(part["scores"].combine_chunks().offsets.to_numpy())
            least = np.min(near, axis=1, where=np.arange(positives) < held[:, None], initial=np.iinfo(np.int64).max // 128)
            anchor, row = np.nonzero(~same & (100 * scores <= high * near.max(axis=1, initial=0)[:, None]) & (100 * scores >= low * least[:, None]))
            found = scores[anchor, row]
            for n in range(positives):
                limit = near[anchor, n]
                fits = np.flatnonzero((n < held[anchor]) & (low * limit <= 100 * found) & (100 * found <= high * limit))
                kept = fits[_firsts(anchor[fits], found[fits], negatives)]
                out.append((part["id"].to_numpy()[anchor[kept]], limit[kept], ids[row[kept]], found[kept]))
        return _columns(out, ("anchor_id", "positive_score", "negative_id", "negative_score"))

    found = _paired(chosen, rows, nearest, "anchor_id bigint, positive_id bigint, positive_score bigint", tile_rows, block_rows)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    close = stored(found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives).drop("n"), "positives")
    limits = close.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    known = chosen.join(limits, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = _paired(known, rows, hardest, "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint", tile_rows, block_rows)
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hard = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return close.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _columns(out: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh row counts under the next label, as a share of wrong labels."""
    rows = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.col("embedding").alias("vector"))
    return hard_negatives(stored(whole_vectors(rows), "whole-vectors"), F.col("id") % 100 == 0)
