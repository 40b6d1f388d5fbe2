"""Ranked lexical search: term at a time, with a limit on accumulators.

Documents lie in blocks of bounded size. Within a block, the terms of a query are taken rarest
first, and each document that holds one gets an accumulator for its score. Once the terms
that remain could not lift a new document to the lowest score that still counts, no more
accumulators are made, and those there are go on to their exact scores. The lowest score that
counts is that of the last of the best documents so far, of this block or of all before it
in the task. The best of all tasks are merged in the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import table
from .words import LOWER, Words, slices

# Letters in lower case; ASCII characters that are no letter or digit end a term.
_FOLD = LOWER.copy()
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32
# Rows of the statistics that hold no term: documents with terms, and all terms with repeats.
_DOCS, _TERMS = -1, -2


@dataclass
class Queries:
    """Some queries: their ids, hashes of all their terms in order, and for each query the places of its terms there."""

    ids: list
    terms: np.ndarray
    wanted: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    docs: int = 0
    length: int = 0

    def weigh(self, counts: dict[int, int]) -> None:
        """Take over the statistics, weigh each term by its rarity, and put the terms of each query in order, rarest first."""
        self.docs, self.length = counts.get(_DOCS, 0), counts.get(_TERMS, 0)
        held = [counts.get(i, 0) for i in range(len(self.terms))]
        self.weights = np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * n + 1))) for n in held], np.int64)
        self.wanted = [w[np.argsort(-self.weights[w], kind="stable")] for w in self.wanted]


def query_blocks(items: DataFrame, most_terms: int = 200_000) -> Iterator[Queries]:
    """The queries in `items` (item_id, text), in blocks of about `most_terms` terms, so that a block can travel to every task."""
    held: list[tuple] = []
    size = 0
    for item, text in items.select(F.col("item_id").cast("bigint"), "text").toLocalIterator():
        held.append((item, np.unique(Words.of(pa.array([text], pa.string()), _FOLD).hashes())))
        size += len(held[-1][1])
        if size >= most_terms:
            yield _block(held)
            held, size = [], 0
    if size:
        yield _block(held)


def _block(held: list[tuple]) -> Queries:
    held = [(item, terms) for item, terms in held if len(terms)]
    terms = np.unique(np.concatenate([t for _, t in held]))
    return Queries([item for item, _ in held], terms, [np.searchsorted(terms, t) for _, t in held])


def postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms with repeats of each text, and every use of one of the sorted `terms`: text, place of the term, times it occurs."""
    words = Words.of(texts, _FOLD)
    hashes = words.hashes()
    at = np.searchsorted(terms, hashes)
    known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == hashes)
    uses, times = np.unique(words.owner()[known] * len(terms) + at[known], return_counts=True)
    return words.counts, uses // len(terms), uses % len(terms), times


def statistics(docs: DataFrame, queries: Queries) -> dict[int, int]:
    """How many of all documents hold each term, how many hold any term at all, and how many terms they hold together."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value), np.int64)
        some = total = 0
        for batch in batches:
            for part in slices(batch):
                sizes, _, term, _ = postings(part.column("text"), shared.value)
                held += np.bincount(term, minlength=len(held))
                some, total = some + np.count_nonzero(sizes), total + int(sizes.sum())
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([_DOCS, _TERMS, *found]), pa.array([some, total, *held[found]])], names=["term", "n"])

    found = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).toArrow()
    return dict(zip(*(c.to_pylist() for c in found.columns)))


@dataclass
class Best:
    """The best documents of one query so far: scores from the highest, equal ones by document id."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def least(self) -> int:
        """The score that a document must reach to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def rank_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Add the best documents of a block to `best`. `lists` has a query's terms, rarest first: documents that hold it, and what it adds to their scores."""
    scores = np.zeros(len(ids), np.int64)
    # What a document can still gain from each term and all after it.
    gains = np.cumsum([int(gain.max(initial=0)) for _, gain in lists][::-1])[::-1].tolist()
    least, is_open = best.least, True
    for (docs, gain), left in zip(lists, gains):
        if is_open and left < max(least, int(scores.max(initial=0))):
            # No new document can reach the last of the best: the exact scores of earlier blocks and the partial ones here both bound it from below.
            partial = int(np.partition(scores, -best.k)[-best.k]) if len(scores) >= best.k else 0
            is_open = left >= max(least, partial)
        if not is_open:
            going_on = scores[docs] > 0
            docs, gain = docs[going_on], gain[going_on]
        scores[docs] += gain
    found = np.flatnonzero(scores >= least)
    if len(found) > best.k:
        found = found[scores[found] >= np.partition(scores[found], -best.k)[-best.k]]
    best.add(scores[found], ids[found])


def search(docs: DataFrame, items: DataFrame, k: int = 50, block_uses: int = 1_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the `k` best of all `docs` (doc_id, text) for each query in `items` (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z in lower case. A document's score adds up, over
    the query's terms, their rarity times a use that grows with their number and shrinks with the length of the text (BM25 in
    whole numbers). Equal scores are ranked by `doc_id`. Documents that share no term with a query are not listed.
    A query without terms has no rows. Queries that share an `item_id` are ranked apart. Null texts hold nothing.
    Documents without `doc_id` take no part. Repeated documents are listed each.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    found = None
    for number, queries in enumerate(query_blocks(items)):
        queries.weigh(statistics(docs, queries))
        ranked = _search_block(docs, queries, k, block_uses).withColumn("block", F.lit(number))
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    # First the best of some tasks, then of all: no task gets more than a part of what all of them found.
    for group in (["block", "item", "part"], ["block", "item"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: Queries, k: int, block_uses: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [Best(k) for _ in queries.ids]
        held: list[tuple] = []
        uses = before = 0
        for batch in batches:
            for part in slices(batch):
                sizes, doc, term, times = postings(part.column("text"), queries.terms)
                length = 50 + 50 * sizes * queries.docs // max(queries.length, 1)
                gain = queries.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                held.append((part.column("doc_id").to_numpy(), doc + before, term, gain))
                uses, before = uses + len(doc), before + part.num_rows
                if uses >= block_uses:
                    _rank_all(queries, held, best)
                    held, uses, before = [], 0, 0
        if held:
            _rank_all(queries, held, best)
        sizes = [len(b.ids) for b in best]
        item = np.repeat(np.arange(len(best)), sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([queries.ids[i] for i in item], pa.int64()), *(pa.array(np.concatenate([getattr(b, c) for b in best])) for c in ("ids", "scores"))],
            names=["item", "item_id", "doc_id", "score"])

    found = docs.mapInArrow(run, "item bigint, item_id bigint, doc_id bigint, score bigint")
    return found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))


def _rank_all(queries: Queries, held: list[tuple], best: list[Best]) -> None:
    """Put the uses of a block in order of term, and rank its documents for every query."""
    ids, doc, term, gain = (np.concatenate(c) for c in zip(*held))
    order = np.argsort(term, kind="stable")
    doc, gain = doc[order], gain[order]
    ends = np.searchsorted(term[order], np.arange(len(queries.terms) + 1))
    for wanted, found in zip(queries.wanted, best):
        rank_block([(doc[ends[t] : ends[t + 1]], gain[ends[t] : ends[t + 1]]) for t in wanted], ids, found)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
