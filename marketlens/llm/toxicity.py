"""Toxic passages and documents by a linear-chain conditional random field.

Every word is tagged clean or toxic. A tag depends on the word, on its first
letters and on the tag before it. Labels say only which documents are toxic, so the words
to learn from are labelled first: in a toxic document, the words and word beginnings that are
much more frequent in toxic documents than in others. Forward-backward
marginals give each word a probability. They add up to a document score and
mark the offending places.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import add_columns, emit_rows, table
from .words import LOWER, Words

PREFIXES = (5, 8)
CHAIN = 64
# Letters in lower case; ASCII characters that are no letter or digit end a word.
_FOLD = LOWER.copy()
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


def features(texts: pa.Array, buckets: int) -> tuple[Words, np.ndarray]:
    """Words of the texts, and for each the buckets of the word and of its beginnings."""
    words = Words.of(texts, _FOLD)
    return words, (words.hashes(*PREFIXES) % np.uint64(buckets)).astype(np.int32)


def chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each word when texts are laid out in rows of `CHAIN` words, each text from a new row."""
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = -(-counts // CHAIN)
    return np.repeat(np.cumsum(rows) - rows, counts) + place // CHAIN, place % CHAIN


@dataclass
class Field:
    """Weights of the random field, and of the document score."""

    weights: np.ndarray
    steps: np.ndarray
    document: np.ndarray

    def marginals(self, odds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the toxic tag for each word, and expected numbers of each tag pair.

        `odds` is the weight of each word for the toxic tag. A text begins as if after a clean word.
        Forward and backward passes run over all rows of `chains` at once, for either tag before and after the
        row. Then the rows of each text are joined in order, so a text is one chain however long it is.
        """
        if not len(odds):
            return np.zeros(0), np.zeros((2, 2))
        row, column = chains(counts)
        size, steps = row[-1] + 1, np.exp(self.steps)
        force = np.ones((CHAIN, size, 2))
        force[column, row, 1] = np.exp(np.clip(odds, -30, 30))
        held = np.zeros((CHAIN, size), bool)
        held[column, row] = True
        # ahead[t, row, a, b]: weight of all tags up to word t, which is b, if the word before the row is a. Each is known up to a factor.
        # behind[t, row, a, b]: weight of all tags after word t, which is a, if the last word of the row is b.
        ahead, behind = np.empty((CHAIN, size, 2, 2)), np.empty((CHAIN, size, 2, 2))
        state = np.broadcast_to(np.eye(2), (size, 2, 2))
        for t in range(CHAIN):
            state = _scaled((state @ steps) * force[t][:, None, :])
            ahead[t] = state
        state = behind[-1] = np.broadcast_to(np.eye(2), (size, 2, 2))
        for t in range(CHAIN - 2, -1, -1):
            state = np.where(held[t + 1][:, None, None], _scaled(steps @ (force[t + 1][:, :, None] * state)), state)
            behind[t] = state
        before, after = np.tile([1.0, 0.0], (size, 1)), np.ones((size, 2))
        rows = -(-counts // CHAIN)
        longest = np.argsort(-rows, kind="stable")
        starts, waiting = (np.cumsum(rows) - rows)[longest], np.sort(rows)
        ends = starts + rows[longest] - 1
        for k in range(1, int(rows.max())):
            texts = len(rows) - np.searchsorted(waiting, k, side="right")
            at = starts[:texts] + k
            before[at] = _scaled(np.einsum("na,nab->nb", before[at - 1], ahead[-1, at - 1]))
            at = ends[:texts] - k + 1
            after[at - 1] = _scaled((force[0, at] * np.einsum("nab,nb->na", behind[0, at], after[at])) @ steps.T)
        left = _scaled(np.einsum("na,nab->nb", before[row], ahead[column, row]))
        right = np.einsum("nab,nb->na", behind[column, row], after[row])
        both = _scaled(left * right)
        first = np.cumsum(counts) - counts
        first = first[counts > 0]
        inner = np.ones(len(odds), bool)
        inner[first] = False
        inner = np.flatnonzero(inner)
        pairs = left[inner - 1][:, :, None] * steps * (force[column[inner], row[inner]] * right[inner])[:, None, :]
        pairs = _scaled(pairs).sum(axis=0)
        pairs[0] += both[first].sum(axis=0)
        return both[:, 1], pairs

    def scores(self, marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability that each document is toxic, from the marginals of its words."""
        return 1 / (1 + np.exp(-np.clip(_summary(marginals, counts) @ self.document, -30, 30)))


def _scaled(weights: np.ndarray) -> np.ndarray:
    """Each entry of the first axis divided by its sum."""
    return weights / weights.sum(axis=tuple(range(1, weights.ndim)), keepdims=True)


def _summary(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document: one, expected toxic words, their share, and the surest word."""
    owner = np.repeat(np.arange(len(counts)), counts)
    expected = np.bincount(owner, marginals, len(counts))
    top = np.zeros(len(counts))
    np.maximum.at(top, owner, marginals)
    return np.stack([np.ones(len(counts)), np.log1p(expected), np.sqrt(expected / np.maximum(counts, 1)), top], axis=1)


def _word_labels(found: np.ndarray, counts: np.ndarray, toxic: np.ndarray, buckets: int, surely: float = 3) -> np.ndarray:
    """Label words of toxic documents that have a feature typical of toxic documents.

    Its log ratio of document shares must exceed two, and `surely` standard errors.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    seen = np.unique(owner[:, None].astype(np.int64) * buckets + found)
    bucket, of_toxic = seen % buckets, toxic[seen // buckets]
    with_toxic = np.bincount(bucket[of_toxic], minlength=buckets)
    with_clean = np.bincount(bucket[~of_toxic], minlength=buckets)
    ratio = np.log((with_toxic + 0.5) / (toxic.sum() + 1)) - np.log((with_clean + 0.5) / ((~toxic).sum() + 1))
    error = np.sqrt(1 / (with_toxic + 0.5) + 1 / (with_clean + 0.5))
    marked = (ratio > 2) & (ratio > surely * error)
    return marked[found].any(axis=1) & toxic[owner]


def fit(docs: DataFrame, labels: DataFrame, sample: int = 2500, buckets: int = 1 << 18, rounds: int = 30, seed: int = 11) -> Field:
    """Learn from the texts of `docs` (doc_id, text) whose `labels` (doc_id, toxic) are 0 or 1.

    At most about `sample` documents of either label are used, those with the smallest hashed id.
    They are chosen among the labels, so no text is moved. If one label is missing, every document
    scores below one half.
    """
    rank = F.expr("row_number() over (partition by toxic, part order by pick, doc_id)")
    some = (labels.where("toxic in (0, 1)").select("doc_id", "toxic", F.xxhash64(F.lit(seed), "doc_id").alias("pick"))
            .withColumn("part", F.pmod("pick", F.lit(64))).withColumn("rank", rank).where(f"rank <= {-(-sample // 64)}"))
    return _fit_rows(docs.select("doc_id", "text").join(F.broadcast(some.select("doc_id", "toxic")), "doc_id"), buckets, rounds)


def _fit_rows(rows: DataFrame, buckets: int, rounds: int) -> Field:
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words, found = features(batch.column("text"), buckets)
        packed = [found[a:b].tobytes() for a, b in zip(words.first, words.first[1:])]
        return {"toxic": batch.column("toxic"), "words": pa.array(packed, pa.binary())}

    held = [(r[0], r[1]) for r in emit_rows(rows, compute, "toxic int, words binary").toLocalIterator()]
    width = 1 + len(PREFIXES)
    found = np.frombuffer(b"".join(w for _, w in held), np.int32).reshape(-1, width)
    counts = np.array([len(w) // (4 * width) for _, w in held], np.int64)
    toxic = np.array([t == 1 for t, _ in held], bool)
    field = Field(np.zeros(buckets), np.zeros((2, 2)), np.array([-2.0, 0, 0, 0]))
    if not toxic.any() or toxic.all():
        return field
    # Every third document is kept for the document score, so that it meets words as new ones are met.
    kept = np.arange(len(counts)) % 3 == 2
    owner = np.repeat(np.arange(len(counts)), counts)
    words, sizes = found[~kept[owner]], counts[~kept]
    tags = _word_labels(words, sizes, toxic[~kept], buckets).astype(float)
    telling = np.zeros(buckets, bool)
    telling[words[tags > 0]] = True
    # The field learns from passages of one row each. Those without any feature of a labelled word would only repeat that clean words are common.
    row = chains(sizes)[0]
    useful = np.isin(row, row[telling[words].any(axis=1)])
    _learn(field, words[useful], np.unique(row[useful], return_counts=True)[1], tags[useful], rounds)
    words, sizes = found[kept[owner]], counts[kept]
    marginals = [field.marginals(field.weights[words[a:b]].sum(axis=1), sizes[i : i + 200])[0] for i, a, b in _blocks(sizes, 200)]
    field.document = _logistic(_summary(np.concatenate([np.zeros(0), *marginals]), sizes), toxic[kept].astype(float))
    return field


def _blocks(counts: np.ndarray, size: int):
    ends = np.concatenate([[0], np.cumsum(counts)])
    for i in range(0, len(counts), size):
        yield i, ends[i], ends[min(i + size, len(counts))]


def gradient(field: Field, found: np.ndarray, counts: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the log likelihood of the `tags` by the weights of the features and by those of the tag pairs."""
    weights, steps = np.zeros(len(field.weights)), np.zeros((2, 2))
    before = np.concatenate([[0], tags[:-1]]).astype(int)
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    np.add.at(steps, (before, tags.astype(int)), 1)
    for i, a, b in _blocks(counts, 4096):
        marginals, pairs = field.marginals(field.weights[found[a:b]].sum(axis=1), counts[i : i + 4096])
        steps -= pairs
        for column in found[a:b].T:
            weights += np.bincount(column, tags[a:b] - marginals, len(weights))
    return weights, steps


def _learn(field: Field, found: np.ndarray, counts: np.ndarray, tags: np.ndarray, rounds: int, rate: float = 0.5, decay: float = 1e-3) -> None:
    """Maximise the likelihood of the tags by gradient steps scaled per weight (AdaGrad)."""
    held = field.weights, field.steps
    squares = [np.full(w.shape, 1e-6) for w in held]
    for _ in range(rounds):
        for weight, slope, square in zip(held, gradient(field, found, counts, tags), squares):
            slope -= decay * weight
            square += slope**2
            weight += rate * slope / np.sqrt(square)


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 25, penalty: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton steps, with a small ridge."""
    found = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        found += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(found)), x.T @ (y - p) - penalty * found)
    return found


def detect(docs: DataFrame, field: Field) -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_at`: start and end of each offending word, in characters.

    A null or empty text has the score of a document without toxic words and no places.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        field = shared.value
        words, found = features(batch.column("text"), len(field.weights))
        marginals, _ = field.marginals(field.weights[found].sum(axis=1), words.counts)
        bad = np.flatnonzero(marginals >= 0.5)
        # Characters before each byte: all bytes but those that continue one.
        before = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        owner = words.owner()[bad]
        base = before[words.text_at[owner]]
        spans = pa.StructArray.from_arrays([pa.array(before[words.starts[bad]] - base), pa.array(before[words.ends[bad]] - base)], ["start", "end"])
        ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        return {"toxicity": pa.array(field.scores(marginals, words.counts)), "toxic_at": pa.ListArray.from_arrays(ends, spans)}

    return add_columns(docs, compute, "toxicity double, toxic_at array<struct<start:bigint,end:bigint>>")


def held_out(remainder: int = 0, parts: int = 5) -> Column:
    """Rows kept apart from learning: a fixed share by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = detect(docs, fit(docs, table(spark, folder, "labels").where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("toxic_at").alias("toxic_words"))
