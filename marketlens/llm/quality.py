"""Document quality: word statistics and character n-gram perplexity within bands of each language.

Spark counts the byte n-grams of every document per language. From these counts it works out two
modified Kneser-Ney models, one for each half of the texts. A document is scored by the half it
is not in, since a model that has learned a text, noise too, finds it likely. Perplexity
is taken per letter: signs strewn among the words are easy to foresee once a
corpus holds many of them, and would lower a mean over all bytes, but each makes its letters
dearer. A document is rejected if its perplexity lies outside the band of its language, too
high (noise) or too low (boilerplate and repetition).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import add_columns, stored, table
from .words import Words, slices, utf8, whole_windows, window_hashes

ORDER = 5
HALVES = (0, 1)
SYMBOLS = b"#*$%&|<>"
_BITS = np.uint64(8 * ORDER)

def _grams(texts: pa.Array, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of the n-gram that ends at each byte of the texts' words, and the text of each.

    A key holds the language number and `ORDER` bytes, the latest lowest. Words are
    joined by one space, and a text starts after spaces.
    """
    words = Words.of(texts)
    joined, bounds = words.joined()
    bounds = np.array(bounds)
    data = np.frombuffer(joined, np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(data)) - bounds[:-1][owner]
    keys = language.astype(np.uint64)[owner] << _BITS
    for back in range(ORDER):
        before = np.full(len(data), 32, np.uint64)
        before[back:] = data[: len(data) - back]
        if back:
            before[place < back] = 32
        keys |= before << np.uint64(8 * back)
    return keys, owner

def _marks(data: np.ndarray) -> np.ndarray:
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    return symbol[data]


def _letters(texts: pa.Array) -> np.ndarray:
    """Number of letters A to Z and of characters beyond ASCII in each text."""
    data, at = utf8(texts)
    return _per_text(((data | 32) - np.uint8(97) < 26) & (data < 128) | (data >= 0xC0), at)


def _per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of marks within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[at])


def _add(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([left[0], right[0]]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([left[1], right[1]]), len(keys)).astype(np.int64)

def halved(docs: DataFrame) -> DataFrame:
    """Add `half`, 0 or 1 by the text, so that copies of a text lie in the same half."""
    return docs.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))


def count_grams(docs: DataFrame, languages: list[str], held: int = 1_000_000) -> DataFrame:
    """(gram, uses_0, uses_1): uses in each half of the texts. A task adds up to `held` n-grams before it passes them on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        sums = empty

        def out() -> pa.RecordBatch:
            grams, half = (sums[0] >> np.uint64(1)).view(np.int64), (sums[0] & np.uint64(1)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(sums[1] * (1 - half)), pa.array(sums[1] * half)], names=["gram", "uses_0", "uses_1"])

        for batch in batches:
            for part in slices(batch):
                keys, owner = _grams(part.column("text"), _numbers(part.column("lang"), languages))
                keys = keys << np.uint64(1) | part.column("half").to_numpy().astype(np.uint64)[owner]
                sums = _add(sums, np.unique(keys, return_counts=True))
                if len(sums[0]) > held:
                    yield out()
                    sums = empty
        yield out()

    counted = halved(docs.select("text", "lang")).mapInArrow(count, "gram bigint, uses_0 bigint, uses_1 bigint")
    return counted.groupBy("gram").agg(*(F.sum(f"uses_{h}").alias(f"uses_{h}") for h in HALVES))

def _numbers(column: pa.Array, languages: list[str]) -> np.ndarray:
    """Number of each language; others and null share the last."""
    found = pc.index_in(column, pa.array(languages, pa.string()))
    return pc.fill_null(found, len(languages)).to_numpy(zero_copy_only=False)

def _fewer(counts: DataFrame, size: int) -> DataFrame:
    """From n-grams of `size` bytes to those one byte shorter: in how many different places each half of the texts has them."""
    return counts.groupBy(_shorter(size).alias("gram")).agg(*(F.count_if(F.col(f"uses_{h}") > 0).alias(f"uses_{h}") for h in HALVES))


def _shorter(size: int) -> Column:
    """The n-gram without its first byte, for n-grams of `size` bytes."""
    return F.expr(f"shiftleft(shiftright(gram, {8 * ORDER}), {8 * ORDER}) | (gram & {(1 << 8 * (size - 1)) - 1}L)")


def _discounts(counts: DataFrame) -> dict[int, list[float]]:
    """For each half, what an n-gram with one, two, and three or more uses gives up to unseen ones."""
    seen = counts.agg(*(F.count_if(F.col(f"uses_{h}") == i).alias(f"n{h}{i}") for h in HALVES for i in range(1, 5))).first()
    out = {}
    for h in HALVES:
        n = [max(seen[f"n{h}{i}"], 1) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        out[h] = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0), i - 0.05) for i in (1, 2, 3)]
    return out


def chances(counts: DataFrame) -> DataFrame:
    """(gram, chance_0, chance_1): log probability of the last byte of every n-gram after the bytes before it.

    `counts` has the uses of each n-gram in either half of the texts, and each half has an interpolated
    modified Kneser-Ney model of its own. An n-gram that only the other half holds gets its
    probability from the shorter ones. At most 256 n-grams share a context or an ending, so no key gathers many rows.
    """
    levels = [counts]
    for size in range(ORDER, 1, -1):
        levels.append(stored(_fewer(levels[-1], size), "shorter-grams"))
    lower = None
    for size, level in enumerate(reversed(levels), 1):
        taken = _discounts(level)
        context = Window.partitionBy(F.expr(f"shiftright(gram, {8 * ORDER})"), F.expr(f"shiftright(gram & {(1 << 8 * ORDER) - 1}L, 8)"))
        for h in HALVES:
            uses = F.col(f"uses_{h}")
            level = level.withColumn(f"taken_{h}", F.when(uses == 0, 0.0).when(uses == 1, taken[h][0]).when(uses == 2, taken[h][1]).otherwise(taken[h][2]))
        level = level.select("*", *(F.sum(f"{name}_{h}").over(context).alias(f"all_{name}_{h}") for h in HALVES for name in ("uses", "taken")))
        if lower is None:
            level = level.select("*", *(F.lit(1 / 256).alias(f"lower_{h}") for h in HALVES))
        else:
            level = level.withColumn("ending", _shorter(size)).join(lower, "ending")
        level = level.select("gram", *(F.expr(
            f"if(all_uses_{h} = 0, lower_{h}, (uses_{h} - taken_{h} + greatest(all_taken_{h}, 1e-9 * all_uses_{h}) * lower_{h}) / all_uses_{h})").alias(f"lower_{h}") for h in HALVES))
        lower = level.withColumnRenamed("gram", "ending")
    return lower.select(F.col("ending").alias("gram"), *(F.log(f"lower_{h}").cast("float").alias(f"chance_{h}") for h in HALVES))


@dataclass
class Model:
    """All n-grams with their log probabilities, in sorted parts of bounded size. `firsts` has the lowest n-gram of each part but the first."""

    firsts: np.ndarray
    parts: list[Broadcast]
    held: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def _part(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """A part as sorted n-grams and their log probabilities. Few are in memory at once; the others are read again from the local disk."""
        if number not in self.held:
            while len(self.held) >= 4:
                self.held.pop(next(iter(self.held)))
            part = self.parts[number]
            self.held[number] = part.load_from_path(part._path) if hasattr(part, "_path") else part.value
        return self.held[number]

    def log_chance(self, keys: np.ndarray, half: np.ndarray) -> np.ndarray:
        """Log probability of n-grams of the corpus by the model of `half`."""
        out = np.zeros(len(keys))
        of = np.searchsorted(self.firsts, keys, side="right")
        for number in np.unique(of):
            here = np.flatnonzero(of == number)
            grams, chance = self._part(int(number))
            out[here] = chance[np.searchsorted(grams, keys[here]), half[here]]
        return out


def train(docs: DataFrame, languages: list[str], part_grams: int = 4_000_000) -> Model:
    """Model of all texts in `docs` (text, lang), in parts of about `part_grams` n-grams."""
    grams = chances(stored(count_grams(docs, languages), "gram-counts"))
    grams = stored(grams.repartitionByRange("gram").sortWithinPartitions("gram"), "gram-chances")
    parts = max(1, -(-grams.count() // part_grams))
    firsts = grams.agg(F.percentile_approx("gram", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] if parts > 1 else []
    firsts, shared = sorted(set(firsts or [])), []
    for low, high in zip([None, *firsts], [*firsts, None]):
        part = grams if low is None else grams.where(F.col("gram") >= low)
        rows = (part if high is None else part.where(F.col("gram") < high)).toArrow().sort_by("gram")
        shared.append(docs.sparkSession.sparkContext.broadcast(
            (rows["gram"].to_numpy().view(np.uint64), np.stack([rows[f"chance_{h}"].to_numpy() for h in HALVES], axis=1))))
    return Model(np.array(firsts, np.uint64), shared)


STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

def statistics(texts: pa.Array, window: int = 5) -> dict[str, np.ndarray]:
    """Counts of `STATISTICS` for each text."""
    words = Words.of(texts)
    data = words.data
    word_bytes = ~((data == 32) | ((data >= 9) & (data <= 13)))
    owner, hashes = words.owner(), words.hashes()

    repeated = np.zeros(len(hashes), bool)
    starts = np.flatnonzero(whole_windows(words, window))
    if len(starts):
        runs = window_hashes(hashes, window)[starts] ^ (owner[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, at, uses = np.unique(runs, return_inverse=True, return_counts=True)
        change = np.zeros(len(hashes) + 1, np.int64)
        again = starts[uses[at] > 1]
        np.add.at(change, again, 1)
        np.add.at(change, again + window, -1)
        repeated = np.cumsum(change[:-1]) > 0

    # A line is compared as it stands, white space included.
    breaks = np.flatnonzero(data == 10)
    line_at = np.union1d(words.text_at[:-1], breaks + 1)
    line_at = line_at[line_at < len(data)]
    line_end = np.minimum(np.append(line_at[1:], len(data)), len(data))
    line_end = line_end - (data[np.maximum(line_end - 1, 0)] == 10)
    with_word = np.diff(np.searchsorted(words.starts, np.append(line_at, len(data)))) > 0
    line_owner = np.searchsorted(words.text_at, line_at, side="right") - 1
    lines = Words(data, words.text_at, line_at[with_word], line_end[with_word], words.first).hashes()
    keys = np.stack([line_owner[with_word].astype(np.uint64), lines], axis=1)
    _, first = np.unique(keys, axis=0, return_index=True)
    new = np.bincount(line_owner[with_word][first], minlength=len(texts)) if len(keys) else np.zeros(len(texts), np.int64)
    all_lines = np.bincount(line_owner[with_word], minlength=len(texts))
    return {"n_words": words.counts, "word_chars": _per_text(word_bytes & ((data & 0xC0) != 0x80), words.text_at),
            "n_symbols": _per_text(_marks(data), words.text_at), "n_dup_lines": all_lines - new,
            "n_repeat_words": _per_text(repeated, words.first)}

def judge(docs: DataFrame, below: float = 6, above: float = 6, part_grams: int = 4_000_000) -> DataFrame:
    """Word statistics, `perplexity`, `base_failed` and `kept` for each row (doc_id, text, lang).

    `base_failed`: fewer than ten words, or over a fifth of them in repeated five-word windows.
    Limits are set for each language and length class (powers of two of characters) from the log perplexity of all its
    documents that pass those rules: `below` times the distance from the median to the lowest fifth under that fifth, and `above`
    times the distance to the highest fifth over that one. A null text has no words; rows without a language share their limits.
    """
    docs = docs.select("doc_id", "text", "lang")
    languages = [r[0] for r in docs.where("lang is not null").select("lang").distinct().orderBy("lang").collect()]
    model = train(docs, languages, part_grams)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        out = statistics(batch.column("text"))
        keys, owner = _grams(batch.column("text"), _numbers(batch.column("lang"), languages))
        other = 1 - batch.column("half").to_numpy()
        out["log_perplexity"] = -np.bincount(owner, model.log_chance(keys, other[owner]), batch.num_rows) / np.maximum(_letters(batch.column("text")), 1)
        return {name: pa.array(values) for name, values in out.items()}

    scored = add_columns(halved(docs), compute, STATISTICS + ", log_perplexity double").drop("text", "half").withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    scored = scored.withColumn("band", F.coalesce("lang", F.lit(""))).withColumn("size", F.expr("cast(log2(greatest(word_chars, 1)) as int)"))
    scored = stored(scored, "document-perplexity")
    passing = scored.where("not base_failed").groupBy("band", "size")
    limits = passing.agg(F.percentile_approx("log_perplexity", [0.2, 0.5, 0.8], 10_000).alias("q"))
    joined = scored.join(F.broadcast(limits), ["band", "size"], "left")
    inside = F.expr(f"log_perplexity between q[0] - {below} * (q[1] - q[0]) and q[2] + {above} * (q[2] - q[1])")
    return joined.select("doc_id", "lang", *(c.split()[0] for c in STATISTICS.split(", ")), F.exp("log_perplexity").alias("perplexity"),
                         "base_failed", (~F.col("base_failed") & inside).alias("kept"))

def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return judge(table(spark, folder, "documents"))
