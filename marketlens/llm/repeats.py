"""Removal of word passages that an earlier document already holds.

A window is a run of `window` words. Every window names the lowest-hashed run of
`anchor` words inside it as its anchor, so equal windows have equal anchors
wherever they stand, and neighbouring windows mostly share one.

1. Find anchors that more than one document holds. Only these can lie in a repeat.
2. Cut the text around each such anchor out of its documents and send it to
   the shard of that anchor. Around an anchor that occurs very often, by an exact count, cut
   single windows and send each to the shard of all its words.
3. In a shard, confirm the phrases that several documents hold, compile them
   into an Aho-Corasick automaton and stream the cut texts through it to locate
   every occurrence.
4. Drop the located words from each document.

Copies that meet in one slice of documents are settled there and one of them
stands for the others, so a passage that very many documents share does
not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import emit_rows, table
from .words import Words, mix, slices, whole_windows, window_hashes

# First code point after the surrogates: words of a shard are numbered from here.
_FIRST_SYMBOL = 0xE000


def anchor_runs(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: hash of the anchor, first word of the first and of the last window."""
    windows = np.flatnonzero(whole_windows(words, window))
    if not len(windows):
        return np.zeros(0, np.uint64), windows, windows
    grams = window_hashes(words.hashes(), anchor)
    span = window - anchor + 1
    at = windows + np.argmin(sliding_window_view(grams, span)[windows], axis=1)
    begins = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    ends = np.r_[begins[1:], len(at)] - 1
    return grams[at[begins]], windows[begins], windows[ends]


def _firsts(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each key: index of its row with the smallest id."""
    order = np.lexsort((ids, keys))
    heads = np.diff(keys[order], prepend=-1) != 0
    first = np.empty(len(keys), np.int64)
    first[order] = order[np.flatnonzero(heads)[np.cumsum(heads) - 1]]
    return first


def _spread(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mix(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + at.astype(np.uint64))


def shared_anchors(docs: DataFrame, window: int, anchor: int, many: int) -> DataFrame:
    """(doc_id, starts): per document, the anchor runs whose anchor another document holds too.

    A run is twice its first window, and one more if at least `many` runs of all documents have its anchor. Each
    slice of documents sends one row for an anchor, so one that very many documents hold does not gather.
    """

    def find(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = Words.of(batch.column("text"))
        keys, starts, _ = anchor_runs(words, window, anchor)
        owner = words.owner()[starts]
        ids, at = batch.column("doc_id").to_numpy()[owner], (starts - words.first[owner]).astype(np.int32)
        order = np.lexsort((ids, keys))
        keys, ids, at = keys[order], ids[order], at[order]
        heads = np.diff(keys, prepend=~keys[:1]) != 0
        begins = np.flatnonzero(heads)
        others = np.diff(begins, append=len(keys)) - 1
        rest = pa.StructArray.from_arrays([pa.array(ids[~heads]), pa.array(at[~heads])], ["doc_id", "at"])
        ends = np.concatenate([[0], np.cumsum(others)]).astype(np.int32)
        return {"place": pa.array(keys[begins].view(np.int64)), "doc_id": pa.array(ids[begins]), "at": pa.array(at[begins]),
                "last_id": pa.array(ids[begins + others], mask=others == 0), "more": pa.array(others, mask=others == 0), "rest": pa.ListArray.from_arrays(pa.array(ends), rest, mask=pa.array(others == 0))}

    found = emit_rows(docs.where("doc_id is not null"), find, "place bigint, doc_id bigint, at int, last_id bigint, more bigint, rest array<struct<doc_id:bigint,at:int>>")
    runs = F.explode(F.concat(F.array(F.struct("doc_id", "at")), F.coalesce("rest", F.expr("cast(array() as array<struct<doc_id:bigint,at:int>>)"))))
    # Only plain columns in the window: Spark would move the values of expressions along with the rows.
    totals = (f"{f} over (partition by place)" for f in ("min(doc_id)", "max(doc_id)", "max(last_id)", "count(*)", "sum(more)"))
    return (found.select("doc_id", "at", "rest", *(F.expr(t).alias(n) for t, n in zip(totals, ("low", "high", "last", "slices", "others"))))
            .where("low < greatest(high, last)")
            .select(runs.alias("run"), (F.col("slices") + F.coalesce("others", F.lit(0)) >= many).cast("int").alias("common"))
            .groupBy("run.doc_id").agg(F.collect_list(2 * F.col("run.at") + F.col("common")).alias("starts")))


def cut_passages(marked: DataFrame, window: int, anchor: int) -> DataFrame:
    """The words around each run in `marked` (doc_id, row, text, starts), placed by their anchor.

    Around a common anchor each window is a passage of its own, placed by all its words. So only
    equal windows meet there, however many different texts hold the anchor.

    `passage` is null where a copy in the same slice has a smaller id: then all
    `length` words from word `at` on are repeats.
    """

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = Words.of(batch.column("text"))
        keys, starts, lasts = anchor_runs(words, window, anchor)
        held = batch.column("starts")
        text, runs = np.repeat(np.arange(batch.num_rows), np.diff(held.offsets.to_numpy())), held.flatten().to_numpy()
        # Rows that share an id have the runs of all of them. What lies beyond a text is not its own.
        own = runs >> 1 < words.counts[text]
        wanted, common = words.first[text[own]] + (runs[own] >> 1), runs[own] & 1 == 1
        whole, single = np.isin(starts, wanted[~common]), np.isin(starts, wanted[common])
        sizes = (lasts - starts + 1)[single]
        each = np.repeat(starts[single] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        keys = np.concatenate([keys[whole], window_hashes(words.hashes(), window)[each]])
        starts, lasts = np.concatenate([starts[whole], each]), np.concatenate([lasts[whole], each])
        owner = words.owner()[starts]
        ids, at = batch.column("doc_id").to_numpy()[owner], starts - words.first[owner]
        joined, _ = words.joined()
        lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
        passages = [joined[a : b - 1] for a, b in zip(lengths[starts].tolist(), lengths[lasts + window].tolist())]
        if passages:
            texts = pa.array(passages, pa.binary()).dictionary_encode().indices.to_numpy()
            settled = ids > ids[_firsts(texts, ids)]
            keys = np.where(settled, _spread(ids, at), keys)
        else:
            settled = np.zeros(0, bool)
        return {"place": pa.array(keys.view(np.int64)), "doc_id": pa.array(ids), "row": pa.array(batch.column("row").to_numpy()[owner]),
                "at": pa.array(at.astype(np.int32)), "length": pa.array((lasts - starts + window).astype(np.int32), mask=~settled),
                "passage": pa.array(passages, pa.binary(), mask=settled).cast(pa.string())}

    return emit_rows(marked, cut, "place bigint, doc_id bigint, row int, at int, length int, passage string")


def _repeats(rows: list[tuple], window: int) -> Iterator[tuple[int, int, int]]:
    """(row, first word, end) of each repeated phrase in rows of (place, doc_id, passage), smaller doc_ids first within a place."""
    symbols: dict[str, str] = {}
    coded = []
    for _, _, passage in rows:
        coded.append("".join([symbols.get(w) or symbols.setdefault(w, chr(_FIRST_SYMBOL + len(symbols))) for w in passage.split(" ")]))
    first: dict[str, int] = {}
    phrases = ahocorasick.Automaton()
    for (_, doc, _), code in zip(rows, coded):
        for i in range(len(code) - window + 1):
            phrase = code[i : i + window]
            if first.setdefault(phrase, doc) < doc:
                phrases.add_word(phrase, first[phrase])
    if len(phrases):
        phrases.make_automaton()
        for row, ((_, doc, _), code) in enumerate(zip(rows, coded)):
            for end, origin in phrases.iter(code):
                if origin < doc:
                    yield row, end + 1 - window, end + 1


def locate_repeats(passages: DataFrame, window: int, shard_rows: int = 8192) -> DataFrame:
    """(doc_id, row, at, end): word ranges of each text that a document with a smaller id holds too.

    An automaton covers `shard_rows` passages. Where a place goes on, its distinct
    passages so far are carried into the next automaton. A place has fewer different ones than make
    an anchor common, so an automaton never runs out of symbols for their words.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: list[tuple] = []
        for whole in batches:
            for at in range(0, whole.num_rows, shard_rows):
                batch = whole.slice(at, shard_rows)
                place, doc, text, start, length, passage = (c.to_pylist() for c in batch.columns)
                out = [(d, t, s, s + n) for d, t, s, n, p in zip(doc, text, start, length, passage) if p is None]
                open_rows = [i for i, p in enumerate(passage) if p is not None]
                rows = carried + [(place[i], doc[i], passage[i]) for i in open_rows]
                skip, last = len(carried), None
                for row, a, b in _repeats(rows, window):
                    if row < skip:
                        continue
                    i = open_rows[row - skip]
                    if last and last[0] == i and start[i] + a <= last[2]:
                        last[2] = start[i] + b
                    else:
                        if last:
                            out.append((doc[last[0]], text[last[0]], last[1], last[2]))
                        last = [i, start[i] + a, start[i] + b]
                if last:
                    out.append((doc[last[0]], text[last[0]], last[1], last[2]))
                carried = _distinct([r for r in rows if r[0] == rows[-1][0]]) if rows else []
                columns = zip(*out) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                                                 names=["doc_id", "row", "at", "end"])

    return passages.repartition("place").sortWithinPartitions("place", "doc_id").mapInArrow(locate, "doc_id bigint, row int, at int, end int")


def _distinct(rows: list[tuple]) -> list[tuple]:
    """One row for each passage, with the smallest doc_id."""
    kept: dict[str, tuple] = {}
    for row in rows:
        kept.setdefault(row[2], row)
    return list(kept.values())


def remove_repeats(docs: DataFrame, window: int = 13, anchor: int = 4, many: int = 4096) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words that lie in a window
    which also starts in a document with a smaller doc_id. Kept words are joined by one space.

    Windows are judged on the input. A null or empty text has no words. A row
    without doc_id is kept whole and compared with none. Rows that share
    a doc_id are texts of one document: none is a repeat of another.
    """
    docs = docs.select("doc_id", F.hash("text").alias("row"), "text")
    named = docs.where("doc_id is not null")
    located = locate_repeats(cut_passages(named.join(shared_anchors(docs.select("doc_id", "text"), window, anchor, many), "doc_id"), window, anchor), window)
    ranges = located.groupBy("doc_id").agg(F.collect_list("row").alias("rows"), F.collect_list(F.expr("shiftleft(cast(at as bigint), 32) + end")).alias("spans"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = Words.of(batch.column("text"))
                rows, spans = batch.column("rows"), batch.column("spans").flatten().to_numpy()
                text = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))
                own = rows.flatten().to_numpy() == batch.column("row").to_numpy()[text]
                at, end = spans >> 32, spans & 0xFFFFFFFF
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, words.first[text[own]] + at[own], 1)
                np.add.at(change, words.first[text[own]] + end[own], -1)
                gone = np.cumsum(change[:-1]) > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                left = Words(words.data, words.text_at, words.starts[~gone], words.ends[~gone],
                             words.first - np.concatenate([[0], np.cumsum(gone)])[words.first])
                joined, bounds = left.joined()
                kept = [joined[a : max(a, b - 1)].decode() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(kept, pa.string())],
                                                 names=["doc_id", "n_words", "n_removed", "kept"])

    # Both joins read the texts in the same order, so Spark moves them only once.
    unnamed = docs.where("doc_id is null").selectExpr("*", "cast(null as array<int>) as rows", "cast(null as array<bigint>) as spans")
    return named.join(ranges, "doc_id", "left").unionByName(unnamed).mapInArrow(strip, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in passages of 13 words that an earlier document holds, and a digest of the rest."""
    found = remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
