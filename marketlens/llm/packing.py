"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents are encoded once. Only lengths and checksums move on: a document
longer than a sequence is cut into whole sequences, with the remainder first.
The pieces are dealt into groups of bounded size, and each group is packed by
the sum-of-squares rule: a piece goes where the squared numbers of open
sequences per remaining gap add up to least.
"""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import emit_rows, stored, table

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = PIECES + ", sequence_id bigint, offset bigint"
# How the vocabulary splits text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_SPACE_NOT_BEFORE_WORD = re.compile(r" (?:\s|\Z)")
_BEFORE_WORD = re.compile(r" (?=\S)")


class _Parts(dict):
    """Ids of each part asked for, with the space before it."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encode = encoding.encode_ordinary

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = array("I", self.encode(" " + part)).tobytes()
        return ids


class CachedEncoder:
    """Token ids of whole texts under a byte-level vocabulary, as little-endian 32-bit integers.

    The split pattern starts a new word at every space before a letter, digit
    or mark, so the parts between such spaces are encoded apart and the ids of
    frequent parts are kept. `cache_size` bounds the kept parts. `path` names a file
    of ranks; the string of the end-of-text token in a text is that token.
    """

    def __init__(self, path: str, cache_size: int = 800_000):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})
        self.cache = _Parts(self.encoding)
        self.cache_size = cache_size

    def _whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self._whole(text)
        head, *rest = _BEFORE_WORD.split(text) if _SPACE_NOT_BEFORE_WORD.search(text) else text.split(" ")
        if len(self.cache) > self.cache_size:
            self.cache.clear()
        return self._whole(head) + b"".join(map(self.cache.__getitem__, rest))


@lru_cache(maxsize=2)
def _encoder(path: str) -> CachedEncoder:
    return CachedEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of each document: its place in the document, length and checksum.

    A null text counts as empty, which still has the end token. `tokenizer` is a
    path that every executor can read.
    """

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rows = []
        end = np.array([end_id], "<u4").tobytes()
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = _encoder(tokenizer).encode(text or "") + end
            size = len(ids) // 4
            at, stop, piece = 0, (size - 1) % capacity + 1, 0
            while at < size:
                rows.append((doc, piece, at, stop - at, zlib.crc32(ids[4 * at : 4 * stop])))
                at, stop, piece = stop, stop + capacity, piece + 1
        columns = zip(*rows) if rows else [[]] * 5
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"),
                        (pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3)))))

    return emit_rows(docs.select("doc_id", "text"), cut, PIECES)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, taken in the given order.

    `open_at[g]` counts the open sequences with a gap of g tokens. A piece of
    length s moves one of them from gap g to gap g - s; the gap with the
    smallest resulting sum of squares is taken, the tightest among equals. A
    new sequence is opened only for a piece that fits into no open one.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_at = np.zeros(capacity + 1, np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i, size in enumerate(lengths.tolist()):
        before, after = open_at[size:], open_at[: capacity + 1 - size]
        fits = np.flatnonzero(before)
        if len(fits):
            change = 2 * (after[fits] - before[fits] + 1)
            if fits[0] == 0:  # closing a sequence leaves no gap to count
                change[0] = 1 - 2 * before[0]
            gap = size + int(fits[np.argmin(change)])
            number = members[gap].pop()
            open_at[gap] -= 1
        else:
            number, gap, used = used, capacity, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            members[gap - size].append(number)
            open_at[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 1024, group_rows: int = 50_000) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces of at most `capacity` tokens.

    Pieces are dealt by a hash into groups of about `group_rows`, longest first
    within a group. Each group packs alone, so the work is parallel at any
    size and costs a few part-filled sequences per group. Repeated rows are
    packed like any other. No pieces give no rows.
    """
    groups = max(1, math.ceil(pieces.count() / group_rows))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = place(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence + group["pack_group"].astype("int64") * 2**32, offset=offset).drop(columns="pack_group")

    key = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")
    return pieces.withColumn("pack_group", key).groupBy("pack_group").applyInPandas(pack_group, PLACED)


def default_tokenizer() -> str:
    """Rank file of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, folder: str, capacity: int = 1024) -> DataFrame:
    """Place of every piece of every document in training sequences of `capacity` tokens."""
    pieces = stored(token_pieces(table(spark, folder, "documents"), default_tokenizer(), capacity), "token-pieces")
    return pack(pieces, capacity)
