"""Byte-pair encoding and decoding by a deterministic automaton.

The automaton reads tokens. It accepts exactly one token sequence for every
word: the one that applying the merges in order would give. It starts with one
state that allows every symbol after every symbol. Each merge (u, v) -> x then
adds a gadget, in the order of the merges:

* after x, everything is allowed that was allowed after v so far;
* after u, v is no longer allowed, because the two would have merged;
* x is allowed wherever u is still allowed.

A state therefore depends on the last token alone, and one bit for each pair of
tokens tells whether there is an arc. Tokens that end a word need no state. For
49,000 tokens the table takes 92 MB and about three seconds.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import add_columns, table

WORD_END = "</w>"
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Control characters that str.split() drops although they are not white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class MergeAutomaton:
    """Transitions between tokens, compiled from an ordered list of merges. Symbols have the lowest ids, later merges larger ones.

    Tokens that end in `end`, if given, are the last ones of a word. A merge whose two tokens never meet makes no token.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.vocabulary, self.end = vocabulary, end
        self.longest = max(map(len, vocabulary), default=0)
        inner = sorted(i for token, i in vocabulary.items() if not (end and token.endswith(end)))
        self.size = max(vocabulary.values(), default=-1) + 1
        # Where the arcs after a token lie: a row of bytes, and a bit in each of them.
        self.place = {token: (at // 8, at % 8) for at, token in enumerate(inner)}
        self.arcs = memoryview(self._compile([(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges])).cast("B")

    def _compile(self, merges: list[tuple[int, int, int]]) -> np.ndarray:
        arcs = np.zeros((len(self.place) // 8 + 1) * self.size, np.uint8)
        table = arcs.reshape(-1, self.size)
        made = {x for _, _, x in merges}
        symbols = [i for i in self.vocabulary.values() if i not in made]
        for row, bit in (self.place[i] for i in symbols if i in self.place):
            table[row, symbols] |= 1 << bit
        unmade = set()
        for u, v, x in merges:
            if not self._arc(arcs, u, v):
                unmade.add(x)
                continue
            if x in self.place:
                (row, bit), (from_row, from_bit) = self.place[x], self.place[v]
                table[row, :x] |= (table[from_row, :x] >> from_bit & 1) << bit
            row, bit = self.place[u]
            table[row, v] &= 255 - (1 << bit)
            table[:, x] = table[:, u]
        self.vocabulary = {token: i for token, i in self.vocabulary.items() if i not in unmade}
        return arcs

    def _arc(self, arcs: np.ndarray | memoryview, last: int, token: int) -> bool:
        row, bit = self.place[last]
        return arcs[row * self.size + token] >> bit & 1 == 1

    def allowed(self, last: int, token: int) -> bool:
        """Whether there is an arc for `token` after `last`."""
        return self._arc(self.arcs, last, token)

    def encode(self, word: str) -> list[int]:
        """Ids of a word, one character a symbol: the labels along its only accepted path.

        From each state the longest token with an arc is followed first. Only one path leads to a place
        in the word, so a place without a way on is never entered again, and the time grows with the length of the word.
        """
        size, ids, places = len(word), [], [0]
        closed = bytearray(size + 1)
        while places[-1] < size:
            at = places[-1]
            for i in range(min(size, at + self.longest), at, -1):
                token = None if closed[i] else self.vocabulary.get(word[at:i] if i < size else word[at:] + self.end)
                if token is not None and (not ids or self.allowed(ids[-1], token)):
                    ids.append(token)
                    places.append(i)
                    break
            else:
                if not ids:
                    raise ValueError(f"no tokens for {word[:40]!r}")
                closed[at] = 1
                ids.pop()
                places.pop()
        return ids


class WordTokenizer:
    """Lower-cased words of a text, each encoded by the automaton. Ids of frequent parts are kept, `cache_size` at most."""

    def __init__(self, path: str, cache_size: int = 400_000):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        self.automaton = MergeAutomaton(held["model"]["vocab"], [tuple(m) for m in held["model"]["merges"]], WORD_END)
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = {i: t for t, i in (held["model"]["vocab"] | self.special).items()}
        self.names = [names[i] for i in range(len(names))]
        self.symbols = byte_symbols()
        self.cache: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.cache_size = cache_size

    def _part(self, part: str) -> bytes:
        ids = []
        for piece in self.split_special.split(part):
            if piece in self.special:
                ids.append(self.special[piece].to_bytes(4, sys.byteorder))
                continue
            # A capital sigma has one lower-case form here, wherever it stands.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            for word in _WORDS.findall(piece):
                found = self.words.get(word)
                if found is None:
                    symbols = "".join([self.symbols[b] for b in word.encode()])
                    found = self.words[word] = array("i", self.automaton.encode(symbols)).tobytes()
                ids.append(found)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers."""
        for held in (self.cache, self.words):
            if len(held) > self.cache_size:
                held.clear()
        parts = _WHITE_SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        for part in set(parts).difference(self.cache):
            self.cache[part] = self._part(part)
        return b"".join(map(self.cache.__getitem__, parts))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each text as an array. A null or empty text has an empty array."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [_tokenizer(tokenizer).encode(t or "") for t in batch.column(text).to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return {into: pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), np.int32))}

    return add_columns(docs, compute, f"{into} array<int>", text)


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of each array of ids: the token on each arc, joined by spaces. Null gives null."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        held = batch.column(ids)
        tokens = pa.array(_tokenizer(tokenizer).names).take(held.flatten())
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(held), 0).to_numpy(zero_copy_only=False))])
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), " ")
        return {into: pc.if_else(held.is_valid(), joined, None)}

    return add_columns(docs, compute, f"{into} string", ids)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return decode(ids, tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
